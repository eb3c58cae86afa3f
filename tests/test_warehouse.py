"""Whole-warehouse runs: month rebuild equals a full build; reruns change nothing."""

from __future__ import annotations

from staylake import jobs
from staylake.plans import warehouse


def _bag(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_fact_month_rebuild_equals_full_build(spark, sf001):
    rebuilt = warehouse.fact_month_rebuild(spark, sf001, "04_2021.csv")
    full = jobs.fact_listings(spark, sf001)
    assert _bag(rebuilt) == _bag(full)


def test_reruns_are_idempotent(spark, sf001):
    first = {r.table_name: r.row_count for r in warehouse.silver_layer_build(spark, sf001).collect()}
    second = {r.table_name: r.row_count for r in warehouse.silver_layer_build(spark, sf001).collect()}
    assert first == second and len(first) == 5
    loads = [{r.source: (r.row_count, r.column_count) for r in warehouse.load_static_sources(spark, sf001).collect()}
             for _ in range(2)]
    assert loads[0] == loads[1]
    assert loads[0]["census_g01"][1] == 109


def test_full_refresh_lists_every_table(spark, sf001):
    counts = {r.table_name: r.row_count for r in warehouse.warehouse_full_refresh(spark, sf001).collect()}
    assert len(counts) == 18
    assert counts["silver_listings"] == counts["fact_listings"]
    assert counts["listing_scrapes"] >= counts["silver_listings"]
