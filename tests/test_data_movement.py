"""How often rows move between tasks, and what is done before they do."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from staylake.plans import insights, marts, quality, redelivery, silver, star
from staylake.sources.raw_layer import ID_COLUMNS
from staylake.sources.tables import LISTING_COLUMNS

MONTH = dt.date(2021, 1, 1)
FACT = "host_id long, month_year date, listing_id long, has_availability boolean, listing_neighbourhood string, estimated_revenue decimal(29,2)"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def raw(spark):
    kinds = ", ".join(f"{c} {'long' if c in ID_COLUMNS else 'string'}" for c in LISTING_COLUMNS)
    return spark.createDataFrame([tuple(1 if c in ID_COLUMNS else "1" for c in LISTING_COLUMNS)] * 2, kinds)


@pytest.fixture()
def fact(spark):
    rows = [(h, MONTH, i, i % 2 == 0, f"area {i // 2}", Decimal(i)) for i, h in enumerate([7, 7, 7, 8, None])]
    return spark.createDataFrame(rows, FACT)


def test_latest_scrapes_are_picked_after_rows_moved(raw):
    found = plan(star.latest_scrape_per_listing_month(silver.silver_listings_frame(raw)))
    assert found.count("Exchange") == 1 and "Sort" not in found.split("Exchange")[1]


def test_host_months_are_added_up_before_they_meet_areas(spark, fact):
    hosts = spark.createDataFrame([(7, MONTH, "A"), (8, MONTH, "A")], "host_id long, month_year date, host_neighbourhood string")
    areas = spark.createDataFrame([("A", 1, "Area")], "name string, lga_code int, lga_name string")
    found = marts.mart_host_neighbourhood_corrected(fact, hosts, areas)
    assert "HashAggregate" in plan(found).split("Join")[-1]
    rows = {r.lga_code: (r.distinct_hosts, r.active_listings, r.estimated_revenue) for r in found.collect()}
    assert rows == {1: (2, 2, Decimal(6)), None: (0, 1, Decimal(4))}


def test_portfolios_move_rows_once(fact):
    found = insights.host_portfolio_monthly(fact)
    assert plan(found).count("Exchange") == 1
    assert {(r.host_id, r.listings, r.active_listings, r.neighbourhoods, r.estimated_revenue) for r in found.collect()} == {(7, 3, 2, 2, Decimal(3)), (8, 1, 0, 1, Decimal(3))}


def test_repeated_rows_are_counted_after_rows_moved(raw):
    found = quality.raw_duplicate_rows(raw)
    assert plan(found).count("Exchange") == 1 and "Aggregate" not in plan(found).split("Exchange")[1]
    assert [r.copies for r in found.collect()] == [2]


def test_marts_count_hosts_without_repeating_rows(spark, fact):
    rows = fact.selectExpr("*", "cast(listing_id as decimal(18,2)) AS price", "1 AS number_of_stays", "90D AS review_scores_rating")
    hosts = spark.createDataFrame([(7, MONTH, True), (8, MONTH, None)], "host_id long, month_year date, host_is_superhost boolean")
    found = marts.neighbourhood_months(rows, hosts)
    assert "Expand" not in plan(found)
    got = {r.listing_neighbourhood: (r.total_listings, r.median_price, r.distinct_hosts, r.superhost_rate, r.estimated_revenue) for r in found.collect()}
    assert got == {"area 0": (2, 0.5, 1, 100.0, Decimal(1)), "area 1": (2, 2.5, 2, 50.0, Decimal(5))}


def test_the_first_history_is_built_from_the_stored_fact(raw, monkeypatch):
    published = []
    monkeypatch.setattr(redelivery, "publish_table", lambda df, *_: published.append(plan(df)))
    redelivery.load_layers(raw)
    assert len(published) == 1 and "Aggregate" not in published[0]
