"""Answers from monthly summaries, against the rows that they stand for."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from staylake import jobs
from staylake.plans import summaries
from staylake.plans.models import Models


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_of_all_spans_are_close(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    fact = Models(spark, source).fact_corrected.select("listing_neighbourhood", "month_year", "price").collect()
    found = jobs.price_quantiles_any_months(spark, source).collect()
    months = {r.month_year for r in fact}
    prices = defaultdict(list)
    for r in fact:
        if r.price is not None:
            for first, last in summaries.all_spans(months):
                if first <= r.month_year <= last:
                    prices[r.listing_neighbourhood, first, last].append(r.price)
    assert {tuple(r)[:3] for r in found} == set(prices) and len(found) == len(prices)
    for r in found:
        own = sorted(prices[tuple(r)[:3]])
        assert r.price_count == len(own) and r.p25 <= r.p50 <= r.p75 <= r.p95
        for name, q in summaries.QUANTILES.items():
            first = own.index(r[name]) + 1
            target, allowed = math.ceil(q * len(own)), math.ceil(len(own) / 100)
            assert first - allowed <= target <= first + own.count(r[name]) - 1 + allowed


def test_large_sets_of_hosts_and_prices_are_estimated(spark):
    """200,000 hosts in each of two neighbourhoods, 100,000 of them in both."""
    ids = spark.range(300_000)
    month = F.lit("2020-05-01").cast("date").alias("month_year")
    price = (F.col("id") % 9973).cast("decimal(18,2)").alias("price")
    north = ids.where("id < 200000").select(F.lit(" north").alias("listing_neighbourhood"), F.col("id").alias("host_id"), month, price)
    south = ids.where("id >= 100000").select(F.lit("South").alias("listing_neighbourhood"), F.col("id").alias("host_id"), month, price)
    rows = north.union(south)
    found = summaries.shared_hosts(summaries.host_summaries(rows)).collect()
    assert [(r.neighbourhood_a, r.neighbourhood_b) for r in found] == [("NORTH", "SOUTH")] * 2
    for r in found:
        assert abs(r.shared_hosts - 100_000) < 15_000 and abs(r.either_hosts - 300_000) < 15_000
    day = rows.first().month_year
    for r in summaries.price_quantiles(summaries.price_summaries(rows), [(day, day)]).collect():
        assert r.price_count == 200_000
        assert all(abs(float(r[name]) / 9973 - q) < 0.01 for name, q in summaries.QUANTILES.items())
