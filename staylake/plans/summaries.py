"""Small monthly summaries per neighbourhood that answer later questions without the listings.

A summary is a sketch: a few kilobytes that stand for a set of hosts or for a
distribution of prices. Sketches of any months can be merged, so a new month adds
its own and old ones are never computed again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of the hosts that a summary counts exactly. Beyond that an estimate's standard error is 0.8 %.
HOST_SKETCH_SIZE = 14
# Accuracy of price summaries: ranks are off by 0.2 % of all prices at most, with 99 % confidence.
PRICE_SKETCH_SIZE = 2000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def host_summaries(fact: DataFrame) -> DataFrame:
    """(listing_neighbourhood, hosts, month_year): the set of hosts of each neighbourhood and month as a theta sketch.

    Spellings that differ in outer spaces or case are one neighbourhood. Rows without a host or neighbourhood don't count.
    """
    known = fact.where("host_id IS NOT NULL AND listing_neighbourhood IS NOT NULL")
    name = F.upper(F.trim("listing_neighbourhood")).alias("listing_neighbourhood")
    return known.groupBy(name, "month_year").agg(F.theta_sketch_agg("host_id", HOST_SKETCH_SIZE).alias("hosts")).select("listing_neighbourhood", "hosts", "month_year")


def shared_hosts(summaries: DataFrame) -> DataFrame:
    """Hosts that two neighbourhoods have in common, per month and, with a NULL month, over all months.

    One row for each pair of neighbourhoods with hosts in the month. The pairs are bounded by geography: only
    summaries meet, never listings or hosts.
    """
    over_all = summaries.groupBy("listing_neighbourhood").agg(F.theta_union_agg("hosts", HOST_SKETCH_SIZE).alias("hosts"))
    spans = summaries.unionByName(over_all.withColumn("month_year", F.lit(None).cast("date")))
    # NULL months have to meet too.
    spans = spans.withColumn("span", F.coalesce(F.col("month_year").cast("string"), F.lit("all")))
    a = spans.select("span", "month_year", F.col("listing_neighbourhood").alias("neighbourhood_a"), F.col("hosts").alias("hosts_a"))
    b = spans.select("span", F.col("listing_neighbourhood").alias("neighbourhood_b"), F.col("hosts").alias("hosts_b"))
    pairs = a.join(b, "span").where("neighbourhood_a < neighbourhood_b")
    return pairs.select(
        "month_year",
        "neighbourhood_a",
        "neighbourhood_b",
        F.theta_sketch_estimate(F.theta_intersection("hosts_a", "hosts_b")).alias("shared_hosts"),
        F.theta_sketch_estimate(F.theta_union("hosts_a", "hosts_b", HOST_SKETCH_SIZE)).alias("either_hosts"),
    )


def price_summaries(fact: DataFrame) -> DataFrame:
    """(listing_neighbourhood, prices, month_year): the prices of each neighbourhood and month, in cents, as a KLL sketch."""
    cents = (F.col("price") * 100).cast("long")
    priced = fact.where("price IS NOT NULL").groupBy("listing_neighbourhood", "month_year")
    return priced.agg(F.kll_sketch_agg_bigint(cents, PRICE_SKETCH_SIZE).alias("prices")).select("listing_neighbourhood", "prices", "month_year")


def all_spans(months: Sequence[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Every span from one of the months to the same or a later one."""
    return [(first, last) for first in sorted(months) for last in sorted(months) if first <= last]


def price_quantiles(summaries: DataFrame, spans: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Number and approximate quantiles of the prices of each neighbourhood in each span of months, both ends included."""
    months = sorted(r[0] for r in summaries.select("month_year").distinct().collect())  # bounded by the calendar
    parts = [(first, last, month) for first, last in spans for month in months if first <= month <= last]
    within = summaries.sparkSession.createDataFrame(parts, "first_month date, last_month date, month_year date")
    merged = (
        summaries.join(F.broadcast(within), "month_year")
        .groupBy("listing_neighbourhood", "first_month", "last_month")
        .agg(F.kll_merge_agg_bigint("prices", PRICE_SKETCH_SIZE).alias("prices"))
    )
    price = lambda q: (F.kll_sketch_get_quantile_bigint("prices", F.lit(q)).cast("decimal(20,0)") / 100).cast("decimal(18,2)")
    return merged.select(
        "listing_neighbourhood", "first_month", "last_month",
        F.kll_sketch_get_n_bigint("prices").alias("price_count"), *[price(q).alias(name) for name, q in QUANTILES.items()],
    )
