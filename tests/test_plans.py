"""Physical plans stay distributed: no cartesian or nested-loop joins, no
row-at-a-time Python, no window or sort over all rows in one partition."""

from __future__ import annotations

import inspect

import pytest

from staylake import jobs

# Jobs that write tables run their write when called; their plans are checked
# through the builders they share with the jobs below.
WRITERS = {
    "silver_listings", "silver_census_g01", "silver_census_g02", "silver_lga_codes",
    "silver_lga_suburbs", "fact_listings", "fact_listings_corrected", "dim_host",
    "dim_host_monthly", "dim_listing", "dim_property_type", "dim_neighbourhood",
    "snapshot_listings", "snapshot_listings_incremental", "quarantine_listing_rows",
}
# Reports whose only single-partition step runs on a handful of rows: a global
# aggregate of one row, a numbering of the ten rows left after a top-k, or the
# running total of one row count per sort task or column set.
SMALL_FINAL_STEP = {
    "revenue_age_correlation", "listing_lifecycle", "column_rule_violations",
    "key_integrity_check", "top_hosts_by_revenue", "preview_raw_listings",
    "sorted_reports", "age_correlation_confidence",
    "listing_column_dependencies",
}
NAMES = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and n not in WRITERS
)


@pytest.mark.parametrize("name", NAMES)
def test_plan_is_distributed(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad
    if name != "host_name_variants":
        assert "ArrowEvalPython" not in plan
    if name not in SMALL_FINAL_STEP:
        assert "SinglePartition" not in plan


# Small tables with the limits of large ones: no broadcast, and partitions count as skewed early.
LARGE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
}


@pytest.mark.parametrize("name", [
    "mart_listing_neighbourhood", "mart_property_type", "mart_host_neighbourhood",
    "mart_listing_neighbourhood_corrected", "mart_property_type_corrected", "superhost_revenue_gap",
])
def test_hot_hosts_are_split_over_tasks(spark, sf001, name):
    before = {k: spark.conf.get(k, None) for k in LARGE}
    try:
        for k, v in LARGE.items():
            spark.conf.set(k, v)
        result = getattr(jobs, name)(spark, sf001)
        result.collect()
        assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_later_jobs_read_stored_tables(spark, sf001):
    jobs.mart_listing_neighbourhood_corrected(spark, sf001)
    assert not any("listing_scrapes" in f for f in jobs.mart_listing_neighbourhood_corrected(spark, sf001).inputFiles())
