"""Files are checked before they are published, and published as a whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylake.plans import gate, marts, silver, star
from staylake.sources.tables import RawTables
from tests.compare import diff


def _same(a, b):
    assert diff(a.select(*b.columns).collect(), b.collect()) == ([], [])


def test_only_good_files_are_published(spark, sf001, scratch_dir, monkeypatch):
    listings = RawTables(spark, sf001).listings
    file = lambda name: listings.where(F.col("source_file") == name)
    gate.deliver(file("05_2020.csv"), "05_2020.csv", scratch_dir)
    # Made up: a file cut short, one without usable prices, and an empty one.
    gate.deliver(file("06_2020.csv").where("listing_id % 3 = 0"), "short", scratch_dir)
    gate.deliver(file("06_2020.csv").withColumn("price", F.lit("?")), "unpriced", scratch_dir)
    gate.deliver(listings.limit(0), "empty", scratch_dir)

    def stop(*_):
        raise RuntimeError("stopped")

    before = gate.published_mart(spark, scratch_dir).collect()
    with monkeypatch.context() as stopped:
        stopped.setattr(marts, "neighbourhood_months", stop)
        with pytest.raises(RuntimeError):
            gate.deliver(file("06_2020.csv"), "06_2020.csv", scratch_dir)
    assert diff(gate.published_mart(spark, scratch_dir).collect(), before) == ([], [])
    for _ in range(2):
        gate.deliver(file("06_2020.csv"), "06_2020.csv", scratch_dir)

    cleaned = silver.silver_listings_frame(listings.where(F.col("source_file").isin("05_2020.csv", "06_2020.csv")))
    fact = star.fact_listings_corrected(star.latest_scrape_per_listing_month(cleaned))
    _same(gate.published_fact(spark, scratch_dir), fact)
    _same(gate.published_mart(spark, scratch_dir), marts.mart_listing_neighbourhood_corrected(fact, star.dim_host_monthly(cleaned)))
    report = {r.source_file: r for r in gate.delivery_report(spark, scratch_dir).collect()}
    assert {name for name, r in report.items() if r.accepted} == {"05_2020.csv", "06_2020.csv"}
    assert len(report) == 5 and report["empty"].priced_share == 0 and report["06_2020.csv"].published_rows == fact.count()
    reasons = {e.source_file: e.failed_check for e in gate.delivery_log(spark, scratch_dir)}
    assert "listings after" in reasons["short"] and "have a price" in reasons["unpriced"]
