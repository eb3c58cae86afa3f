"""Raw-layer loads: binding by name, idempotent reloads, streaming ingestion."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from staylake.sources import raw_layer
from staylake.sources.tables import RawTables


def _write_csv(path, header, rows):
    with open(path, "w") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


def test_csv_files_bind_by_name(spark, scratch_dir):
    # Two made-up monthly files with the same columns in different orders.
    a = f"{scratch_dir}/05_2020.csv"
    b = f"{scratch_dir}/06_2020.csv"
    _write_csv(a, ["listing_id", "price", "Unnamed: 0"], [["1", "100", "0"]])
    _write_csv(b, ["price", "listing_id"], [["200", "2"]])
    df = raw_layer.read_monthly_csv_files(spark, [a, b])
    got = sorted((r.listing_id, r.price, r.source_file) for r in df.collect())
    assert got == [(1, "100", "05_2020.csv"), (2, "200", "06_2020.csv")]


def test_unknown_column_fails(spark, scratch_dir):
    a = f"{scratch_dir}/05_2020.csv"
    _write_csv(a, ["listing_id", "surprise"], [["1", "x"]])
    with pytest.raises(raw_layer.UnknownColumnError):
        raw_layer.read_monthly_csv_files(spark, [a])


def test_reload_replaces_month(spark, sf001):
    listings = RawTables(spark, sf001).listings
    first = raw_layer.load_monthly_listings(listings)
    before = first.count()
    after = raw_layer.reload_listing_month(listings, "11_2020.csv")
    assert after.count() == before == listings.count()
    assert after.where(F.col("source_file") == "11_2020.csv").count() == listings.where(
        F.col("source_file") == "11_2020.csv"
    ).count()


def test_csv_rows_clean_to_silver(spark, scratch_dir):
    # Made-up monthly file: one good row, one row whose id is not a number.
    from staylake.plans.silver import silver_listings_frame

    a = f"{scratch_dir}/05_2020.csv"
    _write_csv(a, ["listing_id", "scraped_date", "price"], [["7", "2020-05-12", "99.5"], ["NaN", "2020-05-12", "1"]])
    silver = silver_listings_frame(raw_layer.read_monthly_csv_files(spark, [a]))
    rows = [(r.listing_id, str(r.price)) for r in silver.collect()]
    assert rows == [(7, "99.50")]


def test_static_csv_sources_keep_text(spark, scratch_dir):
    # Made-up census extract: upper-case headers, a spreadsheet index column,
    # padded text and a decimal-looking count that must stay text.
    g02 = f"{scratch_dir}/g02.csv"
    _write_csv(g02, ["", "LGA_CODE_2016", "Median_age_persons"], [["0", "LGA10050", " 48 "], ["1", "LGA10060", "3.0"]])
    counts = raw_layer.load_static_csv_sources(spark, {"census_g02": g02}).collect()
    assert [(r.source, r.row_count, r.column_count) for r in counts] == [("census_g02", 2, 2)]
    from staylake.sources.storage import read_stored

    stored = sorted(tuple(r) for r in read_stored(spark, "raw", "census_g02").collect())
    assert stored == [("LGA10050", " 48 "), ("LGA10060", "3.0")]
