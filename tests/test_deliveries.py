"""Strict loads, named tables, sorted reports, published figures and price effects."""

from __future__ import annotations

import csv
import glob
import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staylake import jobs
from staylake.functions.parse import file_month
from staylake.plans import delivery, marts, price_effects, publications, silver, star
from staylake.plans.models import Models
from staylake.sources.catalog import publish_table
from tests.compare import diff


def _same(a, b):
    return diff([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()]) == ([], [])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strict_load_keeps_every_value(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    raw = Models(spark, source).raw.listings
    loaded = jobs.strict_silver_load(spark, source)
    kept = raw.where(jobs.quality.first_failing_rule().isNull() & silver.first_lost_column().isNull())
    assert _same(loaded, silver.silver_listings_frame(kept))
    assert loaded.count() < raw.count()


@pytest.mark.parametrize("column, value", [("accommodates", "2147483648"), ("price", "10000.001"), ("has_availability", "yes"), ("host_since", "31/2/2020")])
def test_strict_load_stops_at_a_bad_value(spark, sf001, column, value):
    good = jobs.strict_silver_load(spark, sf001)
    before = good.count()
    raw = Models(spark, sf001).raw.listings.where("listing_id IS NOT NULL").limit(20).withColumn(column, F.lit(value))
    with pytest.raises(PySparkException, match=column):
        publish_table(silver.strict_listings_frame(raw), "silver", "strict_listings")
    assert spark.table("silver.strict_listings").count() == before


def test_report_lines_stand_in_order(spark, scratch_dir):
    rows = [("b", 1), (None, 5), ("B", 2), ("a b", 3), ("a", 9), ("a", None), ("ä", 4), ("a", 10), (" a ", 1), ("a\t", 2), ("x\ny", 0), ("", 7)] * 3
    df = spark.createDataFrame(rows, "name string, n int").repartition(5)
    lines = delivery.write_report(df, ("name", "-n"), f"{scratch_dir}/report").collect()
    found = [(r.name, r.n) for r in sorted(lines, key=lambda r: r.line_number)]
    order = lambda r: (r[0] is None, (r[0] or "").encode(), r[1] is None, -(r[1] or 0))
    assert found == sorted(rows, key=order)
    assert sorted(r.line_number for r in lines) == list(range(1, len(rows) + 1))
    written = []
    for path in sorted(glob.glob(f"{scratch_dir}/report/*.csv")):
        with open(path, newline="") as file:
            header, *body = csv.reader(file)
            assert header == ["name", "n"]
            written += body
    assert written == [[a or "", "" if b is None else str(b)] for a, b in found]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publications_equal_marts_built_after_each_file(spark, data_root, folder):
    raw = Models(spark, f"{data_root}/{folder}").raw.listings.where(file_month("source_file").isNotNull())
    open_versions, expected = {}, []
    for month in sorted(r[0] for r in raw.select(file_month("source_file")).distinct().collect()):
        rows = silver.silver_listings_frame(raw.where(file_month("source_file") <= F.lit(month)))
        fact = star.fact_listings_corrected(star.latest_scrape_per_listing_month(rows))
        mart = marts.mart_listing_neighbourhood_corrected(fact, star.dim_host_monthly(rows))
        for r in mart.select(*publications.KEY, *publications.TRACKED).collect():
            old = open_versions.get(r[:2])
            if old is None or tuple(old[2:6]) != r[2:]:
                if old:
                    old[7] = month
                open_versions[r[:2]] = [*r, month, None]
                expected.append(open_versions[r[:2]])
    got = publications.mart_publication_history(raw)
    assert diff([tuple(r) for r in got.collect()], [tuple(r) for r in expected]) == ([], [])


def test_price_effects_equal_a_plain_least_squares_fit(spark, sf001):
    latest = Models(spark, sf001).latest
    rows = latest.where("price > 0").dropna(subset=["listing_neighbourhood", "room_type", "accommodates", "host_is_superhost"]).collect()
    areas, months, rooms = (sorted({f(r) for r in rows}) for f in (lambda r: r.listing_neighbourhood.strip(" ").upper(), lambda r: r.month_year, lambda r: r.room_type))
    x = np.array(
        [
            [r.accommodates, r.host_is_superhost, *[r.room_type == v for v in rooms[1:]], *[r.month_year == v for v in months[1:]], *[r.listing_neighbourhood.strip(" ").upper() == v for v in areas]]
            for r in rows
        ],
        float,
    )
    fit = np.linalg.lstsq(x, np.array([math.log(r.price) for r in rows]), rcond=None)[0]
    got = price_effects.listing_price_effects(latest).collect()
    assert [r.term for r in got] == ["accommodates", "superhost", *[f"room_type={v}" for v in rooms[1:]]]
    assert np.allclose([r.coefficient for r in got], fit[: len(got)], rtol=1e-7, atol=1e-9)


def test_price_effects_that_rows_leave_open_are_null(spark, sf001):
    # Capacity and superhost status always go together here, so only the room type's effect is known.
    latest = Models(spark, sf001).latest
    rows = [(room, n, n == 4, float(10 * n + 7 * (room == "b"))) for room in "ab" for n in (2, 4)]
    made = spark.createDataFrame(rows, "room_type string, accommodates int, host_is_superhost boolean, price double")
    one = latest.limit(1).select("month_year", F.lit("X").alias("listing_neighbourhood"))
    got = {r.term: r.coefficient for r in price_effects.listing_price_effects(made.crossJoin(one)).collect()}
    assert got["accommodates"] is None and got["superhost"] is None and got["room_type=b"] is not None
    nothing = price_effects.listing_price_effects(latest.limit(0)).collect()
    assert [(r.term, r.coefficient) for r in nothing] == [("accommodates", None), ("superhost", None)]
