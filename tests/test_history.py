"""Type-2 history: batch application, full rebuild and their agreement."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staylake.operators.scd2 import DuplicateKeyError, empty_history, scd2_apply, scd2_from_periods
from staylake.plans import history

SCHEMA = "listing_id long, price int, availability_30 int, number_of_reviews int, review_scores_rating double, month_year date"
M = [dt.date(2020, m, 1) for m in range(5, 10)]


def _rows(spark):
    # Listing 1 goes A, B, A; listing 2 gains a NULL then keeps it; 3 disappears; 4 appears late.
    return spark.createDataFrame(
        [
            (1, 100, 5, 1, 90.0, M[0]), (1, 120, 5, 1, 90.0, M[1]), (1, 100, 5, 1, 90.0, M[2]),
            (2, 50, 1, 1, None, M[0]), (2, 50, 1, 1, None, M[1]), (2, None, 1, 1, None, M[2]),
            (2, None, 1, 1, None, M[3]),
            (3, 70, 2, 2, 80.0, M[0]),
            (4, 80, 3, 3, 70.0, M[3]), (4, 80, 3, 4, 70.0, M[4]),
        ],
        SCHEMA,
    ).withColumn("price", F.col("price").cast("decimal(18,2)"))


def _sorted(df):
    rows = df.select("listing_id", "valid_from", *history.LISTING_TRACKED, "valid_to").collect()
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0], r[1]))


def test_rebuild_versions(spark):
    built = _sorted(history.snapshot_listings(_rows(spark)))
    assert [(r[0], r[1], r[6]) for r in built] == [
        (1, M[0], M[1]), (1, M[1], M[2]), (1, M[2], None),
        (2, M[0], M[2]), (2, M[2], None),
        (3, M[0], None),
        (4, M[3], M[4]), (4, M[4], None),
    ]


def test_incremental_equals_rebuild_and_resumes(spark, scratch_dir):
    rows = _rows(spark)
    location = f"{scratch_dir}/h"
    # A stop after two months, then a restart over all months.
    history.snapshot_listings_incremental(spark, rows, location, months=M[:2])
    final = history.snapshot_listings_incremental(spark, rows, location)
    assert _sorted(final) == _sorted(history.snapshot_listings(rows))
    again = history.snapshot_listings_incremental(spark, rows, location)
    assert _sorted(again) == _sorted(final)
    assert history.MonthlyHistory(spark, location).applied_months() == M


def test_repeated_key_rejected_without_writing(spark, scratch_dir):
    rows = _rows(spark)
    bad = rows.where(F.col("month_year") == M[0]).unionByName(rows.where(F.col("listing_id") == 1).limit(1))
    state = history.MonthlyHistory(spark, f"{scratch_dir}/h")
    with pytest.raises(DuplicateKeyError):
        state.apply_month(M[0], bad)
    assert state.applied_months() == []


def test_apply_batches_keeps_missing_keys_open(spark):
    t1, t2 = dt.datetime(2021, 5, 1), dt.datetime(2021, 6, 1)
    b1 = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k int, v string")
    b2 = spark.createDataFrame([(1, "a"), (3, None), (4, None), (2, "c")], "k int, v string").where("k != 2 or v = 'c'")
    b2 = b2.where("k != 1")
    h = empty_history(b1, ["k"], ["v"], "timestamp")
    h = scd2_apply(h, b1, ["k"], ["v"], t1)
    h = scd2_apply(h, b2, ["k"], ["v"], t2)
    got = sorted((tuple(r) for r in h.collect()), key=lambda r: (r[0], r[2]))
    assert got == [
        (1, "a", t1, None),
        (2, "b", t1, t2),
        (2, "c", t2, None),
        (3, None, t1, None),
        (4, None, t2, None),
    ]


def test_from_periods_null_aware(spark):
    df = spark.createDataFrame([(1, None, 1), (1, None, 2), (1, 5, 3)], "k int, v int, p int")
    got = sorted((tuple(r) for r in scd2_from_periods(df, ["k"], ["v"], "p").collect()), key=lambda r: r[2])
    assert got == [(1, None, 1, 3), (1, 5, 3, None)]


def test_unchanged_null_key_keeps_one_version(spark):
    from staylake.operators.scd2 import empty_history, scd2_apply

    batch = spark.createDataFrame([(None, "x"), (1, "y")], "k int, v string")
    history = empty_history(batch, ["k"], ["v"], "date")
    for day in ("2021-01-01", "2021-02-01"):
        history = scd2_apply(history, batch, ["k"], ["v"], day)
    assert sorted((str(r.k), r.v, str(r.valid_from), r.valid_to) for r in history.collect()) == [
        ("1", "y", "2021-01-01", None),
        ("None", "x", "2021-01-01", None),
    ]
