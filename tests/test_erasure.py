"""Erased hosts: their data is gone from every stored file, and all else stays."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from staylake.plans import erasure, marts
from staylake.plans.silver import SILVER_LISTING_COLUMNS, silver_listings_frame
from staylake.sources.storage import warehouse_root
from staylake.sources.tables import RawTables


@pytest.fixture()
def loaded(spark, data_root, scratch_dir):
    """The four tables in a warehouse of their own, and the ids to erase."""
    before = warehouse_root(spark)
    spark.conf.set("staylake.warehouse.dir", scratch_dir)
    listings = RawTables(spark, f"{data_root}/sf0.001").listings
    erasure.load_layers(listings)
    yield listings.where("host_id % 10 = 7").select("host_id").union(spark.createDataFrame([(None,), (-5,)], "host_id long"))
    spark.conf.set("staylake.warehouse.dir", before)


def contents(spark) -> dict:
    return {t: Counter(map(tuple, rows.collect())) for t, rows in erasure.stored_layers(spark).items()}


def expected_rows(table, before, columns, new_ids):
    """The rows of ``before`` with the new ids and without the personal data of their hosts."""
    host, out = columns.index("host_id"), Counter()
    for row, n in before.items():
        row = list(row)
        if row[host] in new_ids:
            row[host] = new_ids[row[host]]
            for column, value in erasure.TABLES[table][1].items():
                row[columns.index(column)] = value
        out[tuple(row)] += n
    return out


def check_erased(spark, requests, before):
    requested = {r[0] for r in requests.collect()} - {None}
    after = contents(spark)
    columns = {t: rows.columns for t, rows in erasure.stored_layers(spark).items()}
    # Listings keep their ids, so the test can pair old and new hosts; it holds the earlier rows, the warehouse doesn't.
    raw = columns[erasure.RAW]
    owner = [{r[raw.index("listing_id")]: r[raw.index("host_id")] for r in rows[erasure.RAW]} for rows in (before, after)]
    new_ids = {owner[0][i]: owner[1][i] for i in owner[0] if i is not None and owner[0][i] in requested}
    assert new_ids and len(set(new_ids.values())) == len(new_ids)
    assert not set(new_ids.values()) & (requested | set(owner[0].values()))
    for table, rows in after.items():
        assert rows == expected_rows(table, before[table], columns[table], new_ids), table
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    for table in ("raw", "silver", "gold", *[f"erasure/{'_'.join(t)}" for t in erasure.TABLES]):
        stored = files.schema("host_id long").parquet(f"{warehouse_root(spark)}/{table}")
        assert stored.where(F.col("host_id").isin(requested)).isEmpty(), table
    return after


def test_hosts_are_erased_everywhere_and_figures_stay(spark, loaded):
    def mart():
        layers = erasure.stored_layers(spark)
        rows = marts.mart_listing_neighbourhood_corrected(layers[erasure.FACT], layers[erasure.HOSTS]).collect()
        # Sums of doubles depend on the order of rows in their last digits.
        return Counter(tuple(round(v, 8) if isinstance(v, float) else v for v in r) for r in rows)

    before, figures = contents(spark), mart()
    erasure.erase_hosts(spark, loaded)
    after = check_erased(spark, loaded, before)
    assert mart() == figures
    layers = erasure.stored_layers(spark)
    cleaned = silver_listings_frame(layers[erasure.RAW]).select(*SILVER_LISTING_COLUMNS)
    assert cleaned.exceptAll(layers[erasure.SILVER].select(*SILVER_LISTING_COLUMNS)).isEmpty()
    erasure.erase_hosts(spark, loaded)
    assert contents(spark) == after


@pytest.mark.parametrize(("step", "calls"), [("materialize_table", 2), ("replace_partitions", 2)])
def test_a_stopped_erasure_is_completed(spark, loaded, monkeypatch, step, calls):
    before, real, left = contents(spark), getattr(erasure, step), [calls]

    def stops(*args):
        if not left[0]:
            raise RuntimeError("stopped")
        left[0] -= 1
        return real(*args)

    with monkeypatch.context() as patched:
        patched.setattr(erasure, step, stops)
        with pytest.raises(RuntimeError, match="stopped"):
            erasure.erase_hosts(spark, loaded)
    erasure.erase_hosts(spark, loaded)
    check_erased(spark, loaded, before)


def test_empty_tables(spark, loaded):
    erasure.load_layers(spark.createDataFrame([], erasure.stored_layers(spark)[erasure.RAW].drop("load_month").schema))
    erasure.erase_hosts(spark, loaded)
    assert all(rows.isEmpty() for rows in erasure.stored_layers(spark).values())


def test_rows_stay_in_place_when_few_hosts_are_erased(spark, loaded, monkeypatch):
    real, plans = erasure.materialize_table, []

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return real(df, *args)

    monkeypatch.setattr(erasure, "materialize_table", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with large tables
    try:
        erasure.erase_hosts(spark, loaded)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plans) == 4 and all("BroadcastHashJoin" in p and "SortMergeJoin" not in p for p in plans)
