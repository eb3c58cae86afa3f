"""Hosts' requests to erase their personal data, carried out in every table that holds hosts.

The tables are the raw and the silver listings (partitioned by the month of the
file), the monthly hosts and the corrected fact (partitioned by the month of
the scrape). A requested host gets a new id, the same in all four, and loses
name and start date. All other values stay, so published figures don't change.
"""

from __future__ import annotations

import hashlib
import secrets
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.plans.redelivery import FACT, SILVER
from staylake.plans.silver import silver_listings_frame
from staylake.plans.star import dim_host_monthly, fact_listings_corrected, latest_scrape_per_listing_month
from staylake.sources import raw_layer
from staylake.sources.storage import materialize_table, path_exists, read_stored, replace_partitions, table_location
from staylake.sources.tables import LISTING_COLUMNS

RAW = (raw_layer.RAW, raw_layer.LISTINGS_TABLE)
HOSTS = ("gold", "hosts_by_month")
# Each table's partition column, and what stands in its personal columns after an erasure.
TABLES = {
    RAW: ("load_month", {"host_name": None, "host_since": None}),
    SILVER: ("load_month", {"host_name": "Unknown", "host_since": None}),
    HOSTS: ("month_year", {"host_name": "Unknown", "host_since": None}),
    FACT: ("month_year", {}),
}
ERASURE = "erasure"
# Up to this many requested hosts are sent whole to every task, so that the tables' rows don't move to meet them.
SENT_HOSTS = 1_000_000


def load_layers(listings: DataFrame) -> None:
    """Loads all monthly files, given with their ``source_file``, into the four tables."""
    raw = raw_layer.replace_all_listings(listings)
    silver = materialize_table(silver_listings_frame(raw, carry=("load_month",)), *SILVER, ["load_month"])
    materialize_table(dim_host_monthly(silver), *HOSTS, ["month_year"])
    materialize_table(fact_listings_corrected(latest_scrape_per_listing_month(silver)), *FACT, ["month_year"])


def stored_layers(spark: SparkSession) -> dict[tuple[str, str], DataFrame]:
    """The four tables as they are stored now."""
    kinds = ", ".join(f"{c} {'long' if c in raw_layer.ID_COLUMNS else 'string'}" for c in LISTING_COLUMNS)
    raw = raw_layer.listing_table_schema_frame(spark.createDataFrame([], kinds))
    silver = silver_listings_frame(raw, carry=("load_month",))
    fact = fact_listings_corrected(latest_scrape_per_listing_month(silver))
    shapes = {RAW: raw, SILVER: silver, HOSTS: dim_host_monthly(silver), FACT: fact}
    return {table: read_stored(spark, *table, shape.schema) for table, shape in shapes.items()}


def new_host_id(host_id: str, key: bytes) -> Column:
    """A 19-digit id that ends in 00, which nobody can work out from ``host_id`` without the key."""

    @F.pandas_udf("long")
    def keyed(ids: pd.Series) -> pd.Series:
        digests = (hashlib.blake2b(str(i).encode(), key=key, digest_size=16).digest() for i in ids)
        return pd.Series([10**18 + 100 * (int.from_bytes(d) % (8 * 10**16)) for d in digests], dtype="int64")

    return keyed(host_id)


def _with_new_ids(hosts: DataFrame, known: DataFrame, sent: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each of ``hosts`` with a ``new_id`` that no other host has, known ones included.

    The key exists in this process and its tasks only. A task that runs again
    gives the same ids, and once the process ends nobody can repeat them.
    """
    while True:
        renamed = hosts.withColumn("new_id", new_host_id("host_id", secrets.token_bytes(32)))
        new_ids = renamed.select(F.col("new_id").alias("host_id"))
        taken = known.select("host_id").union(hosts).join(sent(new_ids), "host_id", "left_semi")
        if taken.union(new_ids.groupBy("host_id").count().where("count > 1").select("host_id")).isEmpty():
            return sent(renamed)


def _erased(rows: DataFrame, renamed: DataFrame, blanks: dict[str, str | None]) -> DataFrame:
    asked = F.col("new_id").isNotNull()
    values = {c: F.when(asked, F.lit(v)).otherwise(F.col(c)) for c, v in blanks.items()}
    values["host_id"] = F.coalesce("new_id", "host_id")
    return rows.join(renamed, "host_id", "left").select(*[values.get(c, F.col(c)).alias(c) for c in rows.columns])


def _log(spark: SparkSession, run: str, state: str) -> None:
    spark.createDataFrame([(run, state)], "run string, state string").write.mode("append").parquet(table_location(spark, ERASURE, "log"))


def _finish_prepared(spark: SparkSession) -> None:
    """Puts prepared months in their places, if an erasure has prepared all of them and not finished."""
    if not path_exists(spark, table_location(spark, ERASURE, "log")):
        return
    log = read_stored(spark, ERASURE, "log").groupBy("run").agg(F.count(F.lit(1)).alias("states"))
    for run, _ in log.where("states = 1").collect():
        for table, rows in stored_layers(spark).items():
            prepared = read_stored(spark, ERASURE, "_".join(table), rows.schema)
            replace_partitions(prepared, *table, [TABLES[table][0]])
        _log(spark, run, "finished")


def erase_hosts(spark: SparkSession, requests: DataFrame) -> None:
    """Erases the hosts of ``requests`` (host_id; NULL, repeated and unknown ids do no harm) from the four tables.

    Months in which a requested host occurs are first written apart, all with
    the same new ids, and then replace the stored months; other months are not
    written. After a stop, call this again before anything else is loaded: an
    erasure that was fully prepared is finished with the ids it had, any other
    starts afresh. Requests that were carried out before change nothing.

    Files that arrive later bring a host's old id back, so repeat the requests
    after each load. The delivered files themselves, and tables that other jobs
    derived from them, are not touched.
    """
    _finish_prepared(spark)
    hosts = requests.select(F.col("host_id").cast("long")).where("host_id IS NOT NULL").distinct()
    sent = F.broadcast if hosts.count() <= SENT_HOSTS else lambda few: few
    layers = stored_layers(spark)
    months = {}
    for table, rows in layers.items():
        met = rows.join(sent(hosts), "host_id", "left_semi").select(TABLES[table][0]).distinct()
        months[table] = [r[0] for r in met.collect()]
    if not any(months.values()):
        return
    renamed = _with_new_ids(hosts, layers[RAW], sent)
    for table, rows in layers.items():
        month, blanks = TABLES[table]
        touched = F.col(month).isin([m for m in months[table] if m is not None])
        if None in months[table]:
            touched = touched | F.col(month).isNull()
        materialize_table(_erased(rows.where(touched), renamed, blanks), ERASURE, "_".join(table), [month])
    _log(spark, uuid.uuid4().hex, "prepared")
    _finish_prepared(spark)
