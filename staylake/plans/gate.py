"""Monthly listing files are checked first, and only those that pass reach the published tables.

Below one folder lie the cleaned rows of each file, the raw rows of rejected
files, the monthly parts of the fact and the neighbourhood mart, and a log with one
row per file. Each delivery writes to folders of its own; its log row, written
last, makes them visible. Readers follow the log, so they see a file's months
all at once or not at all, and a delivery that stopped halfway leaves nothing to undo.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from staylake.functions.parse import month_start
from staylake.plans import marts, star
from staylake.plans.silver import silver_listings_frame
from staylake.sources.storage import path_exists

LEAST_PRICED = 0.9  # share of a file's rows with a usable price
LEAST_LISTINGS = 0.8  # of the last accepted file's listings
LOG_SCHEMA = (
    "position int, source_file string, attempt string, listings long, priced_share double, failed_check string,"
    " months array<struct<month: date, rows: long>>, published_rows long"
)


def delivery_log(spark: SparkSession, folder: str) -> list[Row]:
    """One row per delivered file, in the order of delivery."""
    if not path_exists(spark, f"{folder}/log"):
        return []
    return spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/log").orderBy("position").collect()


def _published(spark: SparkSession, folder: str, log: list[Row], table: str) -> DataFrame:
    newest = {m.month: entry.attempt for entry in log if not entry.failed_check for m in entry.months}
    if not newest:
        raise ValueError("no file has been accepted yet")
    rows = spark.read.option("basePath", f"{folder}/{table}").parquet(*{f"{folder}/{table}/attempt={a}" for a in newest.values()})
    current = [(F.col("attempt") == attempt) & (F.col("month_year") == F.lit(month)) for month, attempt in newest.items()]
    return rows.where(reduce(or_, current)).drop("attempt")


def published_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The corrected listing fact over all accepted files."""
    return _published(spark, folder, delivery_log(spark, folder), "fact").select(*star.FACT_COLUMNS)


def published_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The corrected neighbourhood mart over all accepted files."""
    return marts.with_neighbourhood_changes(_published(spark, folder, delivery_log(spark, folder), "mart"))


def _failed_check(listings: int, priced_share: float, accepted: list[Row]) -> str | None:
    if priced_share < LEAST_PRICED:
        return f"only {priced_share:.1%} of the rows have a price"
    if accepted and listings < LEAST_LISTINGS * accepted[-1].listings:
        return f"{listings} listings after {accepted[-1].listings} in {accepted[-1].source_file}"
    return None


def deliver(raw: DataFrame, source_file: str, folder: str) -> None:
    """Checks one file's raw rows, and publishes the months that they touch if they pass.

    A file without rows is rejected. A name that was delivered before changes
    nothing; the corrected version of a rejected file needs a name of its own.
    """
    spark = raw.sparkSession
    log = delivery_log(spark, folder)
    if any(entry.source_file == source_file for entry in log):
        return
    accepted = [entry for entry in log if not entry.failed_check]
    attempt = f"a{uuid.uuid4().hex}"  # never a number, as partition values are typed by their looks
    cleaned = f"{folder}/silver/attempt={attempt}"
    silver_listings_frame(raw).write.parquet(cleaned)
    arrived = spark.read.parquet(cleaned)
    found = arrived.agg(
        F.count_distinct("listing_id").alias("listings"),
        F.coalesce(F.try_divide(F.count("price").cast("double"), F.count(F.lit(1))), F.lit(0.0)).alias("priced_share"),
        F.collect_set(month_start("scraped_date")).alias("months"),
    ).first()
    failed = _failed_check(found.listings, found.priced_share, accepted)
    rows = {m.month: m.rows for entry in accepted for m in entry.months}
    touched = []
    if failed:
        raw.write.parquet(f"{folder}/rejected/attempt={attempt}")
    elif found.months:
        # Earlier files matter where they have rows of the same months.
        others = [e.attempt for e in accepted if {m.month for m in e.months} & set(found.months)]
        silver = spark.read.schema(arrived.schema).parquet(cleaned, *[f"{folder}/silver/attempt={a}" for a in others])
        silver = silver.where(month_start("scraped_date").isin(found.months))
        fact_path = f"{folder}/fact/attempt={attempt}"
        star.fact_listings_corrected(star.latest_scrape_per_listing_month(silver)).write.partitionBy("month_year").parquet(fact_path)
        fact = spark.read.parquet(fact_path)
        marts.neighbourhood_months(fact, star.dim_host_monthly(silver)).write.parquet(f"{folder}/mart/attempt={attempt}")
        touched = [(r.month_year, r["count"]) for r in fact.groupBy("month_year").count().collect()]
        rows.update(touched)
    entry = (len(log), source_file, attempt, found.listings, found.priced_share, failed, touched, sum(rows.values()))
    spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/log")


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file what was found, whether it was accepted, and the rows of the fact afterwards."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/log").select(
        "source_file", "listings", "priced_share", F.col("failed_check").isNull().alias("accepted"), "published_rows"
    )
