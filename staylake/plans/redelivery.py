"""A corrected monthly file takes the place of the first delivery, in every layer.

The layers are the raw table and the silver table (partitioned by the month of
the file), the corrected fact (partitioned by the month of the scrape) and the
listing history (a named table).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.parse import month_start
from staylake.plans.history import LISTING_KEY, snapshot_listings
from staylake.plans.silver import silver_listings_frame
from staylake.plans.star import fact_listings_corrected, latest_scrape_per_listing_month
from staylake.sources import raw_layer
from staylake.sources.catalog import publish_table
from staylake.sources.storage import materialize_table, read_stored, replace_partition

SILVER = ("silver", "listings_by_file_month")
FACT = ("gold", "fact_listings_by_month")
HISTORY = ("history", "listing_versions")


def load_layers(listings: DataFrame) -> None:
    """Loads all monthly files, given with their ``source_file``, into the four tables."""
    raw = raw_layer.replace_all_listings(listings)
    silver = materialize_table(silver_listings_frame(raw, carry=("load_month",)), *SILVER, partition_by=["load_month"])
    fact = materialize_table(fact_listings_corrected(latest_scrape_per_listing_month(silver)), *FACT, partition_by=["month_year"])
    publish_table(snapshot_listings(fact), *HISTORY)


def replace_month(spark: SparkSession, corrected: DataFrame, load_month: dt.date) -> DataFrame:
    """Replaces the file of ``load_month`` by ``corrected`` in the four tables; returns the listing history.

    Only fact months in which a withdrawn, changed or new row is dated are
    written, and only those rows' listings get a new history, from the stored fact. An empty
    ``corrected`` withdraws the month. The raw and silver rows, by which
    differences are found, are replaced last: after a stop, the same call does
    the whole correction again.
    """
    raw = raw_layer.listing_table_schema_frame(corrected).where(F.col("load_month") == F.lit(load_month))
    arrived = silver_listings_frame(raw, carry=("load_month",))
    stored = read_stored(spark, *SILVER, arrived.schema)
    first = stored.where(F.col("load_month") == F.lit(load_month))
    others = stored.where(~F.col("load_month").eqNullSafe(F.lit(load_month)))

    changed = materialize_table(
        first.exceptAll(arrived).union(arrived.exceptAll(first)).select("listing_id", month_start("scraped_date").alias("month_year")).distinct(),
        "silver",
        "redelivered_listing_months",
    )
    rows = others.union(arrived)
    months = [r[0] for r in changed.select("month_year").distinct().where("month_year IS NOT NULL").collect()]
    for month in months:
        # The dates' range lets the scan skip files of other months.
        dated = rows.where(F.col("scraped_date").between(F.lit(month), F.last_day(F.lit(month))))
        replace_partition(fact_listings_corrected(latest_scrape_per_listing_month(dated)), *FACT, "month_year", month)

    history = spark.table(".".join(HISTORY))
    if months:
        listings = changed.select(*LISTING_KEY).distinct()
        fact = read_stored(spark, *FACT, fact_listings_corrected(latest_scrape_per_listing_month(rows)).schema)
        rebuilt = snapshot_listings(fact.join(listings, list(LISTING_KEY), "left_semi"))
        history = publish_table(history.join(listings, list(LISTING_KEY), "left_anti").union(rebuilt), *HISTORY)
    replace_partition(arrived, *SILVER, "load_month", load_month)
    replace_partition(raw, raw_layer.RAW, raw_layer.LISTINGS_TABLE, "load_month", load_month)
    return history
