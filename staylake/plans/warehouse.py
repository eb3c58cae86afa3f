"""Whole-warehouse runs: silver rebuild, full refresh and month rebuilds of the fact.

Every step writes a complete table (or replaces whole partitions), so a rerun
on unchanged input leaves identical tables, and each later step reads the
stored output of the one before rather than recomputing its lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.plans import marts, silver, star
from staylake.sources import raw_layer
from staylake.sources.storage import materialize_table, publish_view, read_stored, replace_partitions
from staylake.sources.tables import CENSUS_G01, CENSUS_G02, LGA_CODES, LGA_SUBURBS, RawTables

SILVER_TABLES = (
    ("silver_listings", silver.silver_listings_frame, "listing_scrapes"),
    ("silver_census_g01", silver.silver_census_g01_frame, CENSUS_G01),
    ("silver_census_g02", silver.silver_census_g02_frame, CENSUS_G02),
    ("silver_lga_codes", silver.silver_lga_codes_frame, LGA_CODES),
    ("silver_lga_suburbs", silver.silver_lga_suburbs_frame, LGA_SUBURBS),
)


def _count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, as one union of aggregates."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = row if out is None else out.unionByName(row)
    return out


def build_silver(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Writes the five silver tables from raw tables keyed by source name."""
    return {
        name: materialize_table(builder(raw[source]), "silver", name)
        for name, builder, source in SILVER_TABLES
    }


def silver_layer_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuilds all five silver tables; one row per table with its row count."""
    raw = RawTables(spark, source_dir)
    written = build_silver({source: raw.table(source) for _, _, source in SILVER_TABLES})
    return _count_rows(written)


def warehouse_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw load, silver, star schema and the three marts, in dependency order.

    One row per written table (raw tables named after their source).
    """
    landing = RawTables(spark, source_dir)
    written: dict[str, DataFrame] = {}
    for source in (LGA_CODES, LGA_SUBURBS, CENSUS_G01, CENSUS_G02):
        written[source] = raw_layer.load_static_source(landing.table(source), source)
    listings = raw_layer.replace_all_listings(landing.listings)
    written["listing_scrapes"] = listings
    raw = {s: written[s] for s in (LGA_CODES, LGA_SUBURBS, CENSUS_G01, CENSUS_G02)}
    raw["listing_scrapes"] = listings.drop("load_month")
    written.update(build_silver(raw))
    silver_listings = written["silver_listings"]
    written["dim_host"] = materialize_table(star.dim_host(silver_listings), "gold", "dim_host")
    written["dim_listing"] = materialize_table(star.dim_listing(silver_listings), "gold", "dim_listing")
    written["dim_property_type"] = materialize_table(
        star.dim_property_type(silver_listings), "gold", "dim_property_type"
    )
    written["dim_neighbourhood"] = materialize_table(
        star.dim_neighbourhood(written["silver_lga_suburbs"]), "gold", "dim_neighbourhood"
    )
    fact = materialize_table(
        star.fact_listings(silver_listings), "gold", "fact_listings", partition_by=["month_year"]
    )
    written["fact_listings"] = fact
    host_rows = materialize_table(marts.host_multiplicity(written["dim_host"]), "gold", "host_rows")
    written["mart_listing_neighbourhood"] = publish_view(
        marts.mart_listing_neighbourhood(fact, host_rows), "dm_listing_neighbourhood"
    )
    written["mart_property_type"] = publish_view(
        marts.mart_property_type(fact, written["dim_property_type"], host_rows),
        "dm_property_type",
    )
    written["mart_host_neighbourhood"] = publish_view(
        marts.mart_host_neighbourhood(fact, written["dim_host"], written["dim_neighbourhood"]),
        "dm_host_neighbourhood",
    )
    return _count_rows(written)


def fact_month_rebuild(spark: SparkSession, source_dir: str, new_file: str = "04_2021.csv") -> DataFrame:
    """Rebuilds only the fact months touched by a newly arrived monthly file.

    The fact is first built from every other file. When ``new_file`` arrives,
    the months its cleaned rows fall in (late rows fall in the previous month)
    are rebuilt from all files' rows of those months and their partitions
    replaced; other months are not written. The result equals the fact built
    from all files at once.
    """
    raw = RawTables(spark, source_dir).listings
    earlier = raw.where(F.col("source_file") != F.lit(new_file))
    fact = star.fact_listings(silver.silver_listings_frame(earlier))
    materialize_table(fact, "gold", "fact_listings_rebuilt", partition_by=["month_year"])

    arrived = silver.silver_listings_frame(raw.where(F.col("source_file") == F.lit(new_file)))
    # Rows without a valid date have a NULL month, which is rebuilt like any other.
    touched = star.fact_listings(arrived).select(F.col("month_year").alias("touched_month")).distinct()
    all_rows = star.fact_listings(silver.silver_listings_frame(raw))
    rebuilt = all_rows.join(F.broadcast(touched), F.col("month_year").eqNullSafe(F.col("touched_month")), "left_semi").select(*fact.columns)
    replace_partitions(rebuilt, "gold", "fact_listings_rebuilt", ["month_year"])
    return read_stored(spark, "gold", "fact_listings_rebuilt", fact.schema)


def load_static_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the census and geography sources into the raw layer as text tables."""
    landing = RawTables(spark, source_dir)
    return raw_layer.load_static_sources(
        {name: landing.table(name) for name in (LGA_CODES, LGA_SUBURBS, CENSUS_G01, CENSUS_G02)}
    )


def load_monthly_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the monthly listing rows into the raw table, partitioned by load month."""
    return raw_layer.replace_all_listings(RawTables(spark, source_dir).listings)


def reload_listing_month(spark: SparkSession, source_dir: str, month_file: str = "11_2020.csv") -> DataFrame:
    """Loads all months, then one month again: the table must not change."""
    listings = RawTables(spark, source_dir).listings
    raw_layer.replace_all_listings(listings)
    return raw_layer.reload_listing_month(listings, month_file)
