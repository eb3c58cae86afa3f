"""Access to the raw landing tables.

The raw layer holds five tables exactly as the loaders received them (every
value text, apart from three integer ids in the listings). Jobs receive the
folder that holds them and read each table lazily, so Catalyst prunes columns
and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTINGS = "listing_scrapes"
LGA_CODES = "lga_codes"
LGA_SUBURBS = "lga_suburbs"
CENSUS_G01 = "census_g01"
CENSUS_G02 = "census_g02"

STATIC_SOURCES = (LGA_CODES, LGA_SUBURBS, CENSUS_G01, CENSUS_G02)
RAW_TABLES = (LISTINGS,) + STATIC_SOURCES

# Listing columns in source order.
LISTING_COLUMNS = (
    "listing_id",
    "scrape_id",
    "scraped_date",
    "host_id",
    "host_name",
    "host_since",
    "host_is_superhost",
    "host_neighbourhood",
    "listing_neighbourhood",
    "property_type",
    "room_type",
    "accommodates",
    "price",
    "has_availability",
    "availability_30",
    "number_of_reviews",
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
    "source_file",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table of ``source_dir`` (a ``<name>.parquet`` file or folder)."""
    return spark.read.parquet(table_path(source_dir, name))


class RawTables:
    """The five raw tables of one landing folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @property
    def listings(self) -> DataFrame:
        return self.table(LISTINGS)

    @property
    def lga_codes(self) -> DataFrame:
        return self.table(LGA_CODES)

    @property
    def lga_suburbs(self) -> DataFrame:
        return self.table(LGA_SUBURBS)

    @property
    def census_g01(self) -> DataFrame:
        return self.table(CENSUS_G01)

    @property
    def census_g02(self) -> DataFrame:
        return self.table(CENSUS_G02)
