"""The warehouse's models, built from one raw landing folder.

``Models`` ties the builders together. Cleaned listings, facts, dimensions and
the area list are stored when a job first needs them, and every later job over
the same files reads them from there: the raw text is parsed once. Joins
between stored tables also let adaptive execution split a hot host or
neighbourhood over several tasks.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from staylake.plans import geography, marts, silver, star, summaries
from staylake.sources.storage import files_version, keep_table
from staylake.sources.tables import LGA_CODES, LGA_SUBURBS, LISTINGS, RawTables, table_path

# Last month of the twelve monthly extracts; trailing-year reports end here.
DEFAULT_AS_OF = dt.date(2021, 4, 1)

PROPERTY_KEYS = ("property_type", "room_type", "accommodates")
BY_MONTH = ("month_year",)


class Models:
    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.raw = RawTables(spark, source_dir)

    def _version(self, *tables: str) -> str:
        return files_version(self.spark, [table_path(self.source_dir, t) for t in tables])

    @cached_property
    def _listings_version(self) -> str:
        return self._version(LISTINGS)

    def _kept(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = (), layer: str = "gold") -> DataFrame:
        return keep_table(df, layer, name, self._listings_version, partition_by)

    # silver
    @cached_property
    def silver_listings(self) -> DataFrame:
        return self._kept(silver.silver_listings_frame(self.raw.listings), "silver_listings", layer="silver")

    @cached_property
    def silver_census_g01(self) -> DataFrame:
        return silver.silver_census_g01_frame(self.raw.census_g01)

    @cached_property
    def silver_census_g02(self) -> DataFrame:
        return silver.silver_census_g02_frame(self.raw.census_g02)

    @cached_property
    def silver_lga_codes(self) -> DataFrame:
        return silver.silver_lga_codes_frame(self.raw.lga_codes)

    @cached_property
    def silver_lga_suburbs(self) -> DataFrame:
        return silver.silver_lga_suburbs_frame(self.raw.lga_suburbs)

    # star
    @cached_property
    def latest(self) -> DataFrame:
        return self._kept(star.latest_scrape_per_listing_month(self.silver_listings), "latest_scrapes", BY_MONTH, "silver")

    @cached_property
    def fact(self) -> DataFrame:
        return self._kept(star.fact_listings(self.silver_listings), "fact_listings", BY_MONTH)

    @cached_property
    def fact_corrected(self) -> DataFrame:
        return self.fact_corrected_with_types.select(*star.FACT_COLUMNS)

    @cached_property
    def fact_corrected_with_types(self) -> DataFrame:
        return self._kept(star.fact_listings_corrected(self.latest, carry=PROPERTY_KEYS), "fact_listings_corrected", BY_MONTH)

    @cached_property
    def dim_host(self) -> DataFrame:
        return self._kept(star.dim_host(self.silver_listings), "dim_host")

    @cached_property
    def host_rows(self) -> DataFrame:
        """One row per host: how many rows ``dim_host`` has of it."""
        return self._kept(marts.host_multiplicity(self.dim_host), "host_rows")

    @cached_property
    def dim_host_monthly(self) -> DataFrame:
        return self._kept(star.dim_host_monthly(self.silver_listings), "dim_host_monthly")

    @cached_property
    def dim_listing(self) -> DataFrame:
        return self._kept(star.dim_listing(self.silver_listings), "dim_listing")

    @cached_property
    def dim_property_type(self) -> DataFrame:
        return self._kept(star.dim_property_type(self.silver_listings), "dim_property_type")

    @cached_property
    def dim_neighbourhood(self) -> DataFrame:
        suburbs = star.dim_neighbourhood(self.silver_lga_suburbs)
        return keep_table(suburbs, "gold", "dim_neighbourhood", self._version(LGA_SUBURBS))

    @cached_property
    def bridge(self) -> DataFrame:
        areas = geography.area_lga_bridge(self.silver_listings, self.silver_lga_suburbs, self.silver_lga_codes)
        return keep_table(areas, "gold", "area_lga_bridge", self._version(LISTINGS, LGA_SUBURBS, LGA_CODES))

    # monthly summaries
    @cached_property
    def host_summaries(self) -> DataFrame:
        return self._kept(summaries.host_summaries(self.fact_corrected), "host_summaries", BY_MONTH)

    @cached_property
    def price_summaries(self) -> DataFrame:
        return self._kept(summaries.price_summaries(self.fact_corrected), "price_summaries", BY_MONTH)

    # marts
    @cached_property
    def mart_listing_neighbourhood(self) -> DataFrame:
        return marts.mart_listing_neighbourhood(self.fact, self.host_rows)

    @cached_property
    def mart_listing_neighbourhood_corrected(self) -> DataFrame:
        return marts.mart_listing_neighbourhood_corrected(
            self.fact_corrected, self.dim_host_monthly
        )

    @cached_property
    def mart_property_type(self) -> DataFrame:
        return marts.mart_property_type(self.fact, self.dim_property_type, self.host_rows)

    @cached_property
    def mart_property_type_corrected(self) -> DataFrame:
        return marts.mart_property_type_corrected(
            self.fact_corrected_with_types, self.dim_host_monthly
        )

    @cached_property
    def mart_host_neighbourhood(self) -> DataFrame:
        return marts.mart_host_neighbourhood(self.fact, self.dim_host, self.dim_neighbourhood)

    @cached_property
    def mart_host_neighbourhood_corrected(self) -> DataFrame:
        return marts.mart_host_neighbourhood_corrected(
            self.fact_corrected, self.dim_host_monthly, self.bridge
        )
