"""Gold star schema: the monthly listing fact and its dimensions.

Two flavours exist side by side:

* the *as-written* models keep the warehouse's original grain: the fact has
  one row per cleaned scrape row, and dimensions are distinct attribute
  combinations, so a host or listing whose attributes ever change has several
  dimension rows;
* the *corrected* models have one row per listing and month (the latest
  scrape) and a host dimension with one row per host and month, so joins never
  multiply fact rows, and only active listings earn stays and revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.parse import month_start
from staylake.operators.dedup import distinct_rows, latest_per_key
from staylake.plans.silver import SILVER_LISTING_COLUMNS

FACT_COLUMNS = (
    "listing_id",
    "host_id",
    "month_year",
    "price",
    "number_of_reviews",
    "availability_30",
    "number_of_stays",
    "estimated_revenue",
    "review_scores_rating",
    "has_availability",
    "listing_neighbourhood",
)

HOST_ATTRIBUTES = ("host_name", "host_neighbourhood", "host_since", "host_is_superhost")

# Nights in the availability horizon; stays are nights of it not available.
HORIZON_NIGHTS = 30


def number_of_stays(availability: str = "availability_30"):
    """Booked nights of the 30-night horizon; unclamped (availability 35 gives -5)."""
    return (F.lit(HORIZON_NIGHTS) - F.col(availability)).cast("int")


def estimated_revenue(stays, price: str = "price"):
    """Stays times nightly price, exact in cents: decimal(29,2)."""
    return (stays.cast("decimal(10,0)") * F.col(price)).cast("decimal(29,2)")


def latest_scrape_per_listing_month(silver: DataFrame) -> DataFrame:
    """One silver row per listing and month: latest scraped_date, then highest scrape_id.

    Rows still tied (repeats, or differing rows of one scrape in dirty data)
    are ordered by their remaining columns, NULL lowest, so the pick is
    deterministic.

    A late row dated on the last day of the previous month competes in that
    month. Rows without a scraped_date have no month and are dropped.
    """
    dated = silver.where(F.col("scraped_date").isNotNull()).withColumn(
        "month_year", month_start("scraped_date")
    )
    others = [c for c in SILVER_LISTING_COLUMNS if c not in ("listing_id", "scraped_date", "scrape_id")]
    # Few listing-months have a second row, so combining rows before they move would only sort them in vain.
    picked = latest_per_key(
        dated.repartition("listing_id", "month_year"),
        ["listing_id", "month_year"],
        # Remaining columns break ties between differing rows of one scrape,
        # so reruns pick the same row.
        ["scraped_date", "scrape_id", *others],
        columns=[c for c in SILVER_LISTING_COLUMNS if c != "listing_id"],
    )
    return picked.select(*SILVER_LISTING_COLUMNS, "month_year")


def fact_listings(silver: DataFrame) -> DataFrame:
    """The fact as the warehouse writes it: one row per silver row, repeats kept.

    Inactive listings keep their stays and revenue.
    """
    stays = number_of_stays()
    return silver.select(
        "listing_id",
        "host_id",
        month_start("scraped_date").alias("month_year"),
        "price",
        "number_of_reviews",
        "availability_30",
        stays.alias("number_of_stays"),
        estimated_revenue(stays).alias("estimated_revenue"),
        "review_scores_rating",
        "has_availability",
        "listing_neighbourhood",
    )


def fact_listings_corrected(latest: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per listing and month; stays and revenue only for active listings.

    ``carry`` names further columns of the latest-scrape row (such as the
    property type) to keep beside the fact columns; the fact and the
    latest-scrape row share their grain, so this replaces a self-join.
    """
    active = F.col("has_availability")
    stays = F.when(active, number_of_stays())
    return latest.select(
        "listing_id",
        "host_id",
        "month_year",
        "price",
        "number_of_reviews",
        "availability_30",
        stays.alias("number_of_stays"),
        F.when(active, estimated_revenue(number_of_stays())).alias("estimated_revenue"),
        "review_scores_rating",
        "has_availability",
        "listing_neighbourhood",
        *carry,
    )


def dim_host(silver: DataFrame) -> DataFrame:
    """Every distinct combination of host attributes (several rows per host possible)."""
    return distinct_rows(
        silver.where(F.col("host_id").isNotNull()), ["host_id", *HOST_ATTRIBUTES]
    )


def dim_host_monthly(silver: DataFrame) -> DataFrame:
    """One row per host and month, attributes from the host's latest row that month.

    Latest means latest scraped_date, then highest listing_id, then highest
    scrape_id. Chosen with an aggregate, so the management host that owns a
    large share of all rows is combined map-side rather than in one task.
    """
    dated = silver.where(
        F.col("host_id").isNotNull() & F.col("scraped_date").isNotNull()
    ).withColumn("month_year", month_start("scraped_date"))
    picked = latest_per_key(
        dated,
        ["host_id", "month_year"],
        ["scraped_date", "listing_id", "scrape_id", *HOST_ATTRIBUTES],
        columns=list(HOST_ATTRIBUTES),
    )
    return picked.select("host_id", *HOST_ATTRIBUTES, "month_year")


def dim_listing(silver: DataFrame) -> DataFrame:
    """Distinct listing attribute combinations."""
    return distinct_rows(
        silver,
        ["listing_id", "listing_neighbourhood", "property_type", "room_type", "accommodates"],
    )


def dim_property_type(silver: DataFrame) -> DataFrame:
    """Distinct (listing, property type, room type, capacity) with a property type."""
    return distinct_rows(
        silver.where(F.col("property_type").isNotNull()),
        ["listing_id", "property_type", "room_type", "accommodates"],
    )


def dim_neighbourhood(silver_suburbs: DataFrame) -> DataFrame:
    """Distinct (LGA name, suburb name) pairs; carries no LGA code."""
    return distinct_rows(silver_suburbs, ["lga_name", "suburb_name"])
