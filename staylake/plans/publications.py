"""What the neighbourhood mart said after each monthly load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.parse import file_month, month_start
from staylake.operators.scd2 import scd2_from_periods
from staylake.plans.silver import SILVER_LISTING_COLUMNS, silver_listings_frame
from staylake.plans.star import estimated_revenue, number_of_stays

KEY = ("listing_neighbourhood", "month_year")
TRACKED = ("total_listings", "active_listings", "total_stays", "estimated_revenue")


def mart_publication_history(raw: DataFrame) -> DataFrame:
    """Versions of the corrected neighbourhood mart's figures, as monthly files arrive one after another.

    The mart isn't built anew for each file. A file matters to the listings
    and months that it has rows for: where it brings a later scrape, the
    earlier one is taken off its neighbourhood's totals and the new one added.
    Running totals of these changes are what was published after each file.
    A neighbourhood and month that a later publication lacks keeps its open version.
    """
    silver = silver_listings_frame(raw, carry=("source_file",)).where(F.col("scraped_date").isNotNull())
    first = ("scraped_date", "scrape_id")
    latest = F.struct(*first, *[c for c in SILVER_LISTING_COLUMNS if c not in ("listing_id", *first)])
    keys = ("listing_id", month_start("scraped_date").alias("month_year"), file_month("source_file").alias("published"))
    delivered = silver.groupBy(*keys).agg(F.max(latest).alias("row"))

    arrival = Window.partitionBy("listing_id", "month_year").orderBy("published")
    picked = delivered.withColumn("row", F.max("row").over(arrival))
    before = picked.withColumn("old", F.lag("row").over(arrival)).where(~F.col("row").eqNullSafe(F.col("old")))
    signed = lambda sign, row: F.struct(F.lit(sign).alias("sign"), F.col(row).alias("row"))
    changes = before.select("month_year", "published", F.inline(F.array(signed(1, "row"), signed(-1, "old")))).select(
        "month_year", "published", "sign", "row.*"
    )
    active = F.col("has_availability")
    measures = {
        "total_listings": F.lit(1),
        "active_listings": active.cast("int"),
        "total_stays": F.when(active, number_of_stays()),
        "estimated_revenue": F.when(active, estimated_revenue(number_of_stays())),
    }
    totals = [F.sum(value * F.col("sign")).alias(c) for c, value in measures.items()]
    known = [F.sum(F.when(value.isNotNull(), F.col("sign")).otherwise(0)).alias(f"{c}_known") for c, value in measures.items()]
    # The mart has only rows with a host.
    sums = changes.where(F.col("host_id").isNotNull()).groupBy(*KEY, "published").agg(*totals, *known)

    so_far = Window.partitionBy(*KEY).orderBy("published").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    published = sums.select(
        *KEY, "published", *[F.when(F.sum(f"{c}_known").over(so_far) > 0, F.sum(c).over(so_far)).alias(c) for c in measures]
    ).where("total_listings > 0")
    types = {"estimated_revenue": "decimal(38,2)"}
    return scd2_from_periods(
        published.select(*KEY, "published", *[F.col(c).cast(types.get(c, "long")).alias(c) for c in TRACKED]), KEY, TRACKED, "published"
    )
