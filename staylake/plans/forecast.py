"""Booked nights that each listing can expect in the coming month.

A listing's mean of earlier months is drawn towards the mean of all listings,
the more so the fewer months it has. How much follows from the data before the
target month: from how far listings differ from each other, and from how far
a listing's months differ among themselves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.plans.star import HORIZON_NIGHTS

COLUMNS = ("listing_id", "month_year", "predicted_stays", "actual_stays")


def stays_forecasts(fact_corrected: DataFrame, targets: Sequence[dt.date]) -> DataFrame:
    """A forecast for each month of ``targets`` and each listing with a row in the month before it.

    Beside the forecast stand the known stays of the target month, and the
    listing's latest known stays before it. One window over a listing's months
    gives the history before every target at once. Sums are exact, so
    forecasts don't depend on how rows are spread over tasks.
    """
    months = Window.partitionBy("listing_id").orderBy("month_year")
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = fact_corrected.select("listing_id", "month_year", "number_of_stays")
    stays = F.col("number_of_stays")
    nights = F.when(stays.isNotNull(), F.least(F.greatest(stays, F.lit(0)), F.lit(HORIZON_NIGHTS))).cast("long")
    target = F.add_months("month_year", 1)
    history = known.select(
        "listing_id",
        target.alias("target"),
        F.when(F.lead("month_year").over(months) == target, F.lead("number_of_stays").over(months)).alias("actual_stays"),
        F.last("number_of_stays", ignorenulls=True).over(so_far).alias("latest_stays"),
        F.count(nights).over(so_far).alias("n"),
        F.coalesce(F.sum(nights).over(so_far), F.lit(0)).alias("total"),
        F.coalesce(F.sum(nights * nights).over(so_far), F.lit(0)).alias("squares"),
    ).where(F.col("target").isin(list(targets)))

    own_mean_part = F.try_divide((F.col("total") * F.col("total")).cast("decimal(20,0)"), F.col("n").cast("decimal(10,0)"))
    sums = history.groupBy("target").agg(
        F.count_if(F.col("n") > 0).alias("listings"),
        F.sum("n").alias("months"),
        F.sum(F.col("n") * F.col("n")).alias("months_squared"),
        F.sum("total").alias("nights"),
        F.sum("squares").alias("nights_squared"),
        F.sum(own_mean_part.cast("decimal(24,6)")).cast("double").alias("of_means"),
    )
    mean = F.try_divide(F.col("nights").cast("double"), F.col("months"))
    within = F.try_divide(F.col("nights_squared") - F.col("of_means"), F.col("months") - F.col("listings"))
    spread = F.col("of_means") - mean * F.col("nights") - (F.col("listings") - 1) * F.col("within")
    between = F.try_divide(spread, F.col("months") - F.try_divide(F.col("months_squared").cast("double"), F.col("months")))
    levels = sums.withColumn("within", within).select(
        F.col("target").alias("month_year"),
        F.coalesce(mean, F.lit(HORIZON_NIGHTS / 2)).alias("mean"),
        # Months of its own that weigh as much as the mean of all; NULL if listings don't differ.
        F.when(between > 0, F.col("within") / between).alias("prior_months"),
    )
    own = (F.col("total") + F.col("mean") * F.col("prior_months")) / F.nullif(F.col("n") + F.col("prior_months"), F.lit(0.0))
    forecast = history.withColumnRenamed("target", "month_year").join(F.broadcast(levels), "month_year")  # a row per target
    return forecast.select("listing_id", "month_year", F.coalesce(own, F.col("mean")).alias("predicted_stays"), "actual_stays", "latest_stays")


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error per past month, beside that of repeating each listing's latest stays."""
    tested = forecasts.where(F.col("actual_stays").isNotNull() & F.col("latest_stays").isNotNull())
    error = lambda guess: F.avg(F.abs(F.col(guess) - F.col("actual_stays")))
    return tested.groupBy("month_year").agg(
        F.count(F.lit(1)).alias("listings"), error("predicted_stays").alias("error"), error("latest_stays").alias("error_of_repeating")
    )
