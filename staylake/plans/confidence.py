"""How certain the correlation between median age and listing revenue is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.sources.storage import computed_once

RESAMPLES = 10_000
SEED = 7
SUMS = ("n", "x", "y", "xx", "yy", "xy")


def _correlation() -> Column:
    """Pearson's coefficient from whole-number sums, so that it doesn't depend on the order of rows; NULL where undefined."""
    spread = lambda v: F.expr(f"cast(n * {v}{v} - {v} * {v} AS double)")
    return F.try_divide(F.expr("cast(n * xy - x * y AS double)"), F.sqrt(spread("x")) * F.sqrt(spread("y")))


def age_correlation_confidence(revenue_vs_age: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """One row: pairs, LGAs, the correlation and its 95 % confidence range.

    Spellings of one neighbourhood are separate pairs but not independent ones, so whole LGAs are drawn: as many as
    there are, with replacement, for each resample. Draws come from hashes, so repeated runs give the same range.
    Only sums per LGA take part; their number is bounded by geography.
    """
    pairs = revenue_vs_age.where("revenue_per_active_listing IS NOT NULL AND median_age_persons IS NOT NULL").select(
        "lga_code",
        F.round(F.col("revenue_per_active_listing").cast("double") * 1_000_000).cast("decimal(38,0)").alias("x"),
        F.col("median_age_persons").cast("decimal(38,0)").alias("y"),
    )
    products = pairs.selectExpr("lga_code", "cast(1 AS decimal(38,0)) AS n", "x", "y", "x * x AS xx", "y * y AS yy", "x * y AS xy")
    areas = products.groupBy("lga_code").agg(*[F.sum(c).alias(c) for c in SUMS])
    areas = computed_once(areas.withColumn("number", F.row_number().over(Window.orderBy("lga_code")) - 1))
    lgas = areas.count()
    spark = revenue_vs_age.sparkSession
    draws = spark.range(1, resamples + 1).select(F.col("id").alias("resample"), F.explode(F.sequence(F.lit(1), F.lit(max(lgas, 1)))).alias("draw"))
    drawn = draws.select("resample", F.pmod(F.xxhash64("resample", "draw", F.lit(SEED)), F.lit(max(lgas, 1))).alias("number"))
    # Resample 0 is the data itself.
    weighted = drawn.join(F.broadcast(areas), "number").select("resample", *SUMS).union(areas.select(F.lit(0).cast("long"), *SUMS))
    sums = weighted.groupBy("resample").agg(*[F.sum(c).alias(c) for c in SUMS]).withColumn("r", _correlation())
    itself = F.col("resample") == 0
    out = sums.agg(
        F.coalesce(F.max(F.when(itself, F.col("n"))), F.lit(0)).cast("long").alias("pairs"),
        F.lit(lgas).cast("long").alias("lgas"),
        F.max(F.when(itself, F.col("r"))).alias("correlation"),
        F.percentile(F.when(~itself, F.col("r")), F.array(F.lit(0.025), F.lit(0.975))).alias("range"),
    )
    known = F.col("correlation").isNotNull()
    return out.select("pairs", "lgas", "correlation", F.when(known, F.col("range")[0]).alias("ci_low"), F.when(known, F.col("range")[1]).alias("ci_high"))
