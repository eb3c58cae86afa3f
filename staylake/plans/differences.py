"""Why the as-written neighbourhood mart differs from the corrected one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.parse import month_start
from staylake.plans.star import number_of_stays

KEYS = ("listing_neighbourhood", "month_year")
MEASURES = ("total_listings", "total_stays")


def mart_difference_causes(silver: DataFrame, host_rows: DataFrame, fact_corrected: DataFrame) -> DataFrame:
    """Per neighbourhood, month and measure: both marts' figures and what each cause adds to the first.

    Equal silver rows are first counted, so each distinct row meets its host
    once, with the number of its copies. Three totals of the same rows then
    follow: times copies and dimension rows of the host (as written), times
    copies, and once. Causes are the steps between them, down to the corrected fact's total.
    """
    rows = silver.where(F.col("host_id").isNotNull()).groupBy(*silver.columns).agg(F.count(F.lit(1)).alias("copies"))
    values = {
        "total_listings": F.lit(1),
        "total_stays": F.when(F.col("has_availability"), number_of_stays()),
    }
    counted = rows.select("host_id", "listing_neighbourhood", month_start("scraped_date").alias("month_year"), "copies",
                          *[v.cast("long").alias(m) for m, v in values.items()])
    weights = {"as_written": F.col("copies") * F.col("k"), "per_row": F.col("copies"), "distinct": F.lit(1)}
    none = F.lit(0).cast("long")
    before = counted.join(host_rows.select("host_id", "k"), "host_id").select(
        *KEYS, *[(F.col(m) * w).alias(f"{m}_{step}") for m in MEASURES for step, w in weights.items()],
        *[none.alias(f"{m}_corrected") for m in MEASURES], F.lit(True).alias("written"),
    )
    latest = fact_corrected.where(F.col("host_id").isNotNull())
    corrected = {"total_listings": F.lit(1), "total_stays": F.when(F.col("has_availability"), F.col("number_of_stays"))}
    after = latest.select(
        *KEYS, *[none.alias(f"{m}_{step}") for m in MEASURES for step in weights],
        *[corrected[m].cast("long").alias(f"{m}_corrected") for m in MEASURES], F.lit(False).alias("written"),
    )
    both = before.union(after)
    sums = both.groupBy(*KEYS).agg(
        F.max("written").alias("written"),
        *[F.coalesce(F.sum(c), none).alias(c) for c in both.columns if c not in (*KEYS, "written")],
    )

    def causes(measure: str):
        written, per_row, distinct, fixed = (F.col(f"{measure}_{s}") for s in (*weights, "corrected"))
        return F.struct(
            F.lit(measure).alias("measure"), written.alias("as_written"), (written - per_row).alias("host_variants"),
            (per_row - distinct).alias("repeated_rows"), (distinct - fixed).alias("other_scrapes"), fixed.alias("corrected"),
        )

    return sums.where("written").select(*KEYS, F.inline(F.array(*[causes(m) for m in MEASURES])))
