"""Host-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.text import fold_text_udf


def host_name_variants(silver: DataFrame) -> DataFrame:
    """Hosts recorded under several spellings, and how many remain after normalising.

    Names are reduced to distinct (host, name) pairs in Spark before any
    Python runs, and only hosts with several raw spellings reach the
    normalising UDF, so Python sees a small fraction of the values.
    """
    pairs = silver.where(F.col("host_id").isNotNull()).select("host_id", "host_name").distinct()
    several = (
        pairs.groupBy("host_id")
        .agg(F.count(F.lit(1)).alias("raw_variants"))
        .where(F.col("raw_variants") > 1)
    )
    fold = fold_text_udf()
    folded = pairs.join(several.select("host_id"), "host_id", "left_semi").select(
        "host_id", fold(F.col("host_name")).alias("folded")
    )
    normalized = folded.groupBy("host_id").agg(
        F.count_distinct("folded").alias("normalized_variants")
    )
    return several.join(normalized, "host_id", "inner").select(
        "host_id", "raw_variants", "normalized_variants"
    )
