"""Period-over-period change columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def period_change(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    columns: Sequence[str],
    prefix: str = "pct_change_",
    mask_null_keys: bool = False,
) -> DataFrame:
    """Adds ``(current - previous) * 100 / previous`` for each column.

    "Previous" is the same group's value in its latest earlier period present,
    so a gap compares non-adjacent periods. The result is NULL for the first
    period, a NULL period, or a zero previous value. With ``mask_null_keys``
    groups with a NULL key also get NULL (as a join back on the keys would).

    ``df`` is one row per group and period (already aggregated), so the window
    shuffles only the aggregate, never the detail rows.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(period).asc_nulls_last())
    masked = F.col(period).isNull()
    if mask_null_keys:
        for k in keys:
            masked = masked | F.col(k).isNull()
    out = df
    for c in columns:
        prev = F.lag(F.col(c)).over(w).cast("double")
        change = F.try_divide((F.col(c).cast("double") - prev) * 100.0, F.nullif(prev, F.lit(0.0)))
        out = out.withColumn(f"{prefix}{c}", F.when(~masked, change).cast("double"))
    return out
