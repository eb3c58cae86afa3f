"""Reducing a table to one row per key.

``latest_per_key`` picks a whole row per key with a ``max`` aggregate over a
struct instead of a ranking window. An aggregate combines map-side (partial
aggregation) before the shuffle, so a hot key such as a management host with a
third of all rows ships one partial row per map task instead of all its rows
to a single window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` tuple.

    ``columns`` (default: all non-key columns) are carried from the chosen row.
    The aggregate is a ``max`` over one struct holding the ordering columns
    first and then the other carried columns, so each value is buffered once
    and rows tied on ``order_by`` are decided by the carried columns (NULL
    lowest): the pick never depends on task order.
    """
    keys = list(keys)
    carried = [c for c in (columns or df.columns) if c not in keys]
    ordered = [c for c in order_by if c not in keys]
    fields = ordered + [c for c in carried if c not in ordered]
    packed = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(fields)])
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_picked"))
    position = {c: i for i, c in enumerate(fields)}
    return picked.select(*keys, *[F.col(f"_picked.f{position[c]}").alias(c) for c in carried])


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct tuples of ``columns``; NULL equals NULL (an aggregate, so map-side combined)."""
    return df.select(*columns).distinct()
