"""Top-k reports and ranks within groups.

``top_k`` is ``orderBy().limit()``, which Spark plans as a distributed
``TakeOrderedAndProject``: every task keeps its own k best rows and only
those reach the final merge. Orderings always end in a unique key, so the
result does not depend on task timing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows if fewer)."""
    return df.orderBy(*order).limit(k)


def top_and_bottom(df: DataFrame, score: str, tie_key: str, k: int) -> DataFrame:
    """The ``k`` highest and ``k`` lowest rows by ``score``, labelled 'top' / 'bottom'.

    Ties are broken by ``tie_key`` ascending. With fewer than 2k rows a row can
    be in both groups, as in a UNION ALL of the two ends.
    """
    top = top_k(df, [F.col(score).desc(), F.col(tie_key).asc()], k).withColumn(
        "rank_group", F.lit("top")
    )
    bottom = top_k(df, [F.col(score).asc(), F.col(tie_key).asc()], k).withColumn(
        "rank_group", F.lit("bottom")
    )
    return top.unionByName(bottom)


def rank_within(
    df: DataFrame, partition_by: Sequence[str], order: Sequence[Column], max_rank: int, name: str = "rank"
) -> DataFrame:
    """Rows whose ``rank()`` within their partition is at most ``max_rank`` (ties kept).

    The filter on a rank lets Spark insert a ``WindowGroupLimit`` before the
    shuffle, so each task forwards only its candidate rows per partition.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= max_rank)
