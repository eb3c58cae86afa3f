"""Type-2 change history (SCD2).

A history row is one version of a key: its tracked values, ``valid_from`` and
``valid_to`` (exclusive; NULL while the version is open). Two ways build it:

* :func:`scd2_from_periods` derives the whole history at once from a table
  with one row per key and period: a window ordered by period keeps the rows
  whose tracked tuple differs from the previous row's, and ``lead`` closes
  each version at the next one's start. One shuffle on the key.
* :func:`scd2_apply` applies one batch to an existing history: a full outer
  join of the open versions to the batch on the key decides, per key, whether
  to open, close-and-reopen or keep. Closed versions never change and are
  passed through untouched.

Comparisons are NULL-aware (NULL equals NULL, NULL differs from a value) and
column by column; hashing the tuple would conflate different tuples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A batch holds a key more than once, so it cannot be applied."""


def _differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, NULL-aware."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~a.eqNullSafe(b)
    return out


def scd2_from_periods(
    df: DataFrame, key: Sequence[str], tracked: Sequence[str], period: str
) -> DataFrame:
    """Whole history from one row per key and period (``period`` never NULL)."""
    key = list(key)
    w = Window.partitionBy(*key).orderBy(F.col(period))
    first = F.lag(F.lit(1)).over(w).isNull()
    changed = _differs([F.col(c) for c in tracked], [F.lag(F.col(c)).over(w) for c in tracked])
    flagged = df.select(*key, *tracked, period, (first | changed).alias("_opens"))
    opened = flagged.where(F.col("_opens"))
    return opened.select(
        *key,
        *tracked,
        F.col(period).alias("valid_from"),
        F.lead(F.col(period)).over(w).alias("valid_to"),
    )


def assert_unique_keys(batch: DataFrame, key: Sequence[str]) -> None:
    """Raises :class:`DuplicateKeyError` when a key occurs twice in the batch.

    Runs one aggregate job; only the first offending key reaches the driver.
    """
    dup = batch.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"batch repeats key {dup[0].asDict()}")


def scd2_apply(
    history: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    tracked: Sequence[str],
    at,
    check_keys: bool = True,
) -> DataFrame:
    """History after applying ``batch`` at time ``at``.

    A new key opens a version valid from ``at``; a key whose tracked values
    differ from its open version closes it at ``at`` and opens another; an
    unchanged key, or one missing from the batch, is left as it is.
    """
    key = list(key)
    tracked = list(tracked)
    if check_keys:
        assert_unique_keys(batch, key)
    at_col = F.lit(at).cast(history.schema["valid_from"].dataType)
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull()).select(
        *key, *[F.col(c).alias(f"_old_{c}") for c in tracked], "valid_from"
    )
    incoming = batch.select(*key, *[F.col(c).alias(f"_new_{c}") for c in tracked]).withColumn(
        "_in_batch", F.lit(True)
    )
    # NULL keys match each other, so an unchanged row without a key keeps its version.
    incoming = incoming.withColumnsRenamed({k: f"_key_{k}" for k in key})
    same_key = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in key]
    joined = open_.join(incoming, same_key, "full_outer").withColumns({k: F.coalesce(k, f"_key_{k}") for k in key})
    has_open = F.col("valid_from").isNotNull()
    in_batch = F.col("_in_batch").isNotNull()
    changed = _differs(
        [F.col(f"_old_{c}") for c in tracked], [F.col(f"_new_{c}") for c in tracked]
    )
    # Each joined key yields up to two rows, built in one pass over the join:
    # its open version (closed at `at` when the batch changes it) and a new
    # version (for keys new to the history and changed keys).
    valid_type = history.schema["valid_to"].dataType
    old_version = F.struct(
        *[F.col(f"_old_{c}").alias(c) for c in tracked],
        F.col("valid_from").alias("valid_from"),
        F.when(in_batch & changed, at_col).cast(valid_type).alias("valid_to"),
    )
    new_version = F.struct(
        *[F.col(f"_new_{c}").alias(c) for c in tracked],
        at_col.alias("valid_from"),
        F.lit(None).cast(valid_type).alias("valid_to"),
    )
    versions = F.array_compact(
        F.array(
            F.when(has_open, old_version),
            F.when(in_batch & (~has_open | changed), new_version),
        )
    )
    touched = joined.select(*key, F.explode(versions).alias("_v")).select(*key, "_v.*")
    columns = [*key, *tracked, "valid_from", "valid_to"]
    return closed.select(*columns).unionByName(touched.select(*columns))


def empty_history(batch: DataFrame, key: Sequence[str], tracked: Sequence[str], time_type: str) -> DataFrame:
    """An empty history with the batch's key and tracked column types."""
    return batch.select(
        *key,
        *tracked,
        F.lit(None).cast(time_type).alias("valid_from"),
        F.lit(None).cast(time_type).alias("valid_to"),
    ).limit(0)
