"""Which columns of the raw listings determine others.

Sets of one column are searched first, then sets of two. Most candidates are
refuted by a small sample of rows: two rows that disagree are proof, wherever they
come from. Only what the sample can't refute is checked over all rows. Rows that share
a key can be stored together, so column sets with that key are checked where the rows are.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.parse import parse_flag_nullable, present
from staylake.plans.silver import listing_columns
from staylake.sources.storage import computed_once, stored_by_key
from staylake.sources.tables import LISTING_COLUMNS

# Rows that candidates are refuted with; a larger sample leaves fewer of them to check over all rows.
SAMPLE = 50_000
# Rows that one task checks. Up to 200 parts are dealt without a sort; larger tables have up to four times as many rows in each.
TASK_ROWS = 150_000
UNSORTED_PARTS = 200
FOUND = "determinants string, dependent string, compared_rows long"


def typed_listings(raw: DataFrame) -> DataFrame:
    """All columns of the raw listings with the values that cleaning gives them; missing and invalid cells are NULL.

    Text is replaced by its 64-bit hash, which is all that comparing it needs.
    """
    typed = {**listing_columns(), "has_availability": parse_flag_nullable("has_availability"), "source_file": F.col("source_file")}
    values = raw.select(*[F.when(present(F.col(c).cast("string")), typed[c]).alias(c) for c in LISTING_COLUMNS])
    return values.select(*[F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) if t == "string" else F.col(c) for c, t in values.dtypes])


def _sample(rows: DataFrame, count: int, most: int) -> dict[str, np.ndarray]:
    """Up to about ``most`` rows as numbers, -1 for NULL. They share values: for each column, all rows of some of its values come along."""
    share = 1 + len(rows.columns) * count // most
    chosen = [F.pmod(F.xxhash64(F.lit(i), c), F.lit(share)) == 0 for i, c in enumerate(rows.columns)]
    any_chosen = F.greatest(*[F.coalesce(c, F.lit(False)) for c in chosen])
    table = rows.where(any_chosen).limit(most).toPandas()
    return {c: table[c].factorize()[0].astype(np.int64) for c in table}


def _holds(sample: dict[str, np.ndarray], columns: Sequence[str], dependents: Iterable[str]) -> list[str]:
    """The dependents that no two rows of the sample refute."""
    key = np.zeros(len(sample[columns[0]]), np.int64)
    known = np.ones(len(key), bool)
    for c in columns:
        key = key * (sample[c].max(initial=0) + 1) + sample[c]
        known &= sample[c] >= 0
    order = np.flatnonzero(known)[np.argsort(key[known], kind="stable")]
    kept = []
    for dependent in dependents:
        rows = order[sample[dependent][order] >= 0]
        same = key[rows][1:] == key[rows][:-1]
        if not (same & (sample[dependent][rows][1:] != sample[dependent][rows][:-1])).any():
            kept.append(dependent)
    return kept


def _differ(column: str) -> Column:
    return F.coalesce(F.min(column) != F.max(column), F.lit(False))


def _check(rows: DataFrame, candidates: dict[tuple[str, ...], list[str]]) -> DataFrame:
    """The candidates, given as columns -> dependents, that hold over all rows."""
    found = rows.sparkSession.createDataFrame([], FOUND)
    for columns, dependents in candidates.items():
        groups = rows.dropna(subset=list(columns)).groupBy(*columns)
        checked = groups.agg(*[F.struct(F.count(d).alias("n"), _differ(d).alias("refuted")).alias(f"_{d}") for d in dependents])
        totals = checked.agg(*[F.struct(F.sum(f"_{d}.n").alias("n"), F.max(f"_{d}.refuted").alias("refuted")).alias(d) for d in dependents])
        results = [F.struct(F.lit(d).alias("dependent"), F.col(d)["n"].alias("n"), F.col(d)["refuted"].alias("refuted")) for d in dependents]
        held = totals.select(F.inline(F.array(*results))).where("n > 0 AND NOT refuted")
        found = found.union(held.select(F.lit(",".join(columns)), "dependent", "n"))
    return found


def _parts(count: int, least: int) -> int:
    return max(least, min(UNSORTED_PARTS, -(-count // TASK_ROWS)), -(-count // (4 * TASK_ROWS)))


def column_dependencies(rows: DataFrame, sample: int = SAMPLE, key: str | None = None) -> DataFrame:
    """(determinants, dependent, compared_rows) for each column that one or two others determine.

    A set of columns determines another column if no two rows agree on the set but differ there. Only rows
    with a value in all of these columns are compared; there must be one. Sets of two
    columns aren't listed where one of them suffices, nor columns with fewer than two different values.

    ``key`` is a column with many values, each in few rows. Rows are dealt to tasks by it, in parts whose size doesn't
    follow the input's; without it, they stay in the input's parts. The result is the same.
    """
    count = rows.count()
    least = rows.sparkSession.sparkContext.defaultParallelism
    rows = stored_by_key(rows, key, _parts(count, least)) if key else computed_once(rows)
    varied = rows.agg(*[_differ(c).alias(c) for c in rows.columns]).first()
    dependents = [c for c in rows.columns if varied[c]]
    sampled = _sample(rows, count, sample)
    left = {(c,): _holds(sampled, (c,), [d for d in dependents if d != c]) for c in rows.columns}
    single = computed_once(_check(rows, {c: d for c, d in left.items() if d}))
    known = {(r.determinants, r.dependent) for r in single.collect()}
    left = {
        (a, b): _holds(sampled, (a, b), [d for d in dependents if d not in (a, b) and not {(a, d), (b, d)} & known])
        for a, b in combinations(rows.columns, 2)
    }
    return single.union(_check(rows, {c: d for c, d in left.items() if d}))
