"""Confidence ranges, level shifts and names with typing errors, against plain versions of each."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake.operators.similar_names import similar_names
from staylake.plans.confidence import age_correlation_confidence
from staylake.plans.level_shifts import level_starts, revenue_level_shifts


def test_confidence_range_is_close_to_a_plain_bootstrap(spark):
    rng = np.random.default_rng(5)
    areas = [(a, rng.normal(), rng.normal()) for a in range(120)]
    pairs = [(a, 100 * (x + y) + 900, int(40 + 5 * x)) for a, x, y in areas for _ in range(rng.integers(1, 4))]
    rows = spark.createDataFrame([*pairs, (7, None, 40)], "lga_code int, revenue_per_active_listing double, median_age_persons int")
    found = age_correlation_confidence(rows).first()
    assert age_correlation_confidence(rows.orderBy(F.rand(1)).repartition(7)).first() == found
    table = np.array(pairs)
    assert (found.pairs, found.lgas) == (len(pairs), 120)
    assert found.correlation == pytest.approx(np.corrcoef(table[:, 1], table[:, 2])[0, 1], rel=1e-9)
    by_area = [table[table[:, 0] == a] for a in range(120)]
    plain = []
    for _ in range(4000):
        drawn = np.concatenate([by_area[a] for a in rng.integers(0, 120, 120)])
        plain.append(np.corrcoef(drawn[:, 1], drawn[:, 2])[0, 1])
    assert np.abs(np.percentile(plain, [2.5, 97.5]) - [found.ci_low, found.ci_high]).max() < 0.02


@pytest.mark.parametrize("rows", [[], [(1, 5.0, 30)], [(1, 5.0, 30), (2, 5.0, 40)]])
def test_no_range_without_a_correlation(spark, rows):
    table = spark.createDataFrame(rows, "lga_code int, revenue_per_active_listing double, median_age_persons int")
    assert tuple(age_correlation_confidence(table).first()) == (len(rows), len(rows), None, None, None)


def best_cuts(values: list[float]) -> tuple[int, ...]:
    """Every way to cut the series, tried in turn: fewest cuts first, earliest first."""
    n = len(values)
    price = math.log(n) * float(np.mean(np.diff(values) ** 2))
    tried = []
    for count in range(n // 2):
        for cuts in combinations(range(2, n - 1), count):
            levels = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            if min(map(len, levels)) >= 2:
                tried.append((sum(float(np.var(v)) * len(v) for v in levels) + count * price, count, cuts))
    least = min(tried)[0]
    return min((t for t in tried if t[0] <= least * (1 + 1e-9)), key=lambda t: t[1:])[2]


def test_levels_equal_brute_force():
    rng = random.Random(8)
    found = 0
    for _ in range(400):
        level = [rng.choice([0, 50, 200, 1000]) for _ in range(4)]
        values = [float(level[i // 3] + rng.randint(0, rng.choice([1, 9, 60]))) for i in range(rng.randint(4, 11))]
        assert tuple(level_starts(values)) == best_cuts(values), values
        found += len(level_starts(values))
    assert found > 200
    assert level_starts([1.0, 1.0, 9.0]) == level_starts([5.0] * 9) == level_starts([]) == []


def test_shifts_of_neighbourhoods(spark):
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(4, 14)]
    rows = [(name, m, str(100 + 400 * (i >= 6) + i % 2 + d)) for i, m in enumerate(months) for name, d in ((" north", -5), ("North", 5))]
    rows += [("South", m, "70") for m in months] + [(None, months[0], "9"), ("South", months[1], None)]
    fact = spark.createDataFrame(rows, "listing_neighbourhood string, month_year date, r string").withColumn("estimated_revenue", F.col("r").cast("decimal(18,2)"))
    assert [tuple(r) for r in revenue_level_shifts(fact).collect()] == [("NORTH", months[6], 100.5, 500.5)]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_similar_names_equal_comparing_all_pairs(spark, most):
    rng = random.Random(most)
    words = ["".join(rng.choices("AÉ B", k=rng.randint(0, 9))) for _ in range(120)] + ["A" * n for n in range(9)] + ["NORTH HILL", "NORTHHILL", "NROTH HILLS"]
    names, known = words[::2] + [None, "NORTH HIL"], words[1::2] + words[:20] + [None]
    tables = [spark.createDataFrame([(w,) for w in t], f"{c} string") for t, c in ((names, "name"), (known, "known_name"))]
    expected = sorted((a, b, edits(a, b)) for a in set(names) - {None} for b in set(known) - {None} if edits(a, b) <= most)
    assert sorted(map(tuple, similar_names(*tables, most).collect())) == expected
