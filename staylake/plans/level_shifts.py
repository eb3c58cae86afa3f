"""Months in which a neighbourhood's revenue per active listing moved to a new level."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 2  # months of a level
TIE = 1 + 1e-9  # costs within this factor count as equal
SHIFTS = "listing_neighbourhood string, month_year date, level_before double, level_after double"


def _spreads(values: Sequence[float]) -> list[list[float]]:
    """spreads[i][j]: squared differences of the values i to j - 1 from their mean, summed."""
    n = len(values)
    spreads = [[0.0] * (n + 1) for _ in range(n + 1)]
    for i in range(n):
        mean = total = 0.0
        for j in range(i, n):
            step = values[j] - mean
            mean += step / (j - i + 1)
            total += step * (values[j] - mean)
            spreads[i][j + 1] = total
    return spreads


def level_starts(values: Sequence[float]) -> list[int]:
    """Where new levels start, so that the values' spread around their levels plus a price for each cut is least.

    The price is 2 ln(n) times half the mean squared step between neighbours, which is what ordinary ups and downs
    amount to. Of equally good cuts the fewest win, then the earliest.
    """
    n = len(values)
    if n < 2 * SHORTEST:
        return []
    steps = [(b - a) ** 2 for a, b in zip(values, values[1:])]
    price = 2 * math.log(n) * sum(steps) / len(steps) / 2
    spreads = _spreads(values)
    # rest[k][i]: the least spread of the values from i on, with k cuts among them.
    rest = [[spreads[i][n] if n - i >= SHORTEST else math.inf for i in range(n + 1)]]
    while (len(rest) + 1) * SHORTEST <= n:
        before = rest[-1]
        rest.append([min((spreads[i][j] + before[j] for j in range(i + SHORTEST, n)), default=math.inf) for i in range(n + 1)])
    costs = [r[0] + k * price for k, r in enumerate(rest)]
    allowed = min(costs) * TIE
    cuts = next(k for k, cost in enumerate(costs) if cost <= allowed)
    starts, at, spent = [], 0, cuts * price
    for left in reversed(range(cuts)):
        start = next(j for j in range(at + SHORTEST, n) if spent + spreads[at][j] + rest[left][j] <= allowed)
        spent += spreads[at][start]
        starts.append(start)
        at = start
    return starts


def _shifts(key: tuple, months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values("month_year")
    values = months["revenue"].tolist()
    bounds = [0, *level_starts(values), len(values)]
    levels = [sum(values[a:b]) / (b - a) for a, b in zip(bounds, bounds[1:])]
    rows = [(key[0], months["month_year"].iloc[b], before, after) for b, before, after in zip(bounds[1:], levels, levels[1:])]
    return pd.DataFrame(rows, columns=["listing_neighbourhood", "month_year", "level_before", "level_after"])


def revenue_level_shifts(fact: DataFrame) -> DataFrame:
    """One row for each new level of a neighbourhood's monthly mean revenue, with the levels before and after.

    Listings are averaged per month first, so a neighbourhood brings no more rows than the calendar has months.
    Spellings that differ in outer spaces or case are one neighbourhood.
    """
    known = fact.where("estimated_revenue IS NOT NULL AND listing_neighbourhood IS NOT NULL")
    name = F.upper(F.trim("listing_neighbourhood")).alias("listing_neighbourhood")
    mean = F.sum("estimated_revenue").cast("double") / F.count("*")
    monthly = known.groupBy(name, "month_year").agg(mean.alias("revenue"))
    return monthly.groupBy("listing_neighbourhood").applyInPandas(_shifts, SHIFTS)
