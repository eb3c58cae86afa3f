"""Column dependencies, against comparing the rows of every column set."""

from __future__ import annotations

import random
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from staylake import jobs
from staylake.plans import dependencies as plans
from staylake.plans.dependencies import column_dependencies, typed_listings
from staylake.sources.tables import RawTables


def dependencies(rows: list[dict], columns: list[str]) -> set[tuple]:
    found: dict[tuple, int] = {}
    for size in (1, 2):
        for columns_of in combinations(columns, size):
            for dependent in columns:
                if dependent in columns_of or any(((c,), dependent) in found for c in columns_of) or len({r[dependent] for r in rows} - {None}) < 2:
                    continue
                compared = [r for r in rows if all(r[c] is not None for c in (*columns_of, dependent))]
                values: dict[tuple, set] = {}
                for r in compared:
                    values.setdefault(tuple(r[c] for c in columns_of), set()).add(r[dependent])
                if compared and all(len(v) == 1 for v in values.values()):
                    found[columns_of, dependent] = len(compared)
    return {(",".join(c), d, n) for (c, d), n in found.items()}


@pytest.mark.parametrize("sample", [50_000, 10])
def test_dependencies_equal_brute_force(spark, sample):
    rng = random.Random(sample)
    rows = []
    for _ in range(400):
        a, b, c = rng.randrange(12), rng.randrange(9), rng.choice([1, 2, None])
        rows.append({"a": a, "b": b, "a_and_b": str(a * b % 7) + "é", "of_a": a // 3, "c": c, "same": 5, "none": None, "rare": rng.randrange(99) if rng.random() < 0.02 else None})
    rows += rows[:20]
    columns = list(rows[0])
    table = spark.createDataFrame([tuple(r.values()) for r in rows], "a int, b int, a_and_b string, of_a int, c int, same int, none int, rare int").repartition(5)
    found = [tuple(r) for r in column_dependencies(table, sample).collect()]
    assert len(found) == len(set(found)) and set(found) == dependencies(rows, columns)


def test_listing_columns(spark, data_root):
    typed = typed_listings(RawTables(spark, f"{data_root}/odd").listings)
    typed = typed.select("scrape_id", "scraped_date", "host_id", "host_name", "has_availability", "source_file")
    rows = [r.asDict() for r in typed.collect()]
    assert {tuple(r) for r in column_dependencies(typed).collect()} == dependencies(rows, typed.columns)


def test_rows_are_checked_in_small_parts_by_key(spark, monkeypatch):
    checked, check = [], plans._check
    monkeypatch.setattr(plans, "TASK_ROWS", 100, raising=False)
    monkeypatch.setattr(plans, "_check", lambda rows, candidates: checked.append(rows) or check(rows, candidates))
    monkeypatch.setattr(plans, "typed_listings", lambda raw: raw)
    rows = [{"listing_id": i // 2 if i % 500 else None, "month": i % 2, "price": i * i % 11, "area": i // 2 % 5} for i in range(3000)]
    rows += rows[:20]
    table = spark.createDataFrame([tuple(r.values()) for r in rows], "listing_id int, month int, price int, area int").coalesce(1)
    monkeypatch.setattr(jobs, "Models", lambda *_: SimpleNamespace(raw=SimpleNamespace(listings=table)))
    found = {tuple(r) for r in jobs.listing_column_dependencies(spark, "").collect()}
    assert found == dependencies(rows, table.columns) and any(f[:2] == ("listing_id,month", "price") for f in found)
    sizes = [r["count"] for r in checked[0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == len(rows) and max(sizes) < 200
    assert "Exchange" not in checked[0].groupBy("listing_id", "month").count()._jdf.queryExecution().executedPlan().toString()
