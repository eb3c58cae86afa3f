"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from staylake import jobs
from staylake.plans import reference_sql, warehouse
from tests.compare import diff, duckdb_rows


def _job(name):
    return getattr(jobs, name, None) or getattr(warehouse, name, None)


# Streaming queries need landing files written first; they are checked elsewhere.
NAMES = sorted(n for n in reference_sql.QUERIES if _job(n) is not None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, data_root, folder, name):
    # "odd" holds the same tables with NULLs, repeated rows and repeated keys.
    source = f"{data_root}/{folder}"
    result = _job(name)(spark, source)
    rows = [tuple(r) for r in result.collect()]
    cols, ref = duckdb_rows(source, reference_sql.QUERIES[name])
    assert list(result.columns) == cols
    only_spark, only_ref = diff(rows, ref)
    assert not only_spark and not only_ref, (only_spark[:3], only_ref[:3])
