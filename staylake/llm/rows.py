"""Row-wise Python work on Arrow batches, and tables that cut a plan's lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from staylake.sources.storage import checkpoint_dir

# Bytes of one column that a function sees at once. Whole rows only: a longer value comes alone.
PART_BYTES = 2_000_000


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def parts(batch: pa.RecordBatch, column: int, most: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose values in ``column`` hold about ``most`` bytes."""
    values = batch.column(column)
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    size = pc.list_value_length(values) if is_list else pc.binary_length(values)
    ends = np.cumsum(pc.fill_null(size, 0).to_numpy(zero_copy_only=False).astype(np.int64) * (4 if is_list else 1))
    start = 0
    while start < len(batch):
        seen = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, seen + most, "right")))
        yield batch.slice(start, end - start)
        start = end


def add_columns(
    df: DataFrame,
    source: str,
    added: str,
    start: Callable[[], Callable[[pa.Array], tuple]],
    keep_source: bool = True,
) -> DataFrame:
    """``df`` with columns that a Python function computes from the column ``source``.

    ``added`` is the new columns' schema in DDL. ``start`` runs once in each
    task; the function that it returns takes the values of ``source`` for some
    rows and gives one sequence for each new column. New columns replace
    columns of the same name.
    """
    new = T.StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [i for i, f in enumerate(df.schema) if f.name.lower() not in names and (keep_source or f.name != source)]
    at = df.columns.index(source)
    schema = T.StructType([df.schema[i] for i in kept] + list(new))
    arrow = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for part in parts(batch, at):
                values = work(part.column(at))
                made = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(i) for i in kept] + made, names=schema.names)
        pa.default_memory_pool().release_unused()  # the process stays for later tasks

    return df.mapInArrow(run, schema)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()
