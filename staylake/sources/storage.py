"""Where the warehouse keeps its layers, and how tables are written.

Tables live under one warehouse root, a folder per layer and table
(``<root>/<layer>/<table>``), stored as Parquet. The root is taken from the
session: ``staylake.warehouse.dir`` when set, otherwise a folder inside the
shared ``spark.checkpoint.dir`` that the cluster names. Only a local-mode
session with neither setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "staylake.warehouse.dir"
ADAPTIVE_CONF = "spark.sql.adaptive.enabled"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 40  # for each task; rows of more partitions than that are sorted first


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, setting one only in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="staylake-checkpoint-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder; its partitions and their rows keep their order."""
    folder = checkpoint_dir(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def stored_by_key(df: DataFrame, key: str, parts: int) -> DataFrame:
    """``df`` stored in the shared checkpoint folder in ``parts`` parts, with all rows of a ``key`` in one of them.

    Groups by the key and other columns are then found without moving rows. Spark knows this only of rows stored by a
    plan that was fixed before it ran.
    """
    spark = df.sparkSession
    before = spark.conf.get(ADAPTIVE_CONF)
    spark.conf.set(ADAPTIVE_CONF, False)
    try:
        return computed_once(df.repartition(parts, key))
    finally:
        spark.conf.set(ADAPTIVE_CONF, before)


def warehouse_root(spark: SparkSession) -> str:
    """The warehouse root folder for this session."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    app = spark.sparkContext.applicationId
    root = f"{checkpoint_dir(spark)}/staylake-warehouse-{app}"
    spark.conf.set(WAREHOUSE_CONF, root)
    return root


def table_location(spark: SparkSession, layer: str, name: str) -> str:
    return f"{warehouse_root(spark)}/{layer}/{name}"


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Partitioned tables are written without sorting each task's rows by partition."""
    before = spark.conf.get(OPEN_FILES_CONF)
    spark.conf.set(OPEN_FILES_CONF, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_CONF, before)


def materialize_table(
    df: DataFrame,
    layer: str,
    name: str,
    partition_by: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Rebuild a table in its layer (replacing any earlier version) and return it.

    The returned DataFrame reads the written files, so callers continue from
    the stored table rather than re-running the lineage that produced it.
    """
    spark = df.sparkSession
    path = table_location(spark, layer, name)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with unsorted_writes(spark):
        writer.parquet(path)
    return read_stored(spark, layer, name, df.schema)


def files_version(spark: SparkSession, paths: list[str]) -> str:
    """A name for the present content of some tables: it changes with the files' paths, sizes and times.

    Only the files' descriptions are read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    marks = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    total = files.agg(F.count(F.lit(1)).alias("n"), F.sum(marks).alias("marks"))
    return total.select(F.sha2(F.concat_ws(" ", "n", "marks"), 256)).first()[0][:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def keep_table(df: DataFrame, layer: str, name: str, version: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """The stored table of a version of the input, written from ``df`` unless it is complete already.

    Versions have folders of their own, so a table never changes under a
    query or view that reads it, and a write that failed is done again.
    """
    spark = df.sparkSession
    path = f"{warehouse_root(spark)}/versions/{version}/{layer}/{name}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        with unsorted_writes(spark):
            df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_partitions(df: DataFrame, layer: str, name: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions that ``df`` has rows for; others stay untouched."""
    spark = df.sparkSession
    path = table_location(spark, layer, name)
    with unsorted_writes(spark):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def replace_partition(df: DataFrame, layer: str, name: str, column: str, value) -> None:
    """Puts ``df`` in the place of one partition of a stored table; without rows, the partition is empty then."""
    folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
    rows = df.where(F.col(column).eqNullSafe(F.lit(value))).drop(column)
    rows.write.mode("overwrite").parquet(f"{table_location(df.sparkSession, layer, name)}/{column}={folder}")


def read_stored(spark: SparkSession, layer: str, name: str, schema=None) -> DataFrame:
    """A stored table; with a schema, partition columns keep their types and order."""
    path = table_location(spark, layer, name)
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame as a session view, recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
