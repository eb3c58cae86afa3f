"""Named tables and views, which other sessions and SQL clients can read.

Every load of a table goes to a folder of its own; the name then moves to that
folder. A load that fails therefore leaves the table as it was, and queries
that are still running keep the rows they started with. Sessions that have read
a table before see a new load after ``REFRESH TABLE``. Earlier loads' folders
stay until you remove them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.sources.storage import warehouse_root


def create_schema(spark: SparkSession, schema: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{warehouse_root(spark)}/tables/{schema}'")


def publish_table(df: DataFrame, schema: str, name: str) -> DataFrame:
    """Stores ``df`` as the table ``schema.name``, in place of its earlier rows.

    An existing table keeps its columns: other columns are an error.
    """
    spark = df.sparkSession
    create_schema(spark, schema)
    table = f"`{schema}`.`{name}`"
    exists = spark.catalog.tableExists(f"{schema}.{name}")
    if exists and spark.table(table).dtypes != df.dtypes:
        raise ValueError(f"{schema}.{name} has other columns: {spark.table(table).dtypes}")
    folder = f"{warehouse_root(spark)}/tables/{schema}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'" if exists else f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")
    spark.catalog.refreshTable(f"{schema}.{name}")
    return spark.table(table)


def data_dictionary(spark: SparkSession, objects: Iterable[tuple[str, str]]) -> DataFrame:
    """One row per column of each (schema, name): its type, the object's rows and the column's non-NULL values."""
    out = None
    for schema, name in objects:
        rows = spark.table(f"`{schema}`.`{name}`")
        kind = "view" if spark.catalog.getTable(f"{schema}.{name}").tableType == "VIEW" else "table"
        counts = rows.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(rows.columns)])
        columns = [
            F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"), F.col("rows").alias("row_count"), F.col(f"n{i}").alias("non_null_values"))
            for i, (c, t) in enumerate(rows.dtypes)
        ]
        described = counts.select(
            F.lit(schema).alias("schema_name"), F.lit(name).alias("object_name"), F.lit(kind).alias("object_type"), F.inline(F.array(*columns))
        )
        out = described if out is None else out.union(described)
    return out
