"""Loading source extracts into the raw layer.

Sources arrive as CSV files with a header: twelve monthly listing files named
``MM_YYYY.csv`` and four static census / geography files. The raw layer keeps
every value as text, exactly as delivered; headers are lower-cased and blank
or ``Unnamed`` columns (index columns of spreadsheet exports) dropped.

Loads are idempotent. Static tables are overwritten as a whole; listings are
partitioned by ``load_month`` (the month the file name names) and a reload of
a file replaces only its month's partition, so a rerun never duplicates rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.parse import file_month
from staylake.sources.storage import materialize_table, read_stored, replace_partitions, table_location
from staylake.sources.tables import LISTING_COLUMNS

RAW = "raw"
LISTINGS_TABLE = "listings"
# The raw table's only typed columns, whatever kind of file they come from.
ID_COLUMNS = ("listing_id", "scrape_id", "host_id")
UNNAMED = re.compile(r"^(Unnamed.*|_c[0-9]+|\s*)$")


class UnknownColumnError(ValueError):
    """A listing file carries a column the raw table does not know."""


def read_raw_csv(spark: SparkSession, path: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Header CSV with every value as text (no type inference)."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .csv(path)
    )


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-cased headers; blank and ``Unnamed`` columns dropped."""
    keep = [c for c in df.columns if not UNNAMED.match(c)]
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c.lower()) for c in keep])


def align_listing_columns(df: DataFrame, known: Sequence[str] = LISTING_COLUMNS) -> DataFrame:
    """Listing columns in table order, bound by name; fails on an unknown column.

    Columns a file lacks are NULL.
    """
    unknown = [c for c in df.columns if c not in known and c != "load_month"]
    if unknown:
        raise UnknownColumnError(f"unknown listing columns: {unknown}")
    types = dict(df.dtypes)
    return df.select(
        *[
            (F.col(c) if c in types else F.lit(None)).try_cast("long" if c in ID_COLUMNS else "string").alias(c)
            for c in known
        ]
    )


def with_load_month(df: DataFrame) -> DataFrame:
    return df.withColumn("load_month", file_month("source_file"))


def read_monthly_csv_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Monthly listing CSV files as one DataFrame, columns bound by name per file.

    A multi-file CSV read binds columns by position, which silently swaps
    values when header orders differ; files are therefore grouped by header
    layout and each group read on its own, then unioned by name. The file
    name is kept in ``source_file``.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for p in paths:
        header = tuple(read_raw_csv(spark, p).columns)
        groups.setdefault(header, []).append(p)
    frames = []
    for files in groups.values():
        df = read_raw_csv(spark, files, multi_line=True).withColumn("source_file", F.col("_metadata.file_name"))
        frames.append(align_listing_columns(normalize_columns(df)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_static_source(df: DataFrame, name: str) -> DataFrame:
    """Stores one static source as a text table, replacing an earlier load."""
    return materialize_table(normalize_columns(df), RAW, name)


def load_static_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Stores the static sources; one row per source with its row and column counts."""
    counts = None
    for name, df in sources.items():
        stored = load_static_source(df, name)
        row = stored.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("source"),
            "row_count",
            F.lit(len(stored.columns)).cast("int").alias("column_count"),
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts


def load_static_csv_sources(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Reads the static CSV files (table name -> path) and stores them as raw text tables."""
    return load_static_sources({name: read_raw_csv(spark, path) for name, path in paths.items()})


def listing_table_schema_frame(df: DataFrame) -> DataFrame:
    """Listing rows in the raw table's shape: text columns by name plus load_month."""
    aligned = align_listing_columns(normalize_columns_keep_ids(df))
    return with_load_month(aligned)


def normalize_columns_keep_ids(df: DataFrame) -> DataFrame:
    """Lower-cased headers and unnamed columns dropped, keeping column types."""
    keep = [c for c in df.columns if not UNNAMED.match(c)]
    return df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in keep])


def load_monthly_listings(listings: DataFrame) -> DataFrame:
    """Stores listing rows partitioned by load_month, replacing the months present.

    Returns the whole stored raw listings table.
    """
    rows = listing_table_schema_frame(listings)
    replace_partitions(rows, RAW, LISTINGS_TABLE, ["load_month"])
    return read_stored(listings.sparkSession, RAW, LISTINGS_TABLE, rows.schema)


def replace_all_listings(listings: DataFrame) -> DataFrame:
    """Stores listing rows as the whole raw listings table, dropping months not present."""
    rows = listing_table_schema_frame(listings)
    return materialize_table(rows, RAW, LISTINGS_TABLE, ["load_month"])


def reload_listing_month(listings: DataFrame, month_file: str) -> DataFrame:
    """Loads one monthly file again; its partition is replaced, nothing appended."""
    return load_monthly_listings(listings.where(F.col("source_file") == F.lit(month_file)))


def raw_listings_location(spark: SparkSession) -> str:
    return table_location(spark, RAW, LISTINGS_TABLE)
