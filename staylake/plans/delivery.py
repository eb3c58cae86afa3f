"""Finished report files, whose lines stand in reading order."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.sources.storage import computed_once, warehouse_root

# Reports and what their lines are sorted by; "-" marks descending order.
SORTED_REPORTS = {
    "mart_listing_neighbourhood_corrected": ("listing_neighbourhood", "month_year"),
    "mart_property_type_corrected": ("property_type", "room_type", "accommodates", "month_year"),
    "mart_host_neighbourhood_corrected": ("host_neighbourhood_lga", "month_year"),
    "best_listing_type": ("listing_neighbourhood", "-total_stays"),
    "host_lga_concentration_corrected": ("host_id",),
}


def _order(key: str) -> Column:
    return F.col(key[1:]).desc_nulls_last() if key.startswith("-") else F.col(key).asc_nulls_last()


def write_report(df: DataFrame, keys: Sequence[str], folder: str) -> DataFrame:
    """Writes a report, sorted by ``keys``, as CSV to ``folder``; returns its rows with ``line_number``.

    NULL comes last. A long report is cut into several files, each with a
    header; their names are in the order of the lines. Texts keep every
    character; NULL is an empty cell and an empty text is ``""``.

    The rows are sorted once, over many tasks. Line numbers follow from the
    tasks' row counts, and only these are added up in one place.
    """
    place = F.monotonically_increasing_id()
    lines = computed_once(df.orderBy(*map(_order, keys)).withColumn("_place", place))
    text = lines.drop("_place").write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    text.csv(folder)
    task = F.shiftright("_place", 33)
    counts = lines.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = F.sum("_rows").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_task", F.coalesce(earlier, F.lit(0)).alias("_start"))
    line = F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return lines.withColumn("_task", task).join(F.broadcast(starts), "_task").select(*df.columns, line.alias("line_number"))


def sort_key(keys: Sequence[str]) -> Column:
    """A line's key values as one text, joined by '|'; NULL gives an empty value."""
    return F.concat_ws("|", *[F.coalesce(F.col(k.removeprefix("-")).cast("string"), F.lit("")) for k in keys])


def write_reports(spark: SparkSession, reports: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Writes reports, given as name -> (rows, sort keys), to a new folder; one row per report line."""
    folder = f"{warehouse_root(spark)}/reports/{uuid.uuid4().hex}"
    out = None
    for name, (df, keys) in reports.items():
        lines = write_report(df, keys, f"{folder}/{name}").select(F.lit(name).alias("report"), "line_number", sort_key(keys).alias("sort_key"))
        out = lines if out is None else out.union(lines)
    return out
