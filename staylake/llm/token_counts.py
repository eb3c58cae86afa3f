"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A batch of changes adds its own totals; nothing is recounted. Batches only
append: first a batch's totals under a name of their own, then one row that
commits them. A batch that is applied again, after a failure or by mistake,
changes nothing. Now and then batches are merged, so that readers needn't add up all of them.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Callable

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.rows import add_columns
from staylake.sources.storage import path_exists

# The split pattern that belongs to the rank files of byte-level tokenizers.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ("source", "lang", "tokenizer")


def count_tokens(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """Replaces ``text`` by ``n_tokens``, the tokens of each whole text. NULL has none.

    ``ranks`` is the content of a rank file: a token in base64 and its rank in each line.
    """

    def start() -> Callable[[pa.Array], tuple]:
        pairs = (line.split() for line in ranks.splitlines() if line)
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})
        return lambda column: ([len(encoding.encode_ordinary(t or "")) for t in column.to_pylist()],)

    return add_columns(docs, text, "n_tokens long", start, keep_source=False)


def _current(spark: SparkSession, folder: str) -> tuple[str, int]:
    """Where the batches since the last merge lie, with the merged totals, and how often they were merged."""
    merges = 0
    while path_exists(spark, f"{folder}/merged-{merges + 1}/commits/_SUCCESS"):
        merges += 1
    return (f"{folder}/merged-{merges}" if merges else folder), merges


def apply_changes(folder: str, batch: str, changes: DataFrame) -> bool:
    """Adds a batch of changes to the totals in ``folder``; False if that batch is there already.

    ``changes`` has source, lang, tokenizer, n_tokens and ``sign``: 1 for a
    document that came, -1 for one that went. A revised document is both, with
    its old count and its new one. A NULL count adds no tokens; a row with a NULL sign adds nothing.
    """
    spark = changes.sparkSession
    folder, _ = _current(spark, folder)
    if path_exists(spark, f"{folder}/commits") and spark.read.parquet(f"{folder}/commits").where(F.col("batch") == batch).head(1):
        return False
    attempt = uuid.uuid4().hex
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    sums = changes.groupBy(*KEYS).agg(total("sign").alias("n_docs"), total(F.col("sign") * F.col("n_tokens")).alias("n_tokens"))
    sums.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{folder}/totals")
    spark.createDataFrame([(batch, attempt)], "batch string, attempt string").coalesce(1).write.mode("append").parquet(f"{folder}/commits")
    return True


def _committed(spark: SparkSession, folder: str) -> DataFrame:
    commits = spark.read.parquet(f"{folder}/commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    valid = spark.read.parquet(f"{folder}/totals").join(commits.select("attempt").distinct(), "attempt", "left_semi")
    totals = valid.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return totals.where("n_docs != 0 OR n_tokens != 0")


def merge_batches(spark: SparkSession, folder: str) -> None:
    """Puts the totals of all batches so far into one table, beside the names of these batches.

    Readers and later batches use it as soon as it is complete; a merge that
    stopped halfway counts for nothing. No batch may be applied while it runs.
    The files of earlier batches stay until you remove them.
    """
    current, merges = _current(spark, folder)
    merged, attempt = f"{folder}/merged-{merges + 1}", F.lit(uuid.uuid4().hex).alias("attempt")
    _committed(spark, current).select("*", attempt).write.mode("append").parquet(f"{merged}/totals")
    spark.read.parquet(f"{current}/commits").select("batch").distinct().select("batch", attempt).write.mode("append").parquet(f"{merged}/commits")


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, lang and tokenizer, over all committed batches.

    If two runs committed one batch at the same time, one of them counts.
    NULL keys are a group of their own. Groups without documents don't appear.
    """
    return _committed(spark, _current(spark, folder)[0])
