"""From raw documents to tokens: the stages that a training corpus passes through.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm import bpe, decontamination, jobs, language_id, simhash, substring_dedup
from staylake.sources.storage import checkpoint_dir
from staylake.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents without a language (no text or no letter); fills in missing languages."""
    found = language_id.identify_languages(docs.select(*COLUMNS), jobs.language_model(docs))
    kept = found.where(F.col("lang_pred") != language_id.UNKNOWN)
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cuts passages of 20 words or more that occur earlier; documents of which nothing is left go."""
    cleaned = substring_dedup.remove_repeated_passages(docs.select(*COLUMNS), window=20).where("n_removed < n_words OR n_words = 0")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast("long")).select(*COLUMNS)


def without_test_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents of which one word in twenty or more stands in benchmark passages."""
    benchmark = read_table(spark, source_dir, "benchmark")
    return decontamination.find_test_passages(docs, benchmark, window=13).where(~F.col("contaminated")).select(*COLUMNS)


def as_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encodes the texts; returns token ids, with digests of ids and decoded texts to check them by."""
    tokenizer = bpe.read_tokenizer(spark, jobs.tokenizer_file(jobs.WORD_TOKENIZER))
    return jobs.round_trip(docs.select("doc_id", "lang", "source", "text"), tokenizer)


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_near_duplicates),
    ("substring dedup", without_repeated_passages),
    ("benchmark decontamination", without_test_passages),
    ("BPE encoding and decoding", as_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies the stages to ``documents``; each stage's result is a table in the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
