"""The operators on a corpus folder: ``(spark, source_dir) -> DataFrame``.

A folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``pages``
(page_id, url, html) as Parquet tables. Every job reads its whole table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm import bpe, decontamination, exact_dedup, html_text, language_id, license_scan, quality_rules, simhash, substring_dedup, warc
from staylake.llm.rows import stored
from staylake.sources.storage import checkpoint_dir
from staylake.sources.tables import read_table

# Documents of each language that the language model is trained on.
LANGUAGE_SAMPLE = 1000
# Labelled documents that the quality rules are learned from.
QUALITY_SAMPLE = 20_000
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def hex_digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, in lower-case hex."""
    return F.sha2(F.encode(text, "UTF-8"), 256)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by their ids' checksum; the language model never learns from them."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(3)) == 1, F.lit(False))


def language_model(docs: DataFrame) -> language_id.LanguageModel:
    """A model trained on a bounded sample of the documents that aren't held out."""
    return language_id.train(language_id.sample_labelled(docs.where(~held_out()), "text", "lang", LANGUAGE_SAMPLE))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, with the probability that the model gives it."""
    docs = read_table(spark, source_dir, "documents")
    found = language_id.identify_languages(docs.select("doc_id", "text"), language_model(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates that it belongs to."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    marked = stored(simhash.add_fingerprints(docs, shingle_words=3, keep_text=False))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash.near_duplicates(marked, max_bits=2).select("doc_id", digits.alias("fingerprint"), "component_id")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents have equal texts, up to white space, and which one of each group stays."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " ")
    marked = exact_dedup.mark_copies(docs.withColumn("text_sha256", hex_digest(spaced)))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that each document loses because a passage of 20 words or more occurs earlier in the corpus."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    cleaned = substring_dedup.remove_repeated_passages(docs, window=20)
    return cleaned.select("doc_id", "n_words", "n_removed", hex_digest(kept).alias("kept_sha256"))


def test_set_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark's questions and answers."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.find_test_passages(docs, read_table(spark, source_dir, "benchmark"), window=13)
    items = hex_digest(F.array_join("items", ",")).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, "contaminated")


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as tokens and back: token counts and digests of ids and decoded texts."""
    tokenizer = bpe.read_tokenizer(spark, tokenizer_file(WORD_TOKENIZER, tokenizer_dir))
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return round_trip(docs, tokenizer).drop("ids")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encodes and decodes ``text``; adds ``ids``, ``n_tokens`` and digests in place of the texts."""
    coded = bpe.decode(bpe.encode(docs, tokenizer).drop("text"), tokenizer)
    made = {"n_tokens": F.size("ids").cast("long"), "ids_sha256": bpe.token_digest("ids"), "decoded_sha256": hex_digest(F.col("decoded"))}
    return coded.withColumns(made).drop("decoded")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality statistics of every document and whether it is kept.

    Documents under 50 words or with over half of their words in repeated runs
    fail at once. Rules learned from a bounded sample of labelled documents
    decide on the others; ``rule`` is the number of the one that a document met.
    """
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    counted = stored(quality_rules.add_statistics(docs, keep_text=False).withColumn("base_failed", failed))
    labels = read_table(spark, source_dir, "labels").where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 0).alias("poor"))
    known = counted.where(~F.col("base_failed")).join(labels, "doc_id")
    share = 1 + known.count() // QUALITY_SAMPLE
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0)
    rows = sample.select("poor", *[F.expr(sql).alias(m) for m, sql in quality_rules.MEASURES.items()]).collect()
    rules = quality_rules.learn_rules(sorted((r.asDict() for r in rows), key=lambda r: tuple(r.values())))
    judged = counted.withColumn("rule", F.when(~F.col("base_failed"), quality_rules.verdict(rules)))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def equal_pages(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) for pages whose text of 1000 bytes or more a page with a larger id has too; refers_to is the largest."""
    payload = F.encode("html", "UTF-8")
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.length(payload).alias("size")).where(F.col("size") >= warc.LEAST_REVISITED)
    digests = digests.distinct()
    stores = stored(digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return digests.join(stores, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes every page to web archives in the shared checkpoint folder, and describes the records read back.

    Of equal pages of 1000 bytes or more, the one with the largest id is
    stored; the others are revisits of it.
    """
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    revisits = equal_pages(pages)
    same = F.col("pages.page_id").eqNullSafe(F.col("revisits.page_id")) & (F.sha1(payload) == F.col("digest"))
    urn = lambda column: F.concat(F.lit("urn:page:"), F.col(column))
    records = pages.alias("pages").join(revisits.alias("revisits"), same, "left").select(
        F.col("url").alias("uri"), urn("pages.page_id").alias("record_id"), urn("refers_to").alias("refers_to"), payload.alias("payload")
    )
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(records, folder, warc.train_dictionary(pages), date="2021-04-30T00:00:00Z")
    number = lambda column: F.substring_index(column, ":", -1).try_cast("long").alias({"record_id": "page_id"}.get(column, column))
    read = warc.read_archives(spark, folder, payload=False)
    return read.select(number("record_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page, without markup and what surrounds the article."""
    return html_text.extract_text(read_table(spark, source_dir, "pages").select("page_id", "url", "html"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences whose notices stand in documents, one row for each document and licence."""
    return license_scan.find_notices(read_table(spark, source_dir, "documents").select("doc_id", "text"))
