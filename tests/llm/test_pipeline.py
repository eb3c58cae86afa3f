"""The stages of the corpus pipeline, on a few made-up documents each."""

from __future__ import annotations

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(start: int, n: int) -> str:
    return " ".join(f"word{i}" for i in range(start, start + n))


def documents(spark, texts: dict[int, str | None]):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], SCHEMA)


def test_documents_without_a_language_go(spark, data_root):
    source = f"{data_root}/odd"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    extra = spark.createDataFrame([(-1, None, None, "web", 0), (-2, "12 34 !", None, "web", 7)], SCHEMA)
    kept = pipeline.known_language(spark, docs.unionByName(extra), source)
    assert kept.columns == list(pipeline.COLUMNS) and kept.where("lang IS NULL OR doc_id < 0").count() == 0
    assert kept.count() == docs.where(r"text RLIKE '\\p{L}'").count()


def test_one_of_equal_documents_stays(spark):
    docs = documents(spark, {5: words(0, 60), 3: words(0, 60).upper(), 9: words(500, 60), 7: words(0, 60)})
    kept = pipeline.one_of_near_duplicates(spark, docs, "")
    assert kept.columns == list(pipeline.COLUMNS) and {r.doc_id for r in kept.collect()} == {3, 9}


def test_later_passages_are_cut(spark):
    passage = words(0, 55)
    docs = documents(spark, {1: f"first {passage} end", 2: f"second {passage} more text", 3: passage, 4: words(900, 30)})
    kept = {r.doc_id: r for r in pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert set(kept) == {1, 2, 4}
    assert kept[1].text == f"first {passage} end" and kept[2].text.split() == ["second", "more", "text"]
    assert kept[2].n_chars == len(kept[2].text)


def test_documents_with_test_passages_go(spark, scratch_dir):
    question = words(0, 15)
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = documents(spark, {1: f"before {question} after", 2: words(0, 12), 3: f"{question} {words(1000, 400)}"})
    kept = pipeline.without_test_passages(spark, docs, scratch_dir)
    assert kept.columns == list(pipeline.COLUMNS) and {r.doc_id for r in kept.collect()} == {2, 3}


def test_tokens_give_back_the_texts(spark):
    texts = {1: "Some text, größer als 12.", 2: None}
    rows = {r.doc_id: r for r in pipeline.as_tokens(spark, documents(spark, texts), "").collect()}
    assert set(rows) == {1, 2} and rows[1].n_tokens == len(rows[1].ids) > 0 and rows[2].n_tokens == 0
