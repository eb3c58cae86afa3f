"""Copies by chunk recipes, against grouping by the normalised text."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from staylake.llm import exact_dedup, jobs
from tests.llm.test_corpus_operators import made_up_texts


def spaced(text: str | None) -> str:
    return re.sub(r"[ \t-\r]+", " ", text or "")


def long_texts(seed: int) -> list[str]:
    """Texts of many chunks: copies, copies with other white space, and copies with one character changed."""
    draw = random.Random(seed)
    words = [draw.choice(["alpha", "beta", "größe", "x"]) + str(draw.randrange(999)) for _ in range(12_000)]
    text = " ".join(words)
    return [text, text.replace(" ", "\n\t", 500), text[:50_000] + "!" + text[50_001:], text + " ", text, " " + text, words[0] + text]


@pytest.mark.parametrize("id_bytes", [16, 1])
def test_copies_equal_brute_force(spark, id_bytes):
    """Also where identifiers of one byte stand for several chunks at first."""
    texts = made_up_texts(5, 90) + long_texts(6) + ["a  b", "a b", " ", "", " "]
    rows = [(i if i != 40 else None, t, "own", 1) for i, t in enumerate(texts)]
    rows += [rows[7], rows[7]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, recipe string, kept int").repartition(7)
    found = exact_dedup.mark_copies(docs, id_bytes=id_bytes).collect()
    groups: dict[str, list] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(spaced(text), []).append((doc_id is None, doc_id))
    expected = sorted((i is None, i, min(g)[1], len(g)) for g in groups.values() for _, i in g)
    assert sorted((r.doc_id is None, r.doc_id, r.keep_id, r.group_size) for r in found) == expected
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)
    assert {r.recipe for r in found} == {"own"}


def test_chunks_follow_content():
    text = exact_dedup.normalised(long_texts(1)[0].encode())
    chunks = exact_dedup.cut(text)
    assert b"".join(chunks) == text and max(map(len, chunks)) <= exact_dedup.MOST
    moved = exact_dedup.cut(b"some words in front " + text)
    assert len(set(chunks) - set(moved)) <= 2 < len(chunks)


def test_no_rows(spark):
    assert exact_dedup.mark_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_digests_are_those_of_the_texts(spark, data_root):
    docs = {r.doc_id: spaced(r.text) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    first: dict[str, int] = {}
    for doc_id in sorted(docs):
        first.setdefault(docs[doc_id], doc_id)
    found = jobs.exact_copies(spark, f"{data_root}/odd").collect()
    assert {r.doc_id: (r.keep_id, r.kept, r.text_sha256) for r in found} == {
        i: (first[t], first[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in docs.items()
    }
