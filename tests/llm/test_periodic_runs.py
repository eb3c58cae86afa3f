"""Periodic runs, against trying every start and period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from staylake.llm.periodic_runs import SPAN, CommonExtensions, add_runs


def runs_of(words: list[str], least_length: int = 6, exponent: int = 4) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least_length, exponent * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looping_text(rng: random.Random) -> str | None:
    """Made-up text of few different words, often with a loop in it."""
    words = rng.choices("abcdefgh"[: rng.choice([1, 2, 3, 8])], k=rng.randrange(60))
    if rng.random() < 0.6:
        loop = rng.choices("xyzabc", k=rng.randrange(1, 9)) * rng.randrange(1, 9)
        words[(at := rng.randrange(len(words) + 1)) : at] = loop[: len(loop) - rng.randrange(3)]
    return rng.choice([" ", "\n", " \t "]).join(words) if rng.random() < 0.95 else None


def test_runs_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [looping_text(rng) for _ in range(1500)] + ["one two " * 9000, "größe", " ", "  " * 7]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string, length string")
    found = add_runs(docs.repartition(6)).collect()
    assert len(found) == len(texts) and {r.length for r in found} == {"own"}
    n_runs = 0
    for r in found:
        words = [w for w in (texts[r.doc_id] or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        expected = [(0, 18_000, 2)] if len(words) == 18_000 else runs_of(words)
        again = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == expected, r.text
        assert (r.n_words, r.collapsed) == (len(words), " ".join(w for i, w in enumerate(words) if i not in again))
        n_runs += len(expected)
    assert n_runs > 500


def test_common_extensions_equal_comparing_word_by_word():
    rng = np.random.default_rng(1)
    words = np.concatenate([np.tile(rng.integers(0, 3, 300), 3), np.arange(10, 10 + SPAN)])
    one, other = rng.integers(0, 900, (2, 5000))
    one, other = one[one != other], other[one != other]
    expected = [next(k for k in range(len(words)) if words[a + k] != words[b + k]) for a, b in zip(one, other)]
    assert CommonExtensions(words)(one, other).tolist() == expected


def test_bounds(spark):
    none = spark.createDataFrame([], "text string")
    assert add_runs(none).collect() == []
    with pytest.raises(ValueError):
        add_runs(none, exponent=2)
