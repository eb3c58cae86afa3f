"""Spelling variants: words of a corpus that differ by one character, and the most frequent form of each.

One word of a pair gives its two halves as chunks, the other its grams at the
places where a half can lie after one edit. One edit leaves a half as it is,
so every pair meets on a chunk, shifted by at most one place. Candidates are then
compared in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.rows import parts, stored, utf8

# Runs of these characters are words; texts are in UTF-8 with A-Z lowered by then.
WORD = re.compile("[a-zÀ-ÿ]+")


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each word occurs in the texts, A-Z lowered. NULL has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, 0):
                joined = b"\n".join(t for t in utf8(part.column(0)) if t).lower().decode()
                counts = Counter(WORD.findall(joined))
                yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _piece(start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` of the word, counted from 0, without the last one."""
    return F.substring("word", start + 1, end - start)


def _meeting_points(length: Column, missing: int) -> Column:
    """Where a word meets others of ``length`` characters, of which it has ``missing`` (0 or 1) less.

    With half of the word spared by the edit, so is a half of the other half.
    It joins too, or a common first half would bring very many words together.
    """
    quarter, half = F.floor(length / 4).cast("int"), F.floor(length / 2).cast("int")
    bounds = [F.lit(0), quarter, half, half + quarter, length]
    points = []
    for edited in range(4):
        # What follows the edited quarter lies one place further left in the shorter word.
        moved = [b - (missing if i > edited else 0) for i, b in enumerate(bounds)]
        first = 2 if edited < 2 else 0
        other = edited ^ 1
        chunk = _piece(moved[first], moved[first + 2])
        points.append(F.struct(length.alias("length"), F.lit(edited).alias("edited"), chunk.alias("chunk"), _piece(moved[other], moved[other + 1]).alias("spared")))
    return F.array(*points)


def near_words(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n): pairs of words that differ by one inserted, deleted or replaced character, each once.

    ``words`` has each word once with its count ``n``; a is the longer word, or of equally long ones
    the smaller. Words need two characters or more.
    """
    length = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(_meeting_points(length, 0)).alias("at"))
    grams = F.concat(_meeting_points(length, 0), _meeting_points(length + 1, 1))
    others = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(grams).alias("at"))
    keys = ["at.length", "at.edited", "at.chunk", "at.spared"]
    met = chunks.select("a", "a_n", *keys).join(others.select("b", "b_n", *keys), ["length", "edited", "chunk", "spared"])
    longer = (F.length("a") > F.length("b")) | (F.col("a") < F.col("b"))
    return met.where(longer & (F.levenshtein("a", "b") == 1)).select("a", "a_n", "b", "b_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following forms ends. Every form is at least twice as frequent as its word, so few steps suffice."""
    steps = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(steps.join(onward, "root", "left"))
        if joined.where("next IS NOT NULL").isEmpty():
            return steps
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """The more frequent spelling of each word, if it has one.

    ``words`` (word, n) has each word once. Words of at least ``least_length`` characters and ``least_count``
    occurrences stay. ``form`` is the most frequent word that is one edit away (of equally frequent ones the
    smallest), if it is at least ``ratio`` times as frequent, ``form_n`` its count, ``n_near`` the number of words
    one edit away, and ``root`` the last form that following forms leads to, or the word itself.
    """
    words = stored(words.where((F.length("word") >= least_length) & (F.col("n") >= least_count)).select("word", "n"))
    pairs = stored(near_words(words))
    both = pairs.union(pairs.select("b", "b_n", "a", "a_n"))
    best = F.min(F.struct((-F.col("b_n")).alias("minus_n"), F.col("b").alias("word"))).alias("best")
    near = both.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best)
    joined = words.join(near, "word", "left")
    enough = -F.col("best.minus_n") >= ratio * F.col("n")
    judged = stored(
        joined.select(
            "word", F.when(enough, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(enough, -F.col("best.minus_n")).alias("form_n"),
        )
    )
    rooted = judged.join(_roots(judged.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
