"""Spelling variants, against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from staylake.llm import spelling


def is_near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character tells two words apart."""
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and len(a) - len(b) <= 1 and a[same + 1 :] == b[same + (len(a) == len(b)) :]


def test_words_are_counted_over_all_texts(spark):
    texts = [None, "", "Größe größe GRÖSSE x1y ÀÉ éà", "don't stop", "a " * 5000, "× ÷ ß"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    expected = Counter(w.translate(lower) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == expected


def test_variants_equal_brute_force(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 9))): rng.choice([1, 3, 4, 6, 8, 12, 16, 40, 100]) for _ in range(900)}
    words |= {"internationally" + c: 5 for c in "abcdefgh"} | {"internationally": 10, "nternationally": 20, "ab" * 400: 9, "ab" * 400 + "a": 90}
    table = spark.createDataFrame([(w, n, "own") for w, n in words.items()], "word string, n long, form string").repartition(5)
    kept = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in kept if is_near(w, v)] for w in kept}
    best = {w: min(((-kept[v], v) for v in vs), default=(0, None)) for w, vs in near.items()}
    form = {w: v if -n >= 2 * kept[w] else None for w, (n, v) in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    expected = {w: (form[w], root(w), n, len(near[w]), kept[form[w]] if form[w] else None) for w, n in kept.items()}
    found = spelling.spelling_variants(table).collect()
    assert len(found) == len(kept)
    assert {r.word: tuple(r)[1:] for r in found} == expected
    assert any(r.form != r.root for r in found if r.form)


def test_no_words(spark):
    none = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(spelling.count_words(none)).collect() == []
