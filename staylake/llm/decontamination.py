"""Documents that contain passages of test sets, found by one Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.rows import add_columns, stored, utf8

# ASCII letters are lowered, other ASCII characters but digits become spaces. Bytes keep their places.
NORMAL = bytes(
    c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower()
)
# Characters of test items in one automaton. More items take further passes over the documents.
BLOCK_CHARS = 4_000_000


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMAL).split()


class _Automaton:
    """Finds the windows of test items in texts, word by word."""

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in _words(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                found.setdefault(tuple(words[i : i + window]), set()).update([] if item is None else [item])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for words, ids in found.items():
            self.automaton.add_word(words, (len(words), ids))
        self.automaton.make_automaton()

    def scan(self, text: bytes | None) -> tuple[int, list[int], list[str], list[dict]]:
        """The number of words, the hit words' places, the items, and the hit spans in characters of the text."""
        words = _words(text)
        if not words or not self.numbers:
            return len(words), [], [], []
        number = self.numbers.get
        hit, items = np.zeros(len(words), bool), set()
        for last, (size, ids) in self.automaton.iter(tuple([number(w, 0) for w in words])):
            hit[last - size + 1 : last + 1] = True
            items |= ids
        places = np.flatnonzero(hit).tolist()
        return len(words), places, sorted(items), _spans(text, hit) if places else []


def _spans(text: bytes, hit: np.ndarray) -> list[dict]:
    """Where runs of hit words start and end in the original text."""
    at = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(NORMAL))]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))).tolist()
    character = lambda byte: len(text[:byte].decode(errors="replace"))
    return [{"start": character(at[a][0]), "end": character(at[b - 1][1])} for a, b in zip(edges[::2], edges[1::2])]


def find_test_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
) -> DataFrame:
    """Adds what a document shares with test items: ``n_words``, ``n_hit``, ``items``, ``spans``, ``contaminated``.

    Texts are compared word by word: A-Z lowered, ASCII punctuation taken as
    space. ``window`` consecutive words of an item, or a whole shorter item,
    make a passage, and every word inside an occurrence is hit. ``items`` are
    the ids of items with a passage, sorted as strings; ``spans`` the hit runs
    (start, end) in characters of the original text. A document is
    contaminated if at least one word in twenty is hit.

    NULL has no words, in documents and items. Hits of items without an id
    count, but have no entry in ``items``; rows with one id are one item.
    The items go to every task, in blocks of ``BLOCK_CHARS`` characters.
    """
    size = benchmark.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    items = benchmark.select(F.col(item_id).cast("string"), F.encode(F.col(item_text), "UTF-8"))
    added = "n_words long, _hit{0} array<int>, _items{0} array<string>, _spans{0} array<struct<start: int, end: int>>"
    for n in range(blocks):
        block = [tuple(r) for r in items.where(F.pmod(F.xxhash64(*items.columns), F.lit(blocks)) == n).collect()]

        def start(block: list = block) -> Callable[[pa.Array], tuple]:
            automaton = _Automaton(((i, t and bytes(t)) for i, t in block), window)
            return lambda column: tuple(zip(*map(automaton.scan, utf8(column)))) or ([],) * 4

        docs = add_columns(docs, text, added.format(n), start)
        if blocks > 1:
            docs = stored(docs)
    union = lambda name: F.array_sort(F.array_distinct(F.flatten(F.array(*[f"_{name}{n}" for n in range(blocks)]))))
    made = {"n_hit": F.size(union("hit")).cast("long"), "items": union("items"), "spans": union("spans")}
    docs = docs.withColumns(made).drop(*[f"_{c}{n}" for c in ("hit", "items", "spans") for n in range(blocks)])
    return docs.withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))
