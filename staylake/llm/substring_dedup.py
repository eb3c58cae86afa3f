"""Removal of long passages that occur earlier in a corpus, by recompression.

Recompression names pairs of neighbouring symbols again and again, by rules
that look at the symbols alone. Equal passages so get equal symbols, up to a
few words at their ends. Long symbols that occur once in the corpus rule out
most windows; the windows left are compared by two hashes of their
words, of 96 bits together. Counting symbols and finding first occurrences are Spark aggregations.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.rows import parts, utf8

MIX = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)
OTHER_STEP = np.uint64(0xA0761D6478BD642F)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * STEP
    return x ^ (x >> np.uint64(29))


class _Words(NamedTuple):
    """The words of some texts in a row, with one separator before the first text and one after each."""

    names: np.ndarray
    starts: np.ndarray  # where each text's words start
    counts: np.ndarray


def _read(texts: list[bytes | None]) -> tuple[_Words, list[list[bytes]]]:
    split = [(t or b"").split() for t in texts]
    counts = np.array([len(w) for w in split], np.int64)
    starts = np.cumsum(counts + 1) - counts
    names = np.zeros(int(counts.sum()) + len(split) + 1, np.uint64)
    inside = np.ones(len(names), bool)
    inside[0] = inside[starts + counts] = False
    names[inside] = np.fromiter((xxhash.xxh64_intdigest(w) for words in split for w in words), np.uint64, int(counts.sum()))
    return _Words(names, starts, counts), split


def _symbols(words: _Words, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols after some rounds: names, and the words [low, high) that each depends on.

    In each round a name's hash makes a symbol a left or a right one, and a
    left one joins with a right one that follows it. What a symbol depends on
    at most doubles: itself, and the neighbour that it might have joined.
    Runs of one word stay single symbols, as the length of a run that leaves
    a window would change the names inside it.
    """
    names = words.names
    low = np.arange(len(names))
    high = low + 1
    ends = np.zeros(len(names), bool)
    ends[0] = ends[words.starts + words.counts] = True
    salts = np.arange(1, rounds + 1, dtype=np.uint64) * MIX
    for n in range(rounds):
        left = (_mix(names + salts[n]) >> np.uint64(63)).astype(bool)
        right = ~left & ~ends
        left &= ~ends
        joins = left[:-1] & right[1:]
        first, second = np.append(joins, False), np.insert(joins, 0, False)
        after = np.append(high[1:], high[-1])
        before = np.insert(low[:-1], 0, low[0])
        named = names.copy()
        named[first] = _mix(names[first] * STEP + names[np.flatnonzero(first) + 1] + np.uint64(n + 1))
        low, high = np.where(right, before, low), np.where(left, after, high)
        names, low, high, ends = named[~second], low[~second], high[~second], ends[~second]
    # Named anew by all the words that they depend on, so that few are equal by chance.
    powers = np.cumprod(np.full(len(words.names) + 1, STEP))
    inverse = np.cumprod(np.full(len(words.names) + 1, np.uint64(pow(int(STEP), -1, 2**64))))
    sums = np.concatenate([powers[:1] * 0, np.cumsum(words.names * powers[:-1])])
    return _mix((sums[high] - sums[low]) * inverse[low]), low, high


def _anchors(words: _Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window: its start, its anchor's name and whether the anchor is another one than before.

    The anchor is the symbol that depends on most words among those that
    depend on no word outside the window; names decide ties. Windows of equal
    words so have equal anchors, wherever they stand.
    """
    rounds = max(0, (window // 2).bit_length() - 1)
    names, low, high = _symbols(words, rounds)
    starts = np.concatenate([np.arange(s, s + c - window + 1) for s, c in zip(words.starts, words.counts)] or [[]]).astype(np.int64)
    if not len(starts):
        return starts, names[:0], np.zeros(0, bool)
    order = np.lexsort((names, low - high))
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    best = [rank]
    for k in range((window).bit_length() - 1):
        previous = best[-1]
        shifted = np.append(previous[1 << k :], np.full(min(1 << k, len(rank)), len(rank), np.int32))
        best.append(np.minimum(previous, shifted))
    first = np.searchsorted(low, starts, "left")
    last = np.searchsorted(high, starts + window, "right")
    level = np.frexp(last - first)[1] - 1
    table = np.stack(best)
    chosen = order[np.minimum(table[level, first], table[level, last - (1 << level)])]
    return starts, names[chosen], np.insert(chosen[1:] != chosen[:-1], 0, True)


def _hashes(names: np.ndarray, window: int, factor: np.uint64) -> np.ndarray:
    """A polynomial hash of each ``window`` names in a row, put together from runs of 1, 2, 4 and so on."""
    run, size, factor = names, 1, np.array([factor])  # arrays wrap around without a warning
    total, covered = None, 0
    while window - covered:
        if window & size:
            total = run if total is None else total[: -size or None] * factor + run[covered:]
            covered += size
        run, factor, size = run[:-size] * factor + run[size:], factor * factor, 2 * size
    return total


def _rows_of(words: _Words, starts: np.ndarray) -> np.ndarray:
    """The text that each word position lies in."""
    return np.searchsorted(words.starts, starts, "right") - 1


def _anchor_rows(part: pa.RecordBatch, window: int) -> dict[str, pa.Array]:
    """(id, anchor) for each place that is the anchor of a window."""
    words, _ = _read(utf8(part.column("text")))
    starts, anchors, new = _anchors(words, window)
    ids = part.column("id").take(pa.array(_rows_of(words, starts[new])))
    return {"id": ids, "anchor": pa.array(anchors[new].view(np.int64))}


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column as unsigned numbers, and the row of each."""
    rows = np.repeat(np.arange(len(column)), pc.fill_null(pc.list_value_length(column), 0))
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), rows


def _candidates(part: pa.RecordBatch, window: int) -> tuple[_Words, np.ndarray, np.ndarray, np.ndarray]:
    """Windows whose anchor occurs more than once in the corpus: their starts, texts and hashes."""
    words, _ = _read(utf8(part.column("text")))
    starts, anchors, _ = _anchors(words, window)
    found = starts[~np.isin(anchors, _flat(part.column("alone"))[0])]
    if not len(found):
        return words, found, found, words.names[:0]
    return words, found, _rows_of(words, found), _hashes(words.names, window, MIX)[found]


def _window_rows(part: pa.RecordBatch, window: int) -> dict[str, pa.Array]:
    """(id, hash, other_hash) for each window that may occur twice."""
    words, starts, rows, hashes = _candidates(part, window)
    other = _hashes(_mix(words.names), window, STEP)[starts] if len(starts) else hashes
    ids = part.column("id").take(pa.array(rows))
    return {"id": ids, "hash": pa.array(hashes.view(np.int64)), "other_hash": pa.array((other >> np.uint64(32)).astype(np.uint32).view(np.int32))}


def _without(text: bytes, removed: np.ndarray) -> bytes:
    """The text without some of its words; what is left on either side of them meets at a line break."""
    spans = [m.span() for m in re.finditer(rb"[^ \t-\r]+", text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[1], removed, [1]]))).tolist()
    return b"\n".join(text[spans[a][0] : spans[b - 1][1]] for a, b in zip(edges[::2], edges[1::2]))


def _cleaned(part: pa.RecordBatch, window: int) -> dict[str, pa.Array]:
    """The rows with words removed: windows that may occur twice, but for the first in the document that has them first."""
    words, starts, rows, hashes = _candidates(part, window)
    first, first_rows = _flat(part.column("first"))
    own = _mix(hashes + rows.astype(np.uint64) * MIX)
    stays = np.isin(own, _mix(first + first_rows.astype(np.uint64) * MIX))
    earliest = np.zeros(len(own), bool)
    earliest[np.unique(own, return_index=True)[1]] = True
    gone = starts[~(stays & earliest)]
    size = len(words.names) + 1
    removed = (np.cumsum(np.bincount(gone, minlength=size) - np.bincount(gone + window, minlength=size)) > 0).astype(np.int8)
    counts = np.add.reduceat(removed, words.starts, dtype=np.int64)
    texts = utf8(part.column("text"))
    for i in np.flatnonzero(counts):
        texts[i] = _without(texts[i], removed[words.starts[i] : words.starts[i] + words.counts[i]])
    made = {c: part.column(c) for c in part.schema.names if c not in ("alone", "first")}
    made["text"] = pa.array(texts, pa.binary()).cast(part.schema.field("text").type)
    return made | {"n_words": pa.array(words.counts), "n_removed": pa.array(counts)}


def _mapped(df: DataFrame, work: Callable[[pa.RecordBatch, int], dict[str, pa.Array]], window: int, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, batch.schema.get_field_index("text")):
                yield pa.RecordBatch.from_pydict(work(part, window))

    return df.mapInArrow(run, schema)


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 20) -> DataFrame:
    """Takes from ``text`` what occurs earlier in the corpus; adds ``n_words`` and ``n_removed``.

    A window is ``window`` consecutive words of one text; words are what white
    space separates. Each word goes that a window covers whose words also
    start earlier: in a document with a smaller id, or further up in the same
    one. Windows are compared as the texts came in, not as they are cleaned.
    A text that loses nothing stays as it is; elsewhere a line break takes the
    place of what went.

    A NULL text has no words. Rows with equal ids count as copies of one
    document, of which none is earlier; NULL ids come last, as one document.
    """
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    plain = {doc_id: "id", text: "text"} | {c: f"c{i}" for i, c in enumerate(names) if c not in (doc_id, text)}
    rows = docs.select(*[F.col(f"`{c}`").alias(plain[c]) for c in names])
    id_type = rows.schema["id"].dataType.simpleString()

    anchors = _mapped(rows.select("id", "text"), _anchor_rows, window, f"id {id_type}, anchor long")
    once = anchors.groupBy("anchor").agg(F.min("id").alias("id"), F.count("*").alias("n")).where("n = 1")
    alone = once.groupBy(F.col("id").alias("alone_id")).agg(F.collect_list("anchor").alias("alone"))
    marked = rows.join(alone, F.col("id").eqNullSafe(F.col("alone_id")), "left").drop("alone_id")

    windows = _mapped(marked, _window_rows, window, f"id {id_type}, hash long, other_hash int")
    least = windows.groupBy("hash", "other_hash").agg(F.min("id").alias("first_id"))
    firsts = least.groupBy("first_id").agg(F.collect_list("hash").alias("first"))
    both = marked.join(firsts, F.col("id").eqNullSafe(F.col("first_id")), "left").drop("first_id")

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    cleaned = _mapped(both, _cleaned, window, f"{schema}, n_words long, n_removed long")
    return cleaned.toDF(*names, "n_words", "n_removed")
