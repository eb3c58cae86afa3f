"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.components import connected_components
from staylake.llm.rows import add_columns, stored, utf8

SEED = 42
# The first reference fingerprint. Every other one differs from it in one byte, by one of the patterns.
PIVOT = 0x1B873593CC9E2D51
PATTERNS = (0x0F, 0x33, 0x55, 0xFF)


def _fingerprint(text: bytes | None, size: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= size:
        hashes = np.array([xxhash.xxh64_intdigest(joined, SEED)], np.uint64)
    else:
        ends = np.cumsum([len(w) + 1 for w in words]).tolist()
        starts = [0, *ends]
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[size - 1 :])), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view(np.int64)[0])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3, keep_text: bool = True) -> DataFrame:
    """Adds ``fingerprint`` (long), the 64-bit SimHash of each whole text.

    A-Z are lowered, words are what white space separates, and every shingle
    of ``shingle_words`` words counts as often as it occurs; a shorter text is
    one shingle. A bit is set if it is set in over half of the shingles'
    XXH64 hashes. NULL and texts without words get 0.
    """

    def start() -> Callable[[pa.Array], tuple]:
        return lambda column: ([_fingerprint(t, shingle_words) for t in utf8(column)],)

    return add_columns(docs, text, "fingerprint long", start, keep_text)


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def _distance(fingerprint: str, pivot: int) -> Column:
    return F.bit_count(F.col(fingerprint).bitwiseXOR(F.lit(_signed(pivot)).cast("long")))


def _pivots(byte: int) -> list[int]:
    return [PIVOT ^ (p << 8 * byte) for p in PATTERNS]


def _links(table: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of fingerprints that differ in at most ``max_bits`` bits.

    ``table`` has each fingerprint once, with its distances to the pivots that
    differ in byte n as ``near_n``. Two fingerprints within ``max_bits`` bits
    agree in all but that many bytes, and so in the distances of these bytes'
    pivots: for each choice of bytes to leave out, pairs that agree in the
    others meet. A pair whose distances to any pivot differ by over
    ``max_bits`` can't be near (triangle inequality); the rest is compared bit by bit.
    """
    keys = [
        F.xxhash64(F.lit(n), *[f"near_{i}" for i in range(8) if i not in out])
        for n, out in enumerate(combinations(range(8), max_bits))
    ]
    met = table.select(F.col("fingerprint").alias("a"), F.explode(F.array(*keys)).alias("key"))
    pivots = [PIVOT, *(p for byte in range(8) for p in _pivots(byte))]
    near = reduce(
        Column.__and__, [F.abs(_distance("a", p) - _distance("b", p)) <= max_bits for p in pivots]
    )
    other = met.select(F.col("a").alias("b"), "key")
    same = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return met.join(other, "key").where((F.col("a") < F.col("b")) & near & same).select("a", "b")


def group_fingerprints(docs: DataFrame, doc_id: str = "doc_id", max_bits: int = 2) -> DataFrame:
    """(fingerprint, component_id, first_fingerprint), one row for each fingerprint of ``docs``.

    Fingerprints link at ``max_bits`` (at most 3) or fewer differing bits.
    component_id is the smallest id among all documents that links reach,
    first_fingerprint that document's fingerprint. NULL ids count only where
    a component has no other.
    """
    table = docs.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id"))
    near = [
        reduce(lambda key, p: key * 32 + _distance("fingerprint", p) - _distance("fingerprint", PIVOT) + 8, _pivots(n), F.lit(0))
        for n in range(8)
    ]
    table = stored(table.select("*", *[k.alias(f"near_{n}") for n, k in enumerate(near)]))
    roots = connected_components(_links(table, max_bits))
    rooted = table.join(roots, table["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    first = F.min(F.struct(F.col("first_id").isNull(), "first_id", "fingerprint")).alias("first")
    firsts = rooted.groupBy("root").agg(first)
    return stored(
        rooted.join(firsts, "root").select(
            "fingerprint",
            F.col("first.first_id").alias("component_id"),
            F.col("first.fingerprint").alias("first_fingerprint"),
        )
    )


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", max_bits: int = 2) -> DataFrame:
    """Adds ``component_id`` to documents that have a ``fingerprint``; rows stay as they are."""
    groups = group_fingerprints(docs.select(doc_id, "fingerprint"), doc_id, max_bits)
    return docs.drop("component_id").join(groups.drop("first_fingerprint"), "fingerprint")


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest id.

    Of repeated rows one stays. Columns are those of ``docs``; a column named
    ``fingerprint`` would be replaced and is therefore renamed meanwhile.
    """
    names = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])
    own_id, own_text = f"c{names.index(doc_id)}", f"c{names.index(text)}"
    marked = add_fingerprints(plain, own_text, shingle_words)
    groups = group_fingerprints(
        stored(add_fingerprints(plain.select(own_id, own_text), own_text, shingle_words, keep_text=False)), own_id, max_bits
    )
    # Rows meet on fingerprint and id: a group of very many copies is spread over all tasks.
    own = lambda column: {"no_id": F.col(column).isNull(), "id": F.coalesce(F.col(column).cast("string"), F.lit(""))}
    firsts = groups.where("fingerprint = first_fingerprint").withColumns(own("component_id"))
    meet = ["fingerprint", "no_id", "id"]
    kept = marked.withColumns(own(own_id)).join(firsts.select(*meet), meet)
    return kept.dropDuplicates(meet).select(*plain.columns).toDF(*names)
