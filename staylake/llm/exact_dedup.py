"""Documents with equal texts, found by recipes of content-defined chunks.

A text is cut where its content says so, so equal texts have equal chunks.
Each different chunk is moved and compared once, which proves that its short
identifier stands for it alone; documents are then compared by their ordered
lists of identifiers, and their texts stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.rows import add_columns, parts, stored, utf8

# Bytes of a chunk. A text of up to LEAST is one chunk; cuts are one in MEAN places beyond that.
LEAST, MEAN, MOST = 2048, 4096, 32_768
# A random number for each byte value; a place's hash covers the last 32 bytes, the nearest counting most.
GEAR = np.random.default_rng(11).integers(0, 2**32, 256, np.uint32)
ID_BYTES = 16


def normalised(text: bytes | None) -> bytes:
    """The text with each run of white space as one space; NULL is an empty text."""
    if not text:
        return b""
    edges = [b" " if edge.isspace() else b"" for edge in (text[:1], text[-1:])]
    joined = b" ".join(text.split())
    return joined.join(edges) if joined else b" "


def cut(text: bytes) -> list[bytes]:
    """The chunks of a text in order; where they end depends on the bytes before and not on the place."""
    if len(text) <= LEAST:
        return [text] if text else []
    hashes = GEAR[np.frombuffer(text, np.uint8)]
    for width in (1, 2, 4, 8, 16):
        hashes[width:] += hashes[:-width] << np.uint32(width)
    ends = np.flatnonzero(hashes >> np.uint32(20) == 0) + 1  # one in MEAN
    chunks, start = [], 0
    while start < len(text):
        following = int(np.searchsorted(ends, start + LEAST))
        end = min(int(ends[following]) if following < len(ends) else len(text), start + MOST, len(text))
        chunks.append(text[start:end])
        start = end
    return chunks


def _name(chunk: bytes, size: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=size).digest()


def _chunks(docs: DataFrame, text: str, size: int) -> DataFrame:
    """(name, chunk) for every chunk of every text, once for each part of a table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, 0):
                chunks = list({c for t in set(utf8(part.column(0))) for c in cut(normalised(t))})
                names = pa.array([_name(c, size) for c in chunks], pa.binary())
                yield pa.RecordBatch.from_arrays([names, pa.array(chunks, pa.binary())], names=["name", "chunk"])

    return docs.select(text).mapInArrow(run, "name binary, chunk binary")


def _clashes(docs: DataFrame, text: str, size: int) -> int:
    """How many names stand for several different chunks."""
    different = _chunks(docs, text, size).distinct()
    return different.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").count()


def add_recipes(docs: DataFrame, text: str = "text", id_bytes: int = ID_BYTES) -> DataFrame:
    """Replaces ``text`` by ``recipe`` (binary): the identifiers of its chunks in order.

    Recipes are equal exactly if texts are, up to runs of white space. All
    chunks of all texts are compared first; should an identifier stand for
    two of them, identifiers get twice as long, up to 64 bytes.
    """
    while _clashes(docs, text, id_bytes):
        if id_bytes >= 64:
            raise ValueError("different chunks have equal identifiers of 64 bytes")
        id_bytes = min(64, 2 * id_bytes)

    def start() -> Callable[[pa.Array], tuple]:
        return lambda column: ([b"".join(_name(c, id_bytes) for c in cut(normalised(t))) for t in utf8(column)],)

    return add_columns(docs, text, "recipe binary", start, keep_source=False)


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", id_bytes: int = ID_BYTES) -> DataFrame:
    """Replaces ``text`` by what tells copies apart; every row stays.

    ``keep_id`` is the smallest id among the rows with an equal text,
    ``group_size`` their number, and ``kept`` is true for one row of them, with that
    id. Texts are equal if they are after replacing each run of white space by
    one space; NULL is an empty text. NULL ids come last. Of repeated rows one
    is kept. Columns named like new ones are replaced.
    """
    names = [c for c in docs.columns if c not in (text, "keep_id", "group_size", "kept")]
    own = {c: f"c{i}" for i, c in enumerate(names)}
    plain = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in own.items()], F.col(f"`{text}`").alias("text"))
    rows = stored(add_recipes(plain, id_bytes=id_bytes).withColumn("number", F.monotonically_increasing_id()))
    place = F.struct(F.col(own[doc_id]).isNull().alias("last"), F.col(own[doc_id]).alias("id"), "number")
    groups = stored(rows.groupBy("recipe").agg(F.min(place).alias("first"), F.count("*").alias("group_size")))
    marked = rows.join(groups, "recipe")
    kept = F.col("number") == F.col("first.number")
    return marked.select(
        *[F.col(n).alias(c) for c, n in own.items()], F.col("first.id").alias("keep_id"), "group_size", kept.alias("kept")
    )
