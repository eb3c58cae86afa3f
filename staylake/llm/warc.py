"""Web archives of Zstandard-compressed WARC records, written and read by Spark.

An archive starts with a skippable frame that holds the dictionary; every
record is a frame of its own. Spark's text writer puts each archive into a file,
so archives can lie in any store that Spark writes to. Its line separator is
an empty skippable frame, which readers of the format pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.rows import parts

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode()
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
# Revisits are worth their header only from this size on.
LEAST_REVISITED = 1000
DICTIONARY_BYTES = 64_000
# Archives are written and read whole by one task. One ends with the record that brings it to this size.
ARCHIVE_BYTES = 64_000_000
RECORD = "uri string, record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


class BadArchive(ValueError):
    """An archive breaks its format; the message says where."""


def train_dictionary(pages: DataFrame, html: str = "html", sample: int = 400, chars: int = 20_000) -> bytes:
    """A dictionary from about ``sample`` pages chosen by hash, of each up to ``chars`` characters. Empty if they are too few."""
    share = 1 + pages.count() // sample
    some = pages.where((F.length(html) > 0) & (F.pmod(F.xxhash64(*pages.columns), F.lit(share)) == 0))
    texts = sorted(r[0].encode() for r in some.select(F.substring(html, 1, chars)).limit(4 * sample).collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(uri: str, record_id: str, refers_to: str | None, payload: bytes, date: str) -> bytes:
    """One record. A revisit has the response's HTTP header, length included, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, path: str, dictionary: bytes, date: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Writes each partition of ``records`` (uri, record_id, refers_to, payload) to archives of about ``archive_bytes`` at most.

    The payload is binary, NULL counts as empty. A row with ``refers_to``, another row's record_id,
    becomes a revisit of it. ``date`` is the records' WARC-Date.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_dictionary = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        compressor = zstandard.ZstdCompressor(write_checksum=True, write_content_size=True, **with_dictionary)
        opening = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
        whole = lambda frames: pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], names=["archive"])
        frames, size = [opening], 0
        for batch in batches:
            for part in parts(batch, 3):
                for row in zip(*(c.to_pylist() for c in part.columns)):
                    frames.append(compressor.compress(_record(*row, date)))
                    size += len(frames[-1])
                    if size >= archive_bytes:
                        yield whole(frames)
                        frames, size = [opening], 0
        if size:
            yield whole(frames)

    columns = [F.coalesce(F.col(c), F.lit("")) for c in ("uri", "record_id")]
    rows = records.select(*columns, "refers_to", F.coalesce("payload", F.lit(b"")))
    archives = rows.toDF("uri", "record_id", "refers_to", "payload").mapInArrow(run, "archive binary")
    archives.select(F.col("archive").cast("string")).write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 1).text(path)


def _frames(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, decoded frame by frame."""
    at, decoder = 0, zstandard.ZstdDecompressor()
    view = memoryview(archive)
    while at < len(archive):
        if len(archive) - at < 8:
            raise BadArchive(f"cut off at byte {at}")
        magic, size = struct.unpack_from("<II", archive, at)
        if magic in SKIPPABLE:
            content = archive[at + 8 : at + 8 + size]
            if len(content) < size:
                raise BadArchive(f"skippable frame cut off at byte {at}")
            if at == 0 and magic == DICTIONARY_MAGIC and content:
                packed = content.startswith(FRAME_MAGIC)
                content = zstandard.ZstdDecompressor().decompress(content, max_output_size=1 << 27) if packed else content
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        frame = decoder.decompressobj()
        pieces = []
        try:
            while not frame.eof and at < len(archive):
                piece = view[at : at + (1 << 16)]
                pieces.append(frame.decompress(piece))
                at += len(piece) - len(frame.unused_data)
        except zstandard.ZstdError as error:
            raise BadArchive(f"bad frame before byte {at}: {error}") from error
        if not frame.eof:
            raise BadArchive("last frame cut off")
        yield b"".join(pieces)


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parse(record: bytes) -> tuple | None:
    """A response's or revisit's columns, after checks of version, lengths and digests; None for other types."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    fields = _fields(lines)
    if not found or not version.startswith(b"WARC/1.") or not fields.get("content-length", "").isdigit():
        raise BadArchive(f"no WARC header: {record[:40]!r}")
    size = int(fields["content-length"])
    block = rest[:size]
    if len(block) != size or rest[size:] != b"\r\n\r\n":
        raise BadArchive(f"{fields.get('warc-record-id')}: Content-Length is {size}, the record has {len(rest) - 4} bytes")
    if (said := fields.get("warc-block-digest", "")).startswith("sha1:") and said != _digest(block):
        raise BadArchive(f"{fields.get('warc-record-id')}: the block's digest doesn't match")
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = block.partition(b"\r\n\r\n")
    length = _fields(http.split(b"\r\n")[1:]).get("content-length", "")
    digest = fields.get("warc-payload-digest", "")
    if kind == "response":
        if length and int(length) != len(payload) or digest.startswith("sha1:") and digest != _digest(payload):
            raise BadArchive(f"{fields.get('warc-record-id')}: the payload's length or digest doesn't match")
        length, digest = str(len(payload)), _digest(payload)
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    sha1 = base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") else None
    content = payload if kind == "response" else None
    return fields.get("warc-target-uri"), bare("warc-record-id"), kind, bare("warc-refers-to"), int(length) if length else None, sha1, content


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The responses and revisits of the archives in a folder; other records are passed over.

    A revisit has the length and SHA-1 of the payload that it stands for, and
    no payload. An archive that breaks the format fails the job. Archives are
    read whole, one after another in a task; without ``payload`` only the
    records' description is kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for record in _frames(archive.as_py()):
                    row = _parse(record)
                    if row is None:
                        continue
                    rows.append(row if payload else (*row[:-1], None))
                    held += len(record)
                    if held > 8_000_000:
                        yield table(rows)
                        rows, held = [], 0
                if rows:
                    yield table(rows)

    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    names = [c.split()[0] for c in RECORD.split(", ")]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    archives = spark.read.format("binaryFile").load(path).select("content")
    return archives.mapInArrow(run, RECORD)
