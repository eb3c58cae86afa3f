"""Byte-pair encoding and decoding with a public tokenizer's vocabulary."""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.rows import add_columns

KEPT_WORDS = 250_000  # encoded words that a task remembers, and as many pieces of text between spaces


def _byte_letters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else one from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


class _Seen(dict):
    """The ids of texts that came before, as 32-bit numbers; others are worked out. Emptied once it is full."""

    def __init__(self, work: Callable[[str], bytes]):
        super().__init__()
        self.work = work

    def __missing__(self, word: str) -> bytes:
        ids = self.work(word)
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids


class WordTokenizer:
    """A tokenizer file's normaliser, word pattern, merges and special tokens.

    Reads files of the tokenizers library whose words end in a suffix: texts
    are composed (NFC) and lowered, white space is dropped, and each word is
    merged on its own.
    """

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.tokens = [tokens.get(i, "") for i in range(max(tokens) + 1)]
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.cuts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.letters = _byte_letters()
        self.seen_words = _Seen(self.word)
        self.seen = _Seen(self.piece)

    def merge(self, symbols: list[str]) -> list[str]:
        """Joins adjacent symbols, always the leftmost pair of the lowest rank, until no pair has a rank.

        A segment tree holds the rank of the pair that starts at each symbol,
        together with its place: the root is the pair to join next. A join
        changes three leaves, so it takes logarithmic time.
        """
        n = len(symbols)
        size = 1 << (n - 1).bit_length()
        none = len(self.ranks) * size
        rank = self.ranks.get
        tree = [none] * (2 * size)
        for i in range(n - 1):
            if (r := rank((symbols[i], symbols[i + 1]))) is not None:
                tree[size + i] = r * size + i
        for i in range(size - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (least := tree[1]) < none:
            i = least % size
            j = after[i]
            symbols[i] += symbols[j]
            symbols[j] = ""
            k = after[i] = after[j]
            if k < n:
                before[k] = i
            tree[size + j] = none
            r = rank((symbols[i], symbols[k])) if k < n else None
            tree[size + i] = none if r is None else r * size + i
            changed = [size + j, size + i]
            if (h := before[i]) >= 0:
                r = rank((symbols[h], symbols[i]))
                tree[size + h] = none if r is None else r * size + h
                changed.append(size + h)
            for at in changed:
                while at > 1:
                    at >>= 1
                    a, b = tree[2 * at], tree[2 * at + 1]
                    if tree[at] == (least := a if a < b else b):
                        break
                    tree[at] = least
        return [s for s in symbols if s]

    def word(self, word: str) -> bytes:
        symbols = [self.letters[b] for b in word.encode()]
        symbols[-1] += self.suffix
        return array("i", [self.ids[s] for s in (self.merge(symbols) if len(symbols) > 1 else symbols)]).tobytes()

    def piece(self, piece: str) -> bytes:
        """The ids of what stands between two spaces."""
        return b"".join([self.seen_words[word] for word in self.words.findall(piece)])

    def encode(self, text: str) -> np.ndarray:
        out: list[bytes] = []
        for n, part in enumerate(self.cuts.split(text)):
            if n % 2:
                out.append(array("i", [self.special[part]]).tobytes())
                continue
            # One capital has two small forms, by its place in the word; tokenizers know only one.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            out += map(self.seen.__getitem__, part.replace("\n", " ").split(" "))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.tokens.__getitem__, ids))


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """A tokenizer file, from any store that Spark reads or a local path of the driver."""
    return spark.read.text(path if "://" in path else f"file://{path}", wholetext=True).first()[0]


def encode(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Adds ``ids``, the token ids of each whole text. NULL counts as empty.

    ``tokenizer`` is the content of a tokenizer file.
    """

    def start() -> Callable[[pa.Array], tuple]:
        encoder = WordTokenizer(tokenizer)

        def work(column: pa.Array) -> tuple:
            ids = [encoder.encode(t or "") for t in column.to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return (pa.ListArray.from_arrays(ends, np.concatenate(ids)),)

        return work

    return add_columns(docs, text, "ids array<int>", start)


def decode(docs: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """Adds ``decoded``, the tokens of ``ids`` joined by spaces, as files without a decoder give. NULL gives an empty text."""

    def start() -> Callable[[pa.Array], tuple]:
        decoder = WordTokenizer(tokenizer)

        def work(column: pa.Array) -> tuple:
            flat = column.flatten().to_numpy(zero_copy_only=False).tolist()
            ends = np.cumsum(pc.fill_null(pc.list_value_length(column), 0)).tolist()
            return ([decoder.decode(flat[a:b]) for a, b in zip([0, *ends], ends)],)

        return work

    return add_columns(docs, ids, "decoded string", start)


def token_digest(ids: str) -> Column:
    """SHA-256 of decimal ids joined by spaces, in lower-case hex."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), " "), 256)
