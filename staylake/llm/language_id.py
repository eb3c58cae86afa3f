"""Language identification by a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.rows import add_columns, utf8

WINDOW = 256  # bytes that the network sees at once
WIDTHS = (2, 3, 4)  # bytes that a filter sees
FILTERS = 12  # of each width
AT_ONCE = 256  # windows in one batch
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Filters (place, byte, filter), and the dense layer on their largest answers."""

    languages: list[str]
    kernel: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def sample_labelled(docs: DataFrame, text: str, lang: str, per_language: int, chars: int = 600) -> list[tuple[str, bytes]]:
    """(language, piece of a text) for about ``per_language`` documents of each language, chosen by hash."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = known.groupBy(lang).count().collect()
    if not counts:
        return []
    shares = F.create_map(*[F.lit(x) for r in counts for x in (r[0], 1 + r[1] // per_language)])
    chosen = known.where(F.pmod(F.xxhash64(*docs.columns), shares[F.col(lang)]) == 0)
    place = F.pmod(F.xxhash64(text), F.greatest(F.lit(1), F.length(text) - chars)).cast("int") + 1
    return sorted((r[0], r[1].encode()) for r in chosen.select(lang, F.substring(text, place, F.lit(chars))).collect())


def train(sample: list[tuple[str, bytes]], steps: int = 800, batch: int = 128, rate: float = 0.01, seed: int = 7) -> LanguageModel:
    """Trains the network on random cuts of the sample's texts, from a few bytes to a whole window.

    Each language is drawn equally often, and A-Z count as a-z. Adam, with a rate that falls to zero.
    """
    languages = sorted({lang for lang, _ in sample})
    if not languages:
        return LanguageModel([], *[np.zeros((1, 1), np.float32)] * 3)
    texts = [[np.frombuffer(t.lower(), np.uint8) for lang, t in sample if lang == x] for x in languages]
    random = np.random.default_rng(seed)
    places, filters = max(WIDTHS), FILTERS * len(WIDTHS)
    used = np.repeat([[p < w for w in WIDTHS] for p in range(places)], FILTERS, axis=1)[:, None, :]
    kernel = random.normal(0, 0.3, (places, 256, filters)).astype(np.float32) * used
    kernel[:, 0] = 0  # padding
    weights = random.normal(0, 0.1, (filters, len(languages))).astype(np.float32)
    state = [[p, np.zeros_like(p), np.zeros_like(p)] for p in (kernel, weights, np.zeros(len(languages), np.float32))]
    for step in range(1, steps + 1):
        kernel, weights, bias = (s[0] for s in state)
        labels = random.integers(len(languages), size=batch)
        x = np.zeros((batch, WINDOW + places), np.uint8)
        for row, label in zip(x, labels):
            whole = texts[label][random.integers(len(texts[label]))]
            size = min(len(whole), int(2 ** random.uniform(3, np.log2(WINDOW))))
            at = random.integers(len(whole) - size + 1)
            row[:size] = whole[at : at + size]
        answers = sum(kernel[p][x[:, p : p + WINDOW]] for p in range(places))
        best = answers.argmax(axis=1)
        top = np.take_along_axis(answers, best[:, None], axis=1)[:, 0]
        error = _softmax(top @ weights + bias)
        error[np.arange(batch), labels] -= 1
        error /= batch
        back = error @ weights.T
        turn = np.zeros_like(kernel)
        each = np.broadcast_to(np.arange(filters), best.shape)
        for p in range(places):
            np.add.at(turn[p], (x[np.arange(batch)[:, None], best + p], each), back)
        turn *= used
        turn[:, 0] = 0
        for s, gradient in zip(state, (turn, top.T @ error, error.sum(axis=0))):
            s[1] = 0.9 * s[1] + 0.1 * gradient
            s[2] = 0.99 * s[2] + 0.01 * gradient**2
            moved = s[1] / (1 - 0.9**step) / (np.sqrt(s[2] / (1 - 0.99**step)) + 1e-6)
            s[0] = (s[0] - rate * (1 - step / steps) * moved).astype(np.float32)
    return LanguageModel(languages, *(s[0] for s in state))


class _Predictor:
    """Applies a model. The filters' answers to each pair of bytes are worked out beforehand."""

    def __init__(self, model: LanguageModel):
        self.model = model
        first, second, third, fourth = model.kernel
        pairs = lambda a, b: (a[:, None] + b[None]).reshape(65536, -1)
        self.start, self.end = pairs(first, second), pairs(third, fourth)

    def __call__(self, texts: list[bytes]) -> np.ndarray:
        """The probability of each language for each text: the mean over all its windows, by their length."""
        counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
        joined = b"".join(t.lower().ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
        windows = np.frombuffer(joined, np.uint8).reshape(-1, WINDOW)
        scores = np.concatenate([self.windows(windows[i : i + AT_ONCE]) for i in range(0, len(windows), AT_ONCE)])
        ends = np.cumsum(counts)
        sizes = np.full(len(windows), WINDOW, np.float64)
        sizes[ends - 1] = [len(t) - (n - 1) * WINDOW for t, n in zip(texts, counts.tolist())]
        return np.add.reduceat(scores * sizes[:, None], ends - counts) / np.add.reduceat(sizes, ends - counts)[:, None]

    def windows(self, x: np.ndarray) -> np.ndarray:
        x = np.pad(x, ((0, 0), (0, len(self.model.kernel)))).astype(np.uint16)
        pairs = x[:, :-1] << 8 | x[:, 1:]
        answers = self.start.take(pairs[:, :WINDOW], axis=0)
        answers += self.end.take(pairs[:, 2 : WINDOW + 2], axis=0)
        return _softmax(answers.max(axis=1) @ self.model.weights + self.model.bias)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1) to documents, from every byte of their texts.

    ``und`` with score 0 if a text is NULL or has no letter, or if the model
    was trained on no text.
    """

    def start() -> Callable[[pa.Array], tuple]:
        predict = _Predictor(model)

        def work(column: pa.Array) -> tuple:
            texts = utf8(column)
            scores = predict([t or b" " for t in texts])
            best = scores.argmax(axis=1)
            return [model.languages[i] for i in best], scores[np.arange(len(best)), best].clip(0, 1)

        return work

    nothing = ~F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) | F.lit(not model.languages)
    if model.languages:
        docs = add_columns(docs, text, "lang_pred string, score double", start)
    else:
        docs = docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    return docs.withColumns(
        {"lang_pred": F.when(nothing, UNKNOWN).otherwise(F.col("lang_pred")), "score": F.when(nothing, 0.0).otherwise(F.col("score"))}
    )
