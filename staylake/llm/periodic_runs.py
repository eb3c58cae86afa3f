"""Passages that repeat the same words over and over, such as looped boilerplate or stuck generators.

A run is a stretch of words with a period: words that many places apart are
the same. Runs are found on a grid. For a period p, each run of several periods
covers a multiple of p near its start, so it is enough to ask at multiples how long
the text goes on like itself p words later; over all p that makes n (1 + 1/2 + 1/3 ...)
questions for n words. A sorted sample of the suffixes answers each one at once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylake.llm.rows import add_columns, utf8

# Places whose remainder by SPAN is in COVER are sampled. Every difference of places is one of two
# remainders in it, so any two places reach samples after the same few words.
SPAN = 13
COVER = np.array([0, 1, 3, 9])
# By the remainders of two places: how many words further both are samples.
_SAMPLED = np.isin(np.arange(SPAN), COVER)
_AHEAD = (np.arange(SPAN)[:, None] + np.arange(SPAN)) % SPAN
SHIFT = (_SAMPLED[_AHEAD][:, None] & _SAMPLED[_AHEAD][None]).argmax(axis=2)


class CommonExtensions:
    """How long a sequence goes on alike from two places. Its last SPAN values must each occur once."""

    def __init__(self, words: np.ndarray):
        self.words = words
        places = np.arange(len(words) - SPAN + 1)
        self.places = places[_SAMPLED[places % SPAN]]

    @cached_property
    def _ranks(self) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first SPAN words, then by twice as many each time, until all differ."""
        windows = np.lib.stride_tricks.sliding_window_view(self.words.astype(">u4"), SPAN)[self.places]
        ranks = [np.unique(np.ascontiguousarray(windows).view(f"V{4 * SPAN}").ravel(), return_inverse=True)[1].ravel()]
        step = len(COVER)
        while ranks[-1].max() + 1 < len(self.places):
            following = np.zeros_like(ranks[-1])
            following[:-step] = ranks[-1][step:] + 1
            ranks.append(np.unique(ranks[-1] * (len(self.places) + 1) + following, return_inverse=True)[1].ravel())
            step *= 2
        return ranks

    @cached_property
    def _least_common(self) -> list[np.ndarray]:
        """Common words of neighbours in the order of suffixes, and the least of each 2, 4, 8 ... in a row."""
        order = np.argsort(self._ranks[-1])
        one, other = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(one), np.int64)
        for level in reversed(range(len(self._ranks))):
            ranks = np.append(self._ranks[level], [-1, -2])
            same = ranks[np.minimum(one, len(ranks) - 2)] == ranks[np.minimum(other, len(ranks) - 1)]
            common[same] += SPAN << level
            one[same] += len(COVER) << level
            other[same] += len(COVER) << level
        going = np.arange(len(common))
        while len(going):
            a, b = (self.places[order[going + k]] + common[going] for k in (0, 1))
            going = going[self.words[a] == self.words[b]]
            common[going] += 1
        table = [common]
        while 2 << (len(table) - 1) <= len(common):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """The number of equal words from each place in ``one`` and the place beside it in ``other``; the two must differ."""
        shift = SHIFT[one % SPAN, other % SPAN]
        common = np.zeros(len(one), np.int64)
        going = np.arange(len(one))
        for k in range(int(shift.max(initial=0))):
            going = going[(shift[going] <= k) | (self.words[one[going] + common[going]] == self.words[other[going] + common[going]])]
            common[going] += shift[going] > k
        if len(going):
            sample = lambda place: self._ranks[-1][place // SPAN * len(COVER) + np.searchsorted(COVER, place % SPAN)]
            first, last = (sample(p[going] + shift[going]) for p in (one, other))
            first, last = np.minimum(first, last), np.maximum(first, last)
            level = np.frexp(last - first)[1] - 1
            for n in np.unique(level):
                at = level == n
                least = self._least_common[n]
                common[going[at]] += np.minimum(least[first[at]], least[last[at] - (1 << n)])
        return common


def _runs(words: np.ndarray, lengths: np.ndarray, least_length: int, exponent: int) -> np.ndarray:
    """(start, length, period) of the runs in several texts, the longest first, which stand one after the other.

    A value that occurs once stands between texts.
    """
    ends = np.cumsum(lengths + 1)
    found = [np.empty((2, 0), np.int64)]
    for period in range(1, int(lengths.max(initial=0)) // exponent + 1):
        texts = np.searchsorted(-lengths, -max(least_length, exponent * period), "right")
        end = int(ends[texts - 1]) if texts else 0
        places = np.flatnonzero(words[: max(0, end - period) : period] == words[period:end:period]) * period
        if len(places):
            found.append(np.stack([places, np.full(len(places), period)]))
    places, periods = np.concatenate(found, axis=1)
    alike = np.maximum(least_length, exponent * periods) - 2 * periods + 1  # from the first multiple in a run on
    for k in (1, 2):
        going = (alike <= k) | (words[places + k] == words[np.minimum(places + periods + k, len(words) - 1)])
        places, periods, alike = places[going], periods[going], alike[going]
    extension = CommonExtensions(words)
    common = extension(places, places + periods)
    going = common >= alike
    going[going] &= (places[going] < periods[going]) | (extension(np.maximum(places - periods, 0)[going], np.maximum(places, periods)[going]) < periods[going])
    places, periods, common = places[going], periods[going], common[going]
    # How far a run reaches back: its words before the multiple go on alike up to there.
    low, high = np.zeros_like(places), np.minimum(periods - 1, places)
    while (low < high).any():
        middle = (low + high + 1) // 2
        reached = extension(places - middle, places - middle + periods) >= middle
        low, high = np.where(reached, middle, low), np.where(reached, high, middle - 1)
    runs = np.stack([places - low, low + periods + common, periods], axis=1)
    runs = runs[runs[:, 1] >= np.maximum(least_length, exponent * periods)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of the smallest period gives the same stretch again.
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[fresh]


def find_runs(texts: list[bytes | None], least_length: int, exponent: int) -> tuple[list[int], list[np.ndarray], list[bytes]]:
    """For each text its number of words, its runs by start and period, and the text with one period of each run."""
    split = [(t or b"").split() for t in texts]
    order = sorted(range(len(split)), key=lambda i: -len(split[i]))
    lengths = np.array([len(split[i]) for i in order], np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    numbers: dict[bytes, int] = {}
    words = np.full(starts[-1] + SPAN, -1, np.int64)
    for i, start in zip(order, starts.tolist()):
        words[start : start + len(split[i])] = [numbers.setdefault(w, len(numbers)) for w in split[i]]
    between = words < 0
    words[between] = len(numbers) + np.arange(between.sum())
    runs = _runs(words, lengths, least_length, exponent)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    again = np.zeros(len(words) + 1, np.int64)
    np.add.at(again, runs[:, 0] + runs[:, 2], 1)
    np.add.at(again, runs[:, 0] + runs[:, 1], -1)
    once = np.cumsum(again) == 0
    bounds = np.searchsorted(runs[:, 0], starts)
    found: list = [None] * len(split)
    for n, i in enumerate(order):
        own = runs[bounds[n] : bounds[n + 1]] - [starts[n], 0, 0]
        kept = compress(split[i], once[starts[n] : starts[n + 1]].tolist()) if len(own) else split[i]
        found[i] = (len(split[i]), own, b" ".join(kept))
    return tuple(map(list, zip(*found))) if found else ([], [], [])


def add_runs(docs: DataFrame, text: str = "text", least_length: int = 6, exponent: int = 4) -> DataFrame:
    """Adds ``n_words``, ``runs`` and ``collapsed`` to every row.

    Words are what white space separates; NULL has none. A run is a stretch of words whose smallest period fits
    in ``exponent`` times or more, of ``least_length`` words at least, and which no neighbouring word extends. ``runs`` has
    (start, length, period) of each, in words counted from 0, by start and period. ``collapsed`` has the
    text's words, joined by one space, without those that a run repeats after its first period. Columns of these names are replaced.
    ``exponent`` must be 4 or more.
    """
    if exponent < 4:
        raise ValueError("exponent must be 4 or more")
    fields = "start long, length long, period long"

    def work(column: pa.Array) -> tuple:
        n_words, runs, collapsed = find_runs(utf8(column), least_length, exponent)
        rows = np.concatenate(runs).astype(np.int64) if runs else np.empty((0, 3), np.int64)
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
        columns = [pa.array(rows[:, k]) for k in range(3)]
        structs = pa.StructArray.from_arrays(columns, names=["start", "length", "period"])
        return n_words, pa.ListArray.from_arrays(pa.array(offsets), structs), pa.array(collapsed, pa.binary()).cast(pa.string())

    def start() -> Callable[[pa.Array], tuple]:
        return work

    return add_columns(docs, text, f"n_words long, runs array<struct<{fields.replace(' ', ':').replace(',:', ',')}>>, collapsed string", start)
