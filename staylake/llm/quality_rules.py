"""Text quality: statistics of each document, and a decision list that labels teach.

Sequential covering learns the list. It grows a rule for poor documents, a
conjunction of thresholds, prunes it on rows that it didn't grow on, sets the
covered rows aside and starts again. The list becomes one Spark expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.rows import add_columns, utf8

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
CAPITALS = bytes(range(65, 91))
STATISTICS = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, n_capitals long"
# What rules test, as SQL: the number of words, and statistics for each unit of another one.
RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_words", "n_lines"),
)
MEASURES = {"words": "double(n_words)"} | {f"{a} / {b}": f"coalesce(try_divide(double({a}), {b}), 0D)" for a, b in RATIOS}


def _repeated(words: list[bytes]) -> int:
    """Words inside a run of three words that occurs at least twice."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)
    pairs = np.unique(ids[:-2] * len(seen) + ids[1:-1], return_inverse=True)[1]
    _, place, counts = np.unique(pairs * len(seen) + ids[2:], return_inverse=True, return_counts=True)
    twice = counts[place] > 1
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i : len(words) - 2 + i] |= twice
    return int(covered.sum())


def _statistics(text: bytes | None) -> tuple[int, ...]:
    text = text or b""
    words = text.split()
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    characters = len(text.decode(errors="replace")) - sum(text.count(b) for b in BLANKS)
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return len(words), characters, symbols, len(lines), len(lines) - len(set(lines)), _repeated(words), capitals


def add_statistics(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Adds counts over each whole text.

    Words are what white space separates. n_words and word_chars (characters
    in words); n_symbols, characters among # * $ % & | < >; n_lines and
    n_dup_lines, lines with a word, and those equal to an earlier line;
    n_repeat_words, words in a run of three that occurs twice or more;
    n_capitals, the letters A-Z. All are 0 for NULL.
    """

    def start() -> Callable[[pa.Array], tuple]:
        return lambda column: tuple(zip(*map(_statistics, utf8(column)))) or ([],) * 7

    return add_columns(docs, text, STATISTICS, start, keep_text)


class Condition(NamedTuple):
    """``measure > threshold``, or ``<=`` if not ``above``."""

    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return (values[self.measure] > self.threshold) == self.above

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold


Rule = Sequence[Condition]


def _covered(rule: Rule, values: dict[str, np.ndarray], size: int) -> np.ndarray:
    return reduce(np.logical_and, [c.holds(values) for c in rule], np.ones(size, bool))


def _grow(values: dict[str, np.ndarray], poor: np.ndarray, most: int) -> list[Condition]:
    """Adds the condition that gains most information about the poor rows still covered, until none does."""
    rule: list[Condition] = []
    inside = np.ones(len(poor), bool)
    while len(rule) < most and (rest := inside & ~poor).any():
        before = np.log2((inside & poor).sum() / inside.sum())
        best, gain = None, 1e-9
        for measure, x in values.items():
            for threshold in np.unique(np.quantile(x[inside], np.linspace(0, 1, 41), method="nearest")):
                above = x > threshold
                for side in (True, False):
                    covered = inside & (above == side)
                    p = (covered & poor).sum()
                    if p and (g := p * (np.log2(p / covered.sum()) - before)) > gain:
                        best, gain = Condition(measure, side, float(threshold)), g
        if best is None:
            break
        x = values[best.measure][inside]
        between = (x[x <= best.threshold].max(initial=-np.inf), x[x > best.threshold].min(initial=np.inf))
        if np.isfinite(between).all():  # halfway between the rows on either side
            best = best._replace(threshold=float(np.mean(between)))
        rule.append(best)
        inside &= best.holds(values)
    return rule


def learn_rules(
    rows: Sequence[dict], max_rules: int = 12, max_conditions: int = 4, least_precision: float = 0.8, least_rows: int = 5, seed: int = 7
) -> list[list[Condition]]:
    """A decision list for poor documents from rows with all measures and ``poor``.

    Two thirds of the rows grow rules, the others prune them: last conditions
    go while (poor - good) / covered gets no worse. A rule counts only if it
    covers ``least_rows`` pruning rows, ``least_precision`` of them poor; the
    first that doesn't ends the list.
    """
    poor = np.array([bool(r["poor"]) for r in rows], bool)
    values = {m: np.array([r[m] for r in rows], float) for m in MEASURES}
    grows = np.random.default_rng(seed).random(len(rows)) < 2 / 3
    rules: list[list[Condition]] = []
    while len(rules) < max_rules and (poor & grows).any():
        rule = _grow({m: v[grows] for m, v in values.items()}, poor[grows], max_conditions)
        held = {m: v[~grows] for m, v in values.items()}

        def worth(n: int) -> float:
            covered = _covered(rule[:n], held, int((~grows).sum()))
            return (2 * (covered & poor[~grows]).sum() - covered.sum()) / max(1, covered.sum())

        rule = rule[: max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n), default=0)]
        covered = _covered(rule, held, int((~grows).sum()))
        if not rule or covered.sum() < least_rows or poor[~grows][covered].mean() < least_precision:
            break
        rules.append(rule)
        left = ~_covered(rule, values, len(poor))
        poor, grows, values = poor[left], grows[left], {m: v[left] for m, v in values.items()}
    return rules


def verdict(rules: Sequence[Rule]) -> Column:
    """The number of the first rule that a document meets, from 1; NULL if it meets none."""
    out = F.lit(None).cast("int")
    for n, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(reduce(Column.__and__, [c.column() for c in rule]), n).otherwise(out)
    return out
