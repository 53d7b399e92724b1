"""Quality filtering by a learned decision list.

Each document is described by shares that a person can read: how much of it is
symbols, capitals, repeated lines and so on.  Sequential covering learns rules
from labelled documents: it grows a conjunction of thresholds that separates
poor documents, prunes it on documents held back, removes what it covers, and
starts again.  The ordered rules become one Spark conditional expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm.rows import append_columns, labelled_sample

SYMBOLS = b"#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"

COUNTS = [(name, T.LongType()) for name in
          ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
SHARES = [(name, T.DoubleType()) for name in
          ("symbol_share", "mark_share", "capital_share", "digit_share", "mean_word_chars",
           "dup_line_share", "repeat_word_share", "distinct_word_share", "words_per_line")]
_MARKS = re.compile(r"[^\w\s]")
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_DIGITS = re.compile(r"\d")


def _repeated(words: list[bytes]) -> int:
    """Words inside a three-word window that the text holds twice or more."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    window = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ h[2:]
    order = np.argsort(window)
    ordered = window[order]
    same = ordered[1:] == ordered[:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(window), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i:len(words) - 2 + i] |= twice
    return int(covered.sum())


def describe(text: str | None) -> tuple:
    """The values of ``COUNTS`` and ``SHARES`` for one text (null: empty).

    Words are runs of anything but ASCII white space.
    """
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    n = len(words)
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    dup_lines = len(lines) - len(set(lines))
    repeated = _repeated(words)
    per = max(1, chars)
    capitals = len(_CAPITALS.findall(text))
    return (n, chars, symbols, dup_lines, repeated,
            symbols / per, len(_MARKS.findall(text)) / per, capitals / per, len(_DIGITS.findall(text)) / per,
            chars / max(1, n), dup_lines / max(1, len(lines)), repeated / max(1, n),
            len(set(words)) / max(1, n), n / max(1, len(lines)))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``COUNTS`` and ``SHARES``."""
    return append_columns(docs, text, COUNTS + SHARES,
                          lambda texts: list(map(list, zip(*map(describe, texts)))))


@dataclass(frozen=True)
class Rule:
    """Documents that meet every (column, is_at_least, threshold) are poor."""
    conditions: tuple[tuple[str, bool, float], ...]

    def covers(self, x: dict[str, np.ndarray]) -> np.ndarray:
        hit = np.ones(len(next(iter(x.values()))), bool)
        for name, above, t in self.conditions:
            hit &= x[name] >= t if above else x[name] < t
        return hit

    def expression(self) -> Column:
        met = F.lit(True)
        for name, above, t in self.conditions:
            met &= (F.col(name) >= t) if above else (F.col(name) < t)
        return met


def _grow(x: dict, poor: np.ndarray, most: int) -> Rule:
    """Add the threshold with the highest information gain until the rule is pure."""
    rule, hit = Rule(()), np.ones(len(poor), bool)
    while len(rule.conditions) < most and not poor[hit].all():
        p, n = poor[hit].sum(), (~poor[hit]).sum()
        best = (1e-9, None)
        for name, values in x.items():
            own = values[hit]
            for t in np.unique(np.quantile(own, np.linspace(0.02, 0.98, 49))):
                for above in (True, False):
                    inside = own >= t if above else own < t
                    p1, n1 = poor[hit][inside].sum(), (~poor[hit][inside]).sum()
                    if p1:
                        gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))
                        best = max(best, (gain, (name, above, float(t))), key=lambda b: b[0])
        if best[1] is None:
            break
        # A tighter threshold on the same side replaces the earlier one.
        rule = Rule(tuple(c for c in rule.conditions if c[:2] != best[1][:2]) + (best[1],))
        hit = rule.covers(x)
    return rule


def _prune(rule: Rule, x: dict, poor: np.ndarray) -> Rule:
    """Drop final conditions while held-back documents are separated as well."""
    def worth(r: Rule) -> float:
        hit = r.covers(x)
        return (poor[hit].sum() - 2 * (~poor[hit]).sum()) / max(1, hit.sum())
    options = [Rule(rule.conditions[:i]) for i in range(1, len(rule.conditions) + 1)]
    return max(options, key=worth)


def fit_rules(rows: dict[str, np.ndarray], poor: np.ndarray, least_precision: float = 0.9,
              most_conditions: int = 4, most_rules: int = 12) -> list[Rule]:
    """Sequential covering over described, labelled documents.

    A rule enters the list only if at least ``least_precision`` of the
    documents it covers are poor; the first that fails ends the list.
    """
    rules: list[Rule] = []
    left = np.ones(len(poor), bool)
    held = np.arange(len(poor)) % 3 == 0
    while len(rules) < most_rules and (poor & left & ~held).sum() >= 3:
        part = lambda mask: {k: v[mask] for k, v in rows.items()}
        rule = _grow(part(left & ~held), poor[left & ~held], most_conditions)
        if not rule.conditions:
            break
        rule = _prune(rule, part(left & held), poor[left & held])
        hit = rule.covers(rows) & left
        if hit.sum() < 3 or poor[hit].mean() < least_precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def learn_rules(docs: DataFrame, labels: DataFrame, most: int = 5000, min_words: int = 0) -> list[Rule]:
    """Rules from at most ``most`` labelled texts of each class (``quality``: 1 good, 0 poor)."""
    names = [name for name, _ in COUNTS + SHARES]
    sample = with_statistics(labelled_sample(docs, labels, "quality", most)).where(F.col("n_words") >= min_words)
    described = [(r[:-1], r[-1]) for r in sample.orderBy("doc_id").select(*names, "label").collect()]
    if not described:
        return []
    order = np.random.default_rng(0).permutation(len(described))
    table = np.array([described[i][0] for i in order], float)
    return fit_rules({n: table[:, i] for i, n in enumerate(names) if n in dict(SHARES)},
                     np.array([described[i][1] == 0 for i in order]))


def judge(described: DataFrame, rules: list[Rule], min_words: int = 50,
          most_repeated: int = 50) -> DataFrame:
    """``described`` with ``base_failed``, ``rule`` and ``kept``.

    ``base_failed``: under ``min_words`` words, or more than ``most_repeated``
    per cent of them in repeated three-word windows.  ``rule``: number of the
    first learned rule that a document meets, from 1, null for none.
    """
    number = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        number = F.when(rule.expression(), i).otherwise(number)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (described.withColumns({"base_failed": failed, "rule": number})
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
