"""Language identification by cross-parsing.

A text is parsed into the longest phrases that also occur in a language's
sample.  The language that needs the fewest phrases per letter wins.  A suffix
automaton of each sample finds every phrase in one step a letter, and all texts
of a batch are parsed side by side.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm.rows import append_columns, spread_out

#: Entries of a sample's transition table; larger ones are kept as sorted arcs.
TABLE = 1 << 24
#: Letters that one lane parses; a longer text takes several lanes.
LANE = 2048


@cache
def _letters() -> np.ndarray:
    """1 for each code point that is a letter, else 0."""
    found = np.zeros(sys.maxunicode + 1, np.int64)
    found[[i for i in range(len(found)) if chr(i).isalpha()]] = 1
    return found


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions (symbol -> state) of each state, for all substrings; state 1
    is the start, 0 stands for none."""
    follow: list[dict[int, int]] = [{}, {}]
    length, link = [0, 0], [0, 0]
    last = 1
    for c in codes:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(1)
        p = last
        while p and c not in follow[p]:
            follow[p][c] = new
            p = link[p]
        if p:
            q = follow[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(follow)
                follow.append(dict(follow[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p and follow[p].get(c) == q:
                    follow[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return follow


class Transitions:
    """The suffix automaton of a sample, for many states at once."""

    def __init__(self, codes: list[int], kinds: int):
        follow = suffix_automaton(codes)
        own = sorted(set(codes))
        self._width = len(own) + 1
        self._column = np.zeros(kinds, np.int64)  # 0: not in the sample
        self._column[own] = np.arange(1, self._width)
        start = np.repeat(np.arange(len(follow)), [len(arcs) for arcs in follow])
        arcs = start * self._width + self._column[np.array([c for arcs in follow for c in arcs], np.int64)]
        ends = np.array([end for arcs in follow for end in arcs.values()], np.int32)
        self._arcs = None
        if len(follow) * self._width <= TABLE:
            self._ends = np.zeros(len(follow) * self._width, np.int32)
            self._ends[arcs] = ends
        else:
            order = np.argsort(arcs)
            self._arcs, self._ends = arcs[order], ends[order]

    def step(self, states: np.ndarray | int, symbols: np.ndarray) -> np.ndarray:
        wanted = states * self._width + self._column[symbols]
        if self._arcs is None:
            return self._ends[wanted]
        at = np.minimum(np.searchsorted(self._arcs, wanted), len(self._arcs) - 1)
        return np.where(self._arcs[at] == wanted, self._ends[at], 0)


class CrossParser:
    """Phrase counts of texts against one sample per language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        letters = sorted({c for s in samples.values() for c in s.lower() if c.isalpha()})
        self._codes = _letters().copy()  # 0: anything but a letter, 1: unseen letter
        self._codes[[ord(c) for c in letters]] = np.arange(2, len(letters) + 2)
        self._samples = [Transitions(self.code(samples[x]).tolist(), len(letters) + 2) for x in self.languages]

    def code(self, text: str) -> np.ndarray:
        """Numbers of a text's letters; runs of anything else are one 0."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        codes = self._codes[points]
        return codes[(codes > 0) | np.append(True, codes[:-1] > 0)[:len(codes)]]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per text and language."""
        coded = [self.code(t) for t in texts]
        lanes = [(i, c[at:at + LANE]) for i, c in enumerate(coded) for at in range(0, len(c), LANE)]
        lanes.sort(key=lambda lane: -len(lane[1]))
        of = np.array([i for i, _ in lanes], np.int64)
        sizes = np.array([len(c) for _, c in lanes], np.int64)
        grid = np.zeros((sizes.max(initial=0), len(lanes)), np.int64)
        for j, (_, c) in enumerate(lanes):
            grid[:len(c), j] = c
        out = np.zeros((len(texts), len(self.languages)), np.int64)
        live = np.searchsorted(-sizes, -np.arange(len(grid)), "left")
        for k, sample in enumerate(self._samples):
            state = np.ones(len(lanes), np.int64)
            count = np.ones(len(lanes), np.int64)
            for step, n in enumerate(live.tolist()):
                symbols = grid[step, :n]
                now = sample.step(state[:n], symbols)
                ended = np.flatnonzero(now == 0)
                if len(ended):
                    count[ended] += 1
                    now[ended] = sample.step(1, symbols[ended])
                state[:n] = now
            np.add.at(out[:, k], of, count)
        return out


def learn_samples(docs: DataFrame, label: str = "lang", key: str = "doc_id", text: str = "text",
                  most_texts: int = 150, most_letters: int = 40_000) -> dict[str, str]:
    """A sample per language from at most ``most_texts`` labelled texts, chosen by a hash of the key.

    Each text gives as many characters as the others, from places spread over all of
    it, so that headers that many texts share don't fill the sample.
    """
    known = docs.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(label).alias("language"), F.col(text).alias("text"), F.xxhash64(key, text).alias("hash"))
    sizes = known.groupBy("language").agg(F.count("*").alias("n"))
    # Three times as many as needed are drawn by their hash alone; only these are ranked.
    share = F.pmod("hash", F.lit(1_000_000)) * F.col("n") < 3_000_000 * most_texts
    order = Window.partitionBy("language").orderBy("hash")
    # A row per language is far less than the samples themselves, so it can go to every task.
    drawn = (known.join(F.broadcast(sizes), "language").where(share).withColumn("rank", F.row_number().over(order))
             .where(F.col("rank") <= most_texts).select("language", "hash", spread_out("text", 4000).alias("text")))
    found = defaultdict(list)
    for row in drawn.orderBy("language", "hash").collect():
        found[row["language"]].append(row["text"])
    return {language: " ".join(_spread(t, max(1, most_letters // len(texts))) for t in texts) for language, texts in found.items()}


def _spread(text: str, size: int, parts: int = 4) -> str:
    """``size`` characters from ``parts`` places of a longer text."""
    if len(text) <= size:
        return text
    step = -(-size // parts)
    return " ".join(text[at * (len(text) - step) // (parts - 1):][:step] for at in range(parts))


def identify_language(docs: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``.

    The score, from 0 to 1, is the runner-up's share of the two lowest phrase
    counts (0.5: a tie, which the first name in order wins).  Texts without a
    letter, null texts, and all texts when there is no sample are ``und``, 0.
    """
    parser: list[CrossParser] = []

    def compute(texts: list) -> list[list]:
        if not parser:
            parser.append(CrossParser(samples))
        languages = parser[0].languages
        have = [i for i, t in enumerate(texts) if t and languages and any(map(str.isalpha, t))]
        names, scores = ["und"] * len(texts), [0.0] * len(texts)
        counts = parser[0].phrases([texts[i] for i in have])
        for i, row in zip(have, counts.tolist()):
            best = min(range(len(row)), key=row.__getitem__)
            rest = min(row[:best] + row[best + 1:], default=None)
            names[i] = languages[best]
            scores[i] = 1.0 if rest is None else rest / (rest + row[best])
        return [names, scores]

    return append_columns(docs, text, [("lang_pred", T.StringType()), ("lang_score", T.DoubleType())], compute)
