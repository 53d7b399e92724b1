"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
Every word of a document is a window: a window that comes out shorter with the
toxic dictionary than with the ordinary one resembles toxic text.  A threshold
on that difference and the score's scale are calibrated on labelled texts held
back from the dictionaries.

Insults are rare even in toxic text, so the toxic dictionary is trained on the
parts of words whose byte sequences are far more frequent in toxic than in
ordinary texts.  Short sequences generalise, long ones tell similar words apart; the
calibration chooses their length.  Inflected and compounded forms of a slur share its sequences and
compress as well as the form seen in training.  An ordinary word may resemble a slur
by chance, the likelier the longer a text is, so savings count by a text's length.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from canopy.llm.rows import append_columns, labelled_sample, spread_out

#: Lengths of telling sequences to choose from, in bytes.
LENGTHS = (5, 7)
#: How many times as frequent a telling sequence is in toxic text.
RATIO = 50
WINDOW = 48
#: Follows every window and ends both dictionaries, since the compressor finds
#: no match in a block's last bytes.
ANCHOR = bytes(range(128, 160))
CACHED_WORDS = 150_000


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    threshold: int
    weights: tuple[float, float, float]
    #: Log odds of a text in which no window saves more than the threshold.
    without: float

    def score(self, savings: Counter) -> float:
        saved, words = _features(savings, self.threshold)
        a, b, c = self.weights
        odds = a + b * saved + c * words if saved else self.without
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def _grams(text: bytes, length: int) -> np.ndarray:
    """All sequences of ``length`` bytes, packed into integers."""
    a = np.frombuffer(b" " + b" ".join(text.split()) + b" ", np.uint8).astype(np.uint64)
    if len(a) < length:
        return np.empty(0, np.uint64)
    packed = np.zeros(len(a) - length + 1, np.uint64)
    for i in range(length):
        packed = (packed << np.uint64(8)) | a[i:len(a) - length + 1 + i]
    return packed


def _telling(toxic: list[bytes], ordinary: list[bytes], length: int) -> set[bytes]:
    """Sequences found in at least 1 % of toxic texts and RATIO times as frequent
    there, by bytes of text, as in ordinary ones."""
    if not toxic:
        return set()
    grams, texts = np.unique(np.concatenate([np.unique(_grams(t, length)) for t in toxic]), return_counts=True)
    grams = grams[texts >= max(3, 0.01 * len(toxic))]
    if not len(grams):
        return set()

    def count(sample: list[bytes]) -> tuple[np.ndarray, int]:
        found, size = np.zeros(len(grams)), 1
        for text in sample:
            own = _grams(text, length)
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            found += np.bincount(at[grams[at] == own], minlength=len(grams))
            size += len(own)
        return found, size

    (mine, size), (against, rest) = count(toxic), count(ordinary)
    return {g.to_bytes(length, "big") for g in grams[mine / size > RATIO * (against + 0.5) / rest].tolist()}


def _span(word: bytes, telling: set[bytes], length: int) -> bytes:
    """The part of a word, with the spaces around it, that telling sequences cover."""
    spaced = b" " + word + b" "
    at = [i for i in range(len(spaced) - length + 1) if spaced[i:i + length] in telling]
    return spaced[at[0]:at[-1] + length] if at else b""


def _dictionary(samples: list[bytes], size: int, segment: int) -> bytes:
    try:
        trained = zstandard.train_dictionary(size, samples, k=segment, d=6).as_bytes()
    except zstandard.ZstdError:  # too few samples for the trainer
        trained = b"".join(dict.fromkeys(samples))[-size:]
    return trained + ANCHOR


class WordScorer(dict):
    """Word -> bytes that the toxic dictionary saves on it, over the ordinary
    one.  Holds the latest words, since most of a text's words recur."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        settings = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False,
            window_log=16, hash_log=15, chain_log=15, search_log=4, min_match=5,
            strategy=zstandard.STRATEGY_GREEDY)
        self._toxic, self._ordinary = (
            zstandard.ZstdCompressor(
                compression_params=settings,
                dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress
            for d in (toxic, ordinary))

    def __missing__(self, word: str) -> int:
        raw = word.encode("utf-8", "replace")
        windows = [b" " + raw[i:i + WINDOW] + b" " + ANCHOR for i in range(0, len(raw), WINDOW)]
        saved = max(len(self._ordinary(w)) - len(self._toxic(w)) for w in windows)
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= WINDOW:
            self[word] = saved
        return saved

    def savings(self, text: str | None) -> Counter:
        """How many words of a text save how many bytes."""
        return Counter(map(self.__getitem__, (text or "").lower().split()))


def _features(savings: Counter, threshold: int) -> tuple[float, float]:
    """Savings above the threshold and the text's number of words, as logarithms."""
    return (math.log1p(sum(n * (m - threshold) for m, n in savings.items() if m > threshold)),
            math.log1p(savings.total()))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Intercept and slopes of a lightly penalised fit (Newton's method)."""
    x = np.column_stack([np.ones(len(x)), x])
    weights, penalty = np.zeros(x.shape[1]), np.diag([1e-3] + [0.05] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty
        weights = weights - np.linalg.solve(curve, x.T @ (p - y) + penalty @ weights)
    return weights


def fit_toxicity(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Train both dictionaries on two thirds of ``sample`` (text, 0 or 1) and
    calibrate the threshold on the rest.  Without toxic samples every text
    scores 0; without ordinary ones every text scores 1."""
    texts = {c: [t.lower() for t, y in sample if y == c] for c in (0, 1)}
    if not texts[0] or not texts[1]:
        return ToxicityModel(ANCHOR, ANCHOR, 0, (0.0, 0.0, 0.0), 30.0 if texts[1] else -30.0)
    train = {c: [t.encode("utf-8", "replace") for i, t in enumerate(texts[c]) if i % 3 or len(texts[c]) < 3]
             for c in (0, 1)}
    # Parts spread over each text, so that its start counts no more than the rest.
    ordinary = _dictionary([t[i:i + 64] for t in train[0] for i in _places(len(t))] or [b" "], 8192, 32)
    held = [(t, c) for c in (0, 1) for i, t in enumerate(texts[c]) if i % 3 == 0 or len(texts[c]) < 3]
    fits = [_calibrated(_toxic_dictionary(train, length), ordinary, held) for length in LENGTHS]
    return min(fits, key=lambda f: f[0])[1]


def _places(size: int) -> list[int]:
    """Starts of 64-byte parts in four runs spread over a text of ``size`` bytes."""
    if size <= 1024:
        return list(range(0, size, 64))
    return [run * (size - 256) // 3 + i for run in range(4) for i in range(0, 256, 64)]


def _toxic_dictionary(train: dict[int, list[bytes]], length: int) -> bytes:
    telling = _telling(train[1], train[0], length)
    spans = [s for t in train[1] for w in set(t.split()) if (s := _span(w, telling, length))]
    # Padding keeps the trainer from joining two spans into a sequence of neither.
    padded = [s.ljust(16, b"\0") for s in spans]
    return _dictionary([b"".join(padded[i:i + 4]) for i in range(0, len(padded), 4)] or [b" "], 8192, 16)


def _calibrated(toxic: bytes, ordinary: bytes, held: list[tuple[str, int]]) -> tuple[float, ToxicityModel]:
    """Mean log loss on ``held`` (text, label) and model with the best threshold."""
    scorer = WordScorer(toxic, ordinary)
    savings = [scorer.savings(t) for t, _ in held]
    y = np.array([c for _, c in held], float)
    fits = []
    for threshold in range(0, 6):
        x = np.array([_features(s, threshold) for s in savings])
        some = x[:, 0] > 0
        rest, toxic_rest = (~some).sum(), y[~some].sum()
        model = ToxicityModel(toxic, ordinary, threshold, tuple(_logistic(x[some], y[some]).tolist()),
                              math.log((toxic_rest + 0.5) / (rest - toxic_rest + 0.5)))
        p = np.clip([model.score(s) for s in savings], 1e-6, 1 - 1e-6)
        fits.append((float(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()), model))
    return min(fits, key=lambda f: f[0])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1.

    Whole texts are scored.  A null or empty text has no window above the
    threshold and gets the score of a text without any.
    """
    scorer: list[WordScorer] = []

    def compute(texts: list) -> list[list]:
        if not scorer:
            scorer.append(WordScorer(model.toxic, model.ordinary))
        return [[model.score(scorer[0].savings(t)) for t in texts]]

    return append_columns(docs, text, [("toxicity", T.DoubleType())], compute)


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = 2000, chars: int = 32_000) -> ToxicityModel:
    """Fit on at most ``most`` labelled texts of each class.  Of a text longer than
    ``chars``, parts spread over all of it stand for the whole."""
    sample = labelled_sample(docs, labels, "toxic", most).orderBy("doc_id").select(spread_out("text", chars), "label")
    return fit_toxicity([tuple(r) for r in sample.collect()])
