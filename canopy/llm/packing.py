"""Packing tokenised documents into fixed windows.

Documents are cut into whole windows and a shorter tail.  The lengths of all
tails form a histogram.  Combinations of two or three lengths that fill a
window exactly are its patterns; non-negative least squares finds how often to
repeat each so that together they use up the histogram.  The rounded counts
place most tails uncut.  What is left lies end to end, longest first, and is
cut where a window is full, so only the last window is padded.

A tail's place follows from its length and its number among the tails of that
length.  Tasks number their own tails, and sums over tasks make the numbers
global, so tails are never sorted or gathered.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm.byte_pairs import PATTERN, BytePairs, load_ranks
from canopy.llm.rows import pieces, written

__all__ = ["load_added_tokens", "load_ranks", "pack", "plan_layout", "repeat_counts"]

#: Runs of white space from this length on overflow the stack of the fast encoder.
LONG_SPACE = re.compile(r"\s{100000}")


def load_added_tokens(path: str) -> dict[str, int]:
    """Text -> id of the tokens that a tokenizer file adds to its vocabulary."""
    with open(path, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}


@dataclass(frozen=True)
class Layout:
    """Where the tails of each length go.

    ``slots``: rows (length, first number, count, first sequence, offset);
    ``rest``: length -> (numbers already placed, position of the first one left
    on the line that starts with sequence ``line``).
    """
    slots: np.ndarray
    rest: dict[int, tuple[int, int]]
    line: int


def repeat_counts(histogram: np.ndarray, combos: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative x that lets sum(x * combos) come closest to ``histogram``, by
    multiplicative updates.  ``combos``: rows of lengths, 0 for none."""
    used = combos > 0
    x = np.where(used, histogram[combos], 0).sum(1) / used.sum(1).clip(1) / 8 + 1e-3
    wanted = np.where(used, histogram[combos], 0).sum(1)
    for _ in range(rounds):
        made = np.bincount(combos.ravel(), np.repeat(x, combos.shape[1]), len(histogram))
        x *= wanted / np.maximum(np.where(used, made[combos], 0).sum(1), 1e-12)
    return x


def plan_layout(histogram: dict[int, int], window: int, first: int = 0) -> Layout:
    """Places for ``histogram`` (length -> tails), in sequences from ``first`` on."""
    left = np.zeros(window + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    have = np.flatnonzero(left[:window])
    pairs = [(a, window - a, 0) for a in have.tolist() if 2 * a <= window and left[window - a]]
    a, b = np.meshgrid(have, have, indexing="ij")
    c = window - a - b
    fits = (a <= b) & (b <= c) & (left[np.clip(c, 0, window)] > 0) & (c > 0)
    combos = np.array(pairs + np.stack([a[fits], b[fits], c[fits]], 1).tolist(), int).reshape(-1, 3)
    slots, placed = [], np.zeros(window + 1, np.int64)
    if len(combos):
        counts = np.rint(repeat_counts(left.astype(float), combos)).astype(np.int64)
        for i in np.argsort(-counts, kind="stable"):
            if counts[i] < 1:
                break
            parts = [x for x in combos[i].tolist() if x]
            n = int(min(counts[i], *(left[x] // k for x, k in Counter(parts).items())))
            offset = 0
            for x in parts if n else ():
                slots.append((x, placed[x], n, first, offset))
                placed[x] += n
                left[x] -= n
                offset += x
            first += n
    rest, at = {}, 0
    for x in range(window - 1, 0, -1):
        if left[x]:
            rest[x] = (int(placed[x]), at)
            at += x * int(left[x])
    return Layout(np.array(sorted(slots), np.int64).reshape(-1, 5), rest, first)


def encode_any(encoding, text: str, ranks: dict[bytes, int], added: dict[str, int]) -> list[int]:
    """Ids of a text, also where it holds runs of white space that ``encoding`` can't take."""
    if len(text) < 100_000 or not LONG_SPACE.search(text):
        return encoding.encode(text, allowed_special="all")
    pairs, ids = BytePairs(ranks), []
    for part in re.split(f"({'|'.join(map(re.escape, added))})", text) if added else [text]:
        ids += [added[part]] if part in added else pairs.encode(part)
    return ids


def _tokenised(docs: DataFrame, ranks, added: dict[str, int], window: int, key: str, text: str) -> DataFrame:
    """One row per piece: whole windows, and a tail with its ids."""
    kind = docs.schema[key].dataType
    schema = T.StructType([T.StructField(key, kind)] + [T.StructField(n, T.LongType()) for n in (
        "start", "length", "ids_crc32", "doc_tokens", "task", "number")] + [T.StructField("ids", T.BinaryType())])

    def run(batches):
        import tiktoken
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens=added)
        task, seen = TaskContext.get().partitionId(), Counter()
        for part in pieces(batches, text):
            of, rows = [], []
            for i, value in enumerate(part.column(text).to_pylist()):
                ids = np.array(encode_any(encoding, value or "", ranks.value, added) + [0], "<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window].tobytes()
                    n = len(piece) // 4
                    of.append(i)
                    rows.append((start, n, zlib.crc32(piece), len(ids), task, seen[n], piece if n < window else None))
                    seen[n] += 1
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [part.column(key).take(pa.array(of, pa.int64()))] + [pa.array(c, pa.int64()) for c in columns[:6]]
                + [pa.array(columns[6], pa.binary())], names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema)


def pack(spark: SparkSession, docs: DataFrame, ranks: dict[bytes, int], window: int = 1024,
         key: str = "doc_id", text: str = "text", added: dict[str, int] | None = None) -> DataFrame:
    """Pieces of all documents with their places.

    A document is its tokens and a final id 0; a null text is empty.
    Where a text holds one of the ``added`` tokens, it gets that token's id.  Returns
    ``key``, start, length, ids_crc32, doc_tokens, sequence_id and offset.
    Sequences hold ``window`` tokens without gaps; only the last may hold less.
    """
    shared = spark.sparkContext.broadcast(ranks)
    cut = written(spark, _tokenised(docs, shared, added or {}, window, key, text), "pieces")
    shared.unpersist()
    counts = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}
    whole = histogram.pop(window, 0)
    layout = plan_layout(histogram, window, whole)
    step = 1 << 40
    starts = layout.slots[:, 0] * step + layout.slots[:, 1]

    def place(batches):
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = number.copy(), np.zeros(len(number), np.int64)
            done = np.array([layout.rest.get(x, (step, 0)) for x in length.tolist()], np.int64).reshape(-1, 2)
            tail = length < window
            if len(starts):
                slot = layout.slots[np.maximum(np.searchsorted(starts, length * step + number, "right") - 1, 0)]
                sequence = np.where(tail, slot[:, 3] + number - slot[:, 1], sequence)
                offset = np.where(tail, slot[:, 4], offset)
            line = tail & (number >= done[:, 0])
            at = done[:, 1] + (number - done[:, 0]) * length
            sequence = np.where(line, layout.line + at // window, sequence)
            offset = np.where(line, at % window, offset)
            names = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [pa.array(sequence), pa.array(offset)],
                                             names=names + ["sequence_id", "offset"])

    numbered = (cut.drop("ids").join(bases, ["length", "task"])
                .select(key, "start", "length", "ids_crc32", "doc_tokens", "task", "number",
                        (F.col("base") + F.col("number")).alias("rank")))
    schema = T.StructType(numbered.schema.fields[:-1] + [T.StructField(n, T.LongType()) for n in ("sequence_id", "offset")])
    placed = numbered.mapInArrow(place, schema)
    names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    over = F.col("offset") + F.col("length") > window

    def split(batches):
        for batch in batches:
            rows = []
            for i, row in enumerate(batch.to_pylist()):
                fits = window - row["offset"]
                for start, n, sequence, offset in ((0, fits, row["sequence_id"], row["offset"]),
                                                   (fits, row["length"] - fits, row["sequence_id"] + 1, 0)):
                    rows.append((i, row["start"] + start, n, zlib.crc32(row["ids"][4 * start:4 * (start + n)]),
                                 row["doc_tokens"], sequence, offset))
            columns = [pa.array(c, pa.int64()) for c in (list(zip(*rows)) or [()] * 7)]
            yield pa.RecordBatch.from_arrays([batch.column(key).take(columns[0])] + columns[1:], names=names)

    ids = cut.where(F.col("length") < window).select("task", "length", "number", "ids")
    halves = placed.where(over).join(ids, ["task", "length", "number"]).select(*names, "ids")
    return placed.where(~over).select(names).unionByName(
        halves.mapInArrow(split, placed.select(names).schema))
