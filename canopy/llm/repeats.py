"""Removal of long strings that a corpus holds more than once.

Every string of ``window`` bytes has a mark: the least hash among its shorter
grams.  Equal strings have equal marks, so only pieces of text (runs of
strings with one mark) whose mark other pieces share need comparing.  Pieces
that are equal as a whole are settled by counting their digests.  The others
meet by mark in small collections, whose repeated strings come from a
Burrows-Wheeler transform built column by column.

A mark that too many different pieces share is cut again by longer grams, down
to single strings, which counting settles.  So no group, however large, has to
fit one task, and nothing is left out.

Passages that recur word by word are found the same way, in texts whose words
are replaced by hashes of one length.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm.collection_bwt import gram_hashes, repeated_windows
from canopy.llm.rows import append_columns, pieces, written

#: Different pieces that one mark may bring into one collection.
CROWD = 400
#: Pieces that a collection holds at least, while there are more.
COLLECTION = 400
#: Bytes that stand for a word where passages are compared.
WORD = 5


def _least(hashes: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    have = 1
    while 2 * have <= width:
        hashes = np.minimum(hashes[:-have], hashes[have:])
        have *= 2
    return hashes if have == width else np.minimum(hashes[:have - width], hashes[width - have:])


def cut(body: bytes, window: int, gram: int) -> list[tuple[int, int, int, bool]]:
    """(start, size, mark, loop) of the pieces of a text.  Each string of
    ``window`` bytes starts in the strings of exactly one piece; shorter texts
    have none.  Only a piece that holds the gram of its mark more than once
    (``loop``) can repeat a string within itself."""
    if len(body) < window:
        return []
    width = window - gram + 1
    hashes = gram_hashes(np.frombuffer(body, np.uint8), gram)
    marks = _least(hashes, width).view(np.int64)
    hashes = hashes.view(np.int64)
    ends = np.append(np.flatnonzero(marks[1:] != marks[:-1]) + 1, len(marks))
    out, start = [], 0
    for end in ends.tolist():
        for at in range(start, end, width):
            size, mark = min(at + width, end) - at + window - 1, marks[start]
            loop = np.count_nonzero(hashes[at:at + size - gram + 1] == mark) > 1
            out.append((at, size, int(mark), loop))
        start = end
    return out


def _marked(units: DataFrame, window: int, gram: int) -> DataFrame:
    def run(batches):
        for part in pieces(batches, "body"):
            rows = []
            for key, copies, body in zip(*(part.column(c).to_pylist() for c in ("key", "copies", "body"))):
                rows += [(key, copies, at, size, mark, loop, xxhash.xxh3_64_intdigest(body[at:at + size]) - (1 << 63))
                         for at, size, mark, loop in cut(body, window, gram)]
            columns = list(zip(*rows)) or [()] * 7
            kinds = (pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["key", "copies", "at", "size", "mark", "loop", "digest"])
    return units.select("key", "copies", "body").mapInArrow(
        run, "key binary, copies long, at int, size int, mark long, loop boolean, digest long")


def _by_mark(batches):
    """(mark, digests, bodies) of the pieces with one mark, which come in a row."""
    last, digests, bodies = None, [], []
    for batch in batches:
        for mark, digest, body in zip(*(batch.column(c).to_pylist() for c in ("mark", "digest", "body"))):
            if mark != last and bodies:
                yield last, digests, bodies
                digests, bodies = [], []
            last = mark
            digests.append(digest)
            bodies.append(body)
    if bodies:
        yield last, digests, bodies


def fold(mark: int, bodies: list[bytes], gram: int, code: bytes) -> list[bytes] | None:
    """The pieces of a mark with ``code`` in place of the gram that gives the mark.

    All strings to compare hold that gram, so they are equal if they are equal
    without it.  None where a piece holds it twice, as in text that repeats
    with a short period: the place would be ambiguous.
    """
    folded = []
    for body in bodies:
        at = np.flatnonzero(gram_hashes(np.frombuffer(body, np.uint8), gram).view(np.int64) == mark)
        if len(at) != 1 or code[:1] in body:
            return None
        folded.append(body[:at[0]] + code + body[at[0] + gram:])
    return folded


def related(folded: list[bytes], length: int, code: bytes) -> list[int]:
    """Which of the folded pieces of a mark can share a string of ``length`` bytes.

    Such a string holds the code, and so one of a few slightly shorter strings
    at fixed distances from it.  A piece that shares none of these is out.
    """
    step = max(1, length // 8)
    size = length - step + 1
    parts = []
    for body in folded:
        at = body.index(code)
        parts.append({body[i:i + size] for i in range(at, max(-1, at + len(code) - length - 1), -step)
                      if i + size <= len(body)})
    seen = Counter(part for held in parts for part in held)
    return [i for i, held in enumerate(parts) if any(seen[part] > 1 for part in held)]


def _compare(window: int, gram: int):
    """Repeated ranges of the pieces in a partition that is sorted by mark."""
    def ranges(names: list, bodies: list, length: int) -> pa.RecordBatch:
        rows = []
        for name, at in zip(names, repeated_windows(bodies, length)):
            if len(at):
                breaks = np.flatnonzero(np.diff(at) > 1)
                rows += [(*name, int(a), int(b) + window) for a, b in
                         zip(at[np.append(0, breaks + 1)], at[np.append(breaks, len(at) - 1)])]
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
            names=["mark", "digest", "first", "last"])

    def run(batches):
        # One collection of folded pieces and one of whole pieces fill up side by side.
        waiting = {window - gram + 3: ([], []), window: ([], [])}
        for mark, digests, bodies in _by_mark(batches):
            # 0xFF is no byte of UTF-8; the number keeps marks of a collection apart.
            number = len(waiting[window - gram + 3][0])
            code = bytes((255, 64 + number // 64, 64 + number % 64))
            folded = fold(mark, bodies, gram, code) if gram > 3 else None
            length = window if folded is None else window - gram + 3
            if folded:
                picked = related(folded, length, code)
                digests, folded = [digests[i] for i in picked], [folded[i] for i in picked]
            names, members = waiting[length]
            names += [(mark, digest) for digest in digests]
            members += bodies if folded is None else folded
            if len(members) >= COLLECTION:
                yield ranges(names, members, length)
                waiting[length] = [], []
        for length, (names, members) in waiting.items():
            yield ranges(names, members, length)
    return run


def repeated_ranges(spark: SparkSession, units: DataFrame, window: int, gram: int | None = None) -> DataFrame:
    """(key, ranges): byte ranges (first, last) of ``units`` that strings of
    ``window`` bytes cover which also start elsewhere.  Ranges may overlap, and
    a key may come several times.  ``units`` (key, copies, body) holds each
    text once, with the number of its copies."""
    def one_range(first: Column, last: Column) -> Column:
        return F.array(F.struct(first.alias("first"), last.alias("last"))).alias("ranges")

    gram = gram or max(1, 7 * window // 10)
    marks = written(spark, _marked(units, window, gram), "marks")
    # Most marks occur once.  Only the others' pieces go any further.
    often = (marks.groupBy("mark").agg(F.sum("copies").alias("n"), F.max("loop").alias("loop"))
             .where("n > 1 or loop").select("mark"))
    rows = written(spark, marks.join(often, "mark"), "shared-marks")
    kinds = rows.groupBy("mark", "digest").agg(F.sum("copies").alias("n"), F.max("loop").alias("loop"),
                                               F.min(F.struct("key", "at", "size")).alias("one"))
    # Where every piece of a mark recurs as a whole, there is nothing left to compare.
    crowds = (kinds.groupBy("mark").agg(F.count("*").alias("rivals"), F.max("loop").alias("loop"),
                                        F.min("n").alias("least"))
              .where("least = 1 and (rivals > 1 or loop)").select("mark", "rivals"))
    rivals = written(spark, kinds.join(crowds, "mark").select("mark", "rivals", "digest", "one.*"), "rivals")
    shared = (rivals.join(units.select("key", "body"), "key")
              .select("mark", "rivals", "digest", F.expr("substring(body, at + 1, size)").alias("body")))
    found = kinds.where("n > 1").select("mark", "digest", one_range(F.lit(0), F.col("one.size")))
    crowded = F.col("rivals") > CROWD
    deeper = gram < window and not rivals.where(crowded).isEmpty()
    if deeper:
        shared = written(spark, shared, "pieces")
    # Named, as the bytes alone would suggest too few tasks for this much work.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = found.unionByName(
        shared.where(~crowded).drop("rivals").repartition(tasks, "mark").sortWithinPartitions("mark")
        .mapInArrow(_compare(window, gram), "mark long, digest long, first int, last int")
        .select("mark", "digest", one_range(F.col("first"), F.col("last"))))
    if deeper:
        finer = 24 * window // 25 if gram < 24 * window // 25 else window
        inner = shared.where(crowded).select(F.concat_ws(":", "mark", "digest").cast("binary").alias("key"),
                                             F.lit(1).cast("long").alias("copies"), "body")
        name = F.split(F.col("key").cast("string"), ":")
        found = found.unionByName(repeated_ranges(spark, inner, window, finer).select(
            name[0].cast("long").alias("mark"), name[1].cast("long").alias("digest"), "ranges"))
    found = found.groupBy("mark", "digest").agg(F.array_distinct(F.flatten(F.collect_list("ranges"))).alias("found"))
    return rows.join(found, ["mark", "digest"]).select("key", F.transform("found", lambda r: F.struct(
        (F.col("at") + r["first"]).alias("first"), (F.col("at") + r["last"]).alias("last"))).alias("ranges"))


def word_codes(body: bytes) -> bytes:
    """A text with a hash of ``WORD`` bytes, each below 128, in place of every word
    and nothing in place of white space."""
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, body.split())), np.uint8)
    return (hashes.reshape(-1, 8)[:, :WORD] & 127).tobytes()


def passage_ranges(body: bytes, packed: list | None, words: int) -> list[int]:
    """Ranges of a text, white space behind them included, for those of its word
    codes.  Ranges that overlap are joined; fewer than ``words`` whole words don't count."""
    joined = []
    for value in sorted(packed or ()):
        first, last = value >> 32, value & 0xFFFFFFFF
        if joined and first <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], last)
        else:
            joined.append([first, last])
    runs = [(-(-first // WORD), last // WORD) for first, last in joined]
    starts = [m.start() for m in re.finditer(rb"\S+", body)] + [len(body)] if runs else []
    return [starts[first] << 32 | starts[last] for first, last in runs if last - first >= words]


def _keep(body: bytes, packed: list | None) -> tuple[bytes, int, int]:
    """What is left of a text without its ranges, bytes removed, and spans removed."""
    kept, spans, end = [], 0, 0
    at = 0
    for value in sorted(packed or ()):
        first, last = value >> 32, value & 0xFFFFFFFF
        if first > end or not spans:
            kept.append(body[at:first])
            spans += 1
            at = end = last
        elif last > end:
            at = end = last
    kept.append(body[at:])
    left = b"".join(kept)
    return left, len(body) - len(left), spans


def remove_repeats(spark: SparkSession, docs: DataFrame, text: str = "text", window: int = 400,
                   as_text: bool = False, words: int | None = None) -> DataFrame:
    """``docs`` with ``kept`` (binary: the UTF-8 bytes left), ``n_bytes``,
    ``n_removed`` and ``n_spans``.

    With ``as_text``, what is left replaces ``text`` instead of coming as ``kept``;
    characters of which only a part is left go.

    A byte goes if a string of ``window`` bytes that covers it also starts at
    another place, in this text or any other.  Null texts count as empty.
    Copies of a text lose everything if they are ``window`` bytes or longer.

    With ``words``, passages of that many words that recur go as well, however
    few bytes they have and whatever white space parts their words.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    key: Column = F.unhex(F.md5(whole))
    shortest = min(window, 2 * words - 1) if words else window
    units = written(spark, docs.select(key.alias("key"), whole.cast("binary").alias("body"))
                    .where(F.length("body") >= shortest)
                    .groupBy("key").agg(F.count("*").alias("copies"), F.first("body").alias("body")), "texts")

    def found(units: DataFrame, window: int, name: str) -> DataFrame:
        return repeated_ranges(spark, units, window).select(F.col("key").alias("__key"), F.transform(
            "ranges", lambda r: r["first"].cast("long") * (1 << 32) + r["last"]).alias(name))

    cover = found(units, window, "ranges")
    if words:
        coded = append_columns(units, "body", [("body", T.BinaryType())], lambda bodies: [[word_codes(b) for b in bodies]])
        cover = cover.unionByName(found(coded, words * WORD, "passages"), allowMissingColumns=True)
    kinds = cover.columns[1:]
    cover = cover.groupBy("__key").agg(*[F.flatten(F.collect_list(k)).alias(k) for k in kinds])
    joined = (docs.withColumn("__key", key).join(cover, "__key", "left")
              .withColumn("__body", F.struct(whole.cast("binary").alias("body"), *kinds)).drop("__key", *kinds))
    fields = [(text, T.StringType()) if as_text else ("kept", T.BinaryType()), ("n_bytes", T.LongType()), ("n_removed", T.LongType()),
              ("n_spans", T.LongType())]

    def compute(rows: list) -> list[list]:
        made = []
        for r in rows:
            ranges = r["ranges"] or []
            if words:
                ranges = ranges + passage_ranges(r["body"], r["passages"], words)
            made.append((len(r["body"]), *_keep(r["body"], ranges)))
        kept = [m[1].decode("utf-8", "ignore") if as_text else m[1] for m in made]
        return [kept, [m[0] for m in made], [m[2] for m in made], [m[3] for m in made]]

    return append_columns(joined, "__body", fields, compute).drop("__body")
