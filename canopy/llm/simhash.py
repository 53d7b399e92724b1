"""Near-duplicate documents by SimHash and a generalised pigeonhole search.

A document's fingerprint has a bit for each of 64 majority votes over its
hashed word shingles.  Documents whose fingerprints differ in few bits are
linked; the links' connected components are the groups of near-duplicates.

The search cuts the 64 bits into partitions that keep correlated bits
together.  If two fingerprints differ in at most D bits, then for thresholds
that add up to D - parts + 1 they differ in at most a partition's threshold
in one of them.  A dynamic programme hands out the thresholds (-1: never
probed) to the lowest estimated number of candidates.  Buckets of one probe
are verified bit by bit; a bucket that is too large is cut by the same
principle over its remaining bits until all of them are small, so no link is
lost and no group of copies meets in one task.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm.components import connected_components
from canopy.llm.rows import append_columns, written

BITS = 64
#: Rows of a bucket that one task compares with each other.
BUCKET = 512
#: Fingerprints from which candidate counts are estimated.  They steer the
#: cost of the search, not its result.
ESTIMATE_ROWS = 2048


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=seed), runs), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` with ``simhash`` (long)."""
    return append_columns(docs, text, [("simhash", T.LongType())],
                          lambda texts: [[fingerprint(t, shingle, seed) for t in texts]])


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _mask(bits) -> int:
    return _signed(sum(1 << int(b) for b in bits))


def group_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` of near-equal size, correlated bits together."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    centred = bits - bits.mean(0)
    spread = np.sqrt((centred ** 2).sum(0)) + 1e-9
    alike = np.abs(centred.T @ centred / np.outer(spread, spread))
    left, groups = set(range(BITS)), []
    for i in range(parts):
        size = len(left) // (parts - i)
        first = max(left, key=lambda b: (alike[b, list(left)].sum(), -b))
        group = [first]
        left.discard(first)
        while len(group) < size:
            group.append(max(left, key=lambda b: (alike[b, group].sum(), -b)))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def allot_thresholds(costs: list[dict[int, float]], total: int) -> list[int]:
    """Thresholds, one per partition, that add up to ``total`` at the least cost."""
    best = {0: (0.0, [])}
    for options in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, c in options.items():
                if spent + t not in reached or cost + c < reached[spent + t][0]:
                    reached[spent + t] = (cost + c, chosen + [t])
        best = reached
    return best[total][1]


def plan_probes(sample: np.ndarray, rows: int, distance: int) -> list[tuple[int, int]]:
    """(bits that a probe compares, bits left free) for the cheapest plan."""
    n = len(sample)
    plans = []
    for parts in range(max(1, (distance + 2) // 2), distance + 2):
        groups, costs = group_bits(sample, parts), []
        for group in groups:
            own = sample & np.uint64(_mask(group) % (1 << 64))
            near = np.zeros(2)
            for at in range(0, n, 256):
                d = np.bitwise_count(own[at:at + 256, None] ^ own[None])
                near += [(d == 0).sum(), (d <= 1).sum()]
            pairs = (near - n) * (rows / max(1, n)) ** 2 / 2
            costs.append({-1: 0.0, 0: pairs[0] + 50.0 * rows, 1: pairs[1] * 2 + 50.0 * rows * len(group)})
        total = distance - parts + 1
        if total <= parts:
            chosen = allot_thresholds(costs, total)
            plans.append((sum(c[t] for c, t in zip(costs, chosen)), parts, groups, chosen))
    _, _, groups, chosen = min(plans, key=lambda p: p[:2])
    probes = []
    for group, threshold in zip(groups, chosen):
        free = _mask(set(range(BITS)) - set(group))
        if threshold == 0:
            probes.append((_mask(group), free))
        elif threshold == 1:  # one bit may differ: leave out each in turn
            probes += [(_mask(set(group) - {b}), free) for b in group]
    return probes


def _blocks(free: int, parts: int) -> list[tuple[int, int]]:
    bits = [b for b in range(BITS) if free >> b & 1]
    cut = np.array_split(np.array(bits, int), min(parts, len(bits)))
    return [(_mask(c), _mask(set(bits) - set(c.tolist()))) for c in cut]


def _links_of(values: list[np.ndarray], distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of each bucket's links: every row with its group's least."""
    a, b = [], []
    for v in values:
        v = np.sort(v)
        bits = v.view(np.uint64)  # of a signed number, only the magnitude's bits are counted
        near = np.bitwise_count(bits[:, None] ^ bits[None]) <= distance
        np.fill_diagonal(near, False)
        if not near.any():
            continue
        label = np.arange(len(v))
        while True:
            least = np.where(near, label[None], len(v)).min(1)
            now = np.minimum(label, least)
            now = np.minimum(now, now[now])
            if (now == label).all():
                break
            label = now
        moved = np.flatnonzero(label != np.arange(len(v)))
        a.append(v[moved])
        b.append(v[label[moved]])
    empty = np.empty(0, np.int64)
    return np.concatenate(a or [empty]), np.concatenate(b or [empty])


def near_links(spark: SparkSession, prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``prints`` (simhash)
    within ``distance`` bits: a spanning forest of each bucket, not all pairs."""
    sample = np.array([r[0] for r in prints.orderBy(F.xxhash64("simhash")).limit(ESTIMATE_ROWS).collect()], np.int64)
    sample = sample.view(np.uint64)
    nothing = spark.createDataFrame([], "a long, b long")
    if len(sample) < 2:
        return nothing
    level = plan_probes(sample, prints.count(), distance)
    value = F.col("simhash")
    rows = prints.select("simhash", F.explode(F.array(*[
        F.struct(F.lit(i).alias("probe"), value.bitwiseAND(F.lit(mask)).alias("bucket"))
        for i, (mask, _) in enumerate(level)])).alias("p")).select("simhash", "p.*")

    def compare(batches):
        for batch in batches:
            buckets = batch.column("rows")
            flat, ends = buckets.flatten().to_numpy(zero_copy_only=False), np.cumsum(pc.list_value_length(buckets).to_numpy(zero_copy_only=False))
            a, b = _links_of(np.split(flat, ends[:-1]), distance)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    found = nothing
    while True:
        sizes = rows.groupBy("probe", "bucket").agg(F.count("*").alias("n")).where("n > 1")
        small = rows.join(sizes.where(F.col("n") <= BUCKET), ["probe", "bucket"])
        lists = small.groupBy("probe", "bucket").agg(F.collect_list("simhash").alias("rows")).select("rows")
        found = found.unionByName(lists.mapInArrow(compare, "a long, b long"))
        large = sizes.where(F.col("n") > BUCKET).select("probe", "bucket")
        probes = [r[0] for r in large.select("probe").distinct().collect()]
        if not probes:
            return found
        # Cut the large buckets by the bits that their probe left free.
        below = [(p, mask, free) for p in sorted(probes) for mask, free in _blocks(level[p][1], distance + 1)]
        cuts = spark.createDataFrame([(p, i, mask) for i, (p, mask, _) in enumerate(below)],
                                     "probe int, next int, mask long")
        rows = written(spark, rows.join(large, ["probe", "bucket"]).join(F.broadcast(cuts), "probe").select(
            "simhash", F.col("next").alias("probe"),
            F.xxhash64("bucket", value.bitwiseAND(F.col("mask"))).alias("bucket")), "buckets")
        level = [(mask, free) for _, mask, free in below]


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                          shingle: int = 3, distance: int = 3, seed: int = 42) -> DataFrame:
    """One row per document: ``key``, ``simhash`` and ``component``, the least
    key reachable over links of ``distance`` bits or fewer.

    Null and empty texts have fingerprint 0 and are linked like any other.
    A null key is returned and never names a group that has another key.
    """
    prints = written(spark, with_fingerprint(docs.select(key, text), text, shingle, seed)
                     .select(key, "simhash"), "fingerprints")
    groups = written(spark, prints.groupBy("simhash").agg(F.min(key).alias("least")), "distinct-fingerprints")
    members = connected_components(spark, near_links(spark, groups.select("simhash"), distance))
    named = groups.join(members.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "least", F.coalesce("component", "simhash").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("first"))
    classes = named.join(least, "component").select("simhash", F.col("first").alias("component"))
    return prints.join(classes, "simhash").select(key, "simhash", "component")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                           shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` without near-duplicates: the row with the group's least key stays.
    Of rows that repeat this key, one stays.  Rows without a key stay, since no
    group can name them."""
    groups = near_duplicate_groups(spark, docs, key, text, shingle, distance)
    first = groups.where(F.col(key) == F.col("component")).select(key).distinct()
    return (docs.join(first, key, "left_semi").dropDuplicates([key]).select(docs.columns)
            .unionByName(docs.where(F.col(key).isNull())))
