"""Arrow helpers shared by the text operators.

The operators keep every column of their input and add their own.  Where an
input column has the name of an added one (in any letter case), the added
column replaces it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.session import new_run_dir

ARROW = {T.LongType(): pa.int64(), T.IntegerType(): pa.int32(), T.DoubleType(): pa.float64(),
         T.StringType(): pa.string(), T.BinaryType(): pa.binary(), T.BooleanType(): pa.bool_()}


def pieces(batches: Iterator[pa.RecordBatch], column: str | int, most_bytes: int = 8 << 20):
    """Cut Arrow batches so that ``column`` holds about ``most_bytes`` a piece:
    a task's memory then follows the longest text, not the batch size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        step = max(1, int(batch.num_rows * most_bytes / max(1, batch.column(column).nbytes)))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)
    # The worker lives on for other tasks; what this one took goes back to the system.
    pa.default_memory_pool().release_unused()


def append_columns(df: DataFrame, source: str, fields: list[tuple[str, T.DataType]],
                   compute: Callable[[list], list[list]]) -> DataFrame:
    """``df`` with the columns that ``compute`` derives from ``source``.

    ``compute`` takes the list of values of one piece and returns one list per
    field.  It runs inside the tasks that read ``df``: nothing is shuffled.
    """
    new = {name.lower() for name, _ in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    names = [f.name for f in kept]
    # A source that stays goes to the workers once.
    at = names.index(source) if source in names else len(kept)
    rows = df.select(*[F.col(f"`{c}`") for c in names + [source][:at == len(kept)]])

    def run(batches):
        for part in pieces(batches, at):
            made = compute(part.column(at).to_pylist())
            arrays = [part.column(i) for i in range(len(kept))]
            arrays += [pa.array(values, ARROW[kind]) for values, (_, kind) in zip(made, fields)]
            yield pa.RecordBatch.from_arrays(arrays, names=names + [n for n, _ in fields])

    schema = T.StructType(kept + [T.StructField(name, kind) for name, kind in fields])
    return rows.mapInArrow(run, schema)


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as a table in the shared folder and read back, which cuts
    its lineage and outlives any executor."""
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, text and label of up to ``most`` documents of each class, chosen by a hash of the key.

    Only a model is fitted on them, so the sample is bounded however large the
    tables grow.  It is drawn from ``docs``: labels of other documents don't count.  A
    key with several labels counts as its highest; keys without a label or a text
    are left out, and of repeated keys the least text stays.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
             .groupBy(key).agg(F.max(label).cast("int").alias("label")))
    present = docs.where(F.col(text).isNotNull()).select(key).distinct().join(known, key)
    picked = None
    for value in (0, 1):
        part = present.where(F.col("label") == value).orderBy(F.xxhash64(key), key).limit(most)
        picked = part if picked is None else picked.unionByName(part)
    return (docs.where(F.col(text).isNotNull()).select(key, F.col(text).alias("text"))
            .join(F.broadcast(picked), key)
            .groupBy(key).agg(F.min(F.struct("text", "label")).alias("r")).select(key, "r.*"))


def spread_out(text: str, chars: int, parts: int = 16) -> Column:
    """``text``, or where it is longer than ``chars``, that many characters from
    ``parts`` places that are spread evenly over it."""
    size = F.length(text)
    places = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.substring(
        F.col(text), (i * (size - chars // parts) / (parts - 1)).cast("int") + 1, F.lit(chars // parts)))
    return F.when(size > chars, F.array_join(places, "\n")).otherwise(F.col(text))


def remainder(key: str | Column, parts: int) -> Column:
    """crc32 of a key's text modulo ``parts``: a split that any tool can redo."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % parts
