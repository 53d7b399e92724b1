"""Landed JSON files → one row per record.

A file may hold one object, an array of objects, or JSON lines.  Each file
is read whole (``wholetext``), parsed into a variant, and arrays are
exploded; a file that is neither JSON nor JSON lines is set aside with its
path instead of failing the job.  JSON-lines folders that are large can be
read line by line with ``lines=True``, which keeps files splittable.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions import jsonvals as J


def read_json_records(spark: SparkSession, path: str, lines: bool = False) -> tuple[DataFrame, DataFrame]:
    """Returns ``(records, unreadable)``: records have ``source_file``,
    ``record_index`` and ``record`` (JSON text of one object); unreadable
    lists the files (or lines) that did not parse."""
    if lines:
        raw = spark.read.text(path).select(F.col("_metadata.file_path").alias("source_file"),
                                           F.col("value").alias("text"))
        raw = raw.where(F.trim("text") != "")
        parsed = raw.withColumn("doc", J.parse("text"))
        bad = parsed.where(F.col("doc").isNull()).select("source_file", "text")
        recs = parsed.where(F.col("doc").isNotNull()).select(
            "source_file", F.posexplode(J.records(F.col("doc"))).alias("record_index", "rec"))
    else:
        raw = spark.read.text(path, wholetext=True).select(
            F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("text"))
        whole = J.parse("text")
        # JSON lines: several non-empty lines that each parse on their own
        # (a pretty-printed document has lines that do not).
        per_line = F.transform(F.filter(F.split("text", r"\r?\n"), lambda s: F.trim(s) != ""),
                               lambda s: F.try_parse_json(s))
        is_lines = (F.size(per_line) > 1) & F.forall(per_line, lambda d: d.isNotNull())
        docs = F.when(is_lines, per_line).otherwise(F.array(whole))
        parsed = raw.withColumn("docs", docs)
        readable = F.forall("docs", lambda d: d.isNotNull()) & (F.size("docs") > 0)
        bad = parsed.where(~readable).select("source_file", "text")
        recs = (parsed.where(readable)
                .select("source_file", F.explode("docs").alias("doc"))
                .select("source_file", F.explode(J.records(F.col("doc"))).alias("rec")))
        recs = recs.select("source_file", F.lit(None).cast("int").alias("record_index"), "rec")
    out = recs.where(J.is_object(F.col("rec"))).select(
        "source_file", F.col("record_index").cast("int").alias("record_index"),
        F.to_json(F.col("rec")).alias("record"))
    return out, bad


def records_as(records: DataFrame, schema: str) -> DataFrame:
    """Records parsed into a typed struct with ``from_json``."""
    return records.select("source_file", F.from_json("record", schema).alias("r")).select("source_file", "r.*")


def file_records(content: str | None) -> list[dict] | None:
    """Objects in a file's text: one object, an array of objects, or one object
    a line.  None if any part of it is something else, or nested too deeply to parse."""
    def objects(value) -> list[dict] | None:
        rows = value if isinstance(value, list) else [value]
        return rows if all(isinstance(r, dict) for r in rows) else None

    def parse(text: str):
        try:
            return json.loads(text, parse_constant=refuse)
        except RecursionError as error:
            raise ValueError("nested too deeply") from error

    def refuse(name: str):
        raise ValueError(f"{name} is no JSON")

    try:
        return objects(parse(content or ""))
    except ValueError:
        lines = [line for line in (content or "").split("\n") if line.strip()]
    try:
        rows = [parse(line) for line in lines]
    except ValueError:
        return None
    return rows if rows and all(isinstance(r, dict) for r in rows) else None


def landed_records(files: DataFrame) -> DataFrame:
    """Light readings of landed files (file_id, content), one row per record.
    Unreadable files give no rows; ``unreadable_files`` lists them.  Half a surrogate
    pair in a text becomes a question mark, and a number beyond a double is null."""
    def text(value):
        value = value if value is None or isinstance(value, str) else json.dumps(value)
        return value if value is None else value.encode("utf-8", "replace").decode()

    def number(value):
        try:
            return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
        except OverflowError:
            return None

    def run(batches):
        for batch in batches:
            rows = [(name, i, text(r.get("device_id")), text(r.get("measured_at")), number(r.get("ppfd")),
                     number(r.get("red_blue_ratio")))
                    for name, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for i, r in enumerate(file_records(content) or ())]
            columns = list(zip(*rows)) or [()] * 6
            kinds = (pa.int64(), pa.int32(), pa.string(), pa.string(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[
                "file_id", "record_index", "device_id", "measured_at", "ppfd", "red_blue_ratio"])
    return files.select("file_id", "content").mapInArrow(
        run, "file_id long, record_index int, device_id string, measured_at string, ppfd double, red_blue_ratio double")


def unreadable_files(files: DataFrame) -> DataFrame:
    """Rows of ``files`` whose text holds no readable records."""
    def run(batches):
        for batch in batches:
            bad = [file_records(c) is None for c in batch.column(batch.schema.get_field_index("content")).to_pylist()]
            yield batch.filter(pa.array(bad, pa.bool_()))
    return files.mapInArrow(run, files.schema)
