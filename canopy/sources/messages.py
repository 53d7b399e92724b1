"""Broker messages as landed: de-duplication and record extraction.

A message is identified by ``(topic, partition_id, offset_id)``: a replay after
a consumer restart repeats the whole row under the same identity and is
collapsed here, while a producer retry gets a new offset and is kept.  A
payload may hold one JSON object or an array of objects; each element becomes
one record with its zero-based ``element_index``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions import jsonvals as J

MESSAGE_KEY = ["topic", "partition_id", "offset_id"]
MESSAGE_COLUMNS = ["topic", "partition_id", "offset_id", "message_key", "received_at", "payload"]


def distinct_messages(messages: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """One row per message identity, optionally for some topics only.

    A replay repeats the whole landed row under the same identity, so the
    de-duplication groups on all columns: a hash aggregate (no sort of the
    payloads) with a map-side partial step, so only one copy per map task
    crosses the shuffle.  The topic filter reaches the Parquet scan.
    """
    df = messages.select(*MESSAGE_COLUMNS)
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df.distinct()


def with_document(messages: DataFrame) -> DataFrame:
    """Add ``doc``: the parsed payload as a variant (null when unparseable)."""
    return messages.withColumn("doc", J.parse("payload"))


def explode_records(messages: DataFrame, keep_unparsed: bool = False) -> DataFrame:
    """One row per record of each message, with ``rec`` and ``element_index``.

    With ``keep_unparsed`` a message whose payload is not JSON yields one row
    with ``rec`` null and ``element_index`` −1.
    """
    docs = with_document(messages)
    exploded = docs.select(
        "*", F.posexplode_outer(J.records(F.col("doc"))).alias("element_index", "rec"))
    exploded = exploded.withColumn(
        "element_index",
        F.when(F.col("doc").isNull(), F.lit(-1)).otherwise(F.col("element_index")).cast("int"))
    if not keep_unparsed:
        exploded = exploded.where(F.col("doc").isNotNull() & F.col("rec").isNotNull())
    else:
        exploded = exploded.where(F.col("doc").isNull() | F.col("rec").isNotNull())
    return exploded


def object_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Distinct messages of one topic whose payload is a JSON object, with ``doc``."""
    docs = with_document(distinct_messages(messages, [topic]))
    return docs.where(J.is_object(F.col("doc")))
