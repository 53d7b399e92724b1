"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir), works
on all that the step before kept, and returns documents with the same columns;
the last returns the pieces of packed sequences.  ``run`` stores every step's
result in the shared folder before the next one reads it, so a lost executor
never costs more than one step.

Columns besides ``doc_id`` and ``text`` pass through, whatever their names.  Null and
empty texts have no words, so the quality rules drop them; a text that becomes
empty later stays as a document without text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import quality, repeats, simhash, toxicity
from canopy.llm.queries import pack_documents
from canopy.llm.rows import written
from canopy.sources.tables import read_table


def filtering(stage: Callable) -> Callable:
    """A stage that sees only ``doc_id``, ``text`` and the other columns under neutral
    names, and returns all of them under their own."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        inner = {c: c if c in ("doc_id", "text") else f"__column_{i}" for i, c in enumerate(docs.columns)}
        left = stage(spark, docs.select(*[F.col(f"`{c}`").alias(name) for c, name in inner.items()]), data_dir)
        return left.select(*[F.col(name).alias(c) for c, name in inner.items()])
    return run


@filtering
def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or meet a learned rule."""
    rules = quality.learn_rules(docs, read_table(spark, data_dir, "labels"), min_words=50)
    return quality.judge(quality.with_statistics(docs), rules).where("kept")


@filtering
def drop_toxic_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity of 0.7 or more."""
    model = toxicity.learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where("toxicity < 0.7")


@filtering
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(spark, docs, shingle=3, distance=3)


@filtering
def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and strings of 400 bytes that recur out of the texts."""
    return repeats.remove_repeats(spark, docs, window=400, as_text=True, words=50)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and strings of 400 bytes that recur out of the texts;
    documents stay, even empty ones.
    Their length ``n_chars``, where they have it, follows the text."""
    left = cut_repeated_strings(spark, docs, data_dir)
    if "n_chars" not in docs.columns:
        return left
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    return pack_documents(spark, docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(spark, stage(spark, docs, data_dir), "stage")
    return docs
