"""Ready-made jobs over the stored text tables, one function per operator.

Each takes ``(spark, data_dir)``, reads whole tables and returns a compact
result: ids, scores and digests instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm import (
    byte_pairs, language, manifest, nearest, packing, pages, quality, repeats, segment, simhash, toxicity, whitening)
from canopy.llm.rows import remainder
from canopy.sources.tables import read_table


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the learned quality rules for every document."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality.learn_rules(docs, read_table(spark, data_dir, "labels"), min_words=50)
    described = quality.with_statistics(docs.select("doc_id", "text"))
    return quality.judge(described, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rule")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = toxicity.learn_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(spark, docs, shingle=3, distance=3, seed=42)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that recur."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(spark, docs, window=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs``, tokenised and packed into sequences of 1024 tokens.

    ``tokenizer_dir`` holds the rank and tokenizer files; it defaults to the environment
    variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = packing.load_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    added = packing.load_added_tokens(f"{folder}/byte_bpe_50k.json")
    return packing.pack(spark, docs, ranks, window=1024, added=added)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, packed."""
    return pack_documents(spark, read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False))
    samples = language.learn_samples(docs.where(~held_out))
    return language.identify_language(docs.select("doc_id", "text"), samples).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return pages.extract_text(read_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest.top_k(spark, vectors, F.col("vec_id") % 50 == 0, k=5)


def piece_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece count, digest and round trip of every document's encoding."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return segment.encode_pieces(docs, f"{folder}/piece_bpe_32k.model", keep_ids=False).drop("text")


def proved_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the documents with a checked proof for each.

    A third of the rows arrives with its text in lower case, so that the check has
    tampered rows to find.
    """
    docs = read_table(spark, data_dir, "documents")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    received = {"text": F.when(remainder("doc_id", 3) == 0, lower).otherwise(F.col("text"))}
    return manifest.prove(spark, docs, ["doc_id", "source", "lang", "n_chars", "text"], received)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the first eight principal components, whitened."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), components=8, scale=1024, offset=100_000)


def byte_pair_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the ids and round trip of every document's byte-pair encoding."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ranks = byte_pairs.load_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    return byte_pairs.encode_bytes(docs, ranks, keep_ids=False).drop("text")
