"""Packed pieces hold every token once, in sequences without gaps."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from canopy.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]


def test_every_token_lies_in_one_place(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["leaf", "Basil", "12.5", "é", "über"]) for _ in range(rng.randrange(200)))
             for _ in range(300)] + [None, "", "a\n\n  b", "x" * 3000, "one  <|endoftext|> two<|endoftext|>",
              "a" + " " * 1_000_000 + "<|endoftext|>b"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(5, "twice", 0), (None, "none", 0)],
                                 "doc_id long, text string, offset int").repartition(5)
    ranks = packing.load_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    rows = packing.pack(spark, docs, ranks, window=64, added=packing.load_added_tokens(f"{FOLDER}/byte_bpe_50k.json")).collect()
    model = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    ids = {i: np.array(model.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in enumerate(texts)}
    found, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        if r.doc_id not in (5, None):
            assert r.doc_tokens == len(ids[r.doc_id])
            assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
            found[r.doc_id].append((r.start, r.length))
    for doc, parts in [*found.items(), *sequences.items()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
    assert all(sum(n for _, n in found[i]) == len(ids[i]) for i in ids if i != 5)
    totals = [sum(n for _, n in sequences[s]) for s in sorted(sequences)]
    assert sorted(sequences) == list(range(len(totals))) and all(t == 64 for t in totals[:-1])
    assert packing.pack(spark, docs.limit(0), ranks).count() == 0


def test_counts_use_up_the_histogram():
    histogram = {10: 400, 54: 400, 20: 300, 24: 150, 7: 3}
    layout = packing.plan_layout(histogram, 64)
    placed = defaultdict(int)
    for length, _, n, _, _ in layout.slots.tolist():
        placed[length] += n
    assert sum(placed.values()) > 0.9 * sum(histogram.values())
    assert all(placed[x] <= n for x, n in histogram.items())
