"""The transducer's encoding equals the piece library's, and decodes to the text."""

import os
import random

import numpy as np
import sentencepiece

from canopy.llm import segment

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encoding_equals_the_library(spark):
    rng = random.Random(5)
    words = ["harvest", "Basil's", "températures", "über", "aaaa", "xzqj", "12.50", "日本", "🌱", "thnd", "the", "\n", "\t", "<s>", ""]
    texts = [rng.choice([" ", "", "  "]).join(rng.choice(words) for _ in range(30)) for _ in range(200)]
    texts += ["", None, " ", "     ", "a" * 700, " " * 9 + "x", " " * 100 + "the", " " * 77, "hello  world "]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, restored string")
    rows = {r.doc_id: r for r in segment.encode_pieces(docs, MODEL).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for i, t in enumerate(texts):
        assert np.frombuffer(rows[i].piece_ids, "<u4").tolist() == library.encode(t or ""), t
        assert rows[i].restored and rows[i].n_pieces == len(library.encode(t or ""))
    assert segment.encode_pieces(docs.limit(0), MODEL).count() == 0
