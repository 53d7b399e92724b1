"""Tree-wise byte-pair encoding against a plain encoder on made-up texts."""

import hashlib
import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from canopy.llm import byte_pairs

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.load_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def texts():
    rng = random.Random(5)
    kinds = [" ", "  ", "\n", "\t", "a", "an", "ing", "'", "'r", "'re", "é", "Ж", "漢字", "1", "20", "-", "==", "🌱", "　", "\x1c", "ß's"]
    for n in (1, 3, 9, 40, 200):
        for _ in range(120):
            yield "".join(rng.choices(rng.sample(kinds, rng.randrange(1, 6)), k=n))
    yield from ("", " " * 5000, "x" + " " * 777 + "y", "=" * 3001 + "-", "ha" * 2500, "\n" * 999 + " a",
                "".join(rng.choices("acgt", k=4000)), "one<|endoftext|>two")


@pytest.mark.parametrize("leaf", [1, 3, 16, 2048])
def test_equals_a_plain_encoder(monkeypatch, ranks, plain, leaf):
    monkeypatch.setattr(byte_pairs, "TEXT_LEAF", leaf)
    monkeypatch.setattr(byte_pairs, "WORD_LEAF", min(leaf, 64))
    monkeypatch.setattr(byte_pairs, "DECODED_LEAF", leaf)
    pairs = byte_pairs.BytePairs(ranks)
    for text in texts():
        ids = pairs.encode(text)
        assert ids == plain.encode_ordinary(text), repr(text)
        assert pairs.decode(ids) == text.encode()


def test_every_character_is_cut_like_the_plain_encoder(ranks, plain):
    pairs = byte_pairs.BytePairs(ranks)
    for start in range(0, 0x110000, 4096):
        text = "".join(f"a{chr(c)} " for c in range(start, start + 4096) if not 0xD800 <= c < 0xE000)
        assert pairs.encode(text) == plain.encode_ordinary(text), hex(start)


def test_table_with_odd_rows(spark, ranks, plain):
    rows = [(1, "A leaf, two leaves.", 7), (2, None, 7), (3, "", 7), (3, "", 7), (None, "ß" * 5000, 7), (4, " " * 1_000_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    encoded = byte_pairs.encode_bytes(docs, ranks)
    got = byte_pairs.decode_bytes(encoded, ranks).collect()
    assert encoded.columns == ["doc_id", "text", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"]
    assert len(got) == len(rows)
    other = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")  # the plain encoder gives up on such runs of spaces
    for row in got:
        ids = other.encode(row.text).ids if row.doc_id == 4 else plain.encode_ordinary(row.text or "")
        assert row.n_tokens == len(ids) and row.decoded == (row.text or "")
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
    assert byte_pairs.encode_bytes(docs.limit(0), ranks).count() == 0
