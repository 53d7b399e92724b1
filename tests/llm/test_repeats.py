"""Repeated strings against a brute-force count, on small made-up texts."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from canopy.llm import repeats
from canopy.llm.collection_bwt import repeated_windows


def brute_starts(texts, window):
    found = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    return [[i for i in range(len(t) - window + 1) if found[t[i:i + window]] > 1] for t in texts]


def brute_removed(texts, window):
    out = []
    for text, starts in zip(texts, brute_starts(texts, window)):
        gone = {i + k for i in starts for k in range(window)}
        spans = sum(i - 1 not in gone for i in gone)
        out.append((bytes(b for i, b in enumerate(text) if i not in gone), len(text), len(gone), spans))
    return out


def made_up_texts(rng, n):
    shared = bytes(rng.choice(b"abcd") for _ in range(90))
    texts = []
    for _ in range(n):
        a = rng.randrange(60)
        texts.append(bytes(rng.choice(b"abcd") for _ in range(rng.randrange(25)))
                     + shared[a:a + rng.randrange(50)] + bytes(rng.choice(b"efg") for _ in range(rng.randrange(15))))
    return texts


@pytest.mark.parametrize("seed", range(12))
def test_transform_finds_all_repeats(seed):
    rng = random.Random(seed)
    texts = made_up_texts(rng, 10) + [b"", b"a" * 30]
    assert [w.tolist() for w in repeated_windows(texts, 6)] == brute_starts(texts, 6)


@pytest.mark.parametrize("crowd", [400, 2])
def test_removal_matches_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(4)
    texts = [t.decode() for t in made_up_texts(rng, 60)] + ["é" * 40, "x" * 70, "", None, "short", "start " + "period " * 6 + "end"]
    texts += [texts[0], texts[3] + texts[5], "é" * 25]
    docs = spark.createDataFrame([(i, t, "y") for i, t in enumerate(texts)], "doc_id long, text string, KEPT string")
    got = repeats.remove_repeats(spark, docs, window=25)
    want = brute_removed([(t or "").encode() for t in texts], 25)
    rows = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got.collect()}
    assert rows == dict(enumerate(want))
    assert repeats.remove_repeats(spark, docs.limit(0), window=25).count() == 0


def brute_words(texts, words):
    """Words left where each run of ``words`` words that starts twice or more is gone."""
    split = [t.split() for t in texts]
    found = Counter(tuple(w[i:i + words]) for w in split for i in range(len(w) - words + 1))
    out = []
    for w in split:
        gone = {i + k for i in range(len(w) - words + 1) if found[tuple(w[i:i + words])] > 1 for k in range(words)}
        out.append([word for i, word in enumerate(w) if i not in gone])
    return out


def test_passages_recur_by_words(spark):
    rng = random.Random(9)
    shared = [rng.choice(["a", "bé", "of", "the", "word"]) + str(rng.randrange(9)) for _ in range(60)]
    texts = []
    for i in range(80):
        a = rng.randrange(50)
        own = [[f"own{i}x{rng.randrange(99)}" for _ in range(rng.randrange(6))] for _ in range(2)]
        texts.append("".join(w + rng.choice([" ", "\n", " \t"]) for w in own[0] + shared[a:a + rng.randrange(20)] + own[1]))
    texts += ["x " * 30, "x " * 9, "", texts[0], " " + texts[1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = repeats.remove_repeats(spark, docs, window=4000, words=10, as_text=True).collect()
    assert [r.text.split() for r in sorted(got)] == brute_words(texts, 10)
    assert all(r.n_bytes - r.n_removed == len(r.text.encode()) for r in got)


def test_pipeline_cuts_short_passages_of_many_words(spark):
    passage = " ".join(f"w{i}" for i in range(55))
    string = "".join(f"{i:04}" for i in range(100))
    texts = [f"one {passage} two", f"three\n{passage}\nfour", f"five {string} six", f"seven ({string}) eight",
             "nine " + " ".join(passage.split()[:49])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert len(passage) < 400 and got == {0: "one two", 1: "three\nfour", 2: "five  six", 3: "seven () eight", 4: texts[4]}
