"""Quality rules, toxicity scores and near-duplicate groups on small made-up texts."""

import random

import numpy as np
import pytest

from canopy.llm import quality, simhash, toxicity
from canopy.llm.components import connected_components

SCHEMA = "doc_id long, text string"
# Invented syllable words stand in for prose; the last two lists are made-up
# insults and junk for these tests only.
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("nda", "rel", "sto", "vin", "ph", "gor")]
INSULTS = ["zugblat", "zugblatter", "krevnok"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def brute_groups(prints, distance):
    ids = sorted(prints)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= distance and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_simhash_votes_over_shingles():
    import xxhash
    text = "One two\tTHREE four\nfive"
    words = ["one", "two", "three", "four", "five"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), seed=42) for i in range(3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint(text) % 2**64 == want
    assert simhash.fingerprint("Äb  c") % 2**64 == sum(
        1 << b for b in range(64) if xxhash.xxh64_intdigest("Äb c".encode(), seed=42) >> b & 1)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("bucket", [512, 4])
def test_links_match_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = np.random.default_rng(3)
    centres = rng.integers(-2**63, 2**63, 12)
    values = {int(c) ^ simhash._mask({a, b}) for c in centres for a, b in rng.integers(0, 64, (12, 2)).tolist()}
    top = simhash._mask({63, 20})  # two bits from 0, one of them the sign
    values = sorted(values | {0, 1, 7, 15, top})
    prints = spark.createDataFrame([(v,) for v in values], "simhash long")
    links = simhash.near_links(spark, prints, 3)
    assert all((a ^ b).bit_count() <= 64 for a, b in links.collect())
    found = {r["node"]: r["component"] for r in connected_components(spark, links).collect()}
    assert {v: found.get(v, v) for v in values} == brute_groups({v: v for v in values}, 3)


def test_near_duplicate_groups_keep_one_row(spark):
    rng = random.Random(5)
    long = prose(rng, 400)
    rows = [(4, long), (2, long + " end"), (9, prose(rng, 300)), (7, None), (8, ""), (9, "other text here now"),
            (None, "no key"), (4, long)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", Simhash string")
    got = simhash.near_duplicate_groups(spark, docs)
    assert got.columns == ["doc_id", "simhash", "component"]
    groups = {(r.doc_id, r.component) for r in got.collect()}
    assert {(4, 2), (2, 2), (7, 7), (8, 7)} <= groups and got.count() == len(rows)
    kept = simhash.keep_one_of_each_group(spark, docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 2, 7, 9]
    assert simhash.near_duplicate_groups(spark, docs.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(60, 50), (50, 60), (70, 70)], "a long, b long")
    got = {r.node: r.component for r in connected_components(spark, links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 50: 50, 60: 50}


def brute_repeats(words):
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)})


def test_text_statistics():
    text = "a b c x a b c\n\n#* a b\nq\nq\n \nq r"
    words = [w for w in text.replace("\n", " ").split(" ") if w]
    got = dict(zip([n for n, _ in quality.COUNTS], quality.describe(text)))
    assert got == {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": 2,
                   "n_dup_lines": 1, "n_repeat_words": brute_repeats(words)}
    assert quality.describe(None)[:5] == quality.describe("")[:5] == (0, 0, 0, 0, 0)
    rng = random.Random(1)
    for n in (3, 4, 50, 200):
        words = prose(rng, n).split()[:n]
        assert quality.describe(" ".join(words))[4] == brute_repeats(words)


def test_rules_reject_junk_and_keep_prose(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 80) if i % 4 else prose(rng, 80).replace(" ", "### ")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 200, 2)] + [(3, None), (None, 0)],
                                   "doc_id long, quality int")
    odd = [(500, None), (501, ""), (502, "too short"), (503, "same three words " * 30)]
    docs = spark.createDataFrame([(*r, 1.5) for r in rows + odd], SCHEMA + ", KEPT double")
    rules = quality.learn_rules(docs, labels, min_words=50)
    assert rules
    got = {r.doc_id: r for r in quality.judge(quality.with_statistics(docs), rules).collect()}
    assert all(got[i].kept == bool(i % 4) for i in range(200))
    assert all(got[i].base_failed and not got[i].kept for i in (500, 501, 502, 503))
    assert quality.learn_rules(docs, labels.limit(0)) == []
    assert quality.judge(quality.with_statistics(docs.limit(0)), rules).count() == 0


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(7)

    def text(toxic):
        words = prose(rng, 60).split()
        for _ in range(4 * toxic):
            words[rng.randrange(60)] = rng.choice(INSULTS)
        return " ".join(words)

    rows = [(i, text(i % 5 == 0)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), (902, "krevnok" * 2000)], SCHEMA)
    model = toxicity.learn_toxicity(docs, labels)
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    right = sum((got[i] >= 0.7) == (i % 5 == 0) for i in range(300, 600))
    assert right >= 294
    assert got[900] == got[901] < 0.5 and all(0 <= v <= 1 for v in got.values())
    none = toxicity.learn_toxicity(docs, labels.where("toxic = 0"))
    assert toxicity.score_toxicity(docs, none).where("toxicity >= 0.5").count() == 0


def test_toxicity_scores_match_a_plain_count(spark):
    import math
    rng = random.Random(8)
    sample = [(prose(rng, 60) + (" " + " ".join(rng.choices(INSULTS, k=3)) if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(240)]
    model = toxicity.fit_toxicity(sample)
    rows = [(i, t) for i, (t, _) in enumerate(sample[:30])] + [(90, None), (91, ""), (92, "x" * 200 + " krevnok")]
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(spark.createDataFrame(rows, SCHEMA), model).collect()}
    saves = toxicity.WordScorer(model.toxic, model.ordinary).__missing__
    for i, text in rows:
        words = (text or "").lower().split()
        saved = sum(max(0, saves(w) - model.threshold) for w in words)
        a, b, c = model.weights
        odds = a + b * math.log(1 + saved) + c * math.log(1 + len(words)) if saved else model.without
        assert got[i] == pytest.approx(1 / (1 + math.exp(-odds)), abs=1e-9)
    assert all((got[i] >= 0.7) == (y == 1) for i, (_, y) in enumerate(sample[:30])) and got[90] == got[91] < 0.5
