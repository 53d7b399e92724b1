"""Languages told apart on held-out, made-up texts; phrases against brute force."""

import random

import pytest

from canopy.llm import language

SYLLABLES = {"aa": ["lo", "mi", "ren", "ta"], "bb": ["sch", "ung", "ber", "ä"], "cc": ["tio", "mi", "que", "é"]}


def text(rng, name, n=60):
    return " ".join("".join(rng.choice(SYLLABLES[name]) for _ in range(3)) for _ in range(n))


def brute_phrases(sample, codes):
    count, phrase = 1, []
    for c in codes:
        phrase.append(c)
        if not any(sample[i:i + len(phrase)] == phrase for i in range(len(sample))):
            count, phrase = count + 1, [c]
    return count


@pytest.mark.parametrize("table", [language.TABLE, 0])
def test_phrases_match_brute_force(monkeypatch, table):
    monkeypatch.setattr(language, "TABLE", table)
    rng = random.Random(1)
    samples = {name: text(rng, name, 30) for name in SYLLABLES}
    parser = language.CrossParser(samples)
    texts = [text(rng, "aa", 20), text(rng, "bb", 5), "Loren-Mita 77 lomi"]
    want = [[brute_phrases(parser.code(samples[x]).tolist(), parser.code(t).tolist()) for x in parser.languages]
            for t in texts]
    assert parser.phrases(texts).tolist() == want


def test_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, name), name if i < 150 else None) for i in range(300)
            for name in [sorted(SYLLABLES)[i % 3]]]
    odd = [(900, None, None), (901, "12 -- !", "aa"), (902, "", None), (903, text(rng, "bb", 3000), None), (903, "字", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = [(r.doc_id, r.lang_pred, r.lang_score) for r in
           language.identify_language(docs, language.learn_samples(docs)).collect()]
    assert sum(p == sorted(SYLLABLES)[i % 3] for i, p, _ in got if 150 <= i < 300) >= 147
    assert [p for i, p, _ in got if i in (900, 901, 902)] == ["und"] * 3 and (903, "bb") in [g[:2] for g in got]
    assert all(0 <= s <= 1 for _, _, s in got)
    assert language.identify_language(docs, {}).where("lang_pred <> 'und'").count() == 0
    assert language.learn_samples(docs.limit(0)) == {}


def test_scripts_beyond_the_latin_one():
    # Made-up strings of common characters, not sentences.
    samples = {"aa": "lomi renta", "ja": "これは木です。水をのむ", "ko": "나무와 물을 본다", "zh": "这是树木，我们喝水"}
    counts = language.CrossParser(samples).phrases(["木です", "물을 본다", "我们喝水", "renta"])
    assert [[row.index(min(row)), row.count(min(row))] for row in counts.tolist()] == [[1, 1], [2, 1], [3, 1], [0, 1]]
