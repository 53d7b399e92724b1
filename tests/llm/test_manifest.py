"""The manifest against a tree that is built in one piece, on made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from canopy.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes):
    """Root, and per node its siblings' digests on the way there."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = nodes[i // 8 * 8:i // 8 * 8 + 8]
            path.append((run[:i % 8], run[i % 8 + 1:]))
        nodes, at = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)], [i // 8 for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("depth", [1, 3])
def test_equals_a_plain_tree(spark, depth):
    sizes = {None: 3, "": 1, "de": 1, "en": 600, "fr": 65, "z": 9, "é": 8}
    rows = [(i * 100 + n, lang, None if i % 7 == 3 else f"Leaf {i} é", 1)
            for n, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, leaf int").repartition(7)
    changed = {"text": F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))}
    got = manifest.prove(spark, docs, COLUMNS, changed, keep_siblings=True, depth=depth).collect()
    want, tops = {}, {}
    for lang in sizes:
        mine = sorted(r for r in rows if r[1] == lang)
        leaves = [leaf(*r[:3]) for r in mine]
        tops[lang], paths = plain_tree(leaves)
        want |= {r[0]: (lang, digest, path, r[2]) for r, digest, path in zip(mine, leaves, paths)}
    root, crown = plain_tree(list(tops.values()))
    assert len(got) == len(rows)
    for row in got:
        lang, digest, path, text = want[row.doc_id]
        path = path + crown[list(tops).index(lang)]
        assert (row.leaf, row.subroot, row.root) == (digest, tops[lang], root)
        assert row.proof_sha256 == h(*(d for left, right in path for d in left + right))
        assert (row.lefts, row.rights) == (["".join(p[0]) for p in path], ["".join(p[1]) for p in path])
        assert row.verified == (row.folded_root == root) == (row.doc_id % 3 != 0 or text is None)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    rows = [(None, "en", "a"), (5, "en", None), (5, "en", None), (5, "en", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    got = manifest.prove(spark, docs, COLUMNS).collect()
    leaves = [leaf(None, "en", "a")] + sorted(leaf(*r) for r in rows[1:])
    assert {r.root for r in got} == {h(*leaves)} and all(r.verified for r in got) and len(got) == 4
    assert manifest.prove(spark, docs.limit(0), COLUMNS).count() == 0
    alone = manifest.prove(spark, docs.limit(1), COLUMNS).first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof_sha256 == h("")
