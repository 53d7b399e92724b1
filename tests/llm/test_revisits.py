"""Revisits resolved to earlier responses, against a plain loop."""

import datetime as dt
import random

from pyspark.sql import functions as F

from canopy.llm import revisits

SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, page int"


def test_canonical_urls(spark):
    same = ["http://www.A.org/x/?b=2&a=1&utm_source=q#top", "https://a.org:443/x?a=1&b=2", "a.org/x/?a=1&b=2"]
    rows = spark.createDataFrame([(u,) for u in same + ["http://a.org/X", "", None]], "u string")
    got = [r[0] for r in rows.select(revisits.canonical_url(F.col("u"))).collect()]
    assert got == ["a.org/x?a=1&b=2"] * 3 + ["a.org/X", "", None]


def test_matches_a_plain_loop(spark):
    rng = random.Random(1)
    start = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(300):  # captures made up for this test
        status = rng.choice([200, 304, 304, 404])
        rows.append((i, f"http://s.org/{rng.randrange(6)}", start + dt.timedelta(minutes=rng.randrange(600)), status,
                     {"ETag": rng.choice("ab"), "Date": str(i), "Content-Length": str(i)}, 0))
    got = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, url, at, status, headers, _ in rows:
        if status != 304:
            assert got[i].outcome == ("full" if status == 200 else "other") and got[i].refers_to is None
            continue
        before = [(r[2], r[0], r[4]) for r in rows if r[1] == url and r[3] == 200 and r[2] < at]
        if not before:
            assert got[i].outcome == "no earlier response"
            continue
        _, base, stored = max(before, key=lambda b: b[:2])
        agrees = stored["ETag"] == headers["ETag"]
        assert (got[i].outcome, got[i].refers_to) == (("resolved", base) if agrees else ("validators differ", None))
        if agrees:
            assert got[i].headers == {"etag": stored["ETag"], "date": str(i), "content-length": str(base)}


def test_odd_captures(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [(1, None, at, 304, None, 0), (2, "http://a.org", None, 304, {"ETag": "x"}, 0), (3, "http://a.org", at, None, None, 0),
            (4, "http://a.org", at, 200, {"ETag": "x", "etag": "y"}, 0), (5, "http://a.org", at, 304, {"ETag": "y"}, 0),
            (6, "http://a.org", at + dt.timedelta(days=9), 304, {"etag": "y"}, 0), (6, "http://a.org", at + dt.timedelta(days=9), 304, {"etag": "y"}, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.record_id, r.outcome) for r in revisits.resolve_revisits(df).collect())
    assert got == [(1, "no earlier response"), (2, "no earlier response"), (3, "other"), (4, "full"),
                   (5, "no earlier response"), (6, "resolved"), (6, "resolved")]
    assert revisits.resolve_revisits(df.limit(0)).count() == 0
