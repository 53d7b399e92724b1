"""Resolution of "not modified" captures in a web archive.

A crawler that gets the answer 304 stores no body.  Such a revisit belongs to
the latest earlier full response of the same page, found by an as-of join over
canonical URLs.  Its validators must agree with that response's, and the
headers it may update replace the stored ones.

Only times, ids and headers move; bodies stay where they are.  The last full
response of each hour is carried into later hours, so a page that is captured
all the time is resolved hour by hour in separate tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored body, which a 304 answer may not replace.
BODY_HEADERS = ("content-encoding", "content-length", "content-md5", "content-range", "content-type",
                "etag", "last-modified", "transfer-encoding")
TRACKING = "utm_[a-z]+|gclid|fbclid|session_?id"


def canonical_url(url: Column) -> Column:
    """Host in lower case and path, with sorted parameters; without scheme,
    ``www.``, default port, fragment, tracking parameters and final slash."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[a-zA-Z][\w+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    given = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    kept = F.array_sort(F.filter(given, lambda p: (p != "") & ~p.rlike(f"(?i)^({TRACKING})(=|$)")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _lowered(headers: Column) -> Column:
    """Headers by lower-case name; the last of repeated names counts."""
    pairs = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
                        lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(pairs, lambda e, i: ~F.exists(F.slice(pairs, i + 2, F.size(pairs)), lambda o: o["key"] == e["key"]))
    return F.map_from_entries(last)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """``captures`` (record_id, url, captured_at, status, headers) with outcome,
    refers_to and the merged headers.

    outcome: ``full`` for a response with a body (status 200), ``resolved``,
    ``no earlier response``, ``validators differ`` for 304 answers, ``other``
    for the rest.  A 304 needs an equal ETag, or where either side has none an
    equal Last-Modified.  Of full responses at one instant the greatest
    record_id counts, and an answer at the same instant isn't later.  Captures
    without a URL or time resolve to nothing.
    """
    full = (F.col("status") == 200) & F.col("captured_at").isNotNull() & F.col("page").isNotNull()
    rows = captures.select("record_id", "url", "captured_at", "status", _lowered(F.col("headers")).alias("headers")).withColumns({
        "page": canonical_url(F.col("url")), "hour": F.date_trunc("hour", "captured_at")})
    # Captures without a URL have nothing to meet for; a key each keeps them apart.
    rows = rows.withColumn("site", F.coalesce("page", F.concat(F.lit("?"), F.xxhash64("record_id").cast("string"))))
    body = F.struct("captured_at", "record_id", F.map_entries("headers").alias("headers"))
    rows = rows.withColumn("response", F.when(full, body))
    earlier = Window.partitionBy("site").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.where(F.col("hour").isNotNull()).groupBy("site", "hour")
               .agg(F.max("response").alias("latest"))
               .select("site", "hour", F.max("latest").over(earlier).alias("carried")))
    # Within the hour, only responses of strictly earlier instants count.
    within = (Window.partitionBy("site", "hour").orderBy(F.unix_micros("captured_at"))
              .rangeBetween(Window.unboundedPreceding, -1))
    asked = F.col("status") == 304
    spread = rows.withColumn("own", F.max("response").over(within))
    found = spread.join(carried, ["site", "hour"], "left").withColumn("base", F.coalesce("own", "carried"))
    stored = F.map_from_entries("base.headers")
    tag, since = F.col("headers")["etag"], F.col("headers")["last-modified"]
    agrees = F.coalesce(tag == stored["etag"], since == stored["last-modified"], F.lit(False))
    outcome = (F.when(F.col("response").isNotNull(), "full").when(~F.coalesce(asked, F.lit(False)), "other")
               .when(F.col("base").isNull(), "no earlier response").when(agrees, "resolved").otherwise("validators differ"))
    updates = F.map_filter("headers", lambda k, v: ~k.isin(*BODY_HEADERS))
    merged = F.map_concat(F.map_filter(stored, lambda k, v: ~F.map_contains_key(updates, k)), updates)
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "page", "captured_at", "status", "outcome",
        F.when(F.col("outcome") == "resolved", F.col("base.record_id")).alias("refers_to"),
        F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("headers")).alias("headers"))
