"""Data quality: rule validation, outlier flags, de-duplication, sequence
checks, a weighted scorecard, record signing and module reliability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions import climate
from canopy.operators.common import earliest_by, lookup_join, with_series_halo
from canopy.operators.quantiles import interpolated

STAGES = ["Semis", "Végétatif", "Bouton", "Récolte"]
GRADES = ["Premium", "Standard", "Rejet"]
SOURCE_TYPES = ["IoT", "API", "ML", "Lab"]
GRID_CELL = r"^X[0-9]+-Y[0-9]+$"

# Physical ranges, inclusive: column → (min, max).
PHYSICAL_RANGES = {
    "air_temp_internal": (-10.0, 50.0),
    "air_humidity": (0.0, 100.0),
    "co2_level_ambient": (0.0, 5000.0),
    "water_ph": (0.0, 14.0),
}

# Fixed z-score profiles: column → (mean, sigma).
ZSCORE_PROFILES = {
    "air_temp_internal": (24.0, 3.5),
    "air_humidity": (60.0, 15.0),
    "nutrient_solution_ec": (1.8, 0.4),
    "water_ph": (6.0, 0.5),
}


def _outside(col: str, lo: float, hi: float) -> Column:
    c = F.col(col)
    return F.coalesce((c < lo) | (c > hi), F.lit(False))


# Rules of the stored wide record, in reporting order.  Kinds: ``range``
# (inclusive bounds; null passes), ``enum`` (allowed values; null passes),
# ``pattern`` (regular expression; null passes), ``required`` (not null and
# not empty).
WIDE_RECORD_RULES = [
    *[{"name": c, "kind": "range", "column": c, "min": lo, "max": hi}
      for c, (lo, hi) in PHYSICAL_RANGES.items()],
    {"name": "growth_stage", "kind": "enum", "column": "growth_stage", "values": STAGES},
    {"name": "quality_grade_prediction", "kind": "enum", "column": "quality_grade_prediction",
     "values": GRADES},
    {"name": "position_x_y", "kind": "pattern", "column": "position_x_y", "pattern": GRID_CELL},
    {"name": "farm_id", "kind": "required", "column": "farm_id"},
    {"name": "rack_id", "kind": "required", "column": "rack_id"},
    {"name": "module_id", "kind": "required", "column": "module_id"},
]


def rule_broken(rule: dict) -> Column:
    """True when a row breaks ``rule``."""
    c = F.col(rule["column"])
    kind = rule["kind"]
    if kind == "required":
        return c.isNull() | (c.cast("string") == "")
    if kind == "range":
        lo, hi = rule.get("min"), rule.get("max")
        cond = F.lit(False)
        if lo is not None:
            cond = cond | (c < lo)
        if hi is not None:
            cond = cond | (c > hi)
        return F.coalesce(cond, F.lit(False))
    if kind == "enum":
        return F.coalesce(~c.isin(list(rule["values"])), F.lit(False))
    if kind == "pattern":
        return F.coalesce(~c.cast("string").rlike(rule["pattern"]), F.lit(False))
    if kind == "type":
        return c.isNotNull() & c.cast("string").try_cast(rule["type"]).isNull()
    raise ValueError(f"unknown rule kind {kind!r}")


def validation_rules(rules: list[dict] | None = None) -> list[tuple[str, Column]]:
    """(rule name, broken?) pairs in reporting order."""
    return [(r["name"], rule_broken(r)) for r in (rules or WIDE_RECORD_RULES)]


def validate_contract(df: DataFrame, rules: list[dict], id_cols: list[str]) -> DataFrame:
    """Per row, the names of the broken rules (in rule order) and whether it
    is valid.  Rules are data: required fields, value types, ranges, allowed
    values and patterns."""
    violations = F.filter(
        F.array(*[F.when(broken, F.lit(name)) for name, broken in validation_rules(rules)]),
        lambda x: x.isNotNull())
    return df.select(*id_cols, violations.alias("violations"), (F.size(violations) == 0).alias("valid"))


def validate_physical_ranges(wide: DataFrame) -> DataFrame:
    """Per row, the list of broken rules (ranges, allowed values, grid cell
    shape, non-empty ids) and whether it is valid."""
    return validate_contract(wide, WIDE_RECORD_RULES, ["lineage_uuid", "timestamp"])


def flag_zscore(wide: DataFrame, k: float = 3.0) -> DataFrame:
    """Hits of abs(z) > k against fixed profiles; flag and anomaly score."""
    hits = sum(F.coalesce((F.abs(F.col(c) - mu) / sigma > k).cast("int"), F.lit(0))
               for c, (mu, sigma) in ZSCORE_PROFILES.items())
    df = wide.select("lineage_uuid", "timestamp", hits.cast("int").alias("hits"))
    return df.withColumns({
        "data_integrity_flag": F.when(F.col("hits") >= 1, 1).otherwise(0),
        "anomaly_confidence_score": F.least(F.lit(1.0), F.lit(0.5) * F.col("hits")),
    })


def flag_iqr(wide: DataFrame, keys: list[str] | None = None,
             value: str = "air_temp_internal") -> DataFrame:
    """Flag values outside [q1 − 1.5·IQR, q3 + 1.5·IQR] of their group.

    Quartiles are exact and interpolated.  They are found by counting in ranges, so
    a hot group never gathers its values; the bounds are a small table joined
    back to the rows.
    """
    keys = keys or ["farm_id", "rack_id"]
    rows = wide.where(F.col(value).isNotNull())
    bounds = interpolated(rows, keys, value, {"q1": 0.25, "q3": 0.75})
    df = lookup_join(rows, bounds, on=keys, how="inner")
    iqr = F.col("q3") - F.col("q1")
    outlier = (F.col(value) < F.col("q1") - 1.5 * iqr) | (F.col(value) > F.col("q3") + 1.5 * iqr)
    return df.select("lineage_uuid", *keys, value, "q1", "q3", outlier.alias("outlier"))


def drop_duplicate_readings(wide: DataFrame) -> DataFrame:
    """One reading per (timestamp, sensor): the one with the smallest lineage id."""
    return earliest_by(wide, ["timestamp", "sensor_hardware_id"], ["lineage_uuid"],
                       ["lineage_uuid", "air_temp_internal"])


def check_stage_sequence(wide: DataFrame) -> DataFrame:
    """Growth-stage readings that skip a stage or go backwards within a batch
    and module."""
    order = F.when(F.col("growth_stage") == STAGES[0], 1)
    for i, s in enumerate(STAGES[1:], start=2):
        order = order.when(F.col("growth_stage") == s, i)
    df = (wide.where(F.col("growth_stage").isin(STAGES))
          .select("batch_id", "module_id", "timestamp", "growth_stage").distinct()
          .withColumn("stage_no", order))
    df = with_series_halo(df, ["batch_id", "module_id"], ["timestamp", "stage_no"], 1)
    w = Window.partitionBy("batch_id", "module_id", "__b").orderBy("timestamp", "stage_no")
    df = df.withColumns({"prev_no": F.lag("stage_no").over(w),
                         "previous_stage": F.lag("growth_stage").over(w)}).where(~F.col("__halo"))
    issue = (F.when(F.col("stage_no") < F.col("prev_no"), F.lit("BACKWARD"))
             .when(F.col("stage_no") > F.col("prev_no") + 1, F.lit("SKIP")))
    return (df.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("batch_id", "module_id", "timestamp", "growth_stage", "previous_stage", "issue"))


# Scorecard weights per quality dimension.
SCORECARD_WEIGHTS = {
    "accuracy": 0.25, "completeness": 0.25, "consistency": 0.20,
    "timeliness": 0.15, "validity": 0.10, "provenance": 0.05,
}
PASS_SCORE = 95.0
ESCALATE_BELOW = 90.0
OPTIONAL_MEASURES = ["nutrient_k_potassium", "essential_oil_yield", "leaf_wetness_duration",
                     "market_price_kg"]


def quality_scorecard(wide: DataFrame, calibration_days: int = 365) -> DataFrame:
    """Weighted data-quality score per source type and day.

    Row predicates per dimension: accuracy — no fixed-profile z-score hit;
    completeness — the optional measures are present and CO₂ is non-zero;
    consistency — stored VPD within 0.1 kPa of the VPD computed from
    temperature and humidity; timeliness — sensor calibrated within
    ``calibration_days`` before the reading; validity — all validation rules
    hold; provenance — lineage id and sensor id are non-empty.  Each dimension
    is the share (0–100) of rows meeting it.
    """
    zs = sum(F.coalesce((F.abs(F.col(c) - mu) / sigma > 3).cast("int"), F.lit(0))
             for c, (mu, sigma) in ZSCORE_PROFILES.items())
    complete = F.lit(True)
    for c in OPTIONAL_MEASURES:
        complete = complete & F.col(c).isNotNull()
    complete = complete & (F.col("co2_level_ambient") != 0)
    computed_vpd = climate.vpd(F.col("air_temp_internal"), F.col("air_humidity"))
    consistent = F.coalesce(F.abs(F.col("vapor_pressure_deficit") - computed_vpd) <= 0.1, F.lit(False))
    timely = F.coalesce(
        F.datediff(F.to_date("timestamp"), F.col("last_calibration_date")).between(0, calibration_days),
        F.lit(False))
    valid = F.lit(True)
    for _, broken in validation_rules():
        valid = valid & ~broken
    provenance = (F.coalesce(F.length("lineage_uuid") > 0, F.lit(False))
                  & F.coalesce(F.length(F.trim("sensor_hardware_id")) > 0, F.lit(False)))
    preds = {"accuracy": zs == 0, "completeness": complete, "consistency": consistent,
             "timeliness": timely, "validity": valid, "provenance": provenance}
    df = wide.withColumn("day", F.to_date("timestamp"))
    g = df.groupBy("data_source_type", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        *[(F.lit(100.0) * F.avg(p.cast("double"))).alias(name) for name, p in preds.items()])
    score = sum(F.col(name) * w for name, w in SCORECARD_WEIGHTS.items())
    return g.withColumn("score", score).withColumn(
        "status", F.when(F.col("score") >= PASS_SCORE, "PASS")
        .when(F.col("score") < ESCALATE_BELOW, "ESCALATE").otherwise("REVIEW"))


# --- signing -----------------------------------------------------------------

SIGNATURE_VERSION = "v1.0"
AUDIT_FIELDS = ("blockchain_hash", "audit_trail_signature")
_BLOCK = 64


def canonical_json(df: DataFrame, exclude=AUDIT_FIELDS) -> Column:
    """Canonical form "v1" of a record: compact JSON with keys sorted by name,
    nulls kept, timestamps as ISO-8601 UTC with microseconds."""
    cols = sorted(c for c in df.columns if c not in exclude)
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
        "dateFormat": "yyyy-MM-dd",
    })


def _hmac_pads(key: bytes) -> tuple[bytes, bytes]:
    import hashlib
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\x00")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def hmac_sha256(key: bytes, message: Column) -> Column:
    """HMAC-SHA256 (RFC 2104) as two nested ``sha2`` calls; hex digest."""
    ipad, opad = _hmac_pads(key)
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(ipad)), F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(bytearray(opad)), inner), 256)


def _signature(key: bytes, hash_col: Column) -> Column:
    msg = F.concat_ws(":", F.lit(SIGNATURE_VERSION), hash_col,
                      F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"),
                      F.coalesce(F.col("farm_id"), F.lit("")))
    return hmac_sha256(key, msg)


def sign_records(wide: DataFrame, key: bytes) -> DataFrame:
    """Fill ``blockchain_hash`` (SHA-256 of the canonical record) and
    ``audit_trail_signature`` (HMAC of version, hash, time and farm)."""
    h = F.sha2(canonical_json(wide), 256)
    return wide.withColumn("blockchain_hash", h).withColumn(
        "audit_trail_signature", _signature(key, F.col("blockchain_hash")))


def verify_records(signed: DataFrame, key: bytes) -> DataFrame:
    """Recompute hash and signature; a missing or different value fails.  The
    signature is checked against the stored hash."""
    h = F.sha2(canonical_json(signed), 256)
    sig = _signature(key, F.col("blockchain_hash"))
    hash_ok = F.coalesce(F.col("blockchain_hash") == h, F.lit(False))
    sig_ok = F.coalesce(F.col("audit_trail_signature") == sig, F.lit(False))
    return signed.select("lineage_uuid", "timestamp", hash_ok.alias("hash_ok"),
                         sig_ok.alias("signature_ok"), (hash_ok & sig_ok).alias("valid"))


# --- module reliability --------------------------------------------------------

def module_reliability(wide: DataFrame, threshold: float = 0.7, min_violations: int = 3) -> DataFrame:
    """Share of valid readings per module, and correction factors for the
    parameters of unreliable modules with repeated violations (1.05 when
    readings run low, 0.95 when high, 0.98 when tied)."""
    aggs = [F.count(F.lit(1)).alias("total")]
    any_bad = F.lit(False)
    for c, (lo, hi) in PHYSICAL_RANGES.items():
        low = F.coalesce(F.col(c) < lo, F.lit(False))
        high = F.coalesce(F.col(c) > hi, F.lit(False))
        any_bad = any_bad | low | high
        aggs += [F.count_if(low).alias(f"{c}__low"), F.count_if(high).alias(f"{c}__high")]
    aggs.append(F.count_if(~any_bad).alias("valid"))
    g = wide.groupBy("module_id").agg(*aggs).withColumn(
        "reliability", F.col("valid") / F.col("total"))
    params = F.array(*[F.struct(F.lit(c).alias("parameter"), F.col(f"{c}__low").alias("low"),
                                F.col(f"{c}__high").alias("high")) for c in PHYSICAL_RANGES])
    bad = (g.where(F.col("reliability") < threshold)
           .select("module_id", "total", "valid", "reliability", F.inline(params))
           .where(F.col("low") + F.col("high") >= min_violations))
    factor = (F.when(F.col("low") > F.col("high"), 1.05)
              .when(F.col("high") > F.col("low"), 0.95).otherwise(0.98))
    bad = bad.select("module_id", "total", "valid", "reliability", "parameter",
                     factor.alias("factor"))
    good = g.where(F.col("reliability") >= threshold).select(
        "module_id", "total", "valid", "reliability",
        F.lit(None).cast("string").alias("parameter"), F.lit(None).cast("double").alias("factor"))
    return bad.unionByName(good)
