"""Reports for growers and buyers: batch passports, farm days, harvest plans,
column completeness and training snapshots.

All but ``column_completeness`` work on clean records: one per location and
instant, with no integrity flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.operators.alerts import distinct_alerts
from canopy.operators.common import DEFAULT_AS_OF, clean, latest_by, ts_lit
from canopy.operators.maintenance import WIDE_KEY, compact_latest
from canopy.operators.quantiles import interpolated, melted, ranked_values

PLANTS_PER_MODULE = 20


def clean_records(wide: DataFrame) -> DataFrame:
    """The latest version of each record, without those that carry an integrity flag."""
    return clean(compact_latest(wide)).drop("month")


def batch_passport(wide: DataFrame, grades: DataFrame) -> DataFrame:
    """Per crop batch: origin, dates, growing conditions and latest quality grade."""
    rows = clean_records(wide)
    latest = F.max(F.struct("timestamp", "lineage_uuid", "farm_id", "species_variety", "days_since_planting",
                            "expected_harvest_date")).alias("last")
    means = {"avg_temperature_c": "air_temp_internal", "water_recycled_rate": "water_recycled_rate",
             "renewable_energy_pct": "renewable_energy_pct", "carbon_footprint_per_kg": "carbon_footprint_per_kg"}
    batches = rows.groupBy("batch_id").agg(latest, F.count(F.lit(1)).alias("records"),
                                           *[F.avg(c).alias(name) for name, c in means.items()])
    graded = latest_by(grades, ["batch_id"], ["timestamp", "health_score_input", "predicted_quality_grade"],
                       ["predicted_quality_grade", "health_score_input"])
    return batches.join(graded, "batch_id", "left").select(
        "batch_id", "last.farm_id", "last.species_variety",
        F.date_sub(F.to_date("last.timestamp"), F.col("last.days_since_planting")).alias("planted_on"),
        F.col("last.expected_harvest_date").alias("harvest_on"), "records", *means,
        F.col("predicted_quality_grade").alias("quality_grade"), F.col("health_score_input").alias("quality_score"))


def column_completeness(df: DataFrame) -> DataFrame:
    """Per column, how many rows hold nothing, or a 0, to find fields that a feed never fills."""
    def missing(field: T.StructField) -> Column:
        c = F.col(f"`{field.name}`")
        return c.isNull() | (c == "") if isinstance(field.dataType, T.StringType) else c.isNull()

    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    counts = [F.count(F.lit(1)).alias("rows")]
    for i, field in enumerate(df.schema.fields):
        counts.append(F.count_if(missing(field)).alias(f"m{i}"))
        if field.name in numeric:
            counts.append(F.count_if(F.col(f"`{field.name}`") == 0).alias(f"z{i}"))
    lines = F.array(*[F.struct(
        F.lit(c).alias("column_name"), "rows", F.col(f"m{i}").alias("missing_rows"),
        F.try_divide(F.lit(100.0) * F.col(f"m{i}"), F.col("rows")).alias("missing_pct"),
        (F.col(f"z{i}") if c in numeric else F.lit(None).cast("bigint")).alias("zero_rows")) for i, c in enumerate(df.columns)])
    status = (F.when(F.col("missing_rows") == 0, "complete").when(F.col("missing_rows") == F.col("rows"), "empty")
              .otherwise("partial"))
    return df.agg(*counts).select(F.inline(lines)).withColumn("status", status)


def daily_farm_report(wide: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per farm and day: climate, plant health, energy against the week before, and alerts."""
    keys = ["day", "farm_id"]
    rows = clean_records(wide).withColumn("day", F.to_date("timestamp"))
    climate = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"), F.min("air_temp_internal").alias("min_temp"), F.avg("air_temp_internal").alias("avg_temp"),
        F.percentile("air_temp_internal", 0.5).alias("median_temp"), F.max("air_temp_internal").alias("max_temp"),
        F.avg("air_humidity").alias("avg_humidity"), F.avg("vapor_pressure_deficit").alias("avg_vpd"),
        F.max("vapor_pressure_deficit").alias("max_vpd"), F.avg("health_score").alias("avg_health"))
    # One mean per module and hour: more readings don't mean more energy.
    energy = (rows.groupBy(*keys, "rack_id", "module_id", F.hour("timestamp").alias("hour"))
              .agg(F.avg("energy_footprint_hourly").alias("kwh")).groupBy(*keys).agg(F.sum("kwh").alias("energy_kwh")))
    severity = F.coalesce(F.lower(F.trim("severity")), F.lit(""))
    raised = distinct_alerts(alerts).groupBy(F.to_date("timestamp").alias("day"), "farm_id").agg(
        F.count_if(severity == "critical").alias("critical_alerts"), F.count_if(severity == "warning").alias("warning_alerts"),
        F.count_if(~severity.isin("critical", "warning")).alias("other_alerts"),
        F.count_if(~F.coalesce("resolved", F.lit(False))).alias("open_alerts"))
    week = Window.partitionBy("farm_id").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    counted = ["critical_alerts", "warning_alerts", "other_alerts", "open_alerts"]
    report = climate.join(energy, keys).join(raised, keys, "full").withColumn("prior_energy_kwh", F.avg("energy_kwh").over(week))
    return report.fillna(0, ["readings", *counted]).select(
        *keys, "readings", "min_temp", "avg_temp", "median_temp", "max_temp", "avg_humidity", "avg_vpd", "max_vpd", "avg_health",
        "energy_kwh", "prior_energy_kwh", *counted)


def harvest_plan(wide: DataFrame, predictions: DataFrame, grades: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per week, farm and variety: batches due, expected and premium kilograms, and the week before."""
    known = F.col("timestamp") <= ts_lit(as_of)
    batches = wide.where(known).groupBy("batch_id").agg(
        F.max(F.struct("timestamp", "lineage_uuid", "farm_id", "species_variety", "expected_harvest_date")).alias("last"),
        (F.countDistinct("module_id") * PLANTS_PER_MODULE).alias("plants"))
    yields = predictions.where(known & (F.col("predicted_yield_g") > 0)).groupBy("batch_id").agg(
        F.max(F.struct("timestamp", "predicted_yield_g"))["predicted_yield_g"].alias("grams"))
    premium = grades.where(known).groupBy("batch_id").agg(
        F.avg((F.col("predicted_quality_grade") == "PREMIUM").cast("double")).alias("premium"), F.lit(True).alias("graded"))
    kg = F.col("plants") * F.col("grams") / 1000
    week = F.to_date(F.date_trunc("week", "last.expected_harvest_date")).alias("week")
    keys = ["week", "farm_id", "species_variety"]
    plan = (batches.join(yields, "batch_id", "left").join(premium, "batch_id", "left")
            .select(week, "last.farm_id", "last.species_variety", "plants", "grams", "graded", "premium")
            .groupBy(*keys).agg(
                F.count(F.lit(1)).alias("batches"), F.sum("plants").alias("plants"), F.count_if(F.col("grams").isNull()).alias("unpredicted"),
                F.count_if(F.col("graded").isNull()).alias("ungraded"), F.coalesce(F.sum(kg), F.lit(0.0)).alias("expected_kg"),
                F.coalesce(F.sum(kg * F.col("premium")), F.lit(0.0)).alias("premium_kg")))
    before = Window.partitionBy("farm_id", "species_variety").orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    return plan.withColumn("previous_kg", F.coalesce(F.sum("expected_kg").over(before), F.lit(0.0)))


# --- training snapshot ----------------------------------------------------------------

SNAPSHOT_FEATURES = ["air_temp_internal", "air_humidity", "vapor_pressure_deficit", "nutrient_solution_ec",
                     "nutrient_k_potassium", "water_ph", "leaf_wetness_duration"]
LOCATION = [c for c in WIDE_KEY if c != "timestamp"]


def _filled(rows: DataFrame, features: list[str]) -> DataFrame:
    """Missing features take the last earlier value of their location.

    Each location is worked on by the day; the last values of the days before are
    carried over from a table with a row per location and day.
    """
    rows = rows.withColumn("day", F.to_date("timestamp"))
    lasts = rows.groupBy(*LOCATION, "day").agg(*[
        F.max(F.when(F.col(c).isNotNull(), F.struct("timestamp", c)))[c].alias(f"last_{c}") for c in features])
    days = Window.partitionBy(*LOCATION).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(*LOCATION, "day", *[F.last(f"last_{c}", ignorenulls=True).over(days).alias(f"before_{c}") for c in features])
    same_day = Window.partitionBy(*LOCATION, "day").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(carried, [*LOCATION, "day"]).withColumns({
        c: F.coalesce(F.last(c, ignorenulls=True).over(same_day), f"before_{c}") for c in features}).drop(
            "day", *[f"before_{c}" for c in features])


def training_snapshot(records: DataFrame) -> tuple[DataFrame, dict[str, dict[str, float]]]:
    """A training set from clean ``records`` that never looks ahead, and its limits.

    The first 60 % of the records by time are for training, the next 20 % for
    validation, the rest for tests.  Gaps are filled from the past, records outside
    1.5 interquartile ranges of the training part are left out, and features are
    scaled by the mean and deviation of what remains of it.  ``records`` is read several
    times, so pass a stored table.
    """
    ends = {"train": 0.6, "validation": 0.8}
    # Whole microseconds up to 2**53 are exact as doubles.
    cuts = ranked_values(records, [], F.unix_micros("timestamp"), {
        name: F.ceil(F.lit(share) * F.col("n")) - 1 for name, share in ends.items()}).first()
    split = F.lit("test")
    for name in reversed(ends):
        split = F.when(F.unix_micros("timestamp") <= int(cuts[name]) if cuts else F.lit(False), name).otherwise(split)
    rows = _filled(records.withColumn("split", split), SNAPSHOT_FEATURES)
    train = rows.where("split = 'train'")
    limits = {r["column"]: r for r in interpolated(melted(train, SNAPSHOT_FEATURES), ["column"], "x", {"q1": 0.25, "q3": 0.75}).collect()}
    inside, stats = F.lit(True), {c: {} for c in SNAPSHOT_FEATURES}
    for c, r in limits.items():
        reach = 1.5 * (r.q3 - r.q1) + 1e-9
        stats[c] = {"low": r.q1 - reach, "high": r.q3 + reach}
        inside &= F.col(c).isNull() | F.col(c).between(r.q1 - reach, r.q3 + reach)
    kept = rows.where(inside)
    scale = kept.where("split = 'train'").agg(*[f(c).alias(f"{n}_{c}") for c in SNAPSHOT_FEATURES
                                               for n, f in (("mean", F.avg), ("std", F.stddev_pop))]).first()
    scaled = {}
    for c in SNAPSHOT_FEATURES:
        stats[c] |= {"mean": scale[f"mean_{c}"], "std": scale[f"std_{c}"]}
        z = (F.col(c) - scale[f"mean_{c}"]) / scale[f"std_{c}"] if scale[f"std_{c}"] else F.lit(0.0)
        scaled[c] = F.coalesce(z, F.lit(0.0))
    days = F.datediff("expected_harvest_date", F.to_date("timestamp"))
    return kept.select("lineage_uuid", "split", *[z.alias(c) for c, z in scaled.items()], "fresh_biomass_est",
                       days.alias("days_to_harvest"), "quality_grade_prediction"), stats
