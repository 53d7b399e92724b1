"""Vendor and subsystem messages: alias normalisation, conformance to the
wide record, VPD checks, lineage tags, LED and nutrient projections, and the
vendor dataflow route that chains them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions import climate
from canopy.functions import jsonvals as J
from canopy.functions.timeparse import iso_instant
from canopy.operators.measures import current_recipes
from canopy.operators.common import DEFAULT_AS_OF, date_lit, lookup_join, ts_lit
from canopy.operators.quality import GRADES, SOURCE_TYPES, STAGES
from canopy.sources import messages as M

VENDOR_TOPIC = "telemetry.vendor"

# Canonical column → vendor alias keys (exact, case-sensitive), in priority order.
VENDOR_ALIASES = {
    "farm_id": ["farm_id", "farmId", "farm"],
    "rack_id": ["rack_id", "rackId", "rack"],
    "level_index": ["level_index", "levelIndex", "level"],
    "module_id": ["module_id", "moduleId"],
    "sensor_hardware_id": ["sensor_hardware_id", "sensorId", "sensor_id", "hardwareId"],
    "timestamp": ["timestamp", "event_time", "time"],
    "air_temp_internal": ["air_temp_internal", "temp", "temperature", "air_temperature", "temp_air"],
    "air_humidity": ["air_humidity", "rh", "humidity", "relative_humidity"],
    "co2_level_ambient": ["co2", "co2_level", "carbon_dioxide"],
    "light_intensity_ppfd": ["ppfd", "PPFD", "par", "light_intensity"],
    "water_ph": ["water_ph", "ph", "pH"],
    "nutrient_solution_ec": ["nutrient_solution_ec", "ec", "EC"],
    "data_source_type": ["sourceType", "source", "data_source_type"],
}

# Aliases used when conforming vendor records to the stored wide record.
CONFORM_ALIASES = {
    "timestamp": ["timestamp", "event_time", "time"],
    "farm_id": ["farm_id", "farmId", "farm"],
    "rack_id": ["rack_id", "rackId", "rack"],
    "module_id": ["module_id", "moduleId"],
    "level_index": ["level_index", "levelIndex", "level"],
    "air_temp_internal": ["air_temp_internal", "temp", "temperature", "air_temperature"],
    "air_humidity": ["air_humidity", "rh", "humidity", "relative_humidity"],
    "co2_level_ambient": ["co2_level_ambient", "co2", "co2_level", "carbon_dioxide"],
    "light_intensity_ppfd": ["light_intensity_ppfd", "ppfd", "PPFD", "par"],
    "water_ph": ["water_ph", "ph", "pH"],
    "nutrient_solution_ec": ["nutrient_solution_ec", "ec", "EC"],
    "growth_stage": ["growth_stage"],
    "quality_grade_prediction": ["quality_grade_prediction"],
    "data_source_type": ["data_source_type", "sourceType", "source"],
}
DEFAULT_HARVEST_DATE = "2026-01-01"

TEMPERATURE_KEYS = ["temp", "temperature", "air_temperature"]
HUMIDITY_KEYS = ["rh", "humidity", "relative_humidity"]


def vendor_docs(messages: DataFrame) -> DataFrame:
    """Distinct vendor messages whose payload is a JSON object, with ``doc``."""
    return M.object_messages(messages, VENDOR_TOPIC)


def _iso(v: Column, key: str) -> Column:
    return iso_instant(J.string(v, key))


def normalise_vendor_records(messages: DataFrame) -> DataFrame:
    """Vendor alias names → canonical wide-record columns; failed casts are null."""
    v = F.col("doc")
    a = VENDOR_ALIASES

    def num(col, cast="double"):
        return J.first_present(v, a[col], J.number).try_cast(cast).alias(col)

    def text(col):
        return J.first_present(v, a[col], J.string).alias(col)
    return vendor_docs(messages).select(
        "offset_id", "partition_id",
        J.first_present(v, a["timestamp"], _iso).alias("timestamp"),
        text("farm_id"), text("rack_id"), num("level_index", "int"), text("module_id"),
        text("sensor_hardware_id"), num("air_temp_internal"), num("air_humidity"),
        num("co2_level_ambient", "int"), num("light_intensity_ppfd"), num("water_ph"),
        num("nutrient_solution_ec"),
        F.coalesce(J.first_present(v, a["data_source_type"], J.string), F.lit("IoT")).alias("data_source_type"),
        F.lit(0).alias("data_integrity_flag"), F.lit(0.0).alias("anomaly_confidence_score"))


def conform_wide_record(messages: DataFrame, as_of=DEFAULT_AS_OF, keep_nulls: bool = False) -> DataFrame:
    """Vendor records conformed to the stored wide-record schema, with the
    loader's defaults for missing values and unknown enum values."""
    return vendor_docs(messages).select("partition_id", "offset_id",
                                        *conformed_columns(as_of, keep_nulls))


def conformed_columns(as_of=DEFAULT_AS_OF, keep_nulls: bool = False) -> list[Column]:
    """Wide-record columns read from a parsed vendor document ``doc``."""
    v = F.col("doc")
    a = CONFORM_ALIASES

    def num(col, cast="double"):
        value = J.first_present(v, a[col], J.number)
        if not keep_nulls:
            value = F.coalesce(value, F.lit(0))
        return value.try_cast(cast).alias(col)

    def text(col):
        return F.coalesce(J.first_present(v, a[col], J.string), F.lit("")).alias(col)

    def enum(col, allowed, default):
        value = J.first_present(v, a[col], J.string)
        return F.when(value.isin(allowed), value).otherwise(F.lit(default)).alias(col)
    ts = F.coalesce(J.first_present(v, a["timestamp"], _iso), ts_lit(as_of))
    harvest = F.coalesce(J.string(v, "expected_harvest_date").try_cast("date"), date_lit(DEFAULT_HARVEST_DATE))
    level = F.coalesce(J.first_present(v, a["level_index"], J.number).try_cast("int"), F.lit(1))
    return [ts.alias("timestamp"), text("farm_id"), text("rack_id"),
            text("module_id"), level.alias("level_index"), num("air_temp_internal"), num("air_humidity"),
            num("co2_level_ambient", "int"), num("light_intensity_ppfd"), num("water_ph"),
            num("nutrient_solution_ec"), enum("growth_stage", STAGES, "Végétatif"),
            enum("quality_grade_prediction", GRADES, "Standard"),
            enum("data_source_type", SOURCE_TYPES, "IoT"), harvest.alias("expected_harvest_date")]


def lineage_id(*cols: str) -> Column:
    """A 32-hex-digit id derived only from the message identity, so a replayed
    message gets the same id."""
    return F.md5(F.concat_ws("|", *[F.col(c).cast("string") for c in cols]))


def tag_lineage(messages: DataFrame) -> DataFrame:
    """Source label, replay-stable lineage id and processing time; drift
    fields normalised."""
    v = F.col("doc")
    return vendor_docs(messages).select(
        "partition_id", "offset_id", F.col("topic").alias("data_source"),
        F.upper(J.string(v, "drift_type")).alias("drift_type"),
        J.number(v, "drift_intensity").alias("drift_intensity"),
        lineage_id("topic", "partition_id", "offset_id").alias("lineage_uuid"),
        F.current_timestamp().alias("processing_time"))


def vpd_of(v: Column) -> Column:
    """VPD of a vendor record: the reported non-zero value, else computed from
    temperature and humidity (25 °C and 60 % when missing or non-numeric)."""
    t = F.coalesce(J.first_present(v, TEMPERATURE_KEYS, J.number), F.lit(25.0))
    rh = F.coalesce(J.first_present(v, HUMIDITY_KEYS, J.number), F.lit(60.0))
    reported = J.number(v, "vpd")
    return F.when(reported.isNotNull() & (reported != 0), reported).otherwise(
        climate.vpd(t, rh, clamp=False))


def vpd_label(vpd: Column) -> Column:
    return F.when(vpd < 0.4, "LOW").when(vpd > 1.6, "HIGH").otherwise("OPTIMAL")


def vpd_status(messages: DataFrame) -> DataFrame:
    v = F.col("doc")
    df = vendor_docs(messages).select("partition_id", "offset_id", vpd_of(v).alias("vpd"))
    return df.withColumn("status", vpd_label(F.col("vpd")))


def _clean_text(c: Column) -> Column:
    return F.coalesce(F.translate(c, "\t\n\r", "   "), F.lit(""))


def load_led_nutrient(messages: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """LED and nutrient subsystem messages as one flat table with ``kind``."""
    recs = M.explode_records(M.distinct_messages(messages, ["telemetry.led", "telemetry.nutrient"]))
    r = F.col("rec")
    recs = recs.where(J.is_object(r))
    led = F.col("topic") == "telemetry.led"

    def s(key):
        return _clean_text(J.string(r, key))

    def n(key):
        return F.coalesce(J.number(r, key), F.lit(0.0))
    ts = F.coalesce(iso_instant(J.string(r, "timestamp")), F.timestamp_seconds(F.lit(0)))
    level = F.when(J.string(r, "level_id").isNotNull(), J.string(r, "level_id")).otherwise(
        J.string(r, "level_index"))
    empty, zero = F.lit(""), F.lit(0.0)
    return recs.select(*keep, F.when(led, "led").otherwise("nutrient").alias("kind"), ts.alias("timestamp"),
        F.when(led, s("farm_id")).otherwise(empty).alias("farm_id"),
        F.when(led, s("rack_id")).otherwise(empty).alias("rack_id"),
        F.when(led, _clean_text(level)).otherwise(empty).alias("level_id"),
        F.when(led, n("light_intensity_ppfd")).otherwise(zero).alias("ppfd"),
        F.when(led, n("light_ratio_red_blue")).otherwise(zero).alias("ratio_rb"),
        F.when(led, s("spectral_recipe_id")).otherwise(empty).alias("spectral_recipe_id"),
        F.when(~led, s("zone_id")).otherwise(empty).alias("zone_id"),
        F.when(~led, s("tank_id")).otherwise(empty).alias("tank_id"),
        F.when(~led, n("nutrient_n_total")).otherwise(zero).alias("n_total"),
        F.when(~led, n("nutrient_p_phosphorus")).otherwise(zero).alias("p_total"))


#: Plants whose recipes the target table holds, under all of their varieties.
RECIPE_PLANTS = ("basil",)


def stage_targets(targets: DataFrame) -> DataFrame:
    """Per growth stage, the mean targets of the varieties' current recipes.

    Vendor records name a plant but no variety."""
    return current_recipes(targets).groupBy("growth_stage").agg(
        F.avg("target_temp_day").alias("target_temp"), F.avg("target_ph").alias("target_ph"))


def _with_plant(messages: DataFrame, as_of) -> DataFrame:
    v = F.col("doc")
    return vendor_docs(messages).select(
        "partition_id", "offset_id", *conformed_columns(as_of, keep_nulls=True), vpd_of(v).alias("vpd"),
        F.lower(F.trim(J.string(v, "plant_type"))).alias("plant"), J.has_key(v, "drift_type").alias("drift"),
        lineage_id("topic", "partition_id", "offset_id").alias("lineage_uuid"))


def vendor_record_ingest(messages: DataFrame, targets: DataFrame, as_of=DEFAULT_AS_OF,
                         alert_health: float = 80.0) -> DataFrame:
    """The vendor route in one plan: conform each record, check VPD, attach the
    targets of its plant and stage (see :func:`vendor_without_recipe` for the
    rest), score recipe health (0–100), tag lineage and route each record to
    ``alert`` (health below ``alert_health``, pH out of 5.5–7 or drift reported) or
    ``store``.  Missing readings stay null: they give no health and raise no alert."""
    df = _with_plant(messages, as_of).where(F.col("plant").isin(*RECIPE_PLANTS))
    df = lookup_join(df, stage_targets(targets), on="growth_stage", how="inner")
    health = (F.lit(100.0) - 2 * F.abs(F.col("air_temp_internal") - F.col("target_temp"))
              - 10 * F.abs(F.col("water_ph") - F.col("target_ph")) - 5 * F.abs(F.col("vpd") - 1))
    df = df.withColumns({"vpd_status": vpd_label(F.col("vpd")), "recipe_health": health})
    alert = ((F.col("recipe_health") < alert_health) | (F.col("water_ph") < 5.5)
             | (F.col("water_ph") > 7) | F.col("drift"))
    return df.withColumn("route", F.when(F.coalesce(alert, F.lit(False)), "alert").otherwise("store")).select(
        "partition_id", "offset_id", "lineage_uuid", "timestamp", "farm_id", "rack_id", "module_id",
        "level_index", "growth_stage", "air_temp_internal", "air_humidity", "water_ph", "vpd", "vpd_status",
        "target_temp", "target_ph", "recipe_health", "route")


def vendor_without_recipe(messages: DataFrame, targets: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Vendor records whose plant or stage has no current recipe."""
    df = _with_plant(messages, as_of)
    known = stage_targets(targets).select("growth_stage", F.lit(True).alias("known"))
    df = lookup_join(df, known, on="growth_stage", how="left")
    covered = F.coalesce(F.col("plant").isin(*RECIPE_PLANTS) & F.col("known"), F.lit(False))
    return df.where(~covered).select("partition_id", "offset_id", "plant", "growth_stage")
