"""Readers and summaries for CSV exports, growth trials and lab records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fields of an exported line, by position.
EXPORT_FIELDS = ("measured_at", "farm_id", "zone_id", "rack_id", "level_index", "sensor_id", "batch_id",
                 "species_variety", "air_temp_internal", "air_humidity", "co2_level_ambient",
                 "light_intensity_ppfd", "water_ph", "nutrient_solution_ec", "health_score")
AROMAS = ("citrus", "clove", "pepper", "sweet", "grassy", "mint", "floral", "resin")
#: Air warmer than this comes from a faulty sensor.
HOTTEST_AIR = 60.0


def _once(records: DataFrame, kind: str) -> DataFrame:
    """Records of one kind; rows that were logged twice count once."""
    rows = records.where(F.col("kind") == kind)
    return rows.groupBy([c for c in rows.columns if c != "record_id"]).agg(F.min("record_id").alias("record_id"))


def read_positional_csv(lines: DataFrame) -> DataFrame:
    """Typed fields of headerless lines, with the importer's defaults: 0 for numbers and
    ``UNKNOWN`` for texts that are absent, bad or empty.  A bad time is null."""
    fields = F.from_csv("line", F.lit(", ".join(f"{n} string" for n in EXPORT_FIELDS)), {"mode": "PERMISSIVE"})

    def typed(name: str) -> Column:
        text = F.nullif(F.trim(F.col(f"f.{name}")), F.lit(""))
        if name == "measured_at":
            return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
        if name == "level_index":
            return F.coalesce(text.try_cast("int"), F.lit(0))
        if name.endswith("_id") or name == "species_variety":
            return F.coalesce(text, F.lit("UNKNOWN"))
        return F.coalesce(text.try_cast("double"), F.lit(0.0))

    return lines.withColumn("f", fields).select("line_id", "file_name", *[typed(n).alias(n) for n in EXPORT_FIELDS])


def experiment_summary(trials: DataFrame) -> DataFrame:
    """Days and plants measured, mean masses and first date per container and
    crop, with the container's bay and reservoir."""
    places = (trials.where(F.col("kind") == "container").groupBy("container")
              .agg(F.min("bay").alias("bay"), F.concat_ws(", ", F.array_sort(F.collect_set("reservoir"))).alias("reservoirs")))
    grown = _once(trials, "growth").groupBy("container", "crop").agg(
        F.count_distinct("measured_on").alias("days"), F.count_distinct("plant").alias("plants"),
        F.avg("harvest_fresh_mass_g").alias("mean_fresh_g"), F.avg("harvest_dry_mass_g").alias("mean_dry_g"),
        F.min("measured_on").alias("first_day"))
    return grown.join(places, "container", "left")


def harmonise_trials(trials: DataFrame, lab: DataFrame) -> DataFrame:
    """Climate logs, panel samples, measured leaves and gas-exchange runs under the
    names of the wide records.

    Aroma is the mean score of the notes as a share of the scale, biomass is in
    grams.  Measures without a wide column keep their own names.
    """
    at = F.try_to_timestamp(F.concat_ws(" ", F.col("date").cast("string"), "time"), F.lit("yyyyMMdd HH:mm:ss"))
    air = F.when(F.col("temp_c") < HOTTEST_AIR, F.col("temp_c"))
    climate = _once(trials, "environment").select(
        F.lit("climate log").alias("data_source_type"), "record_id", at.alias("timestamp"),
        F.col("container").alias("parcel_id"), F.col("crop").alias("species_variety"),
        F.lower(F.trim("placement")).alias("placement"), air.alias("air_temp_internal"),
        F.col("humidity_pct").alias("air_humidity"), F.col("dew_point_c").alias("dew_point"))
    scores = F.filter(F.array(*[f"{a}_aroma" for a in AROMAS]), lambda x: x.isNotNull())
    aroma = F.try_divide(F.aggregate(scores, F.lit(0.0), lambda total, x: total + x), 100 * F.size(scores))
    tasted = lab.where(F.col("kind") == "sensory").select(
        F.lit("sensory panel").alias("data_source_type"), "record_id", F.col("sample_name").alias("batch_id"),
        F.regexp_replace("sample_name", r"-\d+$", "").alias("species_variety"),
        aroma.alias("aroma_compounds_ratio"), "leaf_thickness")
    leaves = lab.where(F.col("kind") == "leaf").select(
        F.lit("leaf sample").alias("data_source_type"), "record_id", F.col("sample_name").alias("batch_id"),
        F.lower(F.trim("treatment")).alias("treatment"), (1000 * F.col("leaf_mass_kg")).alias("fresh_biomass_est"),
        F.try_divide("root_mass_kg", "leaf_mass_kg").alias("root_shoot_ratio"), "leaf_area_dm2",
        F.col("water_use_efficiency").alias("wue_current"), "leaf_nitrogen_pct",
        F.col("light_compensation").alias("light_compensation_point"))
    gas = lab.where(F.col("kind").isin("gas_dark", "gas_light")).select(
        F.lit("gas exchange").alias("data_source_type"), "record_id", F.col("cultivar").alias("species_variety"),
        F.col("conductance").alias("stomatal_conductance"), F.col("electron_transport").alias("photosynthetic_rate_max"))
    for rows in (tasted, leaves, gas):
        climate = climate.unionByName(rows, allowMissingColumns=True)
    return climate


def load_lab_tables(lab: DataFrame) -> DataFrame:
    """One row per subject and measure: each compound's abundance per sample
    (its peaks together), and each gas-exchange run's readings."""
    samples = [f"sample_{i}" for i in range(1, 7)]
    peaks = (lab.where(F.col("kind") == "chromatography").groupBy("compound", "cas_number")
             .agg(*[F.sum(s).alias(s) for s in samples]))
    abundance = peaks.unpivot(["compound", "cas_number"], samples, "measure", "value").select(
        F.lit("compound").alias("subject_kind"), F.col("compound").alias("subject"), F.lit(None).cast("long").alias("record_id"),
        "measure", "value")
    runs = lab.where(F.col("kind").isin("gas_dark", "gas_light")).unpivot(
        ["kind", "cultivar", "record_id"], ["conductance", "transpiration", "electron_transport"], "measure", "value").select(
        F.col("kind").alias("subject_kind"), F.col("cultivar").alias("subject"), "record_id", "measure", "value")
    return abundance.unionByName(runs).where(F.col("value").isNotNull())


def sensory_profile(lab: DataFrame) -> DataFrame:
    """Mean aroma score, the three strongest notes (ties by name) and their mean
    for each panel sample.  Notes without a score are left out."""
    notes = F.filter(F.array(*[F.struct((-F.col(f"{a}_aroma")).alias("low"), F.lit(a).alias("note")) for a in AROMAS]),
                     lambda n: n["low"].isNotNull())
    rows = lab.where(F.col("kind") == "sensory").select("record_id", "sample_name", F.array_sort(notes).alias("notes"))

    def mean(part: Column) -> Column:
        return F.try_divide(F.aggregate(part, F.lit(0.0), lambda total, n: total - n["low"]), F.size(part))

    top = F.slice("notes", 1, 3)
    return rows.select("record_id", "sample_name", mean(F.col("notes")).alias("intensity"),
                       F.transform(top, lambda n: n["note"]).alias("top_notes"), mean(top).alias("overall"))
