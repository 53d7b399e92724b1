"""KPI views over stored wide telemetry and the prediction logs.

Each view is one aggregation with a map-side partial step; "last value"
columns use ``max(struct(timestamp, lineage_uuid, …))`` so the choice is total
and never needs a per-group sort.  Views that read a recent window take an
explicit ``as_of`` instead of the wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.numeric import round_half
from canopy.operators.common import DEFAULT_AS_OF, clean, pop_corr, safe_div, ts_lit


def _since(ts: Column, as_of, interval: str, end_inclusive: bool) -> Column:
    end = ts_lit(as_of)
    start = end - F.expr(f"INTERVAL {interval}")
    return (ts >= start) & ((ts <= end) if end_inclusive else (ts < end))


def _last(value: str) -> Column:
    """Value of the row with the greatest (timestamp, lineage_uuid)."""
    return F.max(F.struct("timestamp", "lineage_uuid", F.col(value).alias("v")))["v"]


def operational_cockpit(wide: DataFrame, as_of=DEFAULT_AS_OF, hours: int = 1) -> DataFrame:
    """Per rack, level and zone over the last hours: latest climate, nutrient,
    urgency and safety readings, last seen and latency to ``as_of``."""
    df = wide.where(_since(F.col("timestamp"), as_of, f"{hours} HOURS", True))
    g = df.groupBy("farm_id", "rack_id", "level_index", "zone_id").agg(
        _last("air_temp_internal").alias("temperature"),
        _last("air_humidity").alias("humidity"),
        _last("nutrient_solution_ec").alias("ec"),
        _last("water_ph").alias("ph"),
        _last("maintenance_urgency_score").alias("urgency"),
        _last("leak_detection_status").alias("leak"),
        _last("emergency_stop_status").alias("emergency_stop"),
        F.max("timestamp").alias("last_seen"))
    latency = F.floor((F.unix_micros(ts_lit(as_of)) - F.unix_micros("last_seen")) / F.lit(1e6))
    return g.withColumn("latency_s", latency.cast("bigint"))


def rack_grid_health(wide: DataFrame, farm: str = "FARM00001") -> DataFrame:
    """Per rack, level and grid cell of one farm: latest health and variety."""
    df = wide.where(F.col("farm_id") == farm)
    df = df.withColumns({
        "grid_x": F.regexp_extract("position_x_y", r"X(\d+)", 1).try_cast("int"),
        "grid_y": F.regexp_extract("position_x_y", r"Y(\d+)", 1).try_cast("int"),
    })
    return df.groupBy("rack_id", "level_index", "grid_x", "grid_y").agg(
        _last("health_score").alias("health_score"),
        _last("species_variety").alias("species_variety"))


def science_lab(wide: DataFrame) -> DataFrame:
    """Hourly science view of clean records per farm, rack and light recipe."""
    df = clean(wide).withColumn("hour", F.date_trunc("hour", "timestamp"))
    return df.groupBy("hour", "farm_id", "rack_id", "spectral_recipe_id").agg(
        F.avg("light_intensity_ppfd").alias("avg_ppfd"),
        F.avg("light_ratio_red_blue").alias("avg_ratio_rb"),
        F.avg("photosynthetic_rate_max").alias("avg_assimilation"),
        F.avg("chlorophyll_index_spad").alias("avg_spad"),
        F.avg("anthocyanin_index").alias("avg_anthocyanin"),
        F.avg("stomatal_conductance").alias("avg_conductance"),
        F.avg("air_temp_internal").alias("avg_temp"),
        pop_corr("light_intensity_ppfd", "photosynthetic_rate_max").alias("corr_ppfd_assimilation"),
        F.max("tip_burn_risk").alias("max_tip_burn"))


def executive_finance(wide: DataFrame) -> DataFrame:
    """Daily finance per farm and parcel.  Per-row snapshots are summed, so
    totals grow with the sampling rate; this matches the booked view."""
    df = wide.where(F.col("data_integrity_flag").isin(0, 1)).withColumn(
        "day", F.to_date("timestamp"))
    g = df.groupBy("day", "farm_id", "parcel_id").agg(
        F.sum(F.col("energy_footprint_hourly") * F.col("energy_price_kwh")).alias("energy_cost"),
        F.sum("daily_rent_cost").alias("rent"),
        F.sum("operational_cost_total").alias("opex"),
        (F.sum("fresh_biomass_est") / F.lit(1000.0)).alias("production_kg"),
        F.avg("market_price_kg").alias("__price"),
        F.avg("master_compliance_index").alias("compliance"),
        F.sum("carbon_footprint_per_kg").alias("carbon"),
        F.avg("water_recycled_rate").alias("water_recycled"))
    revenue = F.col("production_kg") * F.col("__price")
    return g.select("day", "farm_id", "parcel_id", "energy_cost", "rent", "opex", "production_kg",
                    revenue.alias("revenue"),
                    (revenue - F.col("energy_cost") - F.col("opex")).alias("profitability"),
                    "compliance", "carbon", "water_recycled")


def anomalies_log(wide: DataFrame, limit: int = 10000) -> DataFrame:
    """The newest anomalous records (integrity flag set or anomaly score > 0.5)."""
    df = wide.where((F.col("data_integrity_flag") > 0) | (F.col("anomaly_confidence_score") > 0.5))
    return (df.select("timestamp", "lineage_uuid", "farm_id", "rack_id", "module_id",
                      "data_integrity_flag", "anomaly_confidence_score", "air_temp_internal",
                      "water_ph")
            .orderBy(F.col("timestamp").desc(), F.col("lineage_uuid").desc())
            .limit(limit))


def crop_cycles(wide: DataFrame) -> DataFrame:
    """Per variety, light recipe and batch: cycle length, biomass peak and
    rate, light and energy totals, efficiency, oil and final grade."""
    g = clean(wide).groupBy("species_variety", "spectral_recipe_id", "batch_id").agg(
        F.datediff(F.to_date(F.max("timestamp")), F.to_date(F.min("timestamp"))).alias("days"),
        F.max("fresh_biomass_est").alias("max_biomass"),
        F.avg("fresh_biomass_est").alias("__mean_biomass"),
        F.sum("light_dli_accumulated").alias("total_dli"),
        F.sum("energy_footprint_hourly").alias("total_energy"),
        F.avg("essential_oil_yield").alias("avg_oil"),
        _last("quality_grade_prediction").alias("final_grade"))
    return g.select("species_variety", "spectral_recipe_id", "batch_id", "days", "max_biomass",
                    safe_div(F.col("__mean_biomass"), F.col("days")).alias("growth_rate"),
                    "total_dli", "total_energy",
                    safe_div(F.col("max_biomass"), F.col("total_energy")).alias("efficiency"),
                    "avg_oil", "final_grade")


def vertical_energy(wide: DataFrame) -> DataFrame:
    df = clean(wide).withColumn("hour", F.date_trunc("hour", "timestamp"))
    g = df.groupBy("hour", "farm_id", "rack_id", "level_index").agg(
        F.sum("energy_footprint_hourly").alias("energy"),
        F.avg("fresh_biomass_est").alias("avg_biomass"),
        F.avg("air_temp_internal").alias("avg_temp"),
        F.avg("hvac_load_pct").alias("avg_hvac"))
    return g.withColumn("energy_per_biomass", safe_div(F.col("energy"), F.col("avg_biomass")))


def disease_warning(wide: DataFrame) -> DataFrame:
    df = clean(wide).withColumn("hour", F.date_trunc("hour", "timestamp"))
    g = df.groupBy("hour", "farm_id", "rack_id", "species_variety").agg(
        F.avg("vapor_pressure_deficit").alias("avg_vpd"),
        F.avg("leaf_wetness_duration").alias("avg_wetness"),
        F.max("anthocyanin_index").alias("max_anthocyanin"),
        F.count_if(F.col("risk_pest_outbreak") > 0.7).alias("high_pest_rows"),
        F.avg("health_score").alias("avg_health"))
    status = (F.when(F.col("avg_health") < 0.6, F.lit("CRITICAL"))
              .when(F.col("avg_health") < 0.8, F.lit("WARNING"))
              .otherwise(F.lit("HEALTHY")))
    return g.withColumn("status", status)


def nutrient_balance(wide: DataFrame) -> DataFrame:
    df = clean(wide).withColumn("day", F.to_date("timestamp"))
    g = df.groupBy("day", "farm_id", "rack_id").agg(
        F.avg("nutrient_n_total").alias("n_actual"),
        F.avg("ref_n_target").alias("n_target"),
        F.avg("nutrient_p_phosphorus").alias("p_actual"),
        F.avg("ref_p_target").alias("p_target"),
        F.avg("nutrient_k_potassium").alias("k_actual"),
        F.avg("ref_k_target").alias("k_target"),
        F.avg("root_shoot_ratio").alias("root_ratio"),
        F.avg("water_ph").alias("ph"))
    return g.select("day", "farm_id", "rack_id", "n_actual", "n_target", "p_actual", "p_target",
                    "k_actual", "k_target", (F.col("n_actual") - F.col("n_target")).alias("n_deviation"),
                    "root_ratio", "ph")


def labor_efficiency(wide: DataFrame) -> DataFrame:
    df = clean(wide).withColumn("month", F.trunc("timestamp", "month"))
    g = df.groupBy("month", "farm_id", "zone_id").agg(
        F.sum("labor_cost_pro_rata").alias("labor_cost"),
        (F.sum("fresh_biomass_est") / F.lit(1000.0)).alias("production_kg"),
        F.sum("system_reboot_count").cast("bigint").alias("reboots"))
    return g.select("month", "farm_id", "zone_id", "labor_cost", "production_kg",
                    safe_div(F.col("labor_cost"), F.col("production_kg")).alias("cost_per_kg"),
                    "reboots")


def compliance_audit(wide: DataFrame) -> DataFrame:
    df = clean(wide).withColumn("month", F.trunc("timestamp", "month"))
    return df.groupBy("month", "farm_id", "parcel_id").agg(
        (F.lit(100.0) * F.avg("is_compliant_lease")).alias("lease_compliance_pct"),
        F.min("lease_index_value").alias("min_lease_index"),
        F.sum("carbon_credit_value").alias("carbon_credits"),
        F.avg("water_recycled_rate").alias("avg_recycling"),
        F.avg("renewable_energy_pct").alias("avg_renewables"),
        F.avg("master_compliance_index").alias("global_score"))


def live_inventory(wide: DataFrame, as_of=DEFAULT_AS_OF, hours: int = 1,
                   plants_per_module: int = 20) -> DataFrame:
    """Plants per minute, variety and farm over the last hours, with the
    number of varieties each farm shows in the result."""
    df = clean(wide).where(_since(F.col("timestamp"), as_of, f"{hours} HOURS", True))
    df = df.withColumn("minute", F.date_trunc("minute", "timestamp"))
    g = df.groupBy("minute", "species_variety", "farm_id").agg(
        F.countDistinct("module_id").alias("modules"),
        F.countDistinct("rack_id").alias("racks"),
        F.avg("health_score").alias("avg_health"))
    per_farm = g.groupBy("farm_id").agg(
        F.countDistinct("species_variety").cast("int").alias("varieties_in_farm"))
    out = g.join(per_farm, "farm_id", "left")
    return out.select("minute", "species_variety", "farm_id", "modules",
                      (F.col("modules") * plants_per_module).alias("plants"), "racks",
                      "avg_health", "varieties_in_farm")


def latest_predictions(predictions: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Per zone and batch over the last days: latest yield and confidence, and
    the number of predictions."""
    df = predictions.where(_since(F.col("timestamp"), as_of, f"{days} DAYS", True))
    best = F.max(F.struct("timestamp", "predicted_yield_g", "confidence_score"))
    g = df.groupBy("zone", "batch_id").agg(best.alias("__b"), F.count(F.lit(1)).alias("predictions"))
    return g.select("zone", "batch_id", F.col("__b.predicted_yield_g").alias("last_yield"),
                    F.col("__b.confidence_score").alias("last_confidence"), "predictions")


def quality_stats(grades: DataFrame, as_of=DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    df = grades.where(_since(F.col("timestamp"), as_of, f"{hours} HOURS", True))
    df = df.withColumn("hour", F.date_trunc("hour", "timestamp"))
    grade = F.col("predicted_quality_grade")
    g = df.groupBy("hour").agg(
        F.count_if(grade == "PREMIUM").alias("premium"),
        F.count_if(grade == "STANDARD").alias("standard"),
        F.count_if(grade == "REJECT").alias("reject"),
        F.count(F.lit(1)).alias("total"),
        F.avg("confidence").alias("avg_confidence"))
    return g.select("hour", "premium", "standard", "reject", "total",
                    round_half(F.lit(100.0) * F.col("premium") / F.col("total"), 2).alias("premium_pct"),
                    "avg_confidence")


def model_performance(history: DataFrame) -> DataFrame:
    best = F.max(F.struct("timestamp", "model_version", "accuracy", "r2_score", "rmse"))
    g = history.groupBy("model_name").agg(
        best.alias("__b"),
        F.sum("training_samples").cast("bigint").alias("total_samples"),
        F.count(F.lit(1)).alias("runs"))
    return g.select("model_name", F.col("__b.model_version").alias("last_version"),
                    F.col("__b.accuracy").alias("accuracy"), F.col("__b.r2_score").alias("r2_score"),
                    F.col("__b.rmse").alias("rmse"), "total_samples", "runs")
