"""Enrichment of wide records with outside context: weather and tariffs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.numeric import round_half
from canopy.operators.common import latest_by, lookup_join

WEATHER_SENTINEL = -999.0

# Time-of-use electricity tariff in MAD/kWh by UTC hour; the peak rate applies
# 17–21 h in December, January and February, the day rate otherwise.
OFF_PEAK_RATE = 0.6792
DAY_RATE = 1.0542
PEAK_RATE = 1.4691
PEAK_MONTHS = (12, 1, 2)
MAD_TO_EUR = 0.092


def current_weather(weather: DataFrame) -> DataFrame:
    """Per location and hour, the latest fetch; the −999 sentinel reads as null."""
    df = weather.withColumn("hour", F.date_trunc("hour", "timestamp"))
    latest = latest_by(df, ["location_id", "hour"],
                       ["ingestion_time", "timestamp", "temp_c", "humidity_pct", "solar_radiation_w_m2"],
                       ["temp_c", "humidity_pct", "solar_radiation_w_m2"])
    temp = F.when(F.col("temp_c") != WEATHER_SENTINEL, F.col("temp_c"))
    return latest.select("location_id", "hour", temp.alias("outside_temp_c"),
                         F.col("humidity_pct").alias("outside_humidity_pct"), "solar_radiation_w_m2")


def enrich_weather(wide: DataFrame, weather: DataFrame) -> DataFrame:
    """Wide records joined to outside weather by farm and hour (left join),
    with the inside−outside temperature difference.

    The weather side is one row per location and hour; it is broadcast when
    its row count is small, else both sides shuffle on (farm, hour) and
    adaptive execution splits a hot farm's partitions.
    """
    w = current_weather(weather).withColumnRenamed("location_id", "farm_id")
    rows = wide.select("lineage_uuid", "timestamp", "farm_id", "air_temp_internal",
                       F.date_trunc("hour", "timestamp").alias("hour"))
    df = lookup_join(rows, w, on=["farm_id", "hour"], how="left")
    delta = round_half(F.col("air_temp_internal") - F.col("outside_temp_c"), 2)
    return df.select("lineage_uuid", "timestamp", "farm_id", "outside_temp_c", "outside_humidity_pct",
                     "solar_radiation_w_m2", delta.alias("temp_delta_isolation"))


def tariff_rate(ts: Column) -> Column:
    """MAD/kWh of the time-of-use tariff at a UTC instant."""
    h, m = F.hour(ts), F.month(ts)
    return (F.when((h >= 23) | (h <= 6), F.lit(OFF_PEAK_RATE))
            .when(h.between(17, 21) & m.isin(*PEAK_MONTHS), F.lit(PEAK_RATE))
            .otherwise(F.lit(DAY_RATE)))


def price_energy(wide: DataFrame) -> DataFrame:
    """Each record's hourly energy priced by the time-of-use tariff, in MAD and EUR."""
    rate = tariff_rate(F.col("timestamp"))
    cost = F.col("energy_footprint_hourly") * rate
    return wide.select("lineage_uuid", "timestamp", rate.alias("rate_mad_kwh"), cost.alias("cost_mad"),
                       (cost * F.lit(MAD_TO_EUR)).alias("cost_eur"))
