"""Agronomic column formulas: psychrometrics, growth score and plant physiology.

All functions build JVM-side column expressions (no Python UDFs), so they stay
inside whole-stage code generation.  A null input gives a null output; the
clamps are guarded so that ``greatest(0, NULL)`` cannot hide missing input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optimal climate bands for the growth score: (centre, tolerated band, scale).
GROWTH_BANDS = {
    "temperature": (24.0, 2.0, 10.0),
    "humidity": (65.0, 5.0, 20.0),
    "co2": (900.0, 100.0, 500.0),
    "vpd": (0.9, 0.2, 1.5),
}


def svp(t: Column) -> Column:
    """Saturation vapour pressure in kPa (Tetens)."""
    return F.lit(0.6108) * F.exp(F.lit(17.27) * t / (t + F.lit(237.3)))


def vpd(t: Column, rh: Column, clamp: bool = True) -> Column:
    """Vapour pressure deficit in kPa from °C and % relative humidity."""
    raw = svp(t) * (F.lit(1.0) - rh / F.lit(100.0))
    if not clamp:
        return raw
    return F.when(raw.isNotNull(), F.greatest(F.lit(0.0), raw))


def dew_point(t: Column, rh: Column) -> Column:
    """Dew point in °C (Magnus); RH ≤ 0 falls back to T − 30."""
    gamma = F.lit(17.62) * t / (F.lit(243.12) + t) + F.log(rh / F.lit(100.0))
    magnus = F.lit(243.12) * gamma / (F.lit(17.62) - gamma)
    return (F.when(t.isNull() | rh.isNull(), F.lit(None))
            .when(rh <= 0, t - F.lit(30.0))
            .otherwise(magnus))


def band_penalty(x: Column, centre: float, band: float, scale: float) -> Column:
    return F.greatest(F.lit(0.0), F.abs(x - F.lit(centre)) - F.lit(band)) / F.lit(scale)


def growth_score(t: Column, rh: Column, co2: Column, vpd_kpa: Column) -> Column:
    """1 minus the four band penalties, clamped to [0, 1]; null if any input is null."""
    total = (band_penalty(t, *GROWTH_BANDS["temperature"])
             + band_penalty(rh, *GROWTH_BANDS["humidity"])
             + band_penalty(co2, *GROWTH_BANDS["co2"])
             + band_penalty(vpd_kpa, *GROWTH_BANDS["vpd"]))
    score = F.lit(1.0) - total
    any_null = t.isNull() | rh.isNull() | co2.isNull() | vpd_kpa.isNull()
    return F.when(~any_null, F.least(F.lit(1.0), F.greatest(F.lit(0.0), score)))


def photosynthesis(ppfd: Column, co2: Column, t: Column) -> Column:
    """Light- and CO₂-saturating assimilation with a Gaussian temperature response."""
    light = F.lit(0.05) * ppfd / (F.lit(1.0) + F.lit(0.05) * ppfd / F.lit(800.0))
    carbon = co2 / (co2 + F.lit(400.0))
    temp = F.exp(F.lit(-0.5) * F.pow((t - F.lit(25.0)) / F.lit(10.0), 2))
    return F.lit(100.0) * light * carbon * temp


def transpiration(vpd_kpa: Column, ppfd: Column) -> Column:
    raw = F.lit(10.0) * vpd_kpa * (ppfd / F.lit(1000.0)) * F.exp(-vpd_kpa / F.lit(1.5))
    return F.when(raw.isNotNull(), F.greatest(F.lit(0.0), raw))
