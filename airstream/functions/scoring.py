"""Index scoring, time bucketing and severity expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstream.config import AqiConfig, DEFAULT_CONFIG


def aqi(pm2_5: Column, pm10: Column, no2: Column, cfg: AqiConfig = DEFAULT_CONFIG) -> Column:
    """Weighted index w1*PM2.5 + w2*PM10 + w3*NO2, summed left to right in double.

    No breakpoints, cap or rounding. NaN inputs give NaN.
    """
    return (pm2_5 * F.lit(cfg.w_pm2_5) + pm10 * F.lit(cfg.w_pm10)) + no2 * F.lit(cfg.w_no2)


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of `step` (floor, also below zero)."""
    return value - F.pmod(value, F.lit(step))


def bucket_of_timestamp(ts: Column, width_s: int) -> Column:
    """Index b of the bucket [width*b, width*b + width) holding a timestamp."""
    micros = F.unix_micros(ts)
    width = width_s * 1_000_000
    return ((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("long")


def is_breach(aqi_col: Column, cfg: AqiConfig = DEFAULT_CONFIG) -> Column:
    """Strictly above the warning threshold and not NaN (Spark orders NaN above numbers)."""
    return (aqi_col > F.lit(cfg.warn)) & ~F.isnan(aqi_col)


def level(aqi_col: Column, cfg: AqiConfig = DEFAULT_CONFIG) -> Column:
    """Severity label of a breaching mean: danger strictly above the danger threshold."""
    return F.when(aqi_col > F.lit(cfg.danger), F.lit(cfg.danger_label)).otherwise(
        F.lit(cfg.warning_label))


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
