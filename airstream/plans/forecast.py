"""Next-hour forecast of each allowlisted location's mean index.

Each location's hourly series is small (one value per hour), so the
model runs per location in a grouped Pandas function: simple exponential
smoothing whose smoothing factor is picked per location by one-step-ahead
absolute error on the training hours. A factor of 1 is the previous-hour
forecast, so the pick never does worse than it in sample.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstream.config import AqiConfig, DEFAULT_CONFIG
from airstream.operators import alerts
from airstream.plans import common
from airstream.plans.analytics import hourly_location_aqi
from airstream.session import ship_package

ALPHAS = np.round(np.arange(0.05, 1.0001, 0.05), 2)
OUT_SCHEMA = "location STRING, hour BIGINT, forecast_aqi DOUBLE, actual_aqi DOUBLE"


def smoothed_forecast(values: np.ndarray, alpha: float) -> tuple[float, float]:
    """(forecast after the last value, mean absolute one-step error) of exponential smoothing."""
    level = values[0]
    err = 0.0
    for v in values[1:]:
        err += abs(v - level)
        level = alpha * v + (1 - alpha) * level
    return level, err / max(len(values) - 1, 1)


def forecast_location(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("hour")
    train = pdf["aqi_avg"].to_numpy(dtype=float)[:-1]
    train = train[np.isfinite(train)]
    # Without a usable training hour nothing can be forecast.
    best = (min((smoothed_forecast(train, a)[1], -a, smoothed_forecast(train, a)[0]) for a in ALPHAS)
            if len(train) else (0.0, 0.0, float("nan")))
    return pd.DataFrame({"location": [pdf["location"].iloc[0]], "hour": [int(pdf["hour"].iloc[-1])],
                         "forecast_aqi": [float(best[2])], "actual_aqi": [float(pdf["aqi_avg"].iloc[-1])]})


def aqi_forecast_next_hour(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                           min_hours: int = 3) -> DataFrame:
    """Forecast of each allowlisted location's last hour from the hours before it.

    Hours whose mean is NaN count as hours and can be the last one, but nothing is learnt from them.
    """
    hourly = alerts.allowlisted(hourly_location_aqi(spark, data_dir, cfg), common.areas(spark, data_dir))
    hourly = hourly.select("location", "hour", "aqi_avg")
    counted = hourly.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("location")))
    enough = counted.filter(F.col("n") >= min_hours).drop("n")
    ship_package(spark)
    found = enough.groupBy("location").applyInPandas(forecast_location, OUT_SCHEMA)
    # Pandas hands NaN over as NULL.
    nan = F.lit(float("nan"))
    return found.select("location", "hour", *(F.coalesce(c, nan).alias(c) for c in ("forecast_aqi", "actual_aqi")))
