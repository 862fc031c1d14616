"""Reports over readings supplied as a DataFrame (any source of readings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstream.config import AqiConfig, DEFAULT_CONFIG
from airstream.operators import readings as rd
from airstream.operators.minutes import MINUTE_COLUMNS, minute_averages


def worst_minutes(readings: DataFrame, n: int = 20, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """The n worst location-minutes of a readings DataFrame, with position 1..n.

    Ordered by mean index descending (ties: location ascending with NULL
    last, then minute). The limit is the feature: a top-n report, planned
    as a per-task top-n before one small merge.
    """
    m = minute_averages(rd.score(readings, cfg)).select(*MINUTE_COLUMNS)
    order = [F.col("aqi_avg").desc(), F.col("location").asc_nulls_last(), F.col("minute").asc()]
    top = m.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *MINUTE_COLUMNS)
