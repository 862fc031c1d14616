"""Breaches: allowlisted minute means strictly above the warning threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstream.config import AqiConfig, DEFAULT_CONFIG
from airstream.functions.scoring import is_breach, level


def allowlisted(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Rows whose location is in the allowlist (exact text; NULL never matches).

    The allowlist grows with the number of locations only; Spark's size
    check decides between a broadcast and a shuffled semi-join. A semi-join
    ignores repeated allowlist rows, so none are removed first.
    """
    return df.join(areas.select("location"), "location", "left_semi")


def breaches(minutes: DataFrame, areas: DataFrame, cfg: AqiConfig = DEFAULT_CONFIG,
             keys: tuple[str, ...] = ("location", "minute")) -> DataFrame:
    """Allowlisted rows with a breaching mean, with their severity level."""
    hot = allowlisted(minutes.filter(is_breach(F.col("aqi_avg"), cfg)), areas)
    return hot.select(*keys, F.col("aqi_avg").alias("aqi"), level(F.col("aqi_avg"), cfg).alias("level"))
