"""Minute averages to time-series points; point stores and line protocol.

A point is keyed by (measurement, location tag, minute). NULL and empty
locations are stored under the `unknown` tag, so up to three groups can
land on one point; the group holding the latest-arriving record wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstream.config import AqiConfig, DEFAULT_CONFIG
from airstream.functions.envelope import READING_MEASURES, WIRE_NAME
from airstream.functions.scoring import is_finite
from airstream.functions.text import escape_tag

POINT_COLUMNS = ["measurement", "location", "minute", "aqi", *READING_MEASURES]


def point_location(location: Column, cfg: AqiConfig = DEFAULT_CONFIG) -> Column:
    return F.when(location.isNull() | (location == F.lit("")), F.lit(cfg.unknown_location)).otherwise(location)


def point_values(cfg: AqiConfig = DEFAULT_CONFIG) -> list[Column]:
    """Point columns of a minute row: AQI as is, missing measurement means as 0.0."""
    return [
        F.lit(cfg.measurement).alias("measurement"),
        point_location(F.col("location"), cfg).alias("location"),
        F.col("minute"),
        F.col("aqi_avg").alias("aqi"),
        *[F.coalesce(F.col(f"{c}_avg"), F.lit(0.0)).alias(c) for c in READING_MEASURES],
    ]


def to_points(minutes: DataFrame, cfg: AqiConfig = DEFAULT_CONFIG, extra: tuple[str, ...] = ()) -> DataFrame:
    """One point per key from minute rows carrying `latest` (their arrival key).

    Groups mapping to one tag keep the one whose last record arrived last;
    a single pass over the aggregated rows, keyed by point.
    """
    rows = minutes.select(*point_values(cfg), *extra, "latest")
    w = Window.partitionBy("measurement", "location", "minute").orderBy(F.col("latest").desc_nulls_last())
    return (rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select("measurement", "location", "minute", "aqi", *READING_MEASURES, *extra))


def latest_per_point(changelog_points: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Upsert semantics over a point changelog: per key, the row of the latest
    arrival, then of the largest batch_id (the bus clock may step back between batches).

    `within` names columns that follow from the key and that the rows are already partitioned by."""
    w = Window.partitionBy(*within, "measurement", "location", "minute").orderBy(
        F.col("latest").desc(), F.col("batch_id").desc())
    return (changelog_points.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def decimal_text(x: Column) -> Column:
    """Plain decimal text of a finite double that parses back to the same value.

    Spark writes the shortest round-trip digits, in scientific notation
    below 1e-3 and from 1e7 up; those digits are re-read as an exact
    decimal and printed plainly (the decimal's range covers 1e-18 to 1e20).
    """
    short = x.cast("string")
    plain_range = (F.abs(x) >= F.lit(1e-3)) & (F.abs(x) < F.lit(1e7)) | (x == F.lit(0.0))
    wide_range = (F.abs(x) >= F.lit(1e-18)) & (F.abs(x) < F.lit(1e20))
    # Small values need more places: 17 digits that may start at the 18th place.
    exact = F.when(F.abs(x) < 1, short.try_cast("decimal(38,37)").cast("string")).otherwise(
        short.try_cast("decimal(38,18)").cast("string"))
    return F.when(plain_range, short).when(wide_range, F.coalesce(exact, short)).otherwise(short)


def line_protocol(points: DataFrame, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """`measurement,location=<tag> CO2=..,Humidity=..,NO2=..,PM10=..,PM2.5=..,Temperature=..,AQI=.. <seconds>`.

    Non-finite fields are left out; values are shortest round-trip decimal text.
    """
    order = ["co2", "humidity", "no2", "pm10", "pm2_5", "temperature"]
    fields = [F.when(is_finite(F.col(c)), F.concat(F.lit(WIRE_NAME[c] + "="), decimal_text(F.col(c))))
              for c in order]
    fields.append(F.when(is_finite(F.col("aqi")), F.concat(F.lit("AQI="), decimal_text(F.col("aqi")))))
    line = F.concat(F.col("measurement"), F.lit(",location="), escape_tag(F.col("location")), F.lit(" "),
                    F.concat_ws(",", *fields), F.lit(" "), F.col("minute").cast("string"))
    return points.select("location", "minute", line.alias("line"))
