"""Small hand-built inputs for tests. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession

from airstream.sources.tables import BUS_RECORDS_SCHEMA, FRAMES_SCHEMA, MESSAGES_SCHEMA

T0 = 1704067200  # 2024-01-01 00:00:00 UTC


def envelope(location, t, pm2_5=None, pm10=None, no2=None, co2=None, temperature=25.0, humidity=50.0,
             device=None, extra_fields=None) -> str:
    fields = {"PM2.5": pm2_5, "PM10": pm10, "NO2": no2, "CO2": co2, "Temperature": temperature,
              "Humidity": humidity}
    fields = {k: v for k, v in fields.items() if v is not None}
    fields.update(extra_fields or {})
    tags = {"topic": f"airquality/sensor/{location}"}
    if location is not None:
        tags["location"] = location
        tags["device_id"] = device or f"sensor_{location}"
    return json.dumps({"fields": fields, "name": "mqtt_consumer", "tags": tags, "timestamp": t})


def records(spark: SparkSession, values: list, bus_seconds: list | None = None, topic: str = "airquality_raw",
            partition: int = 0) -> DataFrame:
    """Bus records carrying `values` (str, bytes or None) at offsets 0.. of one partition."""
    rows = []
    for i, v in enumerate(values):
        secs = bus_seconds[i] if bus_seconds else T0 + i
        ts = dt.datetime.fromtimestamp(secs, dt.timezone.utc)
        raw = v.encode("utf-8") if isinstance(v, str) else v
        rows.append((None, raw, topic, partition, i, ts, 0))
    return spark.createDataFrame(rows, BUS_RECORDS_SCHEMA)


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def areas(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame([(n, T0) for n in names], "location STRING, added_s BIGINT")


def frames(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, FRAMES_SCHEMA)


def messages(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)
