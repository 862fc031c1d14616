"""Shared loading steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airstream.config import AqiConfig, DEFAULT_CONFIG
from airstream.operators import readings as rd
from airstream.operators.minutes import minute_averages
from airstream.sources.tables import read_table


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bus_records")


def decoded(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readings of the readings topic, each archived record once, with bus timestamp."""
    return rd.decode_records(records(spark, data_dir), cfg)


def scored(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG, narrow: bool = False) -> DataFrame:
    """Scored readings; `narrow` leaves out device_id and the bus timestamp."""
    return rd.score(rd.decode_records(records(spark, data_dir), cfg, narrow=narrow), cfg)


def minutes(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
            with_arrival: bool = False) -> DataFrame:
    return minute_averages(scored(spark, data_dir, cfg, narrow=not with_arrival), with_arrival=with_arrival, cfg=cfg)


def areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_areas")


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_sites")


def frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "register_frames")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_messages")


def read_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_recipients")
