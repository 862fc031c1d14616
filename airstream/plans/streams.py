"""Streaming jobs over the landed tables, run to completion (`availableNow`).

Each job checkpoints under a fresh run folder and returns what it wrote.
A table in `data_dir` may be one file or a folder of part files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.config import AqiConfig, DEFAULT_CONFIG
from airstream.functions.envelope import READING_MEASURES
from airstream.operators.minutes import MINUTE_COLUMNS
from airstream.plans import common
from airstream.session import run_dir
from airstream.sources.tables import stream_table
from airstream.streaming import jobs
from airstream.streaming.monitor import Monitor, MonitorSettings
from airstream.streaming.sources import landed_records, start_positions


def scan_records_stream(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                        out_dir: str | None = None) -> DataFrame:
    """Checkpointed stream of the readings topic, each record's value as text."""
    out = out_dir or run_dir(spark, "scan_records_stream")
    jobs.scan_records(landed_records(spark, data_dir, cfg), out)
    return spark.read.parquet(os.path.join(out, "records")).select("partition", "offset", "timestamp", "json")


def aqi_stream_monitor(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                       out_dir: str | None = None, settings: MonitorSettings | None = None) -> DataFrame:
    """The continuous job over the archived topic; returns the points store it built."""
    out = out_dir or run_dir(spark, "aqi_stream_monitor")
    s = settings or MonitorSettings(cfg=cfg)
    mon = Monitor(spark, out, common.areas(spark, data_dir), common.read_recipients(spark, data_dir), s)
    mon.run(landed_records(spark, data_dir, s.cfg))
    return mon.points_store()


def batch_fanout_order(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                       out_dir: str | None = None) -> DataFrame:
    """The monitor's per-batch log of its outputs, in the order they ran."""
    out = out_dir or run_dir(spark, "batch_fanout_order")
    aqi_stream_monitor(spark, data_dir, cfg, out, MonitorSettings(cfg=cfg, print_report=False))
    back = spark.read.parquet(os.path.join(out, "fanout"))
    return back.select(F.col("batch_id").cast("long").alias("batch_id"), "seq", "step", "rows")


def monitor_start_position(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG, out_dir: str | None = None,
                           start: str | int = 1740988800) -> DataFrame:
    """Minute averages of a stream that begins at `start`: "latest", "earliest" or epoch seconds."""
    out = out_dir or run_dir(spark, "monitor_start_position")
    positions = start_positions(common.records(spark, data_dir), start, os.path.join(out, "start"), cfg)
    jobs.run_changelog(landed_records(spark, data_dir, cfg, positions=positions), out, cfg)
    return jobs.final_minutes(spark, out).select(*MINUTE_COLUMNS)


INGEST_COLUMNS = ["feed", "topic", "received_s", "device_id", "location", "PM2_5", "PM10", "CO2", "NO2", "Temperature", "Humidity", "sensor_ts",
                  "envelope_ts", "value"]


def live_ingest(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG, out_dir: str | None = None) -> DataFrame:
    """Ingest both feeds until the landed input is used up; returns the envelopes on the bus."""
    out = out_dir or run_dir(spark, "live_ingest")
    jobs.run_ingest(stream_table(spark, data_dir, "sensor_messages"), stream_table(spark, data_dir, "register_frames"),
                    common.sites(spark, data_dir), out, cfg)
    return spark.read.parquet(os.path.join(out, "bus")).select(*INGEST_COLUMNS)


def stream_register_forwarder(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                              out_dir: str | None = None) -> DataFrame:
    """The forwarder as a checkpointed stream over landed frame files."""
    out = out_dir or run_dir(spark, "stream_register_forwarder")
    frames = stream_table(spark, data_dir, "register_frames")
    jobs.run_forwarder(frames, common.sites(spark, data_dir), out, cfg)
    back = spark.read.parquet(os.path.join(out, "messages")).drop("_part")
    return back.select("unit_id", "polled_s", "topic", "payload", "device_id", "location", "epoch_s",
                       *READING_MEASURES)


def stream_dedupe_messages(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                           out_dir: str | None = None) -> DataFrame:
    """Distinct topic messages from a stream, with first landing and copies."""
    out = out_dir or run_dir(spark, "stream_dedupe_messages")
    msgs = stream_table(spark, data_dir, "sensor_messages")
    jobs.run_message_dedupe(msgs, out)
    return jobs.final_messages(spark, out)
