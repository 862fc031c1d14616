"""The continuous monitor.

Streams bus records, scores readings, keeps location-minute averages in
update mode and feeds every non-empty micro-batch, in this order, to:

1. the console report (banner and the 20 worst updated rows),
2. the points table, in which a revised minute replaces the earlier point,
3. the breach log (allowlisted running means above the warning level),
4. the digest check (throttled, with an outbox row per recipient).

An empty micro-batch logs one line and skips all four, the digest check
included. All state lives in tables under `out_dir`: the stream
checkpoint, `points/`, `breaches/`, `ledger/`, `outbox/` and `fanout/`.
Batch outputs are written into their own batch partitions and the ledger
is consulted by batch id, so a batch replayed after a restart produces
the same tables.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstream.config import AqiConfig, DEFAULT_CONFIG
from airstream.functions.text import format_utc
from airstream.operators import alerts, digests as dg, points as pt
from airstream.sources.points_table import PointsTable
from airstream.streaming.jobs import _start, minute_stream, write_batch_partition

BREACH_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("minute", T.LongType()),
    T.StructField("aqi", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("attempt_batch_id", T.LongType()),
    T.StructField("digest_id", T.LongType()),
    T.StructField("through_batch_id", T.LongType()),
    T.StructField("sent_s", T.LongType()),
    T.StructField("breaches", T.LongType()),
    T.StructField("delivered", T.BooleanType()),
])


def wall_clock(batch_id: int) -> int:
    return int(time.time())


def write_outbox_table(outbox: DataFrame, path: str) -> bool:
    """Default delivery: the outbox table, one partition per digest (idempotent)."""
    (outbox.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("digest_id").parquet(path))
    return True


@dataclass
class MonitorSettings:
    cfg: AqiConfig = DEFAULT_CONFIG
    clock: Callable[[int], int] = wall_clock
    deliver: Callable[[DataFrame, str], bool] = write_outbox_table
    report_rows: int = 20
    print_report: bool = True
    trigger: str = "availableNow"
    watermark_delay: str | None = None
    log: Callable[[str], None] = field(default=print)


class Monitor:
    """foreachBatch fan-out of the minute aggregate."""

    def __init__(self, spark: SparkSession, out_dir: str, areas: DataFrame, recipients: DataFrame,
                 settings: MonitorSettings | None = None):
        self.spark = spark
        self.out = out_dir
        self.areas = areas
        self.recipients = recipients
        self.s = settings or MonitorSettings()
        self.table = PointsTable(spark, self.path("points"))

    def path(self, name: str) -> str:
        return os.path.join(self.out, name)

    def _fanout(self, batch_id: int, steps: list[tuple[str, int]]) -> None:
        rows = [(int(batch_id), i + 1, step, int(n)) for i, (step, n) in enumerate(steps)]
        df = self.spark.createDataFrame(rows, "batch_id BIGINT, seq INT, step STRING, rows BIGINT")
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            self.path("fanout"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        cfg = self.s.cfg
        batch = batch.persist()
        try:
            if batch.isEmpty():
                self.s.log(f"batch {batch_id}: no updated rows, every output skipped")
                self._fanout(batch_id, [("skip", 0)])
                return
            steps = [("report", self.report(batch, batch_id))]
            steps.append(("points", self.points(batch, batch_id)))
            steps.append(("breaches", self.breaches(batch, batch_id)))
            steps.append(("digest", self.digest(batch_id)))
            self._fanout(batch_id, steps)
        finally:
            batch.unpersist()

    def report(self, batch: DataFrame, batch_id: int) -> int:
        rows = min(self.s.report_rows, batch.count())
        if self.s.print_report:
            self.s.log(f"=== batch {batch_id}: minute averages ===")
            table = batch.select(
                format_utc(F.col("minute"), "yyyy-MM-dd HH:mm:ss").alias("time_str"), "location",
                F.col("co2_avg").alias("CO2"), F.col("humidity_avg").alias("Humidity"),
                F.col("no2_avg").alias("NO2"), F.col("pm2_5_avg").alias("PM2.5"), F.col("pm10_avg").alias("PM10"),
                F.col("temperature_avg").alias("Temperature"), F.col("aqi_avg").alias("AQI_avg"))
            table.orderBy(F.col("AQI_avg").desc(), F.col("location").asc_nulls_last(), "time_str").show(
                self.s.report_rows, truncate=False)
        return rows

    def points(self, batch: DataFrame, batch_id: int) -> int:
        """Upsert the batch's points; a batch that was applied before changes nothing."""
        self.table.upsert(batch.select(*pt.point_values(self.s.cfg), "latest", F.lit(batch_id).alias("batch_id")), batch_id)
        return batch.count()

    def breaches(self, batch: DataFrame, batch_id: int) -> int:
        b = alerts.breaches(batch, self.areas, self.s.cfg).persist()
        try:
            n = b.count()
            if n:
                write_batch_partition(b, self.path("breaches"), batch_id)
            return n
        finally:
            b.unpersist()

    def _exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def _table(self, name: str, schema: T.StructType) -> DataFrame:
        """A table the job writes, or an empty one before its first write."""
        if self._exists(name):
            return self.spark.read.schema(schema).parquet(self.path(name))
        return self.spark.createDataFrame([], schema)

    def _ledger(self) -> DataFrame:
        return self._table("ledger", LEDGER_SCHEMA)

    def digest(self, batch_id: int) -> int:
        """Send pending breaches when due. Returns the number of outbox rows written."""
        cfg = self.s.cfg
        ledger = self._ledger().filter(F.col("attempt_batch_id") < batch_id)
        done = ledger.filter(F.col("delivered")).agg(
            F.max("through_batch_id").alias("through"), F.max("sent_s").alias("last_s"),
            F.max("digest_id").alias("last_id")).first()
        through = done["through"] if done["through"] is not None else -1
        now = self.s.clock(batch_id)
        if done["last_s"] is not None and now - done["last_s"] < cfg.digest_interval_s:
            return 0
        pending = (self._table("breaches", BREACH_SCHEMA)
                   .filter((F.col("batch_id") > through) & (F.col("batch_id") <= batch_id)))
        n = pending.count()
        if n == 0:
            return 0
        digest_id = (done["last_id"] or 0) + 1
        covered = pending.withColumn("digest_id", F.lit(digest_id).cast("long"))
        latest = dg.latest_per_location(covered)
        send = self.spark.createDataFrame([(digest_id, int(batch_id), int(now), None, n, None)],
                                          "digest_id BIGINT, batch_id BIGINT, sent_s BIGINT, first_batch_id BIGINT, "
                                          "breaches BIGINT, after_batch_id BIGINT")
        rendered = dg.render(send, dg.counts(latest, cfg), dg.ordered_entries(dg.entries(latest, cfg)))
        outbox = dg.outbox(rendered, self.recipients)
        try:
            ok = bool(self.s.deliver(outbox, self.path("outbox")))
        except Exception as exc:
            self.s.log(f"batch {batch_id}: digest delivery failed: {exc}")
            ok = False
        row = [(int(batch_id), digest_id if ok else None, int(batch_id), int(now), n, ok)]
        (self.spark.createDataFrame(row, LEDGER_SCHEMA).withColumn("part", F.col("attempt_batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part")
         .parquet(self.path("ledger")))
        return outbox.count() if ok else 0

    def run(self, records: DataFrame):
        """Start the job; with `availableNow` it returns after the backlog is processed."""
        stream = minute_stream(records, self.s.cfg, self.s.watermark_delay)
        w = (stream.writeStream.outputMode("update").foreachBatch(self.process)
             .option("checkpointLocation", self.path("_checkpoint")))
        return _start(w, self.s.trigger)

    def points_store(self) -> DataFrame:
        """The upserted points."""
        return self.table.read().select(*pt.POINT_COLUMNS)
