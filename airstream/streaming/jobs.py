"""Streaming jobs built from the batch operators.

Every job writes under an explicit output folder: its checkpoint (offsets
and state) and its tables. A restarted job resumes from the last committed
batch; batch outputs are written into their own `batch_id` partitions, so
a batch replayed after a failure overwrites what it wrote before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.config import AqiConfig, DEFAULT_CONFIG
from airstream.operators import bridge as br, frames as fr, readings as rd
from airstream.operators.changelog import CHANGELOG_COLUMNS
from airstream.operators.minutes import arrival_key, mean_aggs


def _start(writer, trigger: str, once_timeout_s: int | None = None):
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    q = writer.start()
    if trigger == "availableNow":
        q.awaitTermination(once_timeout_s)
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
    return q


def record_values(records: DataFrame) -> DataFrame:
    """Each streamed record with its value as UTF-8 text (NULL for a tombstone)."""
    return records.select("partition", "offset", "timestamp", F.col("value").cast("string").alias("json"))


def scan_records(records: DataFrame, out_dir: str, trigger: str = "availableNow") -> None:
    """Checkpointed scan of the readings topic into a Parquet table."""
    w = (record_values(records).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
         .option("path", os.path.join(out_dir, "records")))
    _start(w, trigger)


def minute_stream(records: DataFrame, cfg: AqiConfig = DEFAULT_CONFIG,
                  watermark_delay: str | None = None) -> DataFrame:
    """The streaming one-minute aggregate: running means per (location, minute).

    Without `watermark_delay` (the default) a reading of any lateness
    revises its minute and the state keeps every minute. With a delay such
    as "10 minutes", minutes are event-time windows behind a watermark:
    readings older than the watermark are dropped and the state of closed
    minutes is evicted, so state stays bounded. `latest` keeps each
    group's last arrival for point de-collision.
    """
    scored = rd.score(rd.decode_envelopes(records), cfg)
    aggs = [*mean_aggs(), F.count(F.lit(1)).alias("sample_count"), F.max(arrival_key()).alias("latest")]
    if watermark_delay is None:
        return scored.groupBy("location", "minute").agg(*aggs)
    # Archive copies share their event time, so they are dropped behind the same watermark.
    timed = (scored.withColumn("event_ts", F.timestamp_seconds(F.col("epoch_s")))
             .withWatermark("event_ts", watermark_delay)
             .dropDuplicatesWithinWatermark(["partition", "offset"]))
    g = timed.groupBy("location", F.window("event_ts", f"{cfg.minute_s} seconds").alias("w")).agg(*aggs)
    return g.select("location", F.unix_seconds(F.col("w.start")).alias("minute"),
                    *[c for c in g.columns if c not in ("location", "w")])


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the `batch_id` partition of a table with `df` (idempotent per batch)."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def run_changelog(records: DataFrame, out_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                  trigger: str = "availableNow", watermark_delay: str | None = None) -> None:
    """Run the minute aggregate in update mode, logging each batch's updated rows."""
    path = os.path.join(out_dir, "changelog")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, path, batch_id)

    w = (minute_stream(records, cfg, watermark_delay).writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    _start(w, trigger)


def final_minutes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Last emitted values per (location, minute) across all runs of run_changelog."""
    log = spark.read.parquet(os.path.join(out_dir, "changelog")).withColumn("batch_id", F.col("batch_id").cast("long"))
    values = [c for c in CHANGELOG_COLUMNS if c not in ("batch_id", "location", "minute")]
    latest = log.groupBy("location", "minute").agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select("location", "minute", "v.*")


def run_forwarder(frames: DataFrame, sites: DataFrame, out_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                  trigger: str = "availableNow") -> None:
    """Decode frames as they land and publish their messages, one folder per location."""
    msgs = fr.forward_frames(frames, sites, cfg).withColumn("_part", F.col("location"))
    w = (msgs.writeStream.format("parquet").outputMode("append").partitionBy("_part")
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
         .option("path", os.path.join(out_dir, "messages")))
    _start(w, trigger)


def run_ingest(messages: DataFrame, frames: DataFrame, sites: DataFrame, out_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
               trigger: str = "availableNow"):
    """The continuous ingest job: bridge direct messages and decoded frames and append their envelopes to the bus table.

    Both inputs are streams of one query, so a checkpoint covers them together. A
    micro-batch owns its part of the bus table: repeated after a stop, it replaces what it
    had written, and no message is lost or published twice. Nothing is kept between
    batches, and content of any age is published when it lands.
    """
    both = br.union_feeds(messages, fr.forward_frames(frames, sites, cfg))
    envelopes = br.bridge(both, cfg, keep=("feed",)).select(
        "*", F.lit(None).cast("binary").alias("key"), F.lit(cfg.readings_topic).alias("bus_topic"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, os.path.join(out_dir, "bus"), batch_id)

    w = envelopes.writeStream.foreachBatch(publish).option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
    return _start(w, trigger)


def run_message_dedupe(messages: DataFrame, out_dir: str, trigger: str = "availableNow") -> None:
    """Distinct (topic, payload) messages with first landing time and copies, logged per batch."""
    path = os.path.join(out_dir, "changelog")
    agg = messages.groupBy("topic", "payload").agg(F.min("received_s").alias("first_received_s"),
                                                     F.count(F.lit(1)).alias("copies"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, path, batch_id)

    w = (agg.writeStream.outputMode("update").foreachBatch(handle)
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    _start(w, trigger)


def final_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    log = spark.read.parquet(os.path.join(out_dir, "changelog")).withColumn("batch_id", F.col("batch_id").cast("long"))
    latest = log.groupBy("topic", "payload").agg(
        F.max_by(F.struct("first_received_s", "copies"), F.col("batch_id")).alias("v"))
    return latest.select("topic", "payload", "v.first_received_s", "v.copies")

