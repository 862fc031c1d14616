"""Replay of the live job's micro-batches over the archive.

Micro-batch b holds the records whose bus timestamp lies in
[batch_s*b, batch_s*b + batch_s); its clock is batch_s*b + batch_s. The
replay reproduces what the streaming job emits per batch (running minute
means in update mode), what it stores (point changelog, upserted store),
what it logs (breach buffer) and what it sends (throttled digests).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.config import AqiConfig, DEFAULT_CONFIG
from airstream.functions.text import format_utc
from airstream.operators import alerts, changelog as cl, digests as dg, points as pt
from airstream.operators.minutes import MINUTE_COLUMNS, minute_averages
from airstream.plans import common
from airstream.session import run_dir, shared_dir
from airstream.sources.points_table import ROLLED_COLUMNS, PointsTable

WATERMARK_DELAY_S = 600


def scored_batches(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    return cl.with_batch(common.scored(spark, data_dir, cfg), cfg)


def changelog_rows(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                   with_arrival: bool = False) -> DataFrame:
    """Changelog, for points also with the arrival key of each group (`latest`)."""
    return cl.minute_changelog(scored_batches(spark, data_dir, cfg), cfg, with_arrival)


def minute_update_changelog(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per micro-batch, the running means of every location-minute it touched."""
    return changelog_rows(spark, data_dir, cfg).select(*cl.CHANGELOG_COLUMNS)


def minute_report_top20(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per batch, the console table: 20 worst updated rows with readable time."""
    top = cl.report_top(changelog_rows(spark, data_dir, cfg), 20)
    return top.select(
        "batch_id", F.col("position").cast("int").alias("position"),
        format_utc(F.col("minute"), "yyyy-MM-dd HH:mm:ss").alias("time_str"), "location",
        F.col("co2_avg").alias("co2"), F.col("humidity_avg").alias("humidity"), F.col("no2_avg").alias("no2"),
        F.col("pm2_5_avg").alias("pm2_5"), F.col("pm10_avg").alias("pm10"),
        F.col("temperature_avg").alias("temperature"), "aqi_avg")


def point_changelog(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Points each batch submits (before upsert), with batch_id and arrival key."""
    log = changelog_rows(spark, data_dir, cfg, with_arrival=True)
    return log.select("batch_id", *pt.point_values(cfg), "latest")


def write_point_changelog(changes: DataFrame, path: str) -> None:
    """Write batches' points into their own batch_id partitions (a rewrite of a batch replaces it)."""
    (changes.repartition("batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def upsert_points_changelog(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                            out_dir: str | None = None) -> DataFrame:
    """The points store after upserting every batch's changelog; last_batch_id names the writer.

    The changelog is stored first; all its batches are then applied to the points
    table in one go, which gives the rows that applying them one by one would.
    """
    out = out_dir or run_dir(spark, "upsert_points_changelog")
    return stored_points(spark, data_dir, out, cfg).read().select(*pt.POINT_COLUMNS, F.col("batch_id").alias("last_batch_id"))


def stored_points(spark: SparkSession, data_dir: str, out: str, cfg: AqiConfig = DEFAULT_CONFIG) -> PointsTable:
    """The points table below `out` after every batch of the archive."""
    write_point_changelog(point_changelog(spark, data_dir, cfg), os.path.join(out, "changelog"))
    changes = spark.read.parquet(os.path.join(out, "changelog"))
    table, last = PointsTable(spark, os.path.join(out, "points")), changes.agg(F.max("batch_id")).first()[0]
    if last is not None:
        table.upsert(changes, last)
    return table


def points_retention(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG, out_dir: str | None = None,
                     keep_s: int = 7200) -> DataFrame:
    """The points table after old minutes were rolled up to one point per location and hour.

    Hours that ended `keep_s` before the newest minute are old. `points` says how many
    minutes a row stands for.
    """
    table = stored_points(spark, data_dir, out_dir or run_dir(spark, "points_retention"), cfg)
    table.retain(keep_s)
    return table.read().select(*ROLLED_COLUMNS)


def batch_point_counts(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Points each micro-batch submitted (updated groups, before de-collision)."""
    return changelog_rows(spark, data_dir, cfg).groupBy("batch_id").agg(F.count(F.lit(1)).alias("points"))


def breach_log(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    return alerts.breaches(changelog_rows(spark, data_dir, cfg), common.areas(spark, data_dir), cfg,
                           keys=("batch_id", "location", "minute"))


def breach_buffer_log(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                      out_dir: str | None = None) -> DataFrame:
    """Every allowlisted updated minute whose running mean breaches, per batch.

    Written partitioned by batch_id; a replayed batch overwrites its own partition.
    """
    out = out_dir or run_dir(spark, "breach_buffer_log")
    (breach_log(spark, data_dir, cfg).repartition("batch_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))
    back = spark.read.parquet(out)
    return back.select(F.col("batch_id").cast("long").alias("batch_id"), "location", "minute", "aqi", "level")


def empty_batch_ticks(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every batch between the first and last holding a readings-topic record,
    with its number of updated rows; empty batches skip all outputs."""
    recs = common.records(spark, data_dir).filter(F.col("topic") == F.lit(cfg.readings_topic))
    present = cl.with_batch(recs.select("timestamp"), cfg).select("batch_id")
    span = cl.batch_range(present)
    counts = changelog_rows(spark, data_dir, cfg).groupBy("batch_id").agg(F.count(F.lit(1)).alias("updated_rows"))
    out = span.join(counts, "batch_id", "left").select(
        "batch_id", F.coalesce(F.col("updated_rows"), F.lit(0)).cast("long").alias("updated_rows"))
    return out.withColumn("skipped", F.col("updated_rows") == 0)


def materialized_changelog(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """The changelog written once to the shared checkpoint folder.

    The digest jobs read it several times (ticks, breaches, coverage), so
    the archive is scanned and parsed once; the changelog holds one row
    per touched (batch, location, minute), far fewer than the records.
    """
    shared_dir(spark)
    return changelog_rows(spark, data_dir, cfg).checkpoint(eager=True)


def _attempts(spark: SparkSession, data_dir: str, cfg: AqiConfig, fail_mod: int | None):
    log = materialized_changelog(spark, data_dir, cfg)
    breaches = alerts.breaches(log, common.areas(spark, data_dir), cfg, keys=("batch_id", "location", "minute"))
    return dg.attempts(dg.ticks(log, breaches, cfg), cfg, fail_mod), breaches


def digest_throttle_schedule(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Send decisions: one row per digest, at most one per interval of batch clock."""
    att, _ = _attempts(spark, data_dir, cfg, None)
    return dg.sends(att).select("digest_id", "batch_id", "sent_s", "first_batch_id", "breaches")


def digest_retry_ledger(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                        fail_mod: int = 5) -> DataFrame:
    """Every delivery attempt when attempts at batches divisible by `fail_mod` fail."""
    att, _ = _attempts(spark, data_dir, cfg, fail_mod)
    return att.select("attempt_id", "batch_id", "sent_s", "delivered", "breaches", "digest_id")


def _latest(spark: SparkSession, data_dir: str, cfg: AqiConfig) -> tuple[DataFrame, DataFrame]:
    att, breaches = _attempts(spark, data_dir, cfg, None)
    send_rows = dg.sends(att)
    return dg.latest_per_location(dg.covered_breaches(breaches, send_rows)), send_rows


def latest_breach_per_location(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per digest and location, the most recent covered breach (by arrival, not size)."""
    latest, _ = _latest(spark, data_dir, cfg)
    return latest.select("digest_id", "location", "batch_id", "minute", "aqi", "level")


def digest_entries(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ordered, rendered table rows of each digest."""
    latest, _ = _latest(spark, data_dir, cfg)
    return dg.entries(latest, cfg).select("digest_id", F.col("position").cast("int").alias("position"),
                                          "location", "aqi", "level", "row_html")


def digest_counts(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    latest, _ = _latest(spark, data_dir, cfg)
    return dg.counts(latest, cfg)


def render_digest_message(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Subject and HTML body of each digest."""
    latest, send_rows = _latest(spark, data_dir, cfg)
    return dg.render(send_rows, dg.counts(latest, cfg), dg.ordered_entries(dg.entries(latest, cfg)))


def write_outbox(rows: DataFrame, path: str) -> None:
    """Idempotent outbox write: each digest owns its partition, so writing a
    digest again replaces its rows instead of adding to them."""
    (rows.repartition("digest_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("digest_id").parquet(path))


def digest_outbox(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                  out_dir: str | None = None) -> DataFrame:
    """One outbox row per digest and recipient, written idempotently."""
    out = out_dir or run_dir(spark, "digest_outbox")
    rendered = render_digest_message(spark, data_dir, cfg)
    rows = dg.outbox(rendered, common.read_recipients(spark, data_dir))
    write_outbox(rows, out)
    back = spark.read.parquet(out)
    return back.select(F.col("digest_id").cast("long").alias("digest_id"), "recipient_id", "address", "subject",
                       "body")


def digest_replay(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                  out_dir: str | None = None) -> DataFrame:
    """The digests the live job would have sent, with counts and ordered entries.

    Also writes the digest ledger with the last batch each digest covers.
    """
    out = out_dir or run_dir(spark, "digest_replay")
    latest, send_rows = _latest(spark, data_dir, cfg)
    ordered = dg.ordered_entries(dg.entries(latest, cfg))
    ledger = send_rows.join(dg.counts(latest, cfg), "digest_id").join(ordered, "digest_id")
    ledger = ledger.select("digest_id", "sent_s", F.col("batch_id").alias("through_batch_id"),
                           "location_count", "danger_count", "warning_count", "entries")
    ledger.write.parquet(os.path.join(out, "ledger"))
    back = spark.read.parquet(os.path.join(out, "ledger"))
    return back.select("digest_id", "sent_s", "location_count", "danger_count", "warning_count", "entries")


def _watermarked(spark: SparkSession, data_dir: str, cfg: AqiConfig) -> DataFrame:
    return cl.late_rows(scored_batches(spark, data_dir, cfg), WATERMARK_DELAY_S)


def watermarked_minute_averages(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Minute averages without the rows a ten-minute event-time watermark drops."""
    kept = _watermarked(spark, data_dir, cfg).filter(~F.col("is_late"))
    return minute_averages(kept).select(*MINUTE_COLUMNS)


def watermark_dropped_rows(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scored rows a ten-minute watermark drops, with the watermark and how late they came."""
    late = _watermarked(spark, data_dir, cfg).filter(F.col("is_late"))
    lateness = (F.floor(F.unix_micros(F.col("timestamp")) / F.lit(1_000_000)).cast("long") - F.col("epoch_s"))
    return late.select("partition", "offset", "batch_id", "location", "epoch_s", "watermark",
                       lateness.alias("lateness_s"))


def digest_latency(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """How long breaches wait under the throttle: per digest, the clock of its
    earliest covered batch, the send clock and the wait between them."""
    att, breaches = _attempts(spark, data_dir, cfg, None)
    send_rows = dg.sends(att)
    covered = dg.covered_breaches(breaches, send_rows)
    per = covered.groupBy("digest_id").agg(
        F.min("batch_id").alias("first_batch_id"), F.count(F.lit(1)).alias("breaches"),
        F.count_distinct("location").alias("locations"))
    first_s = F.col("first_batch_id") * F.lit(cfg.batch_s) + F.lit(cfg.batch_s)
    return (send_rows.select("digest_id", "sent_s").join(per, "digest_id")
            .select("digest_id", "sent_s", first_s.alias("first_breach_s"),
                    (F.col("sent_s") - first_s).alias("wait_s"), "breaches", "locations"))
