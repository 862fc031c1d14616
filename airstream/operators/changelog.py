"""Micro-batch replay of the streaming minute aggregate.

The live job runs a one-minute aggregate in update mode: each micro-batch
emits the running means of every (location, minute) it touched. Over the
archive, micro-batch b is the set of records whose bus timestamp lies in
[batch_s*b, batch_s*b + batch_s). The replay computes, per (location,
minute, batch), additive partial sums (combined map-side), then running
sums over the batches of each group with a window. Window partitions hold
one row per batch that touched a group, so they stay small even for a hot
location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstream.config import AqiConfig, DEFAULT_CONFIG
from airstream.functions.envelope import READING_MEASURES
from airstream.functions.scoring import bucket_of_timestamp
from airstream.operators.minutes import grouped_with_arrival, means_from_sums, sum_aggs

CHANGELOG_COLUMNS = ["batch_id", "location", "minute", "aqi_avg", *[f"{c}_avg" for c in READING_MEASURES],
                     "sample_count"]


def with_batch(df: DataFrame, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tag rows with the micro-batch of their bus timestamp."""
    return df.withColumn("batch_id", bucket_of_timestamp(F.col("timestamp"), cfg.batch_s))


def minute_changelog(scored_batched: DataFrame, cfg: AqiConfig = DEFAULT_CONFIG,
                     with_arrival: bool = False) -> DataFrame:
    """Per batch, the running means of each (location, minute) the batch touched.

    With `with_arrival`, also returns `latest`, the arrival key of the batch's last record of
    the group, for groups that can collide on a point tag (NULL otherwise).
    """
    keys, arrival = ["location", "minute", "batch_id"], ["latest"] if with_arrival else []
    per_batch = (grouped_with_arrival(scored_batched, keys, cfg) if with_arrival
                 else scored_batched.groupBy(*keys).agg(*sum_aggs(), F.count(F.lit(1)).alias("n")))
    w = (Window.partitionBy("location", "minute").orderBy("batch_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    additive = [c for c in per_batch.columns if c.endswith("_sum") or c.endswith("_n")] + ["n"]
    running = per_batch.select("batch_id", "location", "minute", *arrival,
                               *[F.sum(c).over(w).alias(c) for c in additive])
    return running.select("batch_id", "location", "minute", *means_from_sums(),
                          F.col("n").alias("sample_count"), *arrival)


def batch_watermarks(scored_batched: DataFrame, delay_s: int) -> DataFrame:
    """Watermark of each batch holding scored rows: the largest epoch_s of
    all earlier batches minus `delay_s` (NULL for the first batch).

    The input to the ordered window is one row per batch, bounded by the
    number of batches rather than the data volume.
    """
    per_batch = scored_batched.groupBy("batch_id").agg(F.max("epoch_s").alias("max_epoch_s"))
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select("batch_id", (F.max("max_epoch_s").over(w) - F.lit(delay_s)).alias("watermark"))


def late_rows(scored_batched: DataFrame, delay_s: int) -> DataFrame:
    """Scored rows with their batch watermark and whether they fall behind it."""
    marks = batch_watermarks(scored_batched, delay_s)
    joined = scored_batched.join(marks, "batch_id", "left")
    return joined.withColumn("is_late", F.coalesce(F.col("epoch_s") < F.col("watermark"), F.lit(False)))


def batch_range(batch_ids: DataFrame) -> DataFrame:
    """Every batch id from the smallest to the largest present one.

    Generated from the min/max row in-plan; its size is the number of
    batches in the archived time span.
    """
    bounds = batch_ids.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi"))
    return bounds.select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("batch_id"))


def report_top(changelog: DataFrame, n: int = 20) -> DataFrame:
    """Per batch, the n worst updated rows by mean index, with a position.

    Descending order as a console sort gives it: NaN above every number,
    NULL last; ties by location (NULL last), then minute.
    """
    w = Window.partitionBy("batch_id").orderBy(
        F.col("aqi_avg").desc_nulls_last(), F.col("location").asc_nulls_last(), F.col("minute").asc())
    return (changelog.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= n))
