"""Health of the bus archive: offset gaps, per-partition arrival, site names.

Offsets of one bus partition are processed in fixed-size offset buckets,
so the ordered scans run per bucket in parallel; only one summary row per
bucket crosses bucket boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstream.config import AqiConfig, DEFAULT_CONFIG
from airstream.plans import common

OFFSET_BUCKET = 1 << 16


def _bucketed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (topic, partition, offset) once with its earliest timestamp, clustered by offset bucket."""
    r = common.records(spark, data_dir).select("topic", "partition", "offset", "timestamp")
    r = r.withColumn("bucket", F.floor(F.col("offset") / F.lit(OFFSET_BUCKET)).cast("long"))
    return (r.repartition("topic", "partition", "bucket")
            .groupBy("topic", "partition", "bucket", "offset").agg(F.min("timestamp").alias("timestamp")))


def offset_gaps(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Runs of offsets missing between present offsets of each bus partition."""
    b = _bucketed_offsets(spark, data_dir)
    w = Window.partitionBy("topic", "partition", "bucket").orderBy("offset")
    inner = (b.withColumn("next", F.lead("offset").over(w))
             .filter(F.col("next") - F.col("offset") > 1)
             .select("topic", "partition", "offset", "next"))
    edges = b.groupBy("topic", "partition", "bucket").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    we = Window.partitionBy("topic", "partition").orderBy("bucket")
    across = (edges.withColumn("next", F.lead("lo").over(we))
              .filter(F.col("next") - F.col("hi") > 1)
              .select("topic", "partition", F.col("hi").alias("offset"), "next"))
    gaps = inner.unionByName(across)
    return gaps.select("topic", "partition", (F.col("offset") + 1).alias("first_missing"),
                       (F.col("next") - 1).alias("last_missing"),
                       (F.col("next") - F.col("offset") - 1).alias("missing"))


def partition_arrival_summary(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per bus partition: records, offset range, arrival span and out-of-order arrivals."""
    b = _bucketed_offsets(spark, data_dir)
    w = Window.partitionBy("topic", "partition", "bucket").orderBy("offset")
    with_prev = b.withColumn("prev_ts", F.lag("timestamp").over(w))
    tails = b.groupBy("topic", "partition", "bucket").agg(F.max_by("timestamp", "offset").alias("tail_ts"))
    wt = Window.partitionBy("topic", "partition").orderBy("bucket")
    carry = tails.select("topic", "partition", "bucket", F.lag("tail_ts").over(wt).alias("carry_ts"))
    rows = with_prev.join(carry, ["topic", "partition", "bucket"], "left")
    prev = F.coalesce(F.col("prev_ts"), F.col("carry_ts"))
    return rows.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival"),
        F.count_if(F.col("timestamp") < prev).alias("out_of_order"))


def _normal(c):
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def site_name_drift(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Configured site names that match a reporting location only after trimming and lower-casing."""
    reporting = (common.decoded(spark, data_dir, cfg).filter(F.col("location").isNotNull())
                 .select(F.col("location").alias("reporting_location")).distinct())
    s = common.sites(spark, data_dir).select("unit_id", F.col("location").alias("site_location"))
    exact = s.join(reporting, s.site_location == reporting.reporting_location, "left_semi")
    drifted = s.join(exact.select("unit_id"), "unit_id", "left_anti")
    return (drifted.join(reporting, _normal(drifted.site_location) == _normal(reporting.reporting_location), "inner")
            .select("unit_id", "site_location", "reporting_location"))
