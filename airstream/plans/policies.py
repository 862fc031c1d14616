"""Comparison of alert settings over the archive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.config import AqiConfig, DEFAULT_CONFIG
from airstream.operators import alerts, schedule
from airstream.plans import common
from airstream.plans.replay import materialized_changelog

WARN_LEVELS = (80, 100, 120, 150)
INTERVALS_S = (300, 900, 3600)


def alert_policy_comparison(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                            warn_levels: tuple[int, ...] = WARN_LEVELS, intervals_s: tuple[int, ...] = INTERVALS_S) -> DataFrame:
    """What each pair of warning level and least interval between digests would have sent.

    The archive is read once and all policies are scheduled together. One row per
    policy: breaches logged, digests sent, entries (locations in each digest, summed), distinct
    locations, breaches still pending at the end (unsent) and the longest time
    from a digest's first breach to its sending (max_wait_s, NULL without digests).
    """
    pairs = [(i, warn, gap) for i, (warn, gap) in enumerate((w, g) for w in warn_levels for g in intervals_s)]
    policies = spark.createDataFrame(pairs, "policy INT, warn INT, interval_s INT")
    log = materialized_changelog(spark, data_dir, cfg)
    lowest = alerts.breaches(log, common.areas(spark, data_dir), replace(cfg, warn=float(min(warn_levels))), keys=("batch_id", "location"))
    exceeded = F.filter(F.array(*map(F.lit, warn_levels)), lambda warn: F.col("aqi") > warn)
    breaches = (lowest.withColumn("warn", F.explode(exceeded)).groupBy("warn", "batch_id", "location")
                .agg(F.count("*").alias("n")).checkpoint())

    added = breaches.groupBy("warn", "batch_id").agg(F.sum("n").alias("n"))
    every = F.array(*(F.struct(F.lit(i).alias("policy"), F.lit(warn).alias("warn"), F.lit(gap).cast("long").alias("interval_s"))
                      for i, warn, gap in pairs))
    ticks = (log.select("batch_id").distinct().select("batch_id", F.inline(every)).join(added, ["warn", "batch_id"], "left")
             .select("policy", "batch_id", (F.col("batch_id") * cfg.batch_s + cfg.batch_s).alias("clock"),
                     F.coalesce("n", F.lit(0)).cast("long").alias("n"), "interval_s", F.lit(True).alias("delivers")))
    sends = schedule.attempts(ticks, ("policy",)).checkpoint()

    waited = F.col("sent_s") - (F.col("first_batch_id") * cfg.batch_s + cfg.batch_s)
    sent = sends.groupBy("policy").agg(F.count("*").alias("digests"), F.sum("breaches").alias("sent"), F.max(waited).alias("max_wait_s"))
    covered = (sends.join(policies, "policy").select("policy", "warn", "digest_id", F.explode(F.sequence("first_batch_id", "batch_id")).alias("batch_id"))
               .join(breaches, ["warn", "batch_id"]))
    places = (covered.groupBy("policy", "location", "digest_id").agg(F.lit(1).alias("one"))
              .groupBy("policy", "location").agg(F.count("*").alias("entries"))
              .groupBy("policy").agg(F.sum("entries").alias("entries"), F.count("*").alias("locations")))
    logged = added.groupBy("warn").agg(F.sum("n").alias("breaches"))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return (policies.join(logged, "warn", "left").join(sent, "policy", "left").join(places, "policy", "left")
            .select("warn", "interval_s", number("breaches").alias("breaches"), number("digests").alias("digests"),
                    number("entries").alias("entries"), number("locations").alias("locations"),
                    (number("breaches") - number("sent")).alias("unsent"), "max_wait_s"))
