"""Rollups and reports over scored readings and minute averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstream.config import AqiConfig, DEFAULT_CONFIG
from airstream.functions.scoring import floor_to, is_breach, is_finite
from airstream.functions.text import utc_day
from airstream.operators import alerts, readings as rd
from airstream.plans import common
from airstream.plans.bus import breach_candidates


def _minute_sums(scored: DataFrame) -> DataFrame:
    """Per (location, minute): index sum and count, so means can be rolled up exactly."""
    return scored.groupBy("location", "minute").agg(
        F.sum("aqi").alias("aqi_sum"), F.count(F.lit(1)).alias("n"), F.avg("aqi").alias("aqi_avg"))


def hourly_location_aqi(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hourly means per location weighted by readings, with the worst minute mean."""
    m = _minute_sums(common.scored(spark, data_dir, cfg, narrow=True))
    return (m.groupBy("location", floor_to(F.col("minute"), 3600).alias("hour"))
            .agg((F.sum("aqi_sum") / F.sum("n")).alias("aqi_avg"),
                 F.max(F.when(~F.isnan(F.col("aqi_avg")), F.col("aqi_avg"))).alias("max_minute_aqi"),
                 F.count(F.lit(1)).alias("minutes"), F.sum("n").alias("samples")))


def daily_worst_locations(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per UTC day, the ten locations with the highest mean index (NaN readings skipped)."""
    s = common.scored(spark, data_dir, cfg, narrow=True).filter(
        F.col("location").isNotNull() & ~F.isnan(F.col("aqi")))
    per = s.groupBy(utc_day(F.col("epoch_s")).alias("day"), "location").agg(
        F.avg("aqi").alias("aqi_avg"), F.count(F.lit(1)).alias("samples"))
    w = Window.partitionBy("day").orderBy(F.col("aqi_avg").desc(), F.col("location").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 10)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "location", "aqi_avg", "samples")


def location_breach_minutes(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Minutes in warning and in danger per allowlisted location and hour."""
    b = breach_candidates(spark, data_dir, cfg)
    return (b.groupBy("location", floor_to(F.col("minute"), 3600).alias("hour"))
            .agg(F.count_if(F.col("level") == F.lit(cfg.warning_label)).alias("warning_minutes"),
                 F.count_if(F.col("level") == F.lit(cfg.danger_label)).alias("danger_minutes")))


def rolling_hour_aqi(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean index over each location-minute and the 59 minutes before it.

    Runs over per-minute sums, so a location's window partition holds one
    row per minute, not its readings.
    """
    m = _minute_sums(common.scored(spark, data_dir, cfg, narrow=True))
    w = Window.partitionBy("location").orderBy("minute").rangeBetween(-3540, 0)
    return m.select("location", "minute", (F.sum("aqi_sum").over(w) / F.sum("n").over(w)).alias("rolling_aqi"),
                    F.sum("n").over(w).alias("rolling_samples"))


def missing_minutes(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Runs of minutes without a scored reading inside each allowlisted location's active span."""
    m = alerts.allowlisted(common.minutes(spark, data_dir, cfg).select("location", "minute"),
                           common.areas(spark, data_dir))
    w = Window.partitionBy("location").orderBy("minute")
    prev = m.withColumn("prev", F.lag("minute").over(w)).filter(F.col("minute") - F.col("prev") > cfg.minute_s)
    return prev.select("location", (F.col("prev") + cfg.minute_s).alias("gap_start"),
                       (F.col("minute") - cfg.minute_s).alias("gap_end"),
                       ((F.col("minute") - F.col("prev")) / cfg.minute_s - 1).cast("long").alias("minutes"))


def sample_count_histogram(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many location-minutes have each number of readings."""
    return common.minutes(spark, data_dir, cfg).groupBy("sample_count").agg(F.count(F.lit(1)).alias("groups"))


def pollutant_correlation(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pearson correlation of PM2.5 with NO2 and with PM10 per location (finite values, n >= 3)."""
    s = common.scored(spark, data_dir, cfg, narrow=True).filter(
        F.col("location").isNotNull() & is_finite(F.col("pm2_5")) & is_finite(F.col("pm10"))
        & is_finite(F.col("no2")))
    g = s.groupBy("location").agg(
        F.count(F.lit(1)).alias("n"), F.corr("pm2_5", "no2").alias("c1"), F.corr("pm2_5", "pm10").alias("c2"),
        F.var_samp("pm2_5").alias("v_pm25"), F.var_samp("no2").alias("v_no2"), F.var_samp("pm10").alias("v_pm10"))
    g = g.filter(F.col("n") >= 3)
    return g.select("location", "n",
                    F.when((F.col("v_pm25") > 0) & (F.col("v_no2") > 0), F.col("c1")).alias("corr_pm25_no2"),
                    F.when((F.col("v_pm25") > 0) & (F.col("v_pm10") > 0), F.col("c2")).alias("corr_pm25_pm10"))


def location_rollup_sets(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean, max and readings by (location, hour), location, hour and overall.

    Readings are summed per location and hour first; only these sums are rolled up.
    """
    s = (common.scored(spark, data_dir, cfg, narrow=True).filter(~F.isnan(F.col("aqi")))
         .withColumn("hour", floor_to(F.col("epoch_s"), 3600)))
    hours = s.groupBy("location", "hour").agg(
        F.sum("aqi").alias("total"), F.max("aqi").alias("peak"), F.count(F.lit(1)).alias("n"))
    g = hours.cube("location", "hour").agg(
        F.grouping_id().alias("gid"), (F.sum("total") / F.sum("n")).alias("aqi_avg"), F.max("peak").alias("max_aqi"),
        F.sum("n").alias("samples"))
    level = (F.when(F.col("gid") == 0, F.lit("location_hour")).when(F.col("gid") == 1, F.lit("location"))
             .when(F.col("gid") == 2, F.lit("hour")).otherwise(F.lit("total")))
    return g.select(level.alias("level"), "location", "hour", "aqi_avg", "max_aqi", "samples")


def approx_aqi_percentiles(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate median, p90 and p99 of the index per location and hour (mergeable sketches)."""
    s = common.scored(spark, data_dir, cfg, narrow=True).filter(~F.isnan(F.col("aqi")))
    g = s.groupBy("location", floor_to(F.col("epoch_s"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("aqi", [0.5, 0.9, 0.99], 10000).alias("p"))
    return g.select("location", "hour", "samples", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"),
                    F.col("p")[2].alias("p99"))


def approx_distinct_devices(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """HyperLogLog estimate of distinct devices per location and hour."""
    d = common.decoded(spark, data_dir, cfg).filter(F.col("epoch_s").isNotNull())
    return d.groupBy("location", floor_to(F.col("epoch_s"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.approx_count_distinct("device_id", 0.01).alias("devices"))


def approx_top_locations(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ten locations sending the most readings (counts combined map-side, so exact)."""
    d = common.decoded(spark, data_dir, cfg).filter(F.col("location").isNotNull())
    counts = d.groupBy("location").agg(F.count(F.lit(1)).alias("estimate"))
    top = counts.orderBy(F.col("estimate").desc(), F.col("location").asc()).limit(10)
    w = Window.orderBy(F.col("estimate").desc(), F.col("location").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "location", "estimate")


def allowlist_coverage(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Listed areas that never report and reporting locations that can never alert."""
    per = (common.minutes(spark, data_dir, cfg).filter(F.col("location").isNotNull())
           .groupBy("location").agg(F.count(F.lit(1)).alias("minutes"),
                                    F.count_if(is_breach(F.col("aqi_avg"), cfg)).alias("breach_minutes")))
    listed = common.areas(spark, data_dir).select("location").distinct().withColumn("listed", F.lit(True))
    j = per.join(listed, "location", "full_outer")
    return j.select("location", F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
                    F.col("minutes").isNotNull().alias("reporting"),
                    F.coalesce(F.col("minutes"), F.lit(0)).cast("long").alias("minutes"),
                    F.coalesce(F.col("breach_minutes"), F.lit(0)).cast("long").alias("breach_minutes"))


def breach_episodes(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Consecutive breaching minutes of a location merged into episodes (gaps and islands)."""
    b = breach_candidates(spark, data_dir, cfg)
    w = Window.partitionBy("location").orderBy("minute")
    island = b.withColumn("island", F.col("minute") - F.row_number().over(w) * F.lit(cfg.minute_s))
    return island.groupBy("location", "island").agg(
        F.min("minute").alias("start_minute"), F.max("minute").alias("end_minute"),
        F.count(F.lit(1)).alias("minutes"), F.max("aqi").alias("peak_aqi"),
        F.count_if(F.col("level") == F.lit(cfg.danger_label)).alias("danger_minutes")).drop("island")


def breach_sessions_stream(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                           gap_s: int = 300) -> DataFrame:
    """Breaching readings of allowlisted locations grouped into sessions closed by `gap_s` quiet seconds.

    Readings are first combined per location and second, which spreads a busy
    location over all tasks. Session windows then see at most one row for each
    second of a location, however many sensors report there.
    Spark also merges sessions that only touch, so the window gap is one
    microsecond short of `gap_s`: whole-second readings then join a session
    only when they come strictly less than `gap_s` after the previous one.
    """
    hot = common.scored(spark, data_dir, cfg, narrow=True).filter(is_breach(F.col("aqi"), cfg))
    s = alerts.allowlisted(hot, common.areas(spark, data_dir))
    seconds = s.groupBy("location", "epoch_s").agg(F.count(F.lit(1)).alias("n"), F.max("aqi").alias("aqi"))
    g = (seconds.withColumn("ts", F.timestamp_seconds(F.col("epoch_s")))
         .groupBy("location", F.session_window("ts", f"{gap_s * 1_000_000 - 1} microseconds").alias("sw"))
         .agg(F.sum("n").alias("readings"), F.max("aqi").alias("max_aqi"),
              F.max(F.col("aqi") > F.lit(cfg.danger)).alias("danger"),
              F.min("epoch_s").alias("first_s"), F.max("epoch_s").alias("last_s")))
    return g.select("location", F.col("first_s").alias("session_start"),
                    (F.col("last_s") + gap_s).alias("session_end"), "readings", "max_aqi", "danger")


def sliding_window_aqi(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean and max index over 15-minute windows sliding every 5 minutes, per location.

    Readings are summed per 5 minutes first; each of these sums enters three windows.
    """
    s = common.scored(spark, data_dir, cfg, narrow=True)
    steps = s.groupBy("location", floor_to(F.col("epoch_s"), 300).alias("step")).agg(
        F.sum("aqi").alias("total"), F.max(F.when(~F.isnan(F.col("aqi")), F.col("aqi"))).alias("peak"),
        F.count(F.lit(1)).alias("n"))
    starts = F.array(*[F.col("step") - F.lit(k * 300) for k in range(3)])
    g = steps.withColumn("window_start", F.explode(starts)).groupBy("location", "window_start").agg(
        (F.sum("total") / F.sum("n")).alias("aqi_avg"), F.max("peak").alias("max_aqi"), F.sum("n").alias("samples"))
    return g.select("location", "window_start", (F.col("window_start") + 900).alias("window_end"),
                    "aqi_avg", "max_aqi", "samples")


def late_arrival_report(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """How late readings reach the bus per location and event hour."""
    d = common.decoded(spark, data_dir, cfg).filter(F.col("epoch_s").isNotNull())
    lag = F.floor(F.unix_micros(F.col("timestamp")) / F.lit(1_000_000)).cast("long") - F.col("epoch_s")
    g = d.withColumn("lag_s", lag).groupBy("location", floor_to(F.col("epoch_s"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("lag_s") > 60).alias("late"),
        F.max("lag_s").alias("max_lag_s"))
    return g.withColumn("late_share", F.col("late") / F.col("records"))


def sensor_clock_skew(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per device: how far the bridge's receive time runs ahead of the sensor's own clock.

    skew_s = envelope timestamp - the sensor's `timestamp` field, over each
    archived readings record once; approximate median and p95 come from
    mergeable sketches, so a busy device is summarised map-side.
    """
    from airstream.functions.envelope import ENVELOPE_SCHEMA, envelope_text
    from airstream.operators.parsing import parse_once

    recs = rd.readings_topic(common.records(spark, data_dir), cfg)
    env = parse_once(recs, ("partition", "offset"), envelope_text(F.col("value")), ENVELOPE_SCHEMA, "e")
    rows = env.select("partition", "offset", F.try_element_at(F.col("e.tags"), F.lit("device_id")).alias("device_id"),
                      (F.col("e.timestamp") - F.try_element_at(F.col("e.fields"), F.lit("timestamp"))).alias("skew_s"))
    rows = rows.filter(F.col("skew_s").isNotNull() & ~F.isnan(F.col("skew_s"))).distinct()
    g = rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("records"), F.percentile_approx("skew_s", [0.5, 0.95], 10000).alias("p"),
        F.max("skew_s").alias("max_skew_s"), F.avg((F.col("skew_s") > 60).cast("double")).alias("lagging_share"))
    return g.select("device_id", "records", F.col("p")[0].alias("median_skew_s"), F.col("p")[1].alias("p95_skew_s"),
                    "max_skew_s", "lagging_share")
