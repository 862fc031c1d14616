"""Jobs over landed register frames: decoding, validation, forwarding, unit health."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstream.config import AqiConfig, DEFAULT_CONFIG
from airstream.functions.envelope import READING_MEASURES
from airstream.functions.scoring import aqi, floor_to, is_finite
from airstream.functions.text import utc_day
from airstream.operators import frames as fr
from airstream.plans import common
from airstream.session import run_dir


def decode_register_floats(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Six rounded measurements of every error-free frame with at least 12 words."""
    return fr.decode_frames(common.frames(spark, data_dir)).select("unit_id", "polled_s", *READING_MEASURES)


def frames_to_readings(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Readings of usable frames of configured units, named after their site."""
    return fr.frames_to_readings(common.frames(spark, data_dir), common.sites(spark, data_dir), cfg)


def device_topic_names(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Device and topic name of every configured unit."""
    s = common.sites(spark, data_dir)
    return s.select("unit_id", "location", F.concat(F.lit(cfg.device_prefix), F.col("location")).alias("device_id"),
                    F.concat(F.lit(cfg.topic_prefix), F.col("location")).alias("topic"))


def write_by_location(df: DataFrame, path: str, column: str = "location") -> None:
    """Write one folder per location; the partition key is a copy, so the text
    (empty, blanks, case) survives the round trip in the data column. Rows are
    gathered by location first, a large one in several tasks, so files stay few."""
    df.withColumn("_part", F.col(column)).hint("rebalance", "_part").write.partitionBy("_part").parquet(path)


def read_by_location(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("_part")


def frame_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    f = fr.with_site(common.frames(spark, data_dir), common.sites(spark, data_dir))
    return f.withColumn("reason", fr.reject_reason(F.col("known")))


def register_forwarder(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                       out_dir: str | None = None) -> DataFrame:
    """The poll-and-forward job: usable frames of configured units as flat JSON messages.

    Writes the messages partitioned by location and the rejected frames
    with their reason; returns the messages read back.
    """
    out = out_dir or run_dir(spark, "register_forwarder")
    msgs = fr.forward_frames(common.frames(spark, data_dir), common.sites(spark, data_dir), cfg)
    write_by_location(msgs, os.path.join(out, "messages"))
    rejected = frame_reasons(spark, data_dir).filter(F.col("reason") != F.lit("ok"))
    rejected.drop("site_location").write.partitionBy("reason").parquet(os.path.join(out, "rejected"))
    back = read_by_location(spark, os.path.join(out, "messages"))
    return back.select("unit_id", "polled_s", "topic", "payload", "device_id", "location", "epoch_s",
                       *READING_MEASURES)


def frame_reject_summary(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                         out_dir: str | None = None) -> DataFrame:
    """Frames and units per first rejection reason; rejected frames are written out."""
    out = out_dir or run_dir(spark, "frame_reject_summary")
    reasons = frame_reasons(spark, data_dir).drop("site_location")
    reasons.filter(F.col("reason") != F.lit("ok")).write.partitionBy("reason").parquet(out)
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("frames"),
                                         F.count_distinct("unit_id").alias("units"))


def sensor_poll_health(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per unit and hour: polls, errors, unusable and usable frames, and whether the unit is configured."""
    f = fr.with_site(common.frames(spark, data_dir), common.sites(spark, data_dir))
    values = fr.decoded_values()
    finite = F.greatest(*[~F.coalesce(is_finite(v), F.lit(False)) for v in values]) == F.lit(False)
    well_formed = fr.has_words() & fr.first_words_ok()
    unusable = ~F.col("is_error") & ~(well_formed & finite)
    g = f.groupBy("unit_id", floor_to(F.col("polled_s"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("polls"), F.count_if(F.col("is_error")).alias("errors"),
        F.count_if(F.coalesce(unusable, F.lit(True)) & ~F.col("is_error")).alias("unusable"),
        F.max("known").alias("known"))
    return g.select("unit_id", "hour", "polls", "errors", "unusable",
                    (F.col("polls") - F.col("errors") - F.col("unusable")).alias("usable"), "known")


DAY_S = 86400


def _usable_frame() -> "F.Column":
    """Error-free, at least 12 in-range words, and six finite values."""
    finite = F.greatest(*[~F.coalesce(is_finite(v), F.lit(False)) for v in fr.decoded_values()]) == F.lit(False)
    return F.coalesce(~F.col("is_error") & fr.has_words() & fr.first_words_ok() & finite, F.lit(False))


def unit_uptime(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                poll_interval_s: int = 60) -> DataFrame:
    """Per configured unit and UTC day: the share of expected polls that gave a usable frame.

    Time is cut into slots of `poll_interval_s`; a unit is expected to
    answer once per slot between the first and the last poll of the
    archive (any unit), so partial first and last days expect fewer
    slots. A slot counts as polled if any frame of the unit landed in it
    and as usable if one of them was error-free with six finite values
    (as in `sensor_poll_health`); repeated frames in a slot count once.
    Days without any frame of a unit are reported with zero uptime.

    Frames are reduced to one row per (unit, slot) before the per-day
    count, so a busy unit spreads over many slot keys. The day grid is
    generated per configured unit (units x days rows, the size of the
    output), not joined.
    """
    if poll_interval_s <= 0 or DAY_S % poll_interval_s:
        raise ValueError("poll_interval_s must be a positive divisor of a day")
    f = common.frames(spark, data_dir)
    s = common.sites(spark, data_dir).select("unit_id", "location")
    span = f.agg(F.min("polled_s").alias("t0"), F.max("polled_s").alias("t1")).first()
    if span is None or span.t0 is None:
        return (s.limit(0).select("unit_id", "location", F.lit(None).cast("string").alias("day"),
                                  F.lit(None).cast("long").alias("expected_polls"),
                                  F.lit(None).cast("long").alias("polled_slots"),
                                  F.lit(None).cast("long").alias("usable_slots"),
                                  F.lit(None).cast("double").alias("uptime")))
    step = F.lit(poll_interval_s)
    s0, s1 = span.t0 // poll_interval_s, span.t1 // poll_interval_s
    slots = (f.join(s.select("unit_id"), "unit_id", "left_semi")
             .groupBy("unit_id", F.floor(F.col("polled_s") / step).cast("long").alias("slot"))
             .agg(F.max(_usable_frame()).alias("usable")))
    per_day = (slots.groupBy("unit_id", (floor_to(F.col("slot") * step, DAY_S)).alias("day_s"))
               .agg(F.count(F.lit(1)).alias("polled_slots"), F.count_if(F.col("usable")).alias("usable_slots")))
    d0, d1 = span.t0 - span.t0 % DAY_S, span.t1 - span.t1 % DAY_S
    grid = s.select("unit_id", "location", F.explode(F.sequence(F.lit(d0), F.lit(d1), F.lit(DAY_S))).alias("day_s"))
    per_slot = DAY_S // poll_interval_s
    first = F.greatest(F.col("day_s") / step, F.lit(s0)).cast("long")
    last = F.least(F.col("day_s") / step + F.lit(per_slot - 1), F.lit(s1)).cast("long")
    out = grid.join(per_day, ["unit_id", "day_s"], "left").select(
        "unit_id", "location", F.col("day_s"), (last - first + F.lit(1)).alias("expected_polls"),
        F.coalesce(F.col("polled_slots"), F.lit(0)).cast("long").alias("polled_slots"),
        F.coalesce(F.col("usable_slots"), F.lit(0)).cast("long").alias("usable_slots"))
    return out.select("unit_id", "location", utc_day(F.col("day_s")).alias("day"), "expected_polls",
                      "polled_slots", "usable_slots",
                      (F.col("usable_slots") / F.col("expected_polls")).alias("uptime"))


TIME_BUCKET_S = 600


def _same_values(prev: str = "p_") -> "F.Column":
    """All six values equal to the previous row's (NaN equals NaN, as in grouping)."""
    return F.greatest(*[~F.col(c).eqNullSafe(F.col(prev + c)) for c in READING_MEASURES]) == F.lit(False)


def sensor_stuck_values(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                        min_frames: int = 3) -> DataFrame:
    """Runs of at least `min_frames` consecutive identical frames per unit.

    A unit's frames are ordered inside (unit, 10-minute bucket) windows, so
    no task holds more than one bucket of one unit. Runs inside a bucket
    are final unless they touch its first or last frame; those edge runs
    (at most two per bucket) are stitched across buckets in a second,
    small pass per unit.
    """
    d = fr.decode_frames(common.frames(spark, data_dir))
    d = d.filter(F.greatest(*[F.col(c).isNull() for c in READING_MEASURES]) == F.lit(False)).distinct()
    d = d.withColumn("bucket", F.floor(F.col("polled_s") / F.lit(TIME_BUCKET_S)).cast("long"))
    order = ["polled_s", *READING_MEASURES]
    wb = Window.partitionBy("unit_id", "bucket").orderBy(*order)
    prev = d.select("*", *[F.lag(c).over(wb).alias("p_" + c) for c in READING_MEASURES],
                    F.lag("polled_s").over(wb).alias("p_polled_s"))
    brk = F.when(F.col("p_polled_s").isNull(), F.lit(1)).when(_same_values(), F.lit(0)).otherwise(F.lit(1))
    isl = prev.withColumn("island", F.sum(brk).over(wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = isl.groupBy("unit_id", "bucket", "island", *READING_MEASURES).agg(
        F.min("polled_s").alias("run_start"), F.max("polled_s").alias("run_end"), F.count(F.lit(1)).alias("frames"))
    runs = runs.withColumn("last_island", F.max("island").over(Window.partitionBy("unit_id", "bucket")))
    edge = (F.col("island") == 1) | (F.col("island") == F.col("last_island"))
    inner = runs.filter(~edge)
    edges = runs.filter(edge)
    we = Window.partitionBy("unit_id").orderBy("bucket", "island")
    e = edges.select("*", *[F.lag(c).over(we).alias("p_" + c) for c in READING_MEASURES],
                     F.lag(F.col("island") == F.col("last_island")).over(we).alias("p_is_last"))
    joins = (F.col("island") == 1) & F.coalesce(F.col("p_is_last"), F.lit(False)) & _same_values()
    e = e.withColumn("run", F.sum(F.when(joins, F.lit(0)).otherwise(F.lit(1))).over(
        we.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    stitched = e.groupBy("unit_id", "run", *READING_MEASURES).agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"), F.sum("frames").alias("frames"))
    cols = ["unit_id", "run_start", "run_end", "frames", *READING_MEASURES]
    allruns = inner.select(*cols).unionByName(stitched.select(*cols))
    zero = F.greatest(*[F.col(c) != F.lit(0.0) for c in READING_MEASURES]) == F.lit(False)
    return allruns.filter(F.col("frames") >= min_frames).select(
        "unit_id", "run_start", "run_end", F.col("frames").cast("long").alias("frames"), zero.alias("all_zero"))


def sensor_anomaly_scores(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each configured unit's mean index against the other units at its location.

    z_score is (unit mean - location mean of unit means) / their standard
    deviation; stuck_share is the share of the unit's frames that repeat
    the previous frame exactly. Units with |z| > 3 or stuck_share > 0.5
    are flagged.
    """
    r = fr.frames_to_readings(common.frames(spark, data_dir), common.sites(spark, data_dir), cfg)
    r = r.withColumn("aqi", aqi(F.col("pm2_5"), F.col("pm10"), F.col("no2"), cfg)).filter(is_finite(F.col("aqi")))
    r = r.withColumn("bucket", F.floor(F.col("epoch_s") / F.lit(TIME_BUCKET_S)).cast("long"))
    # Previous frame of the unit: inside its time bucket, or the last frame of the unit's previous bucket.
    order = ["epoch_s", *READING_MEASURES]
    wb = Window.partitionBy("unit_id", "bucket").orderBy(*order)
    r = r.select("*", *[F.lag(c).over(wb).alias("p_" + c) for c in READING_MEASURES],
                 F.lag("epoch_s").over(wb).alias("p_epoch_s"))
    tails = (r.withColumn("_rn", F.row_number().over(
        Window.partitionBy("unit_id", "bucket").orderBy(*[F.col(c).desc() for c in order])))
        .filter(F.col("_rn") == 1).select("unit_id", "bucket", *READING_MEASURES))
    wt = Window.partitionBy("unit_id").orderBy("bucket")
    carry = tails.select("unit_id", "bucket", *[F.lag(c).over(wt).alias("c_" + c) for c in READING_MEASURES])
    r = r.join(carry, ["unit_id", "bucket"], "left")
    for c in READING_MEASURES:
        r = r.withColumn("p_" + c, F.when(F.col("p_epoch_s").isNull(), F.col("c_" + c)).otherwise(F.col("p_" + c)))
    has_prev = F.col("p_epoch_s").isNotNull() | F.col("c_pm2_5").isNotNull()
    r = r.withColumn("repeat", has_prev & _same_values())
    units = r.groupBy("unit_id", "location").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("aqi").alias("mean_aqi"),
        F.avg(F.col("repeat").cast("double")).alias("stuck_share"))
    w_loc = Window.partitionBy("location")
    scored = (units.withColumn("peer_mean", F.avg("mean_aqi").over(w_loc))
              .withColumn("peer_std", F.stddev_samp("mean_aqi").over(w_loc))
              .withColumn("peers", F.count(F.lit(1)).over(w_loc)))
    z = F.when(F.col("peer_std") > 0, (F.col("mean_aqi") - F.col("peer_mean")) / F.col("peer_std"))
    return scored.select("unit_id", "location", "readings", "mean_aqi", "peer_mean", "peers", z.alias("z_score"),
                         "stuck_share",
                         ((F.coalesce(F.abs(z), F.lit(0.0)) > 3) | (F.col("stuck_share") > 0.5)).alias("flagged"))
