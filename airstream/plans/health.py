"""Operations view: per location and hour, how the feeds and the air are doing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.config import AqiConfig, DEFAULT_CONFIG
from airstream.functions.scoring import floor_to, is_breach, is_finite
from airstream.operators import frames as fr, readings as rd
from airstream.operators.minutes import minute_averages
from airstream.plans import common


def _full_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join on (location, hour) where a NULL location matches a NULL location."""
    l, r = left.alias("l"), right.alias("r")
    cond = F.col("l.location").eqNullSafe(F.col("r.location")) & (F.col("l.hour") == F.col("r.hour"))
    j = l.join(r, cond, "full_outer")
    keys = [F.when(F.col("l.hour").isNotNull(), F.col("l.location")).otherwise(F.col("r.location")).alias("location"),
            F.coalesce(F.col("l.hour"), F.col("r.hour")).alias("hour")]
    rest = [F.col(f"l.{c}") for c in left.columns if c not in ("location", "hour")]
    rest += [F.col(f"r.{c}") for c in right.columns if c not in ("location", "hour")]
    return j.select(*keys, *rest)


def location_health_dashboard(spark: SparkSession, data_dir: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (location, hour): scored readings, share arriving over 60 s late,
    minutes whose mean breaches, and polled and unusable frames of the
    location's configured units. Each part is aggregated on its own before
    the join, so the join sees one row per location-hour per part."""
    decoded = common.decoded(spark, data_dir, cfg).filter(F.col("epoch_s").isNotNull())
    lag = F.floor(F.unix_micros(F.col("timestamp")) / F.lit(1_000_000)).cast("long") - F.col("epoch_s")
    scored = rd.score(decoded, cfg)
    bus = scored.groupBy("location", floor_to(F.col("epoch_s"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg((lag > 60).cast("double")).alias("late_share"))
    minutes = minute_averages(scored).groupBy("location", floor_to(F.col("minute"), 3600).alias("hour")).agg(
        F.count_if(is_breach(F.col("aqi_avg"), cfg)).alias("breach_minutes"))
    f = fr.with_site(common.frames(spark, data_dir), common.sites(spark, data_dir)).filter(F.col("known"))
    values = fr.decoded_values()
    finite = F.greatest(*[~F.coalesce(is_finite(v), F.lit(False)) for v in values]) == F.lit(False)
    usable = ~F.col("is_error") & fr.has_words() & F.coalesce(fr.first_words_ok(), F.lit(False)) & finite
    polls = f.groupBy(F.col("site_location").alias("location"), floor_to(F.col("polled_s"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("frames"), F.count_if(~F.coalesce(usable, F.lit(False))).alias("unusable_frames"))
    out = _full_join(_full_join(bus, minutes), polls)
    return out.select("location", "hour",
                      F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"), "late_share",
                      F.coalesce(F.col("breach_minutes"), F.lit(0)).cast("long").alias("breach_minutes"),
                      F.coalesce(F.col("frames"), F.lit(0)).cast("long").alias("frames"),
                      F.coalesce(F.col("unusable_frames"), F.lit(0)).cast("long").alias("unusable_frames"))
