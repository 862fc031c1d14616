"""Per-location, per-minute averages and the arrival key of each group.

Aggregates are built-in functions only, so Spark combines them map-side
before the shuffle: the exchange carries one partial row per group and
task, never the readings themselves.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstream.config import AqiConfig, DEFAULT_CONFIG
from airstream.functions.envelope import READING_MEASURES

AVG_COLUMNS = ["aqi_avg"] + [f"{c}_avg" for c in READING_MEASURES]
MINUTE_COLUMNS = ["location", "minute", *AVG_COLUMNS, "sample_count"]


def record_position() -> Column:
    """Partition and offset in one number, partition * 10^19 + offset, which holds any 64-bit offset."""
    return (F.col("partition").cast("decimal(10,0)") * F.lit(Decimal(10**19))
            + F.col("offset").cast("decimal(19,0)"))


def arrival_key() -> Column:
    """Arrival order of a record: bus timestamp (micros), then partition and offset."""
    return F.struct(F.unix_micros(F.col("timestamp")).alias("ts"), record_position().alias("q"))


def collides(location: Column, cfg: AqiConfig = DEFAULT_CONFIG) -> Column:
    """Locations whose groups share one point tag: NULL, empty and the unknown tag."""
    return location.isNull() | (location == F.lit("")) | (location == F.lit(cfg.unknown_location))


def mean_aggs() -> list[Column]:
    """Means of the index and six measurements; each skips its own NULLs, NaN spreads."""
    return [F.avg("aqi").alias("aqi_avg")] + [F.avg(c).alias(f"{c}_avg") for c in READING_MEASURES]


def minute_averages(scored: DataFrame, with_arrival: bool = False, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per (location, minute): seven means and the number of scored rows.

    NULL location is a group of its own. With `with_arrival`, groups that
    can collide on a point tag (NULL, '' and unknown) also carry `latest`,
    the arrival key of their last record (NULL for every other group).
    """
    aggs = mean_aggs() + [F.count(F.lit(1)).alias("sample_count")]
    if not with_arrival:
        return scored.groupBy("location", "minute").agg(*aggs)
    g = grouped_with_arrival(scored, ["location", "minute"], cfg)
    return g.select("location", "minute", *means_from_sums(), F.col("n").alias("sample_count"), "latest")


def grouped_with_arrival(scored: DataFrame, keys: list[str], cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Additive sums per group plus `latest` for groups that can collide on a point tag.

    Two hash aggregates: the first also groups colliding rows by their
    arrival microsecond and keeps the largest packed (partition, offset)
    in each, the second picks the entry of the largest microsecond, which
    is unique within a group. Only fixed-width values are aggregated, so
    both levels combine map-side; non-colliding groups have a single entry
    at level one.
    """
    shared = collides(F.col("location"), cfg)
    tie_ts = F.when(shared, F.unix_micros(F.col("timestamp")))
    level1 = scored.groupBy(*keys, tie_ts.alias("tie_ts")).agg(
        *sum_aggs(), F.count(F.lit(1)).alias("n"), F.max(F.when(shared, record_position())).alias("tie_q"))
    additive = [c for c in level1.columns if c.endswith("_sum") or c.endswith("_n")] + ["n"]
    level2 = level1.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in additive],
                                       F.max("tie_ts").alias("tie_ts"), F.max_by("tie_q", "tie_ts").alias("tie_q"))
    latest = F.when(F.col("tie_ts").isNotNull(), F.struct(F.col("tie_ts").alias("ts"), F.col("tie_q").alias("q")))
    return level2.select(*keys, *additive, latest.alias("latest"))


def sum_aggs() -> list[Column]:
    """Additive pieces of the means, so partial results can be merged later."""
    cols = [F.sum("aqi").alias("aqi_sum"), F.count("aqi").alias("aqi_n")]
    for c in READING_MEASURES:
        cols += [F.sum(c).alias(f"{c}_sum"), F.count(c).alias(f"{c}_n")]
    return cols


def means_from_sums(prefix: str = "") -> list[Column]:
    """aqi_avg .. humidity_avg from (running) sums and counts; NULL when the count is 0."""
    out = []
    for c in ["aqi", *READING_MEASURES]:
        n = F.col(f"{prefix}{c}_n")
        out.append(F.when(n > 0, F.col(f"{prefix}{c}_sum") / n).alias(f"{c}_avg"))
    return out
