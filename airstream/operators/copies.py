"""Readings that several feeds published, told apart from readings that only look alike.

Rows that agree in everything but their time are copies of one reading as long as each
follows the one before within a few seconds; a longer gap begins a new reading. A unit
that repeats one value all day gives one long chain, so chains are found per hour and
joined at the edges: no task holds more than an hour of one value's seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstream.functions.scoring import floor_to

SPAN_S = 3600


def with_reading_start(rows: DataFrame, same: list[str], gap_s: int = 5) -> DataFrame:
    """Rows combined per second, with the first second of the reading they belong to.

    Rows equal in the columns `same` (NULL equals NULL, NaN equals NaN) are copies of one
    reading while each `epoch_s` is at most `gap_s` after the one before. Returns `same`,
    epoch_s, copies (rows of that second), start_s and is_first (the row begins the reading).
    """
    seconds = (rows.groupBy(*same, "epoch_s").agg(F.count("*").alias("copies"))
               .withColumn("span", floor_to(F.col("epoch_s"), SPAN_S)))
    in_span = Window.partitionBy(*same, "span").orderBy("epoch_s")
    edges = seconds.groupBy(*same, "span").agg(F.max("epoch_s").alias("last_s"))
    before = edges.select(*same, "span", F.lag("last_s").over(Window.partitionBy(*same).orderBy("span")).alias("before_s"))
    linked = joined(seconds.withColumn("previous_s", F.lag("epoch_s").over(in_span)), before, [*same, "span"])
    previous = F.coalesce("previous_s", "before_s")
    marked = linked.withColumn("is_first", previous.isNull() | (F.col("epoch_s") - previous > gap_s))
    begins = F.when(F.col("is_first"), F.col("epoch_s"))
    # A reading that goes on from earlier hours began with the last first row among them.
    starts = marked.groupBy(*same, "span").agg(F.max(begins).alias("begun_s"))
    earlier = Window.partitionBy(*same).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = starts.select(*same, "span", F.max("begun_s").over(earlier).alias("carried_s"))
    found = joined(marked.withColumn("begun_s", F.max(begins).over(in_span)), carried, [*same, "span"])
    return found.select(*same, "epoch_s", "copies", F.coalesce("begun_s", "carried_s").alias("start_s"), "is_first")


def joined(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on keys in which NULL equals NULL."""
    renamed = right.select(*(F.col(c).alias(f"{c}_" if c in keys else c) for c in right.columns))
    condition = [F.col(k).eqNullSafe(F.col(f"{k}_")) for k in keys]
    return left.join(renamed, condition).drop(*(f"{k}_" for k in keys))
