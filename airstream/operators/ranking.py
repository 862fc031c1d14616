"""Dense global positions without funnelling all rows into one task.

Rows are range-partitioned and sorted by the ordering, each row gets a
partition-local index, and a per-partition row count (one small row per
partition) turns it into a global position. The sorted rows are
checkpointed to the shared folder first, so both passes read the same
order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstream.session import shared_dir

_LOCAL_BITS = 33


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """`df` with a 1-based dense position column following `order` (must be a total order)."""
    shared_dir(df.sparkSession)
    ids = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_id"), _LOCAL_BITS)
    sizes = ids.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    local = F.col("_id") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    return (ids.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_before"), F.lit(0)) + local + 1).cast("long"))
            .drop("_id", "_part", "_before"))
