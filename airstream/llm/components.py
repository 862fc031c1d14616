"""Connected components of a large graph by alternating star contractions.

Each round hangs every node's larger neighbours on its smallest neighbour and
then every node's smaller neighbours on the smallest of them, until only stars
are left. A round is two grouped minima and two joins; nothing is collected.
Every round's edges are written to the shared folder, so a lost executor
repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def written(df: DataFrame, path: str) -> DataFrame:
    """`df` written as Parquet to `path` and read back: the lineage ends there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def contract(edges: DataFrame) -> DataFrame:
    """One round over edges (node, low) with low < node."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least(F.col("node"), F.min("low")).alias("least"))
    large = (both.join(least, "node").filter("low > node")
             .select(F.col("low").alias("node"), F.col("least").alias("low")).distinct())
    least = large.groupBy("node").agg(F.min("low").alias("least"))
    small = large.join(least, "node")
    return (small.select(F.explode(F.array(F.struct("node", F.col("least").alias("low")),
                                           F.struct(F.col("low").alias("node"), F.col("least").alias("low")))).alias("e"))
            .select("e.*").filter("node > low").distinct())


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) of every node in `edges` (two bigint columns a and b).

    The component is its smallest node. Loops and repeated edges do no harm;
    without edges the result is empty. Rounds are written below `folder`.
    """
    now = written(edges.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                  .distinct(), f"{folder}/round-0")
    before, turn = None, 0
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, turn = state, turn + 1
        now = written(contract(now), f"{folder}/round-{turn}")
    roots = now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return now.select("node", F.col("low").alias("component")).unionByName(roots)
