"""Times of throttled sends, found by pointer doubling.

A send's successor depends on that send alone: it is the first tick that can deliver, at least
an interval later, with something new to report. So each tick gets a pointer to
the send that would follow a send there. Doubling the pointers numbers all sends after
the first in about log2(sends) joins, however many ticks there are, and no task
walks through them in order.

"First tick after x" and "breaches after x" are answered by sums over aligned blocks of
the clock: the blocks right of x, at most one for each power of two, hold every later tick.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstream.session import shared_dir

ROUNDS_PER_CHECKPOINT = 3


def _blocks_after(x: Column, levels: int) -> Column:
    """(level, block) of the aligned blocks that together hold the 2^levels seconds after `x`."""
    block = lambda level: F.call_function("shiftright", x, level)
    chosen = F.filter(F.sequence(F.lit(0), F.lit(levels)),
                      lambda level: (level == levels) | (block(level).bitwiseAND(F.lit(1)) == 0))
    return F.transform(chosen, lambda level: F.struct(level.alias("level"), (block(level) + 1).alias("block")))


def _ahead(rows: DataFrame, x: Column, blocks: DataFrame, keys: tuple[str, ...], levels: int, *found: Column) -> DataFrame:
    """`rows` with aggregates over the ticks whose clock lies after `x`."""
    return (rows.withColumn("_b", F.explode(_blocks_after(x, levels))).select(*rows.columns, "_b.*")
            .join(blocks, [*keys, "level", "block"], "left").groupBy(*rows.columns).agg(*found))


def _number_sends(hops: DataFrame, keys: tuple[str, ...], sends: int) -> DataFrame:
    """(keys, clock, sent) of the ticks that `next` leads to from the starts, whose `sent` is 0."""
    path = hops.select(*keys, "clock", F.col("next").alias("jump"), F.when(F.col("batch_id").isNull(), 0).cast("long").alias("sent"))
    for k in range(sends.bit_length()):
        further = path.select(*keys, F.col("clock").alias("jump"), F.col("jump").alias("further"))
        reached = path.filter("sent IS NOT NULL AND jump IS NOT NULL").select(
            *keys, F.col("jump").alias("clock"), (F.col("sent") + (1 << k)).alias("reached"))
        path = (path.join(further, [*keys, "jump"], "left").join(reached, [*keys, "clock"], "left")
                .select(*keys, "clock", F.col("further").alias("jump"), F.coalesce("sent", "reached").alias("sent")))
        if k % ROUNDS_PER_CHECKPOINT == ROUNDS_PER_CHECKPOINT - 1:
            path = path.checkpoint()
    return path.filter("sent IS NOT NULL").select(*keys, "clock", "sent")


def attempts(ticks: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Every attempt to send, for each value of `keys` on its own.

    `ticks` has the keys, batch_id, clock (ascending with batch_id), n (breaches added),
    interval_s (least gap after a delivery) and delivers (whether an attempt there succeeds).
    Returns the keys, batch_id, sent_s, first_batch_id, breaches (pending then), delivered, digest_id (counts
    deliveries, null for a failure) and after_batch_id (of the previous delivery).
    """
    shared_dir(ticks.sparkSession)
    ticks = ticks.select(*keys, "batch_id", "clock", "n", "interval_s", "delivers")
    starts = ticks.groupBy(*keys).agg(
        F.lit(None).cast("long").alias("batch_id"), (F.min("clock") - F.max("interval_s") - 1).alias("clock"),
        F.lit(0).cast("long").alias("n"), F.max("interval_s").alias("interval_s"), F.lit(False).alias("delivers"))
    nodes = ticks.unionByName(starts.filter("clock IS NOT NULL")).checkpoint()
    size = nodes.agg((F.max("clock") - F.min("clock")).alias("span"), F.min("interval_s").alias("least"),
                     F.max("interval_s").alias("most"), F.count("*").alias("ticks")).first()
    span = size.span or 0
    levels = (span + (size.most or 0) + 2).bit_length()
    sends = min(size.ticks, span // size.least + 1) if size.least else size.ticks

    blocks = (nodes.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels))))
              .groupBy(*keys, "level", F.expr("shiftright(clock, level)").alias("block"))
              .agg(F.min(F.when(F.col("n") > 0, F.col("clock"))).alias("breach_s"),
                   F.min(F.when(F.col("n") > 0, F.col("batch_id"))).alias("breach_batch"),
                   F.min(F.when(F.col("delivers"), F.col("clock"))).alias("open_s"), F.sum("n").alias("added")))
    hops = _ahead(nodes, F.col("clock"), blocks, keys, levels, F.min("breach_s").alias("breach_s"),
                  F.min("breach_batch").alias("first_batch_id"), F.min("open_s").alias("open_s"),
                  F.coalesce(F.sum("added"), F.lit(0)).alias("later"))
    hops = hops.withColumns({
        "due": F.when(F.col("breach_s").isNotNull(), F.greatest(F.col("clock") + F.col("interval_s"), "breach_s")),
        "open_s": F.when(F.col("delivers"), F.col("clock")).otherwise(F.col("open_s"))})
    hops = _ahead(hops, F.col("due") - 1, blocks.select(*keys, "level", "block", F.col("open_s").alias("next")), keys, levels,
                  F.min("next").alias("next")).checkpoint()

    # Ticks from a send's due time to the next send all wait for the same delivery.
    waits = hops.join(_number_sends(hops, keys, sends), [*keys, "clock"]).select(
        *(F.col(key).alias(f"_{key}") for key in keys), "next", "due", "first_batch_id", F.col("later").alias("pending"),
        (F.col("sent") + 1).alias("number"), F.col("batch_id").alias("after_batch_id"))
    same = F.col("open_s").eqNullSafe(F.col("next"))
    for key in keys:
        same &= F.col(key) == F.col(f"_{key}")
    tried = hops.select(*keys, "batch_id", "clock", "delivers", "open_s", "later").join(waits, same & (F.col("clock") >= F.col("due")))
    return tried.select(*keys, "batch_id", F.col("clock").alias("sent_s"), "first_batch_id",
                        (F.col("pending") - F.col("later")).alias("breaches"), F.col("delivers").alias("delivered"),
                        F.when(F.col("delivers"), F.col("number")).alias("digest_id"), "after_batch_id")
