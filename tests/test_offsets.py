"""Seen offsets as merged intervals."""

import os

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airstream.config import DEFAULT_CONFIG
from airstream.streaming import jobs
from airstream.streaming.offsets import merged, unseen
from airstream.streaming.sources import landed_records
from tests.builders import T0, envelope, records


@given(st.lists(st.lists(st.integers(0, 40), max_size=12), max_size=8))
def test_intervals_equal_a_set(batches):
    first, last, seen = np.zeros(0, np.int64), np.zeros(0, np.int64), set()
    for batch in batches:
        offsets = np.array(batch, dtype=np.int64)
        new = unseen(offsets, first, last)
        assert sorted(offsets[new].tolist()) == sorted(set(batch) - seen)
        seen |= set(batch)
        first, last = merged(offsets[new], first, last)
        assert {x for a, b in zip(first, last) for x in range(a, b + 1)} == seen
        assert len(first) == len([x for x in seen if x - 1 not in seen])


def test_copies_are_dropped_across_files_and_restarts(spark, out_dir):
    # Made-up records: offsets come late, repeated and around the edge of a range.
    landing = os.path.join(out_dir, "landing")
    for offsets in ([65_534, 65_535, 65_536], [3, 65_535, 3], [0, 65_536, 65_537], [3, 4]):
        df = records(spark, [envelope("Quan1", T0, 1, 1, 1)] * len(offsets))
        df = df.withColumn("offset", F.array(*map(F.lit, offsets))[F.col("offset").cast("int")].cast("long"))
        df.coalesce(1).write.mode("append").parquet(landing)
        jobs.scan_records(landed_records(spark, landing, glob="part-*.parquet"), out_dir)
    got = spark.read.parquet(os.path.join(out_dir, "records"))
    assert sorted(r.offset for r in got.collect()) == [0, 3, 4, 65_534, 65_535, 65_536, 65_537]


def test_only_needed_columns_pass_the_state_and_times_keep_their_microseconds(spark, out_dir):
    landing = f"{out_dir}/landing"
    times = ["2024-01-01 00:00:00.000001", "1969-12-31 23:59:59.999999"]
    rows = spark.createDataFrame([(bytes([i]), DEFAULT_CONFIG.readings_topic, 0, i, t) for i, t in enumerate(times)] * 2,
                                 "value binary, topic string, partition int, offset long, at string")
    archive = rows.select(F.lit(None).cast("binary").alias("key"), "value", "topic", "partition", "offset",
                          F.col("at").cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))
    archive.write.parquet(landing)
    records = landed_records(spark, landing, glob="part-*.parquet")
    assert records.columns == ["partition", "offset", "timestamp", "value"]
    jobs.scan_records(records, out_dir)
    got = spark.read.parquet(f"{out_dir}/records").select("offset", F.unix_micros("timestamp").alias("t")).collect()
    want = archive.distinct().select("offset", F.unix_micros("timestamp").alias("t")).collect()
    assert sorted(got) == sorted(want) and len(got) == 2
