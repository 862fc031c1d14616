"""Continuous ingest across restarts, and where the monitor begins to read. All inputs are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F
from airstream.plans import replay_sql, streams
from airstream.streaming import jobs
from airstream.streaming.sources import landed_records, start_positions
from tests.builders import T0, envelope, records
from tests.compare import duck, same_rows


def test_start_position_equals_reference_sql(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    same_rows(streams.monitor_start_position(spark, data).collect(), duck(data).execute(replay_sql.MONITOR_START_POSITION_SQL).fetchall())


@pytest.mark.parametrize("start,first,later", [("earliest", [0, 1, 2, 3], [4, 5]), ("latest", [], [4, 5]), (T0 + 2, [1, 2, 3], [4, 5]), (T0 + 99, [], [4, 5])])
def test_a_restart_goes_on_whatever_the_setting(spark, out_dir, start, first, later):
    # The third record is stamped before the second, as when the bus clock steps back.
    table = os.path.join(out_dir, "bus_records.parquet")
    landed = records(spark, [envelope("Quan1", T0, 1, 1, 1)] * 4, bus_seconds=[T0, T0 + 2, T0 + 1, T0 + 3])
    landed.coalesce(1).write.parquet(table)
    other = landed.withColumn("offset", F.lit(7).cast("long"))
    other.write.parquet(os.path.join(out_dir, "bus_records_old.parquet"))

    def run(setting):
        positions = start_positions(spark.read.parquet(table), setting, f"{out_dir}/start")
        jobs.scan_records(landed_records(spark, out_dir, positions=positions), out_dir)
        return sorted(r.offset for r in spark.read.schema("offset long").parquet(f"{out_dir}/records").collect())

    assert run(start) == first
    more = records(spark, [envelope("Quan1", T0, 1, 1, 1)] * 2, bus_seconds=[T0 + 4, T0 + 5]).withColumn("offset", F.col("offset") + 4)
    more.coalesce(1).write.mode("append").parquet(table)
    assert run("latest") == first + later
