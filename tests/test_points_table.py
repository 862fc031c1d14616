"""The points table: revisions, replayed batches, readers and rollup. All points are made up for the tests."""

import math
import os

from airstream.sources.points_table import PointsTable
from tests.builders import T0

HOUR = T0 // 3600 * 3600
SCHEMA = ("measurement string, location string, minute long, aqi double, pm2_5 double, pm10 double, no2 double, co2 double, temperature double, "
          "humidity double, batch_id long, latest struct<ts:long,q:long>")


def changes(spark, batch_id, *points):
    return spark.createDataFrame([("aqi", place, minute, value, value, 0.0, 0.0, 0.0, 0.0, 0.0, batch_id, latest) for place, minute, value, latest in points], SCHEMA)


def content(table):
    return sorted((r.location, r.time, r.resolution, r.points, r.aqi) for r in table.read().collect())


def test_a_revised_minute_rewrites_its_bucket_only(spark, out_dir):
    table = PointsTable(spark, out_dir)
    assert table.read().count() == 0 and table.retain(0) == 0
    table.upsert(changes(spark, 3, *((f"p{i}", HOUR + 60 * i, 1.0, None) for i in range(0, 120, 7))), 3)
    before = table.state()
    touched = table.upsert(changes(spark, 4, ("p0", HOUR, 2.0, None)), 4)
    after = table.state()
    assert len(touched) == 1 and [b for b in after.buckets if after.buckets[b] != before.buckets.get(b)] == touched
    assert ("p0", HOUR, "minute", 1, 2.0) in content(table) and len(content(table)) == 18
    # A restarted stream applies its last batch again.
    again = PointsTable(spark, out_dir)
    assert again.upsert(changes(spark, 4, ("p0", HOUR, 9.0, None)), 4) == [] and again.state() == after


def test_the_latest_arrival_stays(spark, out_dir):
    table = PointsTable(spark, out_dir)
    table.upsert(changes(spark, 1, ("unknown", HOUR, 1.0, (5, 1)), ("unknown", HOUR, 2.0, (5, 2))), 1)
    table.upsert(changes(spark, 2, ("unknown", HOUR, 3.0, (4, 9))), 2)
    assert content(table) == [("unknown", HOUR, "minute", 1, 2.0)]


def test_rollup_keeps_every_point_once(spark, out_dir):
    table = PointsTable(spark, out_dir)
    points = [("a", HOUR + 60 * i, float(i), None) for i in range(180)] + [("b", HOUR, math.nan, None), ("b", HOUR + 60, 1.0, None)]
    table.upsert(changes(spark, 1, *points), 1)
    reader = table.read()
    assert table.retain(3600) > 0
    rows = content(table)
    assert sum(r[3] for r in rows) == len(points) == reader.count()
    assert rows[0] == ("a", HOUR, "hour", 60, 29.5) and math.isnan(rows[-1][4]) and rows[-1][3] == 2
    state = table.state()
    assert table.retain(3600) == 0 and table.state() == state
    # A revision of a rolled-up minute is kept beside the table; newer minutes go on as before.
    table.upsert(changes(spark, 2, ("a", HOUR, 7.0, None), ("a", HOUR + 60 * 180, 5.0, None)), 2)
    assert content(table)[0] == rows[0] and len(content(table)) == len(rows) + 1
    assert spark.read.parquet(os.path.join(out_dir, "late")).count() == 1
    assert table.retain(3600) == 1 and sum(r[3] for r in content(table)) == len(points) + 1


def test_replaced_files_go_after_some_versions(spark, out_dir):
    table = PointsTable(spark, out_dir)
    for batch in range(13):
        table.upsert(changes(spark, batch, ("a", HOUR, float(batch), None)), batch)
    assert content(table) == [("a", HOUR, "minute", 1, 12.0)]
    assert len([n for n in os.listdir(os.path.join(out_dir, "versions")) if n.endswith(".json")]) == 10
