"""Scoring, minute averages, breaches and points on hand-built readings."""

import math

from pyspark.sql import functions as F

from airstream.operators import alerts, points as pt, readings as rd
from airstream.operators.minutes import minute_averages
from tests.builders import T0, areas, envelope, records

# Made-up readings: thresholds exactly at 100 and 150, seconds 59 and 60,
# a NULL pollutant, a NULL CO2, an off-list site and a NULL location.
G1 = [
    envelope("Quan1", T0, 50, 100, 50, 400),
    envelope("Quan1", T0 + 59, 100, 200, 50, None),
    envelope("Quan1", T0 + 60, 100, 200, 150, 500),
    envelope("Quan1", T0 + 61, None, 200, 150, 900),
    envelope("Quan3", T0 + 5, 120, 300, 200, None),
    envelope("Offsite", T0 + 5, 120, 300, 200, 600),
    envelope(None, T0 + 5, 10, 20, 10, 700),
]


def _minutes(spark):
    return minute_averages(rd.scored_records(records(spark, G1)), with_arrival=True)


def test_minute_averages_and_counts(spark):
    got = {(r.location, r.minute): r for r in _minutes(spark).collect()}
    assert set(got) == {("Quan1", T0), ("Quan1", T0 + 60), ("Quan3", T0), ("Offsite", T0), (None, T0)}
    q = got[("Quan1", T0)]
    assert math.isclose(q.aqi_avg, 100.0) and q.co2_avg == 400.0 and q.sample_count == 2
    q = got[("Quan1", T0 + 60)]
    assert math.isclose(q.aqi_avg, 150.0) and q.co2_avg == 500.0 and q.sample_count == 1
    assert got[("Quan3", T0)].co2_avg is None
    assert math.isclose(got[(None, T0)].aqi_avg, 14.0)


def test_breaches_respect_thresholds_and_allowlist(spark):
    b = alerts.breaches(_minutes(spark), areas(spark, ["Quan1", "Quan3"])).collect()
    got = {(r.location, r.minute): r.level for r in b}
    # 100 is not a breach, 150 is a warning, 208 is danger, Offsite is not listed.
    assert got == {("Quan1", T0 + 60): "warning", ("Quan3", T0): "danger"}


def test_points_default_missing_means_and_unknown_tag(spark):
    p = {(r.location, r.minute): r for r in pt.to_points(_minutes(spark)).collect()}
    assert p[("Quan3", T0)].co2 == 0.0
    assert ("unknown", T0) in p and math.isclose(p[("unknown", T0)].aqi, 14.0)
    assert all(r.measurement == "aqi_by_location" for r in p.values())


def test_null_empty_and_unknown_groups_take_latest_arrival(spark):
    vals = [envelope(None, T0, 10, 10, 10), envelope("unknown", T0 + 1, 20, 20, 20), envelope("", T0 + 2, 30, 30, 30)]
    recs = records(spark, vals, bus_seconds=[T0 + 100, T0 + 300, T0 + 200])
    p = pt.to_points(minute_averages(rd.scored_records(recs), with_arrival=True)).collect()
    assert len(p) == 1 and p[0].location == "unknown" and math.isclose(p[0].aqi, 20.0)


def test_nan_spoils_mean_but_never_breaches(spark):
    vals = [envelope("Quan1", T0, 300, 300, 300), envelope("Quan1", T0 + 1, 300, float("nan"), 300)]
    m = _m = minute_averages(rd.scored_records(records(spark, vals)))
    row = m.collect()[0]
    assert math.isnan(row.aqi_avg) and math.isnan(row.pm10_avg) and row.pm2_5_avg == 300.0
    assert alerts.breaches(_m, areas(spark, ["Quan1"])).count() == 0


def test_minute_floor_below_zero(spark):
    vals = [envelope("A", -1, 10, 10, 10), envelope("A", -60, 10, 10, 10), envelope("A", -61, 10, 10, 10)]
    got = sorted(r.minute for r in rd.scored_records(records(spark, vals)).collect())
    assert got == [-120, -60, -60]


def test_archive_copies_count_once(spark):
    recs = records(spark, G1)
    doubled = recs.unionByName(recs.filter(F.col("offset") < 3))
    assert rd.scored_records(doubled).count() == rd.scored_records(recs).count() == 6


def test_record_position_orders_any_offset(spark):
    from airstream.operators.minutes import record_position

    rows = [(0, 2**63 - 1), (1, 0), (0, 2**40 + 1), (1, 2**62), (2**31 - 1, 2**63 - 1)]
    df = spark.createDataFrame(rows, "partition INT, offset BIGINT")
    assert [(r.partition, r.offset) for r in df.orderBy(record_position()).collect()] == sorted(rows)
