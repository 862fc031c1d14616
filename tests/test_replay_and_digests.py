"""Micro-batch replay, late data, watermarks and the digest throttle."""

import math
import os

from pyspark.sql import functions as F

from airstream.config import AqiConfig
from airstream.operators import alerts, changelog as cl, digests as dg, readings as rd
from airstream.plans import replay
from tests.builders import T0, areas, envelope, records, write_tables


def _score(spark, pm):
    """Envelope pollutants giving exactly this index (0.4*x + 0.4*x + 0.2*x = x)."""
    return dict(pm2_5=pm, pm10=pm, no2=pm)


def _g5(spark):
    # Made-up readings of one site; bus times put them in batches 0..4 (batch = bus second // 60).
    base = (T0 // 60) * 60
    rows = [(T0, 130, base), (T0 + 10, 70, base + 60), (T0 + 7200, 70, base + 120), (T0 + 7300, 70, base + 180),
            (T0 + 20, 208, base + 240)]
    vals = [envelope("Quan1", t, **_score(spark, a)) for t, a, _ in rows]
    return records(spark, vals, bus_seconds=[b for _, _, b in rows]), base // 60


def test_updates_and_late_data(spark):
    recs, b0 = _g5(spark)
    log = cl.minute_changelog(cl.with_batch(rd.scored_records(recs)))
    got = sorted((r.batch_id - b0, r.minute - T0, round(r.aqi_avg, 9), r.sample_count) for r in log.collect())
    assert got == [(0, 0, 130.0, 1), (1, 0, 100.0, 2), (2, 7200, 70.0, 1), (3, 7260, 70.0, 1), (4, 0, 136.0, 3)]
    b = alerts.breaches(log, areas(spark, ["Quan1"]), keys=("batch_id", "location", "minute")).collect()
    assert sorted((r.batch_id - b0, r.level) for r in b) == [(0, "warning"), (4, "warning")]


def test_ten_minute_watermark_drops_very_late_rows(spark):
    recs, b0 = _g5(spark)
    rows = cl.late_rows(cl.with_batch(rd.scored_records(recs)), 600).collect()
    late = [(r.batch_id - b0, r.epoch_s - T0) for r in rows if r.is_late]
    assert late == [(4, 20)]


def _ticks(spark):
    # Made-up ticks: (batch, clock, breaches added). Batch 6 is empty, so it is no tick.
    t = [(0, T0, 0), (1, T0 + 10, 1), (2, T0 + 100, 1), (3, T0 + 200, 1), (4, T0 + 300, 1), (5, T0 + 909, 0),
         (7, T0 + 911, 0), (8, T0 + 915, 1), (9, T0 + 1815, 1)]
    return spark.createDataFrame(t, "batch_id BIGINT, clock BIGINT, n BIGINT")


def test_throttle_and_retry(spark):
    att = dg.attempts(_ticks(spark), AqiConfig(), fail_mod=7).orderBy("attempt_id").collect()
    got = [(a.batch_id, a.sent_s - T0, a.delivered, a.breaches, a.digest_id) for a in att]
    assert got == [(1, 10, True, 1, 1), (7, 911, False, 3, None), (8, 915, True, 4, 2), (9, 1815, True, 1, 3)]
    sends = dg.sends(dg.attempts(_ticks(spark), AqiConfig())).orderBy("digest_id").collect()
    assert [(s.batch_id, s.first_batch_id) for s in sends] == [(1, 1), (7, 2), (9, 8)]


def test_digest_entries_follow_first_breach_and_keep_last_value(spark):
    log = spark.createDataFrame(
        [(1, "Quan1", T0, 120.0, "warning"), (2, "Quan4", T0 + 60, 160.0, "danger"),
         (3, "Quan3", T0 + 120, 155.0, "danger"), (4, "Quan4", T0 + 180, 110.0, "warning"),
         (8, "Quan5", T0 + 240, 101.0, "warning"), (9, "Quan1", T0 + 300, 151.0, "danger")],
        "batch_id BIGINT, location STRING, minute BIGINT, aqi DOUBLE, level STRING")
    att = dg.attempts(_ticks(spark), AqiConfig(), fail_mod=7)
    latest = dg.latest_per_location(dg.covered_breaches(log, dg.sends(att)))
    e = dg.entries(latest).orderBy("digest_id", "position").collect()
    assert [(r.digest_id, r.position, r.location, r.aqi, r.level) for r in e] == [
        (1, 1, "Quan1", 120.0, "warning"),
        (2, 1, "Quan4", 110.0, "warning"), (2, 2, "Quan3", 155.0, "danger"), (2, 3, "Quan5", 101.0, "warning"),
        (3, 1, "Quan1", 151.0, "danger")]
    assert e[0].row_html == ('<tr style="background:#ffcc80;"><td style="padding:8px">Quan1</td>'
                             '<td style="padding:8px">120.0</td><td style="padding:8px">warning</td></tr>')
    c = {r.digest_id: (r.location_count, r.danger_count, r.warning_count) for r in dg.counts(latest).collect()}
    assert c == {1: (1, 0, 1), 2: (3, 1, 2), 3: (1, 1, 0)}


def test_row_html_escapes_and_rounds(spark):
    df = spark.createDataFrame([("<a&b>'\"", 0.25, "warning"), ("x", 150.05, "danger")],
                               "location STRING, aqi DOUBLE, level STRING")
    rows = [r.h for r in df.select(dg.row_html().alias("h")).collect()]
    assert "&lt;a&amp;b&gt;&#x27;&quot;" in rows[0] and ">0.2<" in rows[0]
    assert ">150.1<" in rows[1] and "#ff6666" in rows[1]


def test_replayed_store_and_outbox_are_idempotent(spark, out_dir):
    recs, _ = _g5(spark)
    data = write_tables(spark, os.path.join(out_dir, "data"), bus_records=recs, alert_areas=areas(spark, ["Quan1"]),
                        alert_recipients=spark.createDataFrame([(1, "a@example.invalid"), (2, "B@example.invalid")],
                                                               "recipient_id BIGINT, address STRING"))
    store = os.path.join(out_dir, "store")
    first = replay.upsert_points_changelog(spark, data, out_dir=store).collect()
    again = replay.upsert_points_changelog(spark, data, out_dir=store).collect()
    assert sorted(first) == sorted(again)
    assert {(r.minute - T0, round(r.aqi, 9)) for r in first} == {(0, 136.0), (7200, 70.0), (7260, 70.0)}
    box = os.path.join(out_dir, "outbox")
    n1 = replay.digest_outbox(spark, data, out_dir=box).count()
    n2 = replay.digest_outbox(spark, data, out_dir=box).count()
    assert n1 == n2 == 2  # one digest (the later breach is held by the throttle) x two recipients
    subjects = {r.subject for r in replay.render_digest_message(spark, data).collect()}
    assert all(s.endswith(")") and "/2024" in s for s in subjects)
