"""Round trips and held-out accuracy on the scaled tables."""

import json
import math
import os
import re
from airstream.plans import analytics, forecast, frames


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_forwarded_payloads_parse_to_their_columns(spark, data_root, out_dir):
    data = os.path.join(data_root, "odd")
    rows = frames.register_forwarder(spark, data, out_dir=out_dir).collect()
    assert rows
    for r in rows:
        body = json.loads(r.payload)
        assert (body["device_id"], body["location"], body["timestamp"]) == (r.device_id, r.location, r.epoch_s)
        for key, col in [("PM2.5", "pm2_5"), ("PM10", "pm10"), ("CO2", "co2"), ("NO2", "no2"),
                         ("Temperature", "temperature"), ("Humidity", "humidity")]:
            assert _same(float(body[key]), getattr(r, col))


def test_forecast_beats_previous_hour(spark, data_root):
    for scale in ("sf0.01", "sf0.1"):
        data = os.path.join(data_root, scale)
        got = {r.location: r for r in forecast.aqi_forecast_next_hour(spark, data).collect()}
        areas = spark.read.parquet(os.path.join(data, "alert_areas.parquet")).select("location")
        hourly = analytics.hourly_location_aqi(spark, data).join(areas, "location", "left_semi").collect()
        series = {}
        for h in hourly:
            series.setdefault(h.location, []).append((h.hour, h.aqi_avg))
        assert set(got) == {loc for loc, hours in series.items() if len(hours) >= 3}
        err_model, err_naive = [], []
        for loc, r in got.items():
            s = sorted(series[loc])
            assert r.hour == s[-1][0] and (math.isclose(r.actual_aqi, s[-1][1], rel_tol=1e-12)
                                           or math.isnan(r.actual_aqi) and math.isnan(s[-1][1]))
            if any(math.isnan(v) for v in (r.actual_aqi, r.forecast_aqi, s[-2][1])):
                continue
            err_model.append(abs(r.forecast_aqi - r.actual_aqi))
            err_naive.append(abs(s[-2][1] - r.actual_aqi))
        assert got and sum(err_model) <= 1.1 * sum(err_naive)


def test_sensor_clock_skew_counts_and_extremes(spark, data_root):
    from airstream.plans import analytics_sql
    from tests.compare import duck, same_rows

    data = os.path.join(data_root, "sf0.01")
    got = analytics.sensor_clock_skew(spark, data).select("device_id", "records", "max_skew_s", "lagging_share")
    same_rows(got.collect(), duck(data).execute(analytics_sql.SENSOR_CLOCK_SKEW_EXACT_SQL).fetchall())


def test_digest_latency_covers_every_delivered_breach(spark, data_root):
    from airstream.plans import replay

    data = os.path.join(data_root, "sf0.01")
    lat = replay.digest_latency(spark, data).collect()
    sched = {r.digest_id: r for r in replay.digest_throttle_schedule(spark, data).collect()}
    assert {r.digest_id for r in lat} == set(sched)
    for r in lat:
        s = sched[r.digest_id]
        assert r.breaches == s.breaches and r.sent_s == s.sent_s
        assert r.first_breach_s == s.first_batch_id * 60 + 60 and 0 <= r.wait_s == r.sent_s - r.first_breach_s


def test_anomaly_scores_against_brute_force(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    got = {r.unit_id: r for r in frames.sensor_anomaly_scores(spark, data).collect()}
    pdf = frames.frames_to_readings(spark, data).toPandas()
    pdf["aqi"] = (pdf.pm2_5 * 0.4 + pdf.pm10 * 0.4) + pdf.no2 * 0.2
    pdf = pdf[pdf.aqi.map(math.isfinite)]
    cols = ["pm2_5", "pm10", "no2", "co2", "temperature", "humidity"]
    means = {}
    for unit, g in pdf.groupby("unit_id"):
        g = g.sort_values(["epoch_s", *cols])
        rows = g[cols].values.tolist()
        repeats = sum(1 for a, b in zip(rows, rows[1:])
                      if all(x == y or (math.isnan(x) and math.isnan(y)) for x, y in zip(a, b)))
        assert math.isclose(got[unit].stuck_share, repeats / len(rows)), unit
        assert got[unit].readings == len(rows)
        means[unit] = (g.location.iloc[0], g.aqi.mean())
    for unit, (loc, m) in means.items():
        peers = [v for u, (l2, v) in means.items() if l2 == loc]
        assert math.isclose(got[unit].peer_mean, sum(peers) / len(peers), rel_tol=1e-9)


def _split(text, sep):
    """Split on separators not preceded by a backslash; escapes are kept."""
    parts, cur, i = [], "", 0
    while i < len(text):
        if text[i] == "\\" and i + 1 < len(text):
            cur += text[i:i + 2]
            i += 2
            continue
        if text[i] == sep:
            parts.append(cur)
            cur = ""
        else:
            cur += text[i]
        i += 1
    parts.append(cur)
    return parts


def _unescape(text):
    return re.sub(r"\\(.)", r"\1", text)
