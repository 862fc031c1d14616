"""Envelope parsing and the quarantine's first rejection reason."""

import json
import math

from airstream.operators import readings as rd
from tests.builders import T0, envelope, records


def _decode(spark, values):
    return {r.offset: r for r in rd.decode_records(records(spark, values)).collect()}


def test_envelope_lifts_tags_fields_and_event_time(spark):
    # A made-up envelope as the bridge writes it, with defaults the reader ignores.
    text = json.dumps({"fields": {"CO2": 400, "Humidity": 60, "NO2": 50, "PM10": 100, "PM2.5": 50, "Temperature": 30,
                                  "timestamp": T0},
                       "name": "mqtt_consumer",
                       "tags": {"device_id": "sensor_Quan1", "location": "Quan1", "topic": "airquality/sensor/Quan1"},
                       "timestamp": T0 + 1})
    r = _decode(spark, [text])[0]
    assert (r.device_id, r.location, r.epoch_s) == ("sensor_Quan1", "Quan1", T0 + 1)
    assert (r.pm2_5, r.pm10, r.no2, r.co2, r.temperature, r.humidity) == (50, 100, 50, 400, 30, 60)
    s = rd.scored_records(records(spark, [text])).collect()[0]
    assert math.isclose(s.aqi, 70.0) and s.minute == T0


def test_malformed_envelopes(spark):
    good = envelope("Quan1", T0, 50, 100, 50, 400)
    vals = [
        "not json",
        good.replace('"PM10": 100', '"PM10": "x"'),
        good.replace('"CO2": 400, ', ""),
        json.dumps({"fields": {"PM2.5": 1, "PM10": 1, "NO2": 1}, "timestamp": T0}),
        good.replace(f'"timestamp": {T0}}}', f'"timestamp": "{T0}"}}'),
        good.replace(f'"timestamp": {T0}}}', f'"timestamp": {T0}.5}}'),
        good.replace('"PM10": 100', '"PM10": NaN'),
        '[{"fields": {}}]',
        good.replace('"PM10": 100', '"PM10": "NaN"'),
        good + " trailing",
        good + "," + good,
    ]
    d = _decode(spark, vals)
    assert all(getattr(d[0], c) is None for c in ("location", "epoch_s", "pm2_5"))
    assert d[1].pm2_5 is None and d[1].co2 is None and d[1].location == "Quan1"
    assert d[2].co2 is None and d[2].pm2_5 == 50
    assert d[3].location is None and d[3].pm2_5 == 1
    assert d[4].epoch_s is None and d[5].epoch_s is None
    assert math.isnan(d[6].pm10)
    assert d[7].location is None and d[7].pm2_5 is None
    assert d[8].pm2_5 is None and d[8].pm10 is None and d[8].location == "Quan1"
    assert all(d[i].location is None and d[i].pm2_5 is None for i in (9, 10))


def test_quarantine_reasons_cover_every_record(spark):
    good = envelope("Quan1", T0, 50, 100, 50, 400)
    vals = [good, None, "{broken", good.replace('"NO2": 50', '"NO2": "50"'),
            good.replace('"PM2.5": 50, ', ""), good.replace(f'"timestamp": {T0}}}', '"timestamp": null}'),
            good.replace('"NO2": 50', '"NO2": "50"').replace('"PM10": 100', '"PM10": NaN'), good + " x"]
    recs = records(spark, vals).unionByName(records(spark, [good], topic="device_status"))
    q = {(r.topic, r.offset): r for r in rd.quarantine(recs).collect()}
    reasons = {k: r.reason for k, r in q.items()}
    assert reasons == {("airquality_raw", 0): None, ("airquality_raw", 1): "tombstone",
                       ("airquality_raw", 2): "bad_json", ("airquality_raw", 3): "bad_fields",
                       ("airquality_raw", 4): "no_pollutant", ("airquality_raw", 5): "no_time",
                       ("airquality_raw", 6): "bad_fields", ("airquality_raw", 7): "bad_json",
                       ("device_status", 0): "other_topic"}
    assert q[("airquality_raw", 0)].location == "Quan1" and q[("airquality_raw", 0)].raw is None
    assert q[("airquality_raw", 2)].raw == "{broken"


def test_each_value_is_parsed_once_and_no_row_is_lost(spark, capsys):
    from airstream.operators import readings as rd
    from tests.builders import T0, envelope, records

    # Made-up records: one complete reading, one missing NO2, malformed text and a tombstone.
    vals = [envelope("A", T0, 10.0, 20.0, 30.0), envelope("A", T0 + 1, 10.0, 20.0), "{not json", None]
    recs = records(spark, vals)
    decoded = rd.decode_envelopes(recs)
    assert decoded.count() == len(vals)
    assert [r.location for r in decoded.orderBy("offset").collect()] == ["A", "A", None, None]
    scored = rd.score(rd.decode_records(recs))
    assert [r.offset for r in scored.collect()] == [0]
    capsys.readouterr()
    rd.score(rd.decode_records(recs)).explain()
    plan = capsys.readouterr().out
    assert "isFinalPlan=false" in plan and plan.count("from_json(") == 1
