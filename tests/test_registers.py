"""Register words to float32 values, frames to readings and messages."""

import datetime as dt
import json
import math
import struct
from tests.builders import frames


FRAME = [16910, 0, 17038, 0, 17352, 0, 16709, 28836, 16880, 0, 17008, 0]


def test_unit_uptime_against_brute_force(spark, out_dir):
    from airstream.plans import frames as frame_jobs
    from tests.builders import T0, write_tables

    nan = [0x7FC0, 0] + FRAME[2:]
    day = 86400
    # Made-up polls over two UTC days: a good frame and an error in one slot, an error-only
    # slot, a NaN frame, two good frames in one slot, an unknown unit that ends the span,
    # and configured units that never answer (one with no location).
    rows = [(1, T0 + 10, False, FRAME), (1, T0 + 20, True, None), (1, T0 + 70, True, []),
            (1, T0 + 130, False, nan), (1, T0 + day + 5, False, FRAME),
            (3, T0 + day + 100, False, FRAME), (3, T0 + day + 110, False, FRAME),
            (3, T0 + day + 115, False, FRAME[:11]), (9, T0 + day + 200, False, FRAME)]
    sites = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, None)], "unit_id BIGINT, location STRING")
    data = write_tables(spark, out_dir, register_frames=frames(spark, rows), sensor_sites=sites)
    got = {(r.unit_id, r.day): r for r in frame_jobs.unit_uptime(spark, data).collect()}

    step = 60
    t0, t1 = min(r[1] for r in rows), max(r[1] for r in rows)
    finite = {id(FRAME): True, id(nan): False}
    want = {}
    for unit, loc in [(1, "A"), (2, "B"), (3, "C"), (4, None)]:
        for d in range(t0 - t0 % day, t1 + 1, day):
            slots = [s for s in range(d // step, (d + day) // step) if t0 // step <= s <= t1 // step]
            polled, usable = set(), set()
            for u, t, err, regs in rows:
                if u == unit and t // step in slots:
                    polled.add(t // step)
                    if not err and regs is not None and len(regs) >= 12 and finite.get(id(regs), False):
                        usable.add(t // step)
            label = dt.datetime.fromtimestamp(d, dt.timezone.utc).strftime("%Y-%m-%d")
            want[(unit, label)] = (loc, len(slots), len(polled), len(usable))
    assert set(got) == set(want)
    for k, (loc, expected, polled, usable) in want.items():
        r = got[k]
        assert (r.location, r.expected_polls, r.polled_slots, r.usable_slots) == (loc, expected, polled, usable)
        assert r.uptime == usable / expected
    assert want[(1, "2024-01-01")] == ("A", 1440, 3, 1) and want[(3, "2024-01-02")] == ("C", 4, 1, 1)
