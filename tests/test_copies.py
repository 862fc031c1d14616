"""Readings counted once though several feeds published them."""

import os
import random

import pytest

from airstream.operators.copies import with_reading_start
from tests.builders import T0


def test_chains_equal_brute_force(spark):
    # Made-up rows: one value repeated every few seconds for a day, others with gaps around the limit and the hour.
    rng, hour = random.Random(11), T0 // 3600 * 3600
    rows = [("all day", 1.0, hour + s) for s in range(0, 86_400, 5)]
    rows += [(name, value, hour + 3590 + rng.randint(0, 7300)) for name in ("a", None) for value in (2.0, float("nan"), None) for _ in range(700)]
    rows += [("edge", 1.0, hour + 3599), ("edge", 1.0, hour + 3604), ("edge", 1.0, hour + 3610), ("edge", 1.0, hour + 3610)]
    groups, want = {}, []
    for name, value, second in rows:
        groups.setdefault((name, str(value)), []).append(second)
    for key, seconds in groups.items():
        start = last = None
        for s in sorted(seconds):
            new = last is None or s - last > 5
            start, last = s if new else start, s
            want.append((*key, s, start))
    df = spark.createDataFrame(rows, "name string, value double, epoch_s long")
    got = with_reading_start(df, ["name", "value"]).collect()
    value = lambda v: "nan" if v != v else str(v)
    assert sorted(((r.name, value(r.value), r.epoch_s, r.start_s) for r in got for _ in range(r.copies)), key=str) == sorted(want, key=str)
    assert sum(r.is_first for r in got) == len({(a, b, start) for a, b, _, start in want})
