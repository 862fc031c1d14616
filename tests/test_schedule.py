"""Throttled sends against a walk through the ticks, and the comparison of alert settings."""

import os
import random

import pytest

from airstream.operators import schedule
from airstream.plans import policies
from airstream.plans.policies_sql import ALERT_POLICY_COMPARISON_SQL
from tests.compare import duck, same_rows

TICK = "policy INT, batch_id LONG, clock LONG, n LONG, interval_s LONG, delivers BOOLEAN"


def walk(ticks):
    """Attempts of one policy, tick by tick."""
    out, last, before, pending, first, sent = [], None, None, 0, None, 0
    for policy, batch, clock, n, gap, delivers in ticks:
        pending, first = pending + n, batch if not pending and n else first
        if pending and (last is None or clock - last >= gap):
            sent += delivers
            out.append((policy, batch, clock, first, pending, delivers, sent if delivers else None, before))
            if delivers:
                last, before, pending, first = clock, batch, 0, None
    return out


def test_attempts_equal_a_walk_through_the_ticks(spark):
    dice, rows, want = random.Random(5), [], []
    for policy, (gap, busy, works) in enumerate([(0, 0.5, 0.7), (300, 0.9, 1), (900, 0.1, 0.3), (900, 0.02, 1), (60, 0, 1), (120, 0.5, 0), (10 ** 6, 1, 1)]):
        batches = sorted(dice.sample(range(1000), 150))
        own = [(policy, b, 60 * b + 60, dice.randint(1, 5) if dice.random() < busy else 0, gap, dice.random() < works) for b in batches]
        rows, want = rows + own, want + walk(own)
    dice.shuffle(rows)
    got = schedule.attempts(spark.createDataFrame(rows, TICK), ("policy",)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == want


def test_no_ticks_give_no_attempts(spark):
    assert schedule.attempts(spark.createDataFrame([], TICK).drop("policy")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_policies_match_reference_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    same_rows(policies.alert_policy_comparison(spark, data).collect(), duck(data).execute(ALERT_POLICY_COMPARISON_SQL).fetchall())
