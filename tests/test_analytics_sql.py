"""Rollups and reports against reference SQL; approximate ones against exact bounds."""

import math
import os

import pytest

from airstream.plans import analytics, analytics_sql as q
from tests.compare import duck, same_rows

CASES = [
    (analytics.daily_worst_locations, q.DAILY_WORST_LOCATIONS_SQL),
    (analytics.location_breach_minutes, q.LOCATION_BREACH_MINUTES_SQL),
    (analytics.rolling_hour_aqi, q.ROLLING_HOUR_AQI_SQL),
    (analytics.missing_minutes, q.MISSING_MINUTES_SQL),
    (analytics.sample_count_histogram, q.SAMPLE_COUNT_HISTOGRAM_SQL),
    (analytics.pollutant_correlation, q.POLLUTANT_CORRELATION_SQL),
    (analytics.location_rollup_sets, q.LOCATION_ROLLUP_SETS_SQL),
    (analytics.allowlist_coverage, q.ALLOWLIST_COVERAGE_SQL),
    (analytics.breach_episodes, q.BREACH_EPISODES_SQL),
    (analytics.breach_sessions_stream, q.BREACH_SESSIONS_STREAM_SQL),
    (analytics.sliding_window_aqi, q.SLIDING_WINDOW_AQI_SQL),
    (analytics.late_arrival_report, q.LATE_ARRIVAL_REPORT_SQL),
]


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data, job, sql):
    same_rows(job(spark, data).collect(), duck(data).execute(sql).fetchall())


def test_approx_top_locations_within_bounds(spark, data):
    exact = dict(duck(data).execute(q.APPROX_TOP_LOCATIONS_EXACT_SQL).fetchall())
    total = sum(exact.values())
    got = analytics.approx_top_locations(spark, data).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, 11))
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {loc for loc, c in exact.items() if c > tenth + 0.01 * total}
    assert must <= {r.location for r in got}
    assert all(abs(r.estimate - exact[r.location]) <= 0.01 * total for r in got)


def test_approx_distinct_devices_within_five_percent(spark, data):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(data).execute(q.APPROX_GROUP_SIZES_SQL).fetchall()}
    got = analytics.approx_distinct_devices(spark, data).collect()
    assert len(got) == len(exact)
    for r in got:
        records, devices = exact[(r.location, r.hour)]
        assert r.records == records
        assert abs(r.devices - devices) <= 0.05 * devices


def test_approx_percentiles_within_rank_tolerance(spark, data):
    values = {(r[0], r[1]): r[2] for r in duck(data).execute(q.AQI_BY_HOUR_SQL).fetchall()}
    for r in analytics.approx_aqi_percentiles(spark, data).collect():
        v = values[(r.location, r.hour)]
        assert r.samples == len(v)
        tol = math.ceil(0.01 * len(v))
        for p, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            want = math.ceil(p * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - want) for k in ranks) <= tol
