"""Replay and digest jobs against reference SQL (recursive CTE for the throttle)."""

import os

import pytest

from airstream.plans import replay, replay_sql as q
from tests.compare import duck, same_rows

CASES = [
    (replay.minute_report_top20, q.MINUTE_REPORT_TOP20_SQL),
    (replay.batch_point_counts, q.BATCH_POINT_COUNTS_SQL),
    (replay.breach_buffer_log, q.BREACH_BUFFER_LOG_SQL),
    (replay.empty_batch_ticks, q.EMPTY_BATCH_TICKS_SQL),
    (replay.watermarked_minute_averages, q.WATERMARKED_MINUTE_AVERAGES_SQL),
    (replay.watermark_dropped_rows, q.WATERMARK_DROPPED_ROWS_SQL),
    (replay.upsert_points_changelog, q.UPSERT_POINTS_CHANGELOG_SQL),
    (replay.points_retention, q.POINTS_RETENTION_SQL),
    (replay.digest_throttle_schedule, q.DIGEST_THROTTLE_SCHEDULE_SQL),
    (replay.digest_retry_ledger, q.DIGEST_RETRY_LEDGER_SQL),
    (replay.latest_breach_per_location, q.LATEST_BREACH_PER_LOCATION_SQL),
    (replay.digest_counts, q.DIGEST_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, job, sql):
    data = os.path.join(data_root, "sf0.01")
    same_rows(job(spark, data).collect(), duck(data).execute(sql).fetchall())
