"""Each job against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from airstream.plans import bus_sql, frames
from tests.compare import duck, same_rows


def test_analytics_match_reference_sql(spark, data_root):
    from airstream.plans import analytics, archive

    data = os.path.join(data_root, "sf0.01")
    con = duck(data)
    for job, sql in [(analytics.sample_count_histogram, bus_sql.SAMPLE_COUNT_HISTOGRAM_SQL),
                     (analytics.hourly_location_aqi, bus_sql.HOURLY_LOCATION_AQI_SQL),
                     (archive.offset_gaps, bus_sql.OFFSET_GAPS_SQL)]:
        same_rows(job(spark, data).collect(), con.execute(sql).fetchall())
