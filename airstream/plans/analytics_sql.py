"""Reference SQL (DuckDB dialect) for the rollups and reports.

Where the job uses a windowed or incremental method, the SQL states the
result directly (range self-joins, generated minute ranges) so the two
can disagree if either is wrong.
"""

from airstream.plans.bus_sql import BREACH_CANDIDATES_SQL, DECODED_READINGS_SQL, MINUTE_AVERAGES_SQL, SCORED_SQL

RANK_MINUTES_BY_AQI_SQL = f"""
SELECT row_number() OVER (ORDER BY (aqi_avg IS NULL OR isnan(aqi_avg)), aqi_avg DESC, location ASC NULLS LAST,
                                   minute) AS position,
       location, minute, aqi_avg, sample_count
FROM ({MINUTE_AVERAGES_SQL})
"""

DAILY_WORST_LOCATIONS_SQL = f"""
WITH d AS (
  SELECT strftime(to_timestamp(epoch_s), '%Y-%m-%d') AS day, location, avg(aqi) AS aqi_avg, count(*) AS samples
  FROM ({SCORED_SQL}) WHERE location IS NOT NULL AND NOT isnan(aqi) GROUP BY ALL
)
SELECT day, CAST(rank AS INT) AS rank, location, aqi_avg, samples FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY aqi_avg DESC, location) AS rank FROM d) WHERE rank <= 10
"""

LOCATION_BREACH_MINUTES_SQL = f"""
SELECT location, minute - minute % 3600 AS hour, count(*) FILTER (WHERE level = 'warning') AS warning_minutes,
       count(*) FILTER (WHERE level = 'danger') AS danger_minutes
FROM ({BREACH_CANDIDATES_SQL}) GROUP BY ALL
"""

ROLLING_HOUR_AQI_SQL = f"""
WITH s AS ({SCORED_SQL}), m AS (SELECT DISTINCT location, minute FROM s)
SELECT m.location, m.minute, avg(s.aqi) AS rolling_aqi, count(*) AS rolling_samples
FROM m JOIN s ON m.location IS NOT DISTINCT FROM s.location
 AND s.epoch_s >= m.minute - 3540 AND s.epoch_s < m.minute + 60
GROUP BY m.location, m.minute
"""

MISSING_MINUTES_SQL = f"""
WITH m AS (SELECT DISTINCT location, minute FROM ({MINUTE_AVERAGES_SQL})
           WHERE location IN (SELECT location FROM alert_areas)),
span AS (SELECT location, min(minute) AS lo, max(minute) AS hi FROM m GROUP BY location),
every AS (SELECT location, unnest(range(lo, hi + 60, 60)) AS minute FROM span),
miss AS (SELECT e.location, e.minute FROM every e ANTI JOIN m ON e.location = m.location AND e.minute = m.minute),
isl AS (SELECT *, minute - 60 * row_number() OVER (PARTITION BY location ORDER BY minute) AS k FROM miss)
SELECT location, min(minute) AS gap_start, max(minute) AS gap_end, count(*) AS minutes FROM isl GROUP BY location, k
"""

SAMPLE_COUNT_HISTOGRAM_SQL = f"""
SELECT sample_count, count(*) AS groups FROM ({MINUTE_AVERAGES_SQL}) GROUP BY sample_count
"""

POLLUTANT_CORRELATION_SQL = f"""
SELECT location, count(*) AS n,
  CASE WHEN var_samp(pm2_5) > 0 AND var_samp(no2) > 0 THEN corr(no2, pm2_5) END AS corr_pm25_no2,
  CASE WHEN var_samp(pm2_5) > 0 AND var_samp(pm10) > 0 THEN corr(pm10, pm2_5) END AS corr_pm25_pm10
FROM ({SCORED_SQL})
WHERE location IS NOT NULL AND isfinite(pm2_5) AND isfinite(pm10) AND isfinite(no2)
GROUP BY location HAVING count(*) >= 3
"""

LOCATION_ROLLUP_SETS_SQL = f"""
WITH s AS (SELECT location, epoch_s - epoch_s % 3600 AS hour, aqi FROM ({SCORED_SQL}) WHERE NOT isnan(aqi))
SELECT 'location_hour' AS level, location, hour, avg(aqi), max(aqi), count(*) FROM s GROUP BY location, hour
UNION ALL SELECT 'location', location, NULL, avg(aqi), max(aqi), count(*) FROM s GROUP BY location
UNION ALL SELECT 'hour', NULL, hour, avg(aqi), max(aqi), count(*) FROM s GROUP BY hour
UNION ALL SELECT 'total', NULL, NULL, avg(aqi), max(aqi), count(*) FROM s
"""

ALLOWLIST_COVERAGE_SQL = f"""
WITH m AS (SELECT location, count(*) AS minutes, count(*) FILTER (WHERE aqi_avg > 100 AND NOT isnan(aqi_avg)) AS b
           FROM ({MINUTE_AVERAGES_SQL}) WHERE location IS NOT NULL GROUP BY location),
a AS (SELECT DISTINCT location FROM alert_areas)
SELECT coalesce(m.location, a.location) AS location, a.location IS NOT NULL AS listed, m.location IS NOT NULL AS reporting,
       coalesce(m.minutes, 0) AS minutes, coalesce(m.b, 0) AS breach_minutes
FROM m FULL OUTER JOIN a ON m.location = a.location
"""

BREACH_EPISODES_SQL = f"""
WITH b AS ({BREACH_CANDIDATES_SQL}),
isl AS (SELECT *, minute - 60 * row_number() OVER (PARTITION BY location ORDER BY minute) AS k FROM b)
SELECT location, min(minute) AS start_minute, max(minute) AS end_minute, count(*) AS minutes, max(aqi) AS peak_aqi,
       count(*) FILTER (WHERE level = 'danger') AS danger_minutes
FROM isl GROUP BY location, k
"""

BREACH_SESSIONS_STREAM_SQL = f"""
WITH s AS (SELECT location, epoch_s, aqi FROM ({SCORED_SQL})
           WHERE aqi > 100 AND NOT isnan(aqi) AND location IN (SELECT location FROM alert_areas)),
g AS (SELECT *, CASE WHEN epoch_s - lag(epoch_s) OVER w < 300 THEN 0 ELSE 1 END AS new_session FROM s
      WINDOW w AS (PARTITION BY location ORDER BY epoch_s)),
k AS (SELECT *, sum(new_session) OVER (PARTITION BY location ORDER BY epoch_s ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT location, min(epoch_s) AS session_start, max(epoch_s) + 300 AS session_end, count(*) AS readings,
       max(aqi) AS max_aqi, bool_or(aqi > 150) AS danger
FROM k GROUP BY location, sid
"""

SLIDING_WINDOW_AQI_SQL = f"""
WITH s AS ({SCORED_SQL}),
w AS (SELECT DISTINCT location, epoch_s - ((epoch_s % 300) + 300) % 300 - 300 * k AS window_start
      FROM s, range(3) r(k))
SELECT w.location, w.window_start, w.window_start + 900 AS window_end, avg(s.aqi) AS aqi_avg,
       max(CASE WHEN NOT isnan(s.aqi) THEN s.aqi END) AS max_aqi, count(*) AS samples
FROM w JOIN s ON w.location IS NOT DISTINCT FROM s.location
 AND s.epoch_s >= w.window_start AND s.epoch_s < w.window_start + 900
GROUP BY w.location, w.window_start
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH d AS (SELECT location, epoch_s, CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT) - epoch_s AS lag_s
           FROM ({DECODED_READINGS_SQL}) WHERE epoch_s IS NOT NULL)
SELECT location, epoch_s - ((epoch_s % 3600) + 3600) % 3600 AS hour, count(*) AS records,
       count(*) FILTER (WHERE lag_s > 60) AS late, max(lag_s) AS max_lag_s,
       count(*) FILTER (WHERE lag_s > 60) / count(*) AS late_share
FROM d GROUP BY ALL
"""

APPROX_TOP_LOCATIONS_EXACT_SQL = f"""
SELECT location, count(*) AS c FROM ({DECODED_READINGS_SQL}) WHERE location IS NOT NULL GROUP BY location
"""

APPROX_GROUP_SIZES_SQL = f"""
SELECT location, epoch_s - ((epoch_s % 3600) + 3600) % 3600 AS hour, count(*) AS records,
       count(DISTINCT device_id) AS devices
FROM ({DECODED_READINGS_SQL}) WHERE epoch_s IS NOT NULL GROUP BY ALL
"""

AQI_BY_HOUR_SQL = f"""
SELECT location, epoch_s - ((epoch_s % 3600) + 3600) % 3600 AS hour, list(aqi ORDER BY aqi) AS values
FROM ({SCORED_SQL}) WHERE NOT isnan(aqi) GROUP BY ALL
"""

SENSOR_CLOCK_SKEW_EXACT_SQL = """
WITH r AS (
  SELECT DISTINCT "partition", "offset", decode(value) AS j FROM bus_records
  WHERE topic = 'airquality_raw' AND value IS NOT NULL
), o AS (SELECT * FROM r WHERE json_valid(j) AND json_type(j) = 'OBJECT'),
s AS (
  SELECT json_extract_string(j, '$.tags.device_id') AS device_id,
         CAST(json_extract_string(j, '$.timestamp') AS DOUBLE)
           - CAST(json_extract_string(j, '$.fields.timestamp') AS DOUBLE) AS skew_s
  FROM o
  WHERE json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.fields') = 'OBJECT'
    AND NOT list_bool_or(list_transform(json_keys(j, '$.fields'),
        lambda k: coalesce(json_type(json_extract(j, '$.fields'), '$."' || k || '"'), 'NULL')
                  NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')))
)
SELECT device_id, count(*) AS records, max(skew_s) AS max_skew_s, avg(CAST(skew_s > 60 AS DOUBLE)) AS lagging_share
FROM s WHERE skew_s IS NOT NULL AND NOT isnan(skew_s) GROUP BY device_id
"""
