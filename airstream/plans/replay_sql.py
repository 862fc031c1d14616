"""Reference SQL (DuckDB dialect) for the micro-batch replay and digests.

The throttle is stated as a recursive CTE that walks the ticks one by one,
independently of the job's joins.
"""

from airstream.plans.bus_sql import MINUTE_POINTS_SQL, MINUTE_UPDATE_CHANGELOG_SQL, SCORED_SQL

BATCHED_SQL = f"""
SELECT *, CAST(floor(epoch_us("timestamp") / 60000000) AS BIGINT) AS batch_id FROM ({SCORED_SQL})
"""

MINUTE_REPORT_TOP20_SQL = f"""
SELECT batch_id, CAST(position AS INT) AS position, strftime(to_timestamp(minute), '%Y-%m-%d %H:%M:%S') AS time_str,
       location, co2_avg AS co2, humidity_avg AS humidity, no2_avg AS no2, pm2_5_avg AS pm2_5, pm10_avg AS pm10,
       temperature_avg AS temperature, aqi_avg
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY aqi_avg DESC, location ASC NULLS LAST, minute)
             AS position FROM ({MINUTE_UPDATE_CHANGELOG_SQL}))
WHERE position <= 20
"""

BATCH_POINT_COUNTS_SQL = f"""
SELECT batch_id, count(*) AS points FROM ({MINUTE_UPDATE_CHANGELOG_SQL}) GROUP BY batch_id
"""

BREACH_BUFFER_LOG_SQL = f"""
SELECT batch_id, location, minute, aqi_avg AS aqi, CASE WHEN aqi_avg > 150 THEN 'danger' ELSE 'warning' END AS level
FROM ({MINUTE_UPDATE_CHANGELOG_SQL})
WHERE aqi_avg > 100 AND NOT isnan(aqi_avg) AND location IN (SELECT location FROM alert_areas)
"""

EMPTY_BATCH_TICKS_SQL = f"""
WITH b AS (SELECT CAST(floor(epoch_us("timestamp") / 60000000) AS BIGINT) AS batch_id FROM bus_records
           WHERE topic = 'airquality_raw'),
span AS (SELECT unnest(range(min(batch_id), max(batch_id) + 1)) AS batch_id FROM b),
c AS (SELECT batch_id, count(*) AS n FROM ({MINUTE_UPDATE_CHANGELOG_SQL}) GROUP BY batch_id)
SELECT span.batch_id, coalesce(c.n, 0) AS updated_rows, coalesce(c.n, 0) = 0 AS skipped
FROM span LEFT JOIN c ON span.batch_id = c.batch_id
"""

_LATE_SQL = f"""
WITH s AS ({BATCHED_SQL}),
mx AS (SELECT batch_id, max(epoch_s) AS m FROM s GROUP BY batch_id),
wm AS (SELECT b.batch_id, (SELECT max(m) FROM mx p WHERE p.batch_id < b.batch_id) - 600 AS watermark FROM mx b)
SELECT s.*, wm.watermark, coalesce(s.epoch_s < wm.watermark, false) AS is_late FROM s JOIN wm USING (batch_id)
"""

WATERMARKED_MINUTE_AVERAGES_SQL = f"""
SELECT location, minute, avg(aqi) AS aqi_avg, avg(pm2_5) AS pm2_5_avg, avg(pm10) AS pm10_avg, avg(no2) AS no2_avg,
       avg(co2) AS co2_avg, avg(temperature) AS temperature_avg, avg(humidity) AS humidity_avg, count(*) AS sample_count
FROM ({_LATE_SQL}) WHERE NOT is_late GROUP BY location, minute
"""

WATERMARK_DROPPED_ROWS_SQL = f"""
SELECT "partition", "offset", batch_id, location, epoch_s, watermark,
       CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT) - epoch_s AS lateness_s
FROM ({_LATE_SQL}) WHERE is_late
"""

UPSERT_POINTS_CHANGELOG_SQL = f"""
WITH s AS ({BATCHED_SQL}),
g AS (SELECT location, minute, batch_id, max(("timestamp", "partition", "offset")) AS latest FROM s GROUP BY ALL),
c AS (SELECT l.*, g.latest FROM ({MINUTE_UPDATE_CHANGELOG_SQL}) l
      JOIN g ON l.location IS NOT DISTINCT FROM g.location AND l.minute = g.minute AND l.batch_id = g.batch_id),
p AS (SELECT 'aqi_by_location' AS measurement,
             CASE WHEN location IS NULL OR location = '' THEN 'unknown' ELSE location END AS location, minute,
             aqi_avg AS aqi, coalesce(pm2_5_avg, 0.0) AS pm2_5, coalesce(pm10_avg, 0.0) AS pm10,
             coalesce(no2_avg, 0.0) AS no2, coalesce(co2_avg, 0.0) AS co2,
             coalesce(temperature_avg, 0.0) AS temperature, coalesce(humidity_avg, 0.0) AS humidity,
             batch_id, latest FROM c)
SELECT measurement, location, minute, aqi, pm2_5, pm10, no2, co2, temperature, humidity, batch_id AS last_batch_id
FROM p QUALIFY row_number() OVER (PARTITION BY measurement, location, minute ORDER BY batch_id DESC, latest DESC) = 1
"""


def throttle_sql(fail_mod: int | None = None, interval_s: int = 900) -> str:
    """Attempts of the digest throttle, walked tick by tick with a recursive CTE."""
    fails = f"(t.batch_id % {int(fail_mod)} = 0)" if fail_mod else "false"
    pend = "(f.pending + t.n)"
    due = f"({pend} > 0 AND (f.last_clock IS NULL OR t.clock - f.last_clock >= {int(interval_s)}))"
    ok = f"({due} AND NOT {fails})"
    first = "(CASE WHEN f.pending = 0 AND t.n > 0 THEN t.batch_id ELSE f.first_b END)"
    return f"""
WITH RECURSIVE
log AS MATERIALIZED ({MINUTE_UPDATE_CHANGELOG_SQL}),
br AS MATERIALIZED ({BREACH_BUFFER_LOG_SQL}),
ticks AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY b.batch_id) AS i, b.batch_id, b.batch_id * 60 + 60 AS clock,
         coalesce(n.n, 0) AS n
  FROM (SELECT DISTINCT batch_id FROM log) b
  LEFT JOIN (SELECT batch_id, count(*) AS n FROM br GROUP BY batch_id) n ON b.batch_id = n.batch_id
),
walk(i, batch_id, clock, last_clock, pending, first_b, attempted, delivered, breaches, att_first, delivered_n) AS (
  SELECT 0, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, 0::BIGINT, NULL::BIGINT, false, false, 0::BIGINT,
         NULL::BIGINT, 0::BIGINT
  UNION ALL
  SELECT t.i, t.batch_id, t.clock,
         CASE WHEN {ok} THEN t.clock ELSE f.last_clock END,
         CASE WHEN {ok} THEN 0 ELSE {pend} END,
         CASE WHEN {ok} THEN NULL ELSE {first} END,
         {due}, {ok}, {pend}, {first},
         f.delivered_n + CASE WHEN {ok} THEN 1 ELSE 0 END
  FROM walk f JOIN ticks t ON t.i = f.i + 1
)
SELECT row_number() OVER (ORDER BY batch_id) AS attempt_id, batch_id, clock AS sent_s, delivered, breaches,
       CASE WHEN delivered THEN delivered_n END AS digest_id, att_first AS first_batch_id
FROM walk WHERE attempted
"""


DIGEST_THROTTLE_SCHEDULE_SQL = f"""
SELECT digest_id, batch_id, sent_s, first_batch_id, breaches FROM ({throttle_sql()}) WHERE delivered
"""

DIGEST_RETRY_LEDGER_SQL = f"""
SELECT attempt_id, batch_id, sent_s, delivered, breaches, digest_id FROM ({throttle_sql(5)})
"""

LATEST_BREACH_PER_LOCATION_SQL = f"""
WITH s AS ({DIGEST_THROTTLE_SCHEDULE_SQL}),
spans AS (SELECT digest_id, batch_id AS hi, coalesce(lag(batch_id) OVER (ORDER BY digest_id), -1) AS lo FROM s),
cov AS (SELECT spans.digest_id, br.* FROM ({BREACH_BUFFER_LOG_SQL}) br
        JOIN spans ON br.batch_id > spans.lo AND br.batch_id <= spans.hi)
SELECT digest_id, location, batch_id, minute, aqi, level FROM cov
QUALIFY row_number() OVER (PARTITION BY digest_id, location ORDER BY batch_id DESC, minute DESC) = 1
"""

DIGEST_COUNTS_SQL = f"""
SELECT digest_id, count(*) AS location_count, count(*) FILTER (WHERE level = 'danger') AS danger_count,
       count(*) FILTER (WHERE level = 'warning') AS warning_count
FROM ({LATEST_BREACH_PER_LOCATION_SQL}) GROUP BY digest_id
"""

DIGEST_ENTRIES_SQL = f"""
WITH s AS ({DIGEST_THROTTLE_SCHEDULE_SQL}),
spans AS (SELECT digest_id, batch_id AS hi, coalesce(lag(batch_id) OVER (ORDER BY digest_id), -1) AS lo FROM s),
cov AS (SELECT spans.digest_id, br.* FROM ({BREACH_BUFFER_LOG_SQL}) br
        JOIN spans ON br.batch_id > spans.lo AND br.batch_id <= spans.hi),
firsts AS (SELECT digest_id, location, min(batch_id) AS first_batch FROM cov GROUP BY ALL),
latest AS (SELECT * FROM cov QUALIFY row_number() OVER (PARTITION BY digest_id, location
                                                        ORDER BY batch_id DESC, minute DESC) = 1)
SELECT l.digest_id,
       CAST(row_number() OVER (PARTITION BY l.digest_id ORDER BY f.first_batch, l.location) AS INT) AS position,
       l.location, l.aqi, l.level,
       '<tr style="background:' || CASE WHEN l.level = 'danger' THEN '#ff6666' ELSE '#ffcc80' END
         || ';"><td style="padding:8px">'
         || replace(replace(replace(replace(replace(l.location, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
                            '"', '&quot;'), '''''', '&#x27;')
         || '</td><td style="padding:8px">' || printf('%.1f', l.aqi) || '</td><td style="padding:8px">'
         || l.level || '</td></tr>' AS row_html
FROM latest l JOIN firsts f ON l.digest_id = f.digest_id AND l.location = f.location
"""

POINTS_RETENTION_SQL = f"""
WITH p AS ({MINUTE_POINTS_SQL}),
c AS (SELECT *, minute - ((minute % 3600) + 3600) % 3600 AS hour, max(minute) OVER () - 7200 AS edge FROM p),
o AS (SELECT *, minute < edge - ((edge % 3600) + 3600) % 3600 AS old FROM c)
SELECT measurement, location, minute AS time, 'minute' AS resolution, 1 AS points, aqi, pm2_5, pm10, no2, co2, temperature, humidity
FROM o WHERE NOT old
UNION ALL
SELECT measurement, location, hour, 'hour', count(*), avg(aqi), avg(pm2_5), avg(pm10), avg(no2), avg(co2), avg(temperature), avg(humidity)
FROM o WHERE old GROUP BY measurement, location, hour
"""

MONITOR_START_POSITION_SQL = f"""
WITH f AS (SELECT "partition" AS p, min("offset") AS first_offset FROM bus_records
           WHERE topic = 'airquality_raw' AND "timestamp" >= make_timestamptz(1740988800000000) GROUP BY ALL)
SELECT location, minute, avg(aqi) AS aqi_avg, avg(pm2_5) AS pm2_5_avg, avg(pm10) AS pm10_avg, avg(no2) AS no2_avg, avg(co2) AS co2_avg,
       avg(temperature) AS temperature_avg, avg(humidity) AS humidity_avg, count(*) AS sample_count
FROM ({SCORED_SQL}) JOIN f ON "partition" = p AND "offset" >= first_offset GROUP BY location, minute
"""
