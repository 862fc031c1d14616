"""Reference SQL (DuckDB dialect) for the comparison of alert settings.

All policies walk the ticks together, one tick at a time.
"""

from airstream.plans.bus_sql import MINUTE_UPDATE_CHANGELOG_SQL

ALERT_POLICY_COMPARISON_SQL = f"""
WITH RECURSIVE
log AS MATERIALIZED ({MINUTE_UPDATE_CHANGELOG_SQL}),
policies AS (SELECT w::INT AS warn, g::INT AS gap FROM (SELECT unnest([80, 100, 120, 150]) AS w), (SELECT unnest([300, 900, 3600]) AS g)),
br AS MATERIALIZED (
  SELECT warn, batch_id, location FROM log, (SELECT DISTINCT warn FROM policies)
  WHERE aqi_avg > warn AND NOT isnan(aqi_avg) AND location IN (SELECT location FROM alert_areas)),
ticks AS MATERIALIZED (
  SELECT warn, gap, row_number() OVER (PARTITION BY warn, gap ORDER BY batch_id) AS i, batch_id, batch_id * 60 + 60 AS clock,
         (SELECT count(*) FROM br WHERE br.warn = p.warn AND br.batch_id = b.batch_id) AS n
  FROM (SELECT DISTINCT batch_id FROM log) b, policies p),
walk(warn, gap, i, batch_id, clock, last_clock, pending, since, sends, covered, first_b) AS (
  SELECT warn, gap, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, 0::BIGINT, NULL::BIGINT, false, 0::BIGINT, NULL::BIGINT FROM policies
  UNION ALL
  SELECT warn, gap, i, batch_id, clock, CASE WHEN due THEN clock ELSE last_clock END, CASE WHEN due THEN 0 ELSE total END,
         CASE WHEN NOT due THEN start END, due, total, start
  FROM (SELECT t.*, f.last_clock, f.pending + t.n AS total, coalesce(f.since, CASE WHEN t.n > 0 THEN t.batch_id END) AS start,
               f.pending + t.n > 0 AND (f.last_clock IS NULL OR t.clock - f.last_clock >= t.gap) AS due
        FROM walk f JOIN ticks t ON t.warn = f.warn AND t.gap = f.gap AND t.i = f.i + 1)),
sent AS MATERIALIZED (SELECT * FROM walk WHERE sends),
places AS (SELECT DISTINCT s.warn, s.gap, s.batch_id, br.location FROM sent s
           JOIN br ON br.warn = s.warn AND br.batch_id BETWEEN s.first_b AND s.batch_id)
SELECT warn, gap AS interval_s, (SELECT count(*) FROM br WHERE br.warn = p.warn) AS breaches,
       (SELECT count(*) FROM sent s WHERE s.warn = p.warn AND s.gap = p.gap) AS digests,
       (SELECT count(*) FROM places s WHERE s.warn = p.warn AND s.gap = p.gap) AS entries,
       (SELECT count(DISTINCT location) FROM places s WHERE s.warn = p.warn AND s.gap = p.gap) AS locations,
       (SELECT count(*) FROM br WHERE br.warn = p.warn)
         - (SELECT coalesce(sum(covered), 0) FROM sent s WHERE s.warn = p.warn AND s.gap = p.gap)::BIGINT AS unsent,
       (SELECT max(clock - (first_b * 60 + 60)) FROM sent s WHERE s.warn = p.warn AND s.gap = p.gap) AS max_wait_s
FROM policies p
"""
