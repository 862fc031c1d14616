"""Reference SQL (DuckDB dialect) for the bus-archive jobs.

Each constant states what one job returns, over the landed tables
registered as views under their own names. Tests run the job and the SQL
on the same data and compare.
"""

# Decoded readings: readings topic, each (partition, offset) once, envelope lifted.
DECODED_READINGS_SQL = """
WITH rec AS (
  SELECT DISTINCT "partition", "offset", "timestamp", decode(value) AS j
  FROM bus_records WHERE topic = 'airquality_raw' AND value IS NOT NULL
), obj AS (
  SELECT *, CASE WHEN json_valid(j) AND json_type(j) = 'OBJECT' THEN j END AS o FROM rec
), chk AS (
  SELECT *,
    json_type(o, '$.fields') = 'OBJECT' AND NOT list_bool_or(list_transform(json_keys(o, '$.fields'),
        lambda k: coalesce(json_type(json_extract(o, '$.fields'), '$."' || k || '"'), 'NULL')
             NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'))) AS fields_ok
  FROM obj
)
SELECT "partition", "offset", "timestamp",
  json_extract_string(o, '$.tags.device_id') AS device_id,
  json_extract_string(o, '$.tags.location') AS location,
  CASE WHEN json_type(o, '$.timestamp') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(o, '$.timestamp') AS BIGINT) END AS epoch_s,
  CASE WHEN fields_ok THEN CAST(json_extract_string(o, '$.fields."PM2.5"') AS DOUBLE) END AS pm2_5,
  CASE WHEN fields_ok THEN CAST(json_extract_string(o, '$.fields."PM10"') AS DOUBLE) END AS pm10,
  CASE WHEN fields_ok THEN CAST(json_extract_string(o, '$.fields."NO2"') AS DOUBLE) END AS no2,
  CASE WHEN fields_ok THEN CAST(json_extract_string(o, '$.fields."CO2"') AS DOUBLE) END AS co2,
  CASE WHEN fields_ok THEN CAST(json_extract_string(o, '$.fields."Temperature"') AS DOUBLE) END AS temperature,
  CASE WHEN fields_ok THEN CAST(json_extract_string(o, '$.fields."Humidity"') AS DOUBLE) END AS humidity
FROM chk
"""

DECODE_RECORDS_SQL = f"""
SELECT "partition", "offset", device_id, location, epoch_s, pm2_5, pm10, no2, co2, temperature, humidity
FROM ({DECODED_READINGS_SQL})
"""

# Scored readings: complete rows with the weighted index and floor minute.
SCORED_SQL = f"""
SELECT *, (pm2_5 * 0.4e0 + pm10 * 0.4e0) + no2 * 0.2e0 AS aqi, epoch_s - ((epoch_s % 60) + 60) % 60 AS minute
FROM ({DECODED_READINGS_SQL})
WHERE pm2_5 IS NOT NULL AND pm10 IS NOT NULL AND no2 IS NOT NULL AND epoch_s IS NOT NULL
"""

AQI_SCORES_SQL = f"""
SELECT "partition", "offset", location, epoch_s, minute, aqi FROM ({SCORED_SQL})
"""

MINUTE_AVERAGES_SQL = f"""
SELECT location, minute, avg(aqi) AS aqi_avg, avg(pm2_5) AS pm2_5_avg, avg(pm10) AS pm10_avg,
       avg(no2) AS no2_avg, avg(co2) AS co2_avg, avg(temperature) AS temperature_avg,
       avg(humidity) AS humidity_avg, count(*) AS sample_count
FROM ({SCORED_SQL}) GROUP BY location, minute
"""

BREACH_CANDIDATES_SQL = f"""
SELECT location, minute, aqi_avg AS aqi, CASE WHEN aqi_avg > 150 THEN 'danger' ELSE 'warning' END AS level
FROM ({MINUTE_AVERAGES_SQL}) m
WHERE aqi_avg > 100 AND NOT isnan(aqi_avg) AND location IN (SELECT location FROM alert_areas)
"""

SAMPLE_COUNT_HISTOGRAM_SQL = f"""
SELECT sample_count, count(*) AS groups FROM ({MINUTE_AVERAGES_SQL}) GROUP BY sample_count
"""

HOURLY_LOCATION_AQI_SQL = f"""
WITH s AS ({SCORED_SQL}), m AS ({MINUTE_AVERAGES_SQL})
SELECT h.location, h.hour, h.aqi_avg, mm.max_minute_aqi, mm.minutes, h.samples
FROM (SELECT location, epoch_s - ((epoch_s % 3600) + 3600) % 3600 AS hour, avg(aqi) AS aqi_avg, count(*) AS samples
      FROM s GROUP BY ALL) h
JOIN (SELECT location, minute - ((minute % 3600) + 3600) % 3600 AS hour,
             max(CASE WHEN NOT isnan(aqi_avg) THEN aqi_avg END) AS max_minute_aqi, count(*) AS minutes
      FROM m GROUP BY ALL) mm
  ON h.location IS NOT DISTINCT FROM mm.location AND h.hour = mm.hour
"""

MINUTE_POINTS_SQL = f"""
WITH s AS ({SCORED_SQL}),
g AS (
  SELECT location, minute, avg(aqi) AS aqi, avg(pm2_5) AS pm2_5, avg(pm10) AS pm10, avg(no2) AS no2,
         avg(co2) AS co2, avg(temperature) AS temperature, avg(humidity) AS humidity,
         max(("timestamp", "partition", "offset")) AS latest
  FROM s GROUP BY location, minute
), p AS (
  SELECT 'aqi_by_location' AS measurement,
         CASE WHEN location IS NULL OR location = '' THEN 'unknown' ELSE location END AS location,
         minute, aqi, coalesce(pm2_5, 0.0) AS pm2_5, coalesce(pm10, 0.0) AS pm10, coalesce(no2, 0.0) AS no2,
         coalesce(co2, 0.0) AS co2, coalesce(temperature, 0.0) AS temperature,
         coalesce(humidity, 0.0) AS humidity, latest
  FROM g
)
SELECT measurement, location, minute, aqi, pm2_5, pm10, no2, co2, temperature, humidity
FROM p QUALIFY row_number() OVER (PARTITION BY measurement, location, minute ORDER BY latest DESC) = 1
"""

DEDUPE_RECORDS_SQL = """
SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
       any_value("timestamp") AS "timestamp", any_value(timestampType) AS timestampType, count(*) AS copies
FROM bus_records GROUP BY topic, "partition", "offset"
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM bus_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS first_missing, nxt - 1 AS last_missing, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
"""

# Running means per replayed micro-batch (bus timestamp in [60b, 60b + 60)).
MINUTE_UPDATE_CHANGELOG_SQL = f"""
WITH s AS (SELECT *, CAST(floor(epoch_us("timestamp") / 60000000) AS BIGINT) AS batch_id FROM ({SCORED_SQL})),
b AS (
  SELECT location, minute, batch_id, sum(aqi) AS a_s, count(aqi) AS a_n, sum(pm2_5) AS p25_s, count(pm2_5) AS p25_n,
         sum(pm10) AS p10_s, count(pm10) AS p10_n, sum(no2) AS n_s, count(no2) AS n_n, sum(co2) AS c_s,
         count(co2) AS c_n, sum(temperature) AS t_s, count(temperature) AS t_n, sum(humidity) AS h_s,
         count(humidity) AS h_n, count(*) AS cnt
  FROM s GROUP BY ALL
), r AS (
  SELECT location, minute, batch_id,
    sum(a_s) OVER w AS a_s, sum(a_n) OVER w AS a_n, sum(p25_s) OVER w AS p25_s, sum(p25_n) OVER w AS p25_n,
    sum(p10_s) OVER w AS p10_s, sum(p10_n) OVER w AS p10_n, sum(n_s) OVER w AS n_s, sum(n_n) OVER w AS n_n,
    sum(c_s) OVER w AS c_s, sum(c_n) OVER w AS c_n, sum(t_s) OVER w AS t_s, sum(t_n) OVER w AS t_n,
    sum(h_s) OVER w AS h_s, sum(h_n) OVER w AS h_n, sum(cnt) OVER w AS cnt
  FROM b WINDOW w AS (PARTITION BY location, minute ORDER BY batch_id ROWS UNBOUNDED PRECEDING)
)
SELECT batch_id, location, minute, a_s / nullif(a_n, 0) AS aqi_avg, p25_s / nullif(p25_n, 0) AS pm2_5_avg,
       p10_s / nullif(p10_n, 0) AS pm10_avg, n_s / nullif(n_n, 0) AS no2_avg, c_s / nullif(c_n, 0) AS co2_avg,
       t_s / nullif(t_n, 0) AS temperature_avg, h_s / nullif(h_n, 0) AS humidity_avg, cnt AS sample_count
FROM r
"""

READINGS_QUARANTINE_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", value, decode(value) AS j FROM bus_records),
obj AS (SELECT *, CASE WHEN json_valid(j) AND json_type(j) = 'OBJECT' THEN j END AS o FROM rec),
chk AS (
  SELECT *,
    json_type(o, '$.fields') = 'OBJECT' AND NOT list_bool_or(list_transform(json_keys(o, '$.fields'),
        lambda k: coalesce(json_type(json_extract(o, '$.fields'), '$."' || k || '"'), 'NULL')
                  NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'))) AS fields_ok
  FROM obj
),
r AS (
  SELECT *,
    CASE WHEN topic <> 'airquality_raw' THEN 'other_topic'
         WHEN value IS NULL THEN 'tombstone'
         WHEN o IS NULL THEN 'bad_json'
         WHEN NOT coalesce(fields_ok, false) AND coalesce(json_type(o, '$.fields'), 'NULL') <> 'NULL' THEN 'bad_fields'
         WHEN NOT coalesce(fields_ok, false) OR json_extract_string(o, '$.fields."PM2.5"') IS NULL
              OR json_extract_string(o, '$.fields."PM10"') IS NULL
              OR json_extract_string(o, '$.fields."NO2"') IS NULL THEN 'no_pollutant'
         WHEN coalesce(json_type(o, '$.timestamp'), 'NULL') NOT IN ('BIGINT', 'UBIGINT') THEN 'no_time'
    END AS reason
  FROM chk
)
SELECT topic, "partition", "offset", reason,
       CASE WHEN reason IS NULL THEN json_extract_string(o, '$.tags.location') END AS location,
       CASE WHEN reason IS NULL THEN CAST(json_extract_string(o, '$.timestamp') AS BIGINT) END AS epoch_s,
       CASE WHEN reason IS NOT NULL THEN j END AS raw
FROM r
"""

DASHBOARD_FIVE_MINUTE_POINTS_SQL = f"""
SELECT location, minute - ((minute % 300) + 300) % 300 AS bucket, avg(aqi) AS aqi, avg(pm2_5) AS pm2_5,
       count(*) AS points
FROM ({MINUTE_POINTS_SQL}) GROUP BY ALL
"""

NONFINITE_READINGS_SQL = f"""
SELECT "partition", "offset", location, epoch_s,
       concat_ws(',', CASE WHEN NOT isfinite(pm2_5) THEN 'pm2_5' END, CASE WHEN NOT isfinite(pm10) THEN 'pm10' END,
                 CASE WHEN NOT isfinite(co2) THEN 'co2' END, CASE WHEN NOT isfinite(no2) THEN 'no2' END,
                 CASE WHEN NOT isfinite(temperature) THEN 'temperature' END,
                 CASE WHEN NOT isfinite(humidity) THEN 'humidity' END) AS bad
FROM ({DECODED_READINGS_SQL})
WHERE NOT isfinite(pm2_5) OR NOT isfinite(pm10) OR NOT isfinite(co2) OR NOT isfinite(no2)
   OR NOT isfinite(temperature) OR NOT isfinite(humidity)
"""

PARTITION_ARRIVAL_SUMMARY_SQL = """
WITH o AS (SELECT topic, "partition", "offset", min("timestamp") AS ts FROM bus_records GROUP BY ALL),
p AS (SELECT *, lag(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM o)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min(ts) AS first_arrival, max(ts) AS last_arrival, count(*) FILTER (WHERE ts < prev) AS out_of_order
FROM p GROUP BY ALL
"""

SITE_NAME_DRIFT_SQL = f"""
WITH rep AS (SELECT DISTINCT location FROM ({DECODED_READINGS_SQL}) WHERE location IS NOT NULL),
s AS (SELECT unit_id, location FROM sensor_sites WHERE location NOT IN (SELECT location FROM rep))
SELECT s.unit_id, s.location AS site_location, rep.location AS reporting_location
FROM s JOIN rep ON lower(regexp_replace(s.location, '^\\s+|\\s+$', '', 'g'))
                 = lower(regexp_replace(rep.location, '^\\s+|\\s+$', '', 'g'))
"""

COMPACT_POINTS_STORE_SQL = f"""
SELECT *, strftime(to_timestamp(minute), '%Y-%m-%d') AS day FROM ({MINUTE_POINTS_SQL})
"""

SCAN_RECORDS_STREAM_SQL = """
SELECT DISTINCT "partition", "offset", "timestamp", decode(value) AS json FROM bus_records WHERE topic = 'airquality_raw'
"""
