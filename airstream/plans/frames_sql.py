"""Reference SQL (DuckDB dialect) for the frame and message jobs."""

DEVICE_TOPIC_NAMES_SQL = """
SELECT unit_id, location, 'sensor_' || location AS device_id, 'airquality/sensor/' || location AS topic
FROM sensor_sites
"""

FILTER_SENSOR_TOPICS_SQL = """
SELECT topic, payload, received_s FROM sensor_messages
WHERE starts_with(topic, 'airquality/sensor/') AND strpos(substr(topic, 19), '/') = 0
"""

FRAME_REJECT_SUMMARY_SQL = """
WITH f AS (
  SELECT unit_id,
    CASE WHEN is_error THEN 'error'
         WHEN registers IS NULL OR len(registers) = 0 THEN 'no_registers'
         WHEN len(registers) < 12 THEN 'short'
         WHEN list_bool_or(list_transform(registers[1:12], lambda w: w IS NULL OR w < 0 OR w > 65535)) THEN 'out_of_range'
         WHEN unit_id NOT IN (SELECT unit_id FROM sensor_sites) THEN 'unknown_unit'
         ELSE 'ok' END AS reason
  FROM register_frames
)
SELECT reason, count(*) AS frames, count(DISTINCT unit_id) AS units FROM f GROUP BY reason
"""


def _f32(hi: str, lo: str) -> str:
    """DuckDB expression: float32 with bits hi*65536+lo, NULL when a word is outside 0..65535."""
    m = f"(({hi} & 127) * 65536 + {lo})"
    e = f"(({hi} >> 7) & 255)"
    sign = f"(CASE WHEN ({hi} >> 15) = 1 THEN -1.0 ELSE 1.0 END)"
    return (f"(CASE WHEN {hi} IS NULL OR {lo} IS NULL OR {hi} NOT BETWEEN 0 AND 65535 OR {lo} NOT BETWEEN 0 AND 65535 "
            f"THEN NULL WHEN {e} = 255 THEN (CASE WHEN {m} = 0 THEN {sign} * 'inf'::DOUBLE ELSE 'nan'::DOUBLE END) "
            f"WHEN {e} = 0 THEN {sign} * {m} * pow(2.0, -149) "
            f"ELSE {sign} * ({m} + 8388608) * pow(2.0, {e} - 150) END)")


_NAMES = ["pm2_5", "pm10", "co2", "no2", "temperature", "humidity"]
_VALUES = ",\n  ".join(f"round_even({_f32(f'registers[{2 * i + 1}]', f'registers[{2 * i + 2}]')}, 2) AS {n}"
                       for i, n in enumerate(_NAMES))

DECODE_REGISTER_FLOATS_SQL = f"""
SELECT unit_id, polled_s, pm2_5, pm10, no2, co2, temperature, humidity FROM (
  SELECT unit_id, polled_s,
  {_VALUES}
  FROM register_frames WHERE NOT is_error AND len(registers) >= 12)
"""

FRAMES_TO_READINGS_SQL = f"""
SELECT d.unit_id, 'sensor_' || s.location AS device_id, s.location, d.polled_s AS epoch_s,
       pm2_5, pm10, no2, co2, temperature, humidity
FROM ({DECODE_REGISTER_FLOATS_SQL}) d JOIN sensor_sites s ON d.unit_id = s.unit_id
WHERE pm2_5 IS NOT NULL AND pm10 IS NOT NULL AND no2 IS NOT NULL AND co2 IS NOT NULL
  AND temperature IS NOT NULL AND humidity IS NOT NULL
"""

SENSOR_POLL_HEALTH_SQL = f"""
WITH f AS (
  SELECT unit_id, polled_s, is_error,
    NOT is_error AND (registers IS NULL OR len(registers) < 12
      OR list_bool_or(list_transform(registers[1:12], lambda w: w IS NULL OR w < 0 OR w > 65535))
      OR list_bool_or(list_transform(range(6), lambda k: ((registers[2 * k + 1] >> 7) & 255) = 255))) AS bad
  FROM register_frames
)
SELECT unit_id, polled_s - polled_s % 3600 AS hour, count(*) AS polls, count(*) FILTER (WHERE is_error) AS errors,
       count(*) FILTER (WHERE bad) AS unusable, count(*) - count(*) FILTER (WHERE is_error) - count(*) FILTER (WHERE bad)
       AS usable, unit_id IN (SELECT unit_id FROM sensor_sites) AS known
FROM f GROUP BY ALL
"""

UNIT_UPTIME_SQL = """
WITH span AS (SELECT min(polled_s) AS t0, max(polled_s) AS t1 FROM register_frames),
f AS (
  SELECT unit_id, polled_s // 60 AS slot,
    coalesce(NOT is_error AND NOT (registers IS NULL OR len(registers) < 12
      OR list_bool_or(list_transform(registers[1:12], lambda w: w IS NULL OR w < 0 OR w > 65535))
      OR list_bool_or(list_transform(range(6), lambda k: ((registers[2 * k + 1] >> 7) & 255) = 255))), false) AS ok
  FROM register_frames WHERE unit_id IN (SELECT unit_id FROM sensor_sites)
),
s AS (SELECT unit_id, slot, bool_or(ok) AS ok FROM f GROUP BY ALL),
d AS (SELECT unit_id, slot * 60 - (slot * 60) % 86400 AS day_s, count(*) AS polled,
             count(*) FILTER (WHERE ok) AS usable FROM s GROUP BY ALL),
g AS (SELECT unit_id, location, unnest(range(t0 - t0 % 86400, t1 - t1 % 86400 + 1, 86400)) AS day_s, t0, t1
      FROM sensor_sites, span),
e AS (SELECT g.*, least(day_s // 60 + 1439, t1 // 60) - greatest(day_s // 60, t0 // 60) + 1 AS expected_polls,
             coalesce(polled, 0) AS polled_slots, coalesce(usable, 0) AS usable_slots
      FROM g LEFT JOIN d USING (unit_id, day_s))
SELECT unit_id, location, strftime(to_timestamp(day_s), '%Y-%m-%d') AS day, expected_polls, polled_slots,
       usable_slots, usable_slots / expected_polls AS uptime
FROM e
"""

SENSOR_STUCK_VALUES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({DECODE_REGISTER_FLOATS_SQL})
           WHERE pm2_5 IS NOT NULL AND pm10 IS NOT NULL AND no2 IS NOT NULL AND co2 IS NOT NULL
             AND temperature IS NOT NULL AND humidity IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY polled_s, pm2_5, pm10, no2, co2, temperature, humidity)
      AS rn FROM d),
c AS (SELECT *, CASE WHEN (pm2_5, pm10, no2, co2, temperature, humidity) IS NOT DISTINCT FROM
                          lag((pm2_5, pm10, no2, co2, temperature, humidity)) OVER (PARTITION BY unit_id ORDER BY rn)
                     THEN 0 ELSE 1 END AS brk FROM o),
r AS (SELECT *, sum(brk) OVER (PARTITION BY unit_id ORDER BY rn) AS run FROM c)
SELECT unit_id, min(polled_s) AS run_start, max(polled_s) AS run_end, count(*) AS frames,
       bool_and(pm2_5 = 0 AND pm10 = 0 AND no2 = 0 AND co2 = 0 AND temperature = 0 AND humidity = 0) AS all_zero
FROM r GROUP BY unit_id, run HAVING count(*) >= 3
"""

_MEMBER_NUM = """CASE WHEN json_type(payload, '$."{k}"') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  THEN CAST(json_extract_string(payload, '$."{k}"') AS DOUBLE) END"""

PARSE_SENSOR_MESSAGES_SQL = """
WITH m AS (SELECT topic, received_s, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END
           AS payload FROM sensor_messages)
SELECT topic, received_s, split_part(topic, '/', -1) AS topic_location,
  CASE WHEN json_type(payload, '$.device_id') = 'VARCHAR' THEN json_extract_string(payload, '$.device_id') END
    AS device_id,
  CASE WHEN json_type(payload, '$.location') = 'VARCHAR' THEN json_extract_string(payload, '$.location') END
    AS location,
  CASE WHEN json_type(payload, '$.timestamp') IN ('BIGINT', 'UBIGINT')
    THEN TRY_CAST(json_extract_string(payload, '$.timestamp') AS BIGINT) END AS epoch_s,
""" + ",\n".join(_MEMBER_NUM.format(k=k) + f" AS {c}" for k, c in [
    ("PM2.5", "pm2_5"), ("PM10", "pm10"), ("NO2", "no2"), ("CO2", "co2"), ("Temperature", "temperature"),
    ("Humidity", "humidity")]) + "\nFROM m"

DEVICE_LOCATION_MISMATCH_SQL = f"""
SELECT location, device_id, topic_location, count(*) AS messages FROM ({PARSE_SENSOR_MESSAGES_SQL})
WHERE location IS NOT NULL AND device_id IS NOT NULL
  AND NOT ((device_id = 'sensor_' || location
            OR (starts_with(device_id, 'sensor_' || location || '_')
                AND regexp_full_match(substr(device_id, length(location) + 9), '[0-9]+')))
           AND topic_location = location)
GROUP BY ALL
"""

FEED_DUPLICATE_PAIRS_SQL = f"""
SELECT topic, device_id, pm2_5, pm10, no2, co2, temperature, humidity, count(*) AS copies,
       min(epoch_s) AS min_epoch_s, max(epoch_s) AS max_epoch_s
FROM ({PARSE_SENSOR_MESSAGES_SQL})
WHERE pm2_5 IS NOT NULL AND pm10 IS NOT NULL AND no2 IS NOT NULL AND co2 IS NOT NULL AND temperature IS NOT NULL
  AND humidity IS NOT NULL AND epoch_s IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

BRIDGE_DROP_REASONS_SQL = f"""
WITH m AS (SELECT topic, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
           FROM sensor_messages),
r AS (SELECT CASE
  WHEN NOT ({FILTER_SENSOR_TOPICS_SQL.split('WHERE', 1)[1].strip()}) THEN 'topic'
  WHEN p IS NULL THEN 'bad_json'
  WHEN coalesce(json_type(p, '$.location'), 'NULL') <> 'VARCHAR' THEN 'no_location'
  WHEN list_bool_or(list_transform(['PM2.5', 'PM10', 'CO2', 'NO2', 'Temperature', 'Humidity'],
         lambda k: json_type(p, '$."' || k || '"') IS NOT NULL
                   AND json_type(p, '$."' || k || '"') NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT'))) THEN 'non_numeric'
  WHEN json_type(p, '$."PM2.5"') IS NULL OR json_type(p, '$."PM10"') IS NULL OR json_type(p, '$."NO2"') IS NULL
    THEN 'missing_measure'
  ELSE 'ok' END AS reason FROM m)
SELECT reason, count(*) AS messages FROM r GROUP BY reason
"""

MESSAGES_BY_LOCATION_SQL = f"""
SELECT split_part(topic, '/', -1) AS topic_location, topic, payload, received_s FROM ({FILTER_SENSOR_TOPICS_SQL})
"""

FRAMES_TO_MINUTES_SQL = f"""
WITH m AS (
  SELECT received_s, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS payload
  FROM ({FILTER_SENSOR_TOPICS_SQL})
), bridged AS (
  SELECT CASE WHEN json_type(payload, '$.location') = 'VARCHAR' THEN json_extract_string(payload, '$.location') END
           AS location,
""" + ",\n".join("    " + _MEMBER_NUM.format(k=k) + f" AS {c}" for k, c in [
    ("PM2.5", "pm2_5"), ("PM10", "pm10"), ("NO2", "no2"), ("CO2", "co2"), ("Temperature", "temperature"),
    ("Humidity", "humidity")]) + f""",
    received_s AS epoch_s
  FROM m WHERE payload IS NOT NULL
), both_feeds AS (
  SELECT * FROM bridged
  UNION ALL
  SELECT location, pm2_5, pm10, no2, co2, temperature, humidity, epoch_s FROM ({FRAMES_TO_READINGS_SQL})
), s AS (
  SELECT *, (pm2_5 * 0.4e0 + pm10 * 0.4e0) + no2 * 0.2e0 AS aqi, epoch_s - ((epoch_s % 60) + 60) % 60 AS minute
  FROM both_feeds WHERE pm2_5 IS NOT NULL AND pm10 IS NOT NULL AND no2 IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT location, minute, avg(aqi) AS aqi_avg, avg(pm2_5) AS pm2_5_avg, avg(pm10) AS pm10_avg, avg(no2) AS no2_avg,
       avg(co2) AS co2_avg, avg(temperature) AS temperature_avg, avg(humidity) AS humidity_avg, count(*) AS sample_count
FROM s GROUP BY location, minute
"""

STREAM_DEDUPE_MESSAGES_SQL = """
SELECT topic, payload, min(received_s) AS first_received_s, count(*) AS copies FROM sensor_messages GROUP BY ALL
"""

SINGLE_COUNT_MINUTES_SQL = f"""
WITH m AS (SELECT *, 0.4 * pm2_5 + 0.4 * pm10 + 0.2 * no2 AS aqi FROM ({PARSE_SENSOR_MESSAGES_SQL})
           WHERE regexp_full_match(topic, 'airquality/sensor/[^/]*') AND pm2_5 IS NOT NULL AND pm10 IS NOT NULL AND no2 IS NOT NULL
             AND epoch_s IS NOT NULL),
g AS (SELECT *, epoch_s - lag(epoch_s) OVER w <= 5 AS copy FROM m
      WINDOW w AS (PARTITION BY topic, device_id, location, pm2_5, pm10, no2, co2, temperature, humidity ORDER BY epoch_s)),
r AS (SELECT *, max(CASE WHEN copy THEN NULL ELSE epoch_s END) OVER w AS start_s FROM g
      WINDOW w AS (PARTITION BY topic, device_id, location, pm2_5, pm10, no2, co2, temperature, humidity ORDER BY epoch_s))
SELECT location, start_s - ((start_s % 60) + 60) % 60 AS minute, count(*) FILTER (WHERE copy IS NOT TRUE) AS readings, count(*) AS messages,
       avg(aqi) FILTER (WHERE copy IS NOT TRUE) AS aqi_avg, avg(aqi) AS message_aqi_avg
FROM r GROUP BY ALL
"""
