"""DuckDB statements that say what the device and file jobs return."""

from __future__ import annotations

from sensorlake.plans.readings_sql import _CLEAN, _TRANSFORM, _local, _num, _utc
from sensorlake.plans.store_sql import _LISTED, LEDGER_CURRENT_SQL

_WALL = """(CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
     THEN try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S') END)"""
_ISO = "'%Y-%m-%dT%H:%M:%S'"
_TIMED = f"timed AS (SELECT *, {_WALL} AS ts FROM processed_readings), valid AS (SELECT * FROM timed WHERE ts IS NOT NULL)"
_HOURLY = f"""{_TIMED},
hourly AS (SELECT sensor_id, reading_type, date_trunc('hour', ts) AS h, avg(calibrated_value) AS v, count(*) AS n
           FROM valid GROUP BY ALL)"""
_FILE_DAY = r"""try_strptime(replace(regexp_extract(source_file,
     '(?i)(^|[^0-9])([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})\.parquet$', 2), '-', ''), '%Y%m%d')::DATE"""

SENSOR_OUTAGES_SQL = f"""
WITH {_TIMED},
steps AS (SELECT sensor_id, ts, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS after FROM valid)
SELECT sensor_id, strftime(ts, {_ISO}) AS last_seen, strftime(after, {_ISO}) AS next_seen,
       (date_diff('hour', date_trunc('hour', ts), date_trunc('hour', after)) - 1)::BIGINT AS hours
FROM steps WHERE date_diff('hour', date_trunc('hour', ts), date_trunc('hour', after)) > 1
"""

STATION_DRIFT_SQL = f"""
WITH {_HOURLY}
SELECT a.sensor_id, a.reading_type, count(*) AS shared_hours, median(a.v - b.v) AS median_difference
FROM hourly a JOIN hourly b ON a.reading_type = b.reading_type AND a.h = b.h
WHERE b.sensor_id = 'WXSTN-01' AND a.sensor_id <> 'WXSTN-01' GROUP BY ALL
"""

HOURLY_SERIES_SQL = f"""
WITH {_HOURLY},
spans AS (SELECT *, lead(h) OVER w AS h2, lead(v) OVER w AS v2 FROM hourly
          WINDOW w AS (PARTITION BY sensor_id, reading_type ORDER BY h)),
filled AS (SELECT *, date_diff('hour', h, h2) AS steps FROM spans WHERE date_diff('hour', h, h2) BETWEEN 2 AND 7)
SELECT sensor_id, reading_type, strftime(h, {_ISO}) AS hour, v AS value, n AS readings FROM hourly
UNION ALL
SELECT sensor_id, reading_type, strftime(h + to_hours(k), {_ISO}), v + (v2 - v) * k / steps, 0
FROM filled, range(1, 7) t(k) WHERE k < steps
"""

_WEATHER = lambda kind: f"""(SELECT ts, avg(calibrated_value) AS v FROM valid
     WHERE sensor_id = 'WXSTN-01' AND reading_type = '{kind}' GROUP BY ts)"""

ATTACH_WEATHER_SQL = f"""
WITH {_TIMED}
SELECT f.source_file, f.sensor_id, f.timestamp, f.reading_type, f.calibrated_value,
       CASE WHEN f.ts - t.ts <= INTERVAL 60 MINUTE THEN t.v END AS weather_temperature,
       CASE WHEN f.ts - h.ts <= INTERVAL 60 MINUTE THEN h.v END AS weather_humidity
FROM valid f ASOF LEFT JOIN {_WEATHER("temperature")} t ON f.ts >= t.ts
             ASOF LEFT JOIN {_WEATHER("humidity")} h ON f.ts >= h.ts
WHERE f.sensor_id <> 'WXSTN-01'
"""

#: For ``as_of`` 2024-04-09, 30 days and a low level of 10 percent.
BATTERY_FORECAST_SQL = """
WITH daily AS (SELECT sensor_id, date - DATE '2024-04-09' AS x, avg(battery_level) AS y FROM processed_readings
               WHERE battery_level IS NOT NULL AND date BETWEEN DATE '2024-03-11' AND DATE '2024-04-09' GROUP BY ALL),
lines AS (SELECT sensor_id, count(*) AS dates, regr_intercept(y, x) AS level, regr_slope(y, x) AS change_per_day
          FROM daily GROUP BY sensor_id HAVING count(*) > 1)
SELECT *, CASE WHEN level <= 10 + 1e-9 THEN 0 WHEN change_per_day < -1e-9 THEN (10 - level) / change_per_day END AS days_left
FROM lines
"""

LATE_READINGS_SQL = f"""
WITH {_CLEAN},
dated AS (SELECT source_file, {_FILE_DAY} AS file_day, ({_local("timestamp")})::DATE AS day FROM complete)
SELECT source_file, file_day, (file_day - day)::INT AS days_late, count(*) AS readings
FROM dated WHERE day < file_day GROUP BY ALL
"""

REPEATED_NEXT_DAY_SQL = f"""
WITH {_CLEAN},
dated AS (SELECT *, {_FILE_DAY} AS file_day FROM complete),
sizes AS (SELECT source_file, count(*) AS n FROM dated GROUP BY ALL)
SELECT a.source_file, b.source_file AS next_file, count(*) AS repeated, any_value(s.n) AS next_readings
FROM dated a JOIN dated b ON b.file_day = a.file_day + 1 AND a.sensor_id = b.sensor_id AND a.timestamp = b.timestamp
     AND a.reading_type = b.reading_type AND a.value = b.value AND a.battery_level IS NOT DISTINCT FROM b.battery_level
     AND a.firmware IS NOT DISTINCT FROM b.firmware
JOIN sizes s ON s.source_file = b.source_file GROUP BY ALL
"""

CONSOLIDATED_SQL = f"""
WITH versions AS (
  SELECT r.source_file, sensor_id, reading_type, strftime({_local("timestamp")}, {_ISO}) AS timestamp,
         {_num("value")} AS value, {_num("battery_level")} AS battery_level, l.modified_at
  FROM sensor_readings r LEFT JOIN landing_files l ON l.filename = r.source_file
  WHERE sensor_id IS NOT NULL AND reading_type IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, reading_type, timestamp ORDER BY modified_at DESC NULLS LAST,
                               source_file DESC, value DESC, battery_level DESC NULLS LAST) AS k,
         count(DISTINCT source_file) OVER p AS files, min(value) OVER p <> max(value) OVER p AS conflicting
  FROM versions WHERE timestamp IS NOT NULL AND value IS NOT NULL
  WINDOW p AS (PARTITION BY sensor_id, reading_type, timestamp))
SELECT sensor_id, reading_type, timestamp, value, battery_level, source_file, files, conflicting FROM ranked WHERE k = 1
"""

RECONCILED_FILES_SQL = f"""
WITH {_LISTED}, state AS ({LEDGER_CURRENT_SQL}),
raw AS (SELECT source_file AS filename, count(*) AS n FROM sensor_readings GROUP BY 1),
held AS (SELECT source_file AS filename, count(*) AS n, count(DISTINCT date) AS d FROM processed_readings GROUP BY 1),
names AS (SELECT filename FROM listed UNION SELECT filename FROM ingestion_ledger UNION SELECT filename FROM raw
          UNION SELECT filename FROM held)
SELECT filename, listed.filename IS NOT NULL AS listed, state.success AS ingested, state.n_records,
       coalesce(raw.n, 0) AS raw_rows, coalesce(held.n, 0) AS stored_rows, coalesce(held.d, 0) AS stored_dates
FROM names LEFT JOIN listed USING (filename) LEFT JOIN state USING (filename) LEFT JOIN raw USING (filename)
     LEFT JOIN held USING (filename)
"""

QUARANTINED_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, sensor_id, timestamp, reading_type, value, battery_level, firmware) AS copy,
         {_num("value")} AS number, {_utc("timestamp")} AS utc,
         copy = 1 AND sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL AS fit
  FROM sensor_readings),
scored AS (SELECT *, avg(number) FILTER (WHERE fit) OVER s AS m, stddev_pop(number) FILTER (WHERE fit) OVER s AS sd
           FROM numbered WINDOW s AS (PARTITION BY source_file, sensor_id, reading_type)),
judged AS (SELECT *, CASE WHEN copy > 1 THEN 'repeat' WHEN NOT fit OR value IS NULL THEN 'incomplete'
                          WHEN number IS NULL THEN 'bad_value' WHEN sd > 0 AND abs(number - m) / sd > 3 THEN 'outlier'
                          WHEN utc IS NULL THEN 'bad_time' END AS reason FROM scored)
SELECT source_file, sensor_id, timestamp, reading_type, value, battery_level, firmware, reason FROM judged WHERE reason IS NOT NULL
"""

TRANSFORMED_TABLE_SQL = f"""
WITH plain AS (SELECT '' AS source_file, sensor_id, timestamp, reading_type, value, battery_level, NULL::VARCHAR AS firmware
               FROM sensor_readings), {_TRANSFORM.replace("FROM sensor_readings", "FROM plain")}
SELECT * EXCLUDE (source_file) FROM tr
"""
