"""DuckDB SQL stating what the processed-store and ledger
jobs return, over tables registered as views under their own names."""

_WALL = r"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({x}, '%Y-%m-%dT%H:%M:%S') END)"


def _pct(k: str, n: str) -> str:
    return f"(CASE WHEN {n} = 0 THEN 0.0 ELSE round_even(100.0 * {k} / {n} * 100, 0) / 100 END)"


_TIMES = f"""
times AS (SELECT sensor_id, {_WALL.format(x='timestamp')} AS ts FROM sel),
valid AS (SELECT sensor_id, ts FROM times WHERE ts IS NOT NULL AND sensor_id IS NOT NULL),
span AS (SELECT sensor_id, MIN(ts) AS a, MAX(ts) AS b,
                COUNT(DISTINCT date_trunc('hour', ts)) AS h FROM valid GROUP BY sensor_id)
"""

_TYPES = f"""
SELECT reading_type, CAST(COUNT(*) AS BIGINT) AS total_records,
       {_pct('COUNT(*) FILTER (WHERE value IS NULL)', 'COUNT(*)')} AS missing_value_pct,
       {_pct('SUM(COALESCE(anomalous_reading, 0))', 'COUNT(*)')} AS anomalous_reading_pct,
       {_pct('COUNT(*) FILTER (WHERE battery_level IS NULL)', 'COUNT(*)')} AS battery_level_missing_pct
FROM sel GROUP BY reading_type
"""

_MISSING_FIRST = """
SELECT sensor_id, CAST(date_sub('hour', a, b) + 1
       - CASE WHEN a = date_trunc('hour', a) THEN h ELSE 0 END AS BIGINT) AS missing_hours
FROM span
"""

_MISSING_CLOCK = """
SELECT sensor_id, CAST(date_sub('hour', date_trunc('hour', a), date_trunc('hour', b)) + 1 - h AS BIGINT) AS missing_hours
FROM span
"""


def _report(selection: str) -> str:
    return f"""
WITH sel AS ({selection}), {_TIMES},
t AS ({_TYPES}),
s AS ({_MISSING_FIRST})
SELECT reading_type, total_records, missing_value_pct, anomalous_reading_pct, battery_level_missing_pct,
       CAST(NULL AS VARCHAR) AS sensor_id, CAST(NULL AS BIGINT) AS missing_hours FROM t
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, sensor_id, missing_hours FROM s
"""


_ALL = "SELECT * FROM processed_readings"
_LATEST = "SELECT * FROM processed_readings WHERE date = (SELECT MAX(date) FROM processed_readings)"
_AS_OF = "SELECT * FROM processed_readings WHERE date = DATE '2024-03-20'"
_COLS = "source_file, sensor_id, timestamp, reading_type, value, battery_level, calibrated_value, anomalous_reading, date"

LATEST_ROWS_SQL = f"SELECT {_COLS} FROM ({_LATEST})"
ROWS_AS_OF_SQL = f"SELECT {_COLS} FROM ({_AS_OF})"

# Every stored row, as a written store reads back.
STORED_ROWS_SQL = f"SELECT {_COLS} FROM processed_readings"

TYPE_PROFILE_SQL = f"WITH sel AS ({_ALL}) {_TYPES}"

SENSOR_TIME_BOUNDS_SQL = f"""
WITH sel AS ({_ALL}), {_TIMES}
SELECT sensor_id, strftime(MIN(ts), '%Y-%m-%dT%H:%M:%S') AS first_ts,
       strftime(MAX(ts), '%Y-%m-%dT%H:%M:%S') AS last_ts, CAST(COUNT(*) AS BIGINT) AS readings
FROM valid GROUP BY sensor_id
"""

OBSERVED_HOURS_SQL = f"""
WITH sel AS ({_ALL}), {_TIMES}
SELECT sensor_id, strftime(date_trunc('hour', ts), '%Y-%m-%dT%H:%M:%S') AS hour, CAST(COUNT(*) AS BIGINT) AS readings
FROM valid GROUP BY sensor_id, date_trunc('hour', ts)
"""

MISSING_HOURS_SQL = f"WITH sel AS ({_ALL}), {_TIMES} {_MISSING_FIRST}"
MISSING_HOURS_BY_CLOCK_SQL = f"WITH sel AS ({_ALL}), {_TIMES} {_MISSING_CLOCK}"

HOUR_GAPS_SQL = f"""
WITH sel AS ({_ALL}), {_TIMES},
grid AS (SELECT sensor_id, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS g FROM span),
seen AS (SELECT DISTINCT sensor_id, date_trunc('hour', ts) AS g FROM valid)
SELECT sensor_id, strftime(g, '%Y-%m-%dT%H:%M:%S') AS hour FROM (SELECT * FROM grid EXCEPT SELECT * FROM seen)
"""

HOUR_GAPS_BY_CLOCK_SQL = f"""
WITH sel AS ({_ALL}), {_TIMES},
grid AS (SELECT sensor_id, unnest(generate_series(date_trunc('hour', a), date_trunc('hour', b), INTERVAL 1 HOUR)) AS g FROM span),
seen AS (SELECT DISTINCT sensor_id, date_trunc('hour', ts) AS g FROM valid)
SELECT sensor_id, strftime(g, '%Y-%m-%dT%H:%M:%S') AS hour FROM (SELECT * FROM grid EXCEPT SELECT * FROM seen)
"""

DAILY_AVG_SQL = """
SELECT source_file, sensor_id, reading_type, date, CAST(COUNT(*) AS BIGINT) AS rows, AVG(calibrated_value) AS daily_avg
FROM processed_readings GROUP BY source_file, sensor_id, reading_type, date
"""

GLOBAL_DAILY_AVG_SQL = """
SELECT sensor_id, reading_type, date, CAST(COUNT(*) AS BIGINT) AS rows, AVG(calibrated_value) AS daily_avg
FROM processed_readings GROUP BY sensor_id, reading_type, date
"""

ROLLING_AVG_SQL = """
SELECT source_file, sensor_id, reading_type, timestamp, value, battery_level, calibrated_value,
       AVG(calibrated_value) OVER (
         PARTITION BY source_file, sensor_id, reading_type
         ORDER BY timestamp ASC NULLS LAST, value ASC NULLS LAST, battery_level ASC NULLS LAST
         ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS "7day_rolling_avg"
FROM processed_readings
"""

ROLLING_AVG_DAYS_SQL = """
SELECT source_file, sensor_id, reading_type, timestamp, date, calibrated_value,
       AVG(calibrated_value) OVER (
         PARTITION BY source_file, sensor_id, reading_type ORDER BY date
         RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS rolling_7d_avg
FROM processed_readings
"""

SORT_BY_TIME_SQL = """
SELECT source_file,
       CAST(ROW_NUMBER() OVER (
         PARTITION BY source_file
         ORDER BY timestamp ASC NULLS LAST, value ASC NULLS LAST, battery_level ASC NULLS LAST,
                  sensor_id, reading_type) AS BIGINT) AS position,
       timestamp, value, battery_level, sensor_id, reading_type
FROM processed_readings
"""

REPORT_ALL_SQL = _report(_ALL)
REPORT_LATEST_SQL = _report(_LATEST)
REPORT_AS_OF_SQL = _report(_AS_OF)

_LISTED = """
listed AS (SELECT filename FROM landing_files
           WHERE filename NOT LIKE '%/%' AND lower(filename) LIKE '%.parquet')
"""

DISCOVER_FILES_SQL = f"WITH {_LISTED} SELECT filename FROM listed"

PENDING_FILES_SQL = f"""
WITH {_LISTED}
SELECT filename FROM listed
WHERE filename NOT IN (SELECT filename FROM ingestion_ledger WHERE success)
"""

LEDGER_CURRENT_SQL = """
WITH state AS (
  SELECT filename,
         arg_max({'success': success, 'n_records': n_records, 'error_message': error_message,
                  'attempted_at': attempted_at}, (success, attempted_at)) AS s,
         CAST(COUNT(*) AS BIGINT) AS attempts
  FROM ingestion_ledger GROUP BY filename)
SELECT filename, s.success AS success, CAST(s.n_records AS BIGINT) AS n_records,
       s.error_message AS error_message, s.attempted_at AS attempted_at, attempts
FROM state
"""

FAILED_FILES_SQL = """
SELECT filename, CAST(COUNT(*) AS BIGINT) AS attempts,
       arg_max({'e': error_message}, attempted_at).e AS last_error, MAX(attempted_at) AS last_attempt
FROM ingestion_ledger GROUP BY filename HAVING NOT bool_or(success)
"""

BATTERY_DAILY_SQL = """
SELECT sensor_id, date, CAST(COUNT(*) AS BIGINT) AS readings,
       CAST(COUNT(battery_level) AS BIGINT) AS battery_readings,
       MIN(battery_level) AS min_battery, AVG(battery_level) AS avg_battery
FROM processed_readings WHERE date IS NOT NULL GROUP BY sensor_id, date
"""
