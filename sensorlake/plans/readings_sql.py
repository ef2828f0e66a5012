"""DuckDB SQL stating what the raw-readings jobs return.

Each constant computes one job's result over tables registered as views under
their own names; the tests compare the Spark jobs with them.
"""

# Surrounding white space removed, as the parser sees a text.
_STRIP = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
# A plain decimal number.
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# ISO date and time with optional fraction and zone.
_TIME = r"([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,9}))?(Z|([+-])([0-9]{2}):([0-9]{2}))?"


def _num(x: str) -> str:
    s = _STRIP.format(x=x)
    return f"(CASE WHEN regexp_full_match({s}, '{_NUMBER}') THEN TRY_CAST({s} AS DOUBLE) END)"


def _utc(x: str) -> str:
    s = _STRIP.format(x=x)
    g = f"regexp_extract({s}, '{_TIME}', ['d','t','f','z','sg','oh','om'])"
    return (
        f"(CASE WHEN regexp_full_match({s}, '{_TIME}') THEN "
        f"try_strptime({g}.d || ' ' || {g}.t, '%Y-%m-%d %H:%M:%S')"
        f" + to_microseconds(CASE WHEN {g}.f = '' THEN 0 ELSE CAST(rpad(left({g}.f, 6), 6, '0') AS BIGINT) END)"
        f" - to_seconds(CASE WHEN {g}.sg = '' THEN 0 ELSE (CASE WHEN {g}.sg = '-' THEN -1 ELSE 1 END)"
        f" * (CAST({g}.oh AS BIGINT) * 3600 + CAST({g}.om AS BIGINT) * 60) END) END)"
    )


def _local(x: str) -> str:
    return f"(date_trunc('second', {_utc(x)}) + INTERVAL 330 MINUTE)"


def _pct(k: str, n: str) -> str:
    return f"(CASE WHEN {n} = 0 THEN 0.0 ELSE round_even(100.0 * {k} / {n} * 100, 0) / 100 END)"


_CLEAN = """
clean AS (
  SELECT DISTINCT source_file, sensor_id, timestamp, reading_type, value, battery_level, firmware
  FROM sensor_readings),
complete AS (
  SELECT * FROM clean
  WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL AND value IS NOT NULL)
"""

_CAL = """
cal AS (
  SELECT t.reading_type,
         COALESCE(CAST(c.gain AS DOUBLE), 1.0) AS gain,
         COALESCE(CAST(c."offset" AS DOUBLE), 0.0) AS "offset",
         CAST(c.lo AS DOUBLE) AS lo, CAST(c.hi AS DOUBLE) AS hi
  FROM (SELECT DISTINCT reading_type FROM sensor_readings WHERE reading_type IS NOT NULL) t
  LEFT JOIN calibration c ON c.reading_type = t.reading_type)
"""

NUMERIC_TEXTS_SQL = f"""
WITH t AS (SELECT value AS text FROM sensor_readings WHERE value IS NOT NULL
           UNION SELECT battery_level FROM sensor_readings WHERE battery_level IS NOT NULL)
SELECT text, {_num('text')} AS number FROM t
"""

TIMESTAMP_TEXTS_SQL = f"""
WITH t AS (SELECT DISTINCT timestamp AS text FROM sensor_readings WHERE timestamp IS NOT NULL)
SELECT text, {_utc('text')} AS utc FROM t
"""

LOCALIZED_TEXTS_SQL = f"""
WITH t AS (SELECT DISTINCT timestamp AS text FROM sensor_readings WHERE timestamp IS NOT NULL),
l AS (SELECT text, {_local('text')} AS lt FROM t)
SELECT text, strftime(lt, '%Y-%m-%dT%H:%M:%S') AS local_timestamp, CAST(lt AS DATE) AS local_date FROM l
"""

DISTINCT_ROWS_SQL = """
SELECT source_file, sensor_id, timestamp, reading_type, value, battery_level, firmware,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM sensor_readings
GROUP BY ALL
"""

COMPLETE_ROWS_SQL = """
SELECT source_file, sensor_id, timestamp, reading_type, value, battery_level, firmware
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL AND value IS NOT NULL
"""

SERIES_ZSCORES_SQL = f"""
WITH {_CLEAN},
p AS (SELECT source_file, sensor_id, reading_type, timestamp, {_num('value')} AS value FROM complete),
s AS (SELECT *, AVG(value) OVER w AS m, STDDEV_POP(value) OVER w AS sd
      FROM p WHERE value IS NOT NULL
      WINDOW w AS (PARTITION BY source_file, sensor_id, reading_type))
SELECT source_file, sensor_id, reading_type, timestamp, value,
       CASE WHEN sd = 0 THEN 0.0 ELSE (value - m) / sd END AS zscore
FROM s
"""

SERIES_OUTLIERS_SQL = f"""
WITH {_CLEAN},
p AS (SELECT source_file, sensor_id, reading_type, {_num('value')} AS value FROM complete),
s AS (SELECT *, AVG(value) OVER w AS m, STDDEV_POP(value) OVER w AS sd
      FROM p WINDOW w AS (PARTITION BY source_file, sensor_id, reading_type))
SELECT source_file, sensor_id, reading_type,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(value) AS BIGINT) AS numeric_rows,
       CAST(COUNT(*) FILTER (WHERE value IS NOT NULL AND sd > 0 AND abs(value - m) / sd > 3) AS BIGINT) AS outliers,
       CAST(COUNT(value) - COUNT(*) FILTER (WHERE value IS NOT NULL AND sd > 0 AND abs(value - m) / sd > 3) AS BIGINT) AS kept
FROM s GROUP BY source_file, sensor_id, reading_type
"""

TYPE_CALIBRATION_SQL = f"""
WITH {_CAL}
SELECT reading_type, gain, "offset", lo, hi FROM cal
"""

CALIBRATED_ROWS_SQL = f"""
WITH {_CAL},
p AS (SELECT source_file, sensor_id, reading_type, {_num('value')} AS value
      FROM sensor_readings WHERE reading_type IS NOT NULL),
c AS (SELECT p.*, p.value * cal.gain + cal."offset" AS calibrated_value, cal.lo, cal.hi
      FROM p JOIN cal USING (reading_type) WHERE p.value IS NOT NULL)
SELECT source_file, sensor_id, reading_type, value, calibrated_value,
       CAST(CASE WHEN calibrated_value < lo OR calibrated_value > hi THEN 1 ELSE 0 END AS INTEGER) AS anomalous_reading
FROM c
"""

TYPE_ANOMALY_SHARES_SQL = f"""
WITH {_CAL},
p AS (SELECT reading_type, {_num('value')} AS value FROM sensor_readings
      WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL AND value IS NOT NULL),
c AS (SELECT p.reading_type, p.value * cal.gain + cal."offset" AS cv, cal.lo, cal.hi
      FROM p JOIN cal USING (reading_type) WHERE p.value IS NOT NULL),
a AS (SELECT reading_type, COUNT(*) AS n,
             COUNT(*) FILTER (WHERE cv < lo OR cv > hi) AS k
      FROM c GROUP BY reading_type)
SELECT reading_type, CAST(n AS BIGINT) AS total_records, CAST(k AS BIGINT) AS anomalous,
       {_pct('k', 'n')} AS anomalous_reading_pct
FROM a
"""

RAW_MISSING_SHARES_SQL = f"""
WITH {_CLEAN},
a AS (SELECT reading_type, COUNT(*) AS n,
             COUNT(*) FILTER (WHERE {_num('value')} IS NULL) AS kv,
             COUNT(*) FILTER (WHERE {_num('battery_level')} IS NULL) AS kb
      FROM complete GROUP BY reading_type)
SELECT reading_type, CAST(n AS BIGINT) AS total_records,
       {_pct('kv', 'n')} AS missing_value_pct, {_pct('kb', 'n')} AS battery_level_missing_pct
FROM a
"""

DUPLICATE_COUNTS_SQL = f"""
WITH {_CLEAN},
r AS (SELECT source_file, COUNT(*) AS raw_rows FROM sensor_readings GROUP BY source_file),
d AS (SELECT source_file, COUNT(*) AS distinct_rows FROM clean GROUP BY source_file)
SELECT source_file, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(raw_rows - distinct_rows AS BIGINT) AS removed
FROM r JOIN d USING (source_file)
"""

UNPARSED_VALUES_SQL = f"""
WITH {_CLEAN}
SELECT source_file, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE {_num('value')} IS NULL) AS BIGINT) AS unparsed_values
FROM complete GROUP BY source_file
"""

FILE_ROW_COUNTS_SQL = """
SELECT source_file, CAST(COUNT(*) AS BIGINT) AS n_records FROM sensor_readings GROUP BY source_file
"""

OUTPUT_NAMES_SQL = r"""
SELECT source_file,
       CASE WHEN regexp_full_match(source_file, '(\.*[^.].*)\.[^.]*')
            THEN regexp_extract(source_file, '^(\.*[^.].*)\.[^.]*$', 1) || '_transformed.parquet'
            ELSE source_file || '_transformed.parquet' END AS output_name
FROM (SELECT DISTINCT source_file FROM sensor_readings)
"""

_TRANSFORM = f"""
{_CLEAN},
p AS (SELECT source_file, sensor_id, timestamp AS raw_ts, reading_type,
             {_num('value')} AS value, {_num('battery_level')} AS battery_level
      FROM complete),
s AS (SELECT *, AVG(value) OVER w AS m, STDDEV_POP(value) OVER w AS sd
      FROM p WHERE value IS NOT NULL
      WINDOW w AS (PARTITION BY source_file, sensor_id, reading_type)),
k AS (SELECT source_file, sensor_id, reading_type, value, battery_level, {_local('raw_ts')} AS lt
      FROM s WHERE sd = 0 OR abs(value - m) / sd <= 3),
cal AS (
  SELECT t.reading_type,
         COALESCE(CAST(c.gain AS DOUBLE), 1.0) AS gain,
         COALESCE(CAST(c."offset" AS DOUBLE), 0.0) AS "offset",
         CAST(c.lo AS DOUBLE) AS lo, CAST(c.hi AS DOUBLE) AS hi
  FROM (SELECT DISTINCT reading_type FROM k) t
  LEFT JOIN calibration c ON c.reading_type = t.reading_type),
c AS (SELECT k.source_file, k.sensor_id, strftime(k.lt, '%Y-%m-%dT%H:%M:%S') AS timestamp, k.reading_type,
             k.value, k.battery_level, k.value * cal.gain + cal."offset" AS calibrated_value,
             CAST(CASE WHEN k.value * cal.gain + cal."offset" < cal.lo
                        OR k.value * cal.gain + cal."offset" > cal.hi THEN 1 ELSE 0 END AS INTEGER) AS anomalous_reading,
             CAST(k.lt AS DATE) AS date
      FROM k JOIN cal USING (reading_type)),
tr AS (
  SELECT source_file, sensor_id, timestamp, reading_type, value, battery_level, calibrated_value,
         anomalous_reading, date,
         CASE WHEN date IS NOT NULL THEN AVG(calibrated_value) OVER (PARTITION BY source_file, sensor_id, reading_type, date) END AS daily_avg,
         AVG(calibrated_value) OVER (
           PARTITION BY source_file, sensor_id, reading_type
           ORDER BY timestamp ASC NULLS LAST, value ASC NULLS LAST, battery_level ASC NULLS LAST
           ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS "7day_rolling_avg"
  FROM c)
"""

TRANSFORMED_SQL = f"WITH {_TRANSFORM} SELECT * FROM tr"

OUTPUT_PARTITIONS_SQL = f"""
WITH {_TRANSFORM}
SELECT source_file, date, CAST(COUNT(*) AS BIGINT) AS rows FROM tr WHERE date IS NOT NULL GROUP BY source_file, date
"""

PENDING_PARTITIONS_SQL = f"""
WITH {_TRANSFORM},
o AS (SELECT source_file, date, CAST(COUNT(*) AS BIGINT) AS rows FROM tr WHERE date IS NOT NULL GROUP BY source_file, date)
SELECT * FROM o
WHERE NOT EXISTS (SELECT 1 FROM processed_readings pr WHERE pr.source_file = o.source_file AND pr.date = o.date)
"""

UNPARSED_TIMES_SQL = f"""
WITH {_TRANSFORM}
SELECT source_file, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE date IS NULL) AS BIGINT) AS unparsed_time_rows,
       CAST(COUNT(*) FILTER (WHERE date IS NOT NULL) AS BIGINT) AS stored_rows
FROM tr GROUP BY source_file
"""
