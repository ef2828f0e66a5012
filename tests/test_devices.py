"""Hand-computed results of the transform and of the device and file jobs, on made-up readings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.timeparse import local_text
from sensorlake.operators import devices, resends
from sensorlake.schemas import CALIBRATION, RAW, STORED

CONSTANTS = [
    ("temperature", 1.02, -0.4, -30.0, 60.0),
    ("humidity", 0.98, 1.5, 0.0, 100.0),
    ("soil_moisture", 1.0, 0.0, 0.0, 100.0),
]


def plain(spark, rows):
    return spark.createDataFrame(rows, "sensor_id string, timestamp string, reading_type string, value double, battery_level long")


def constants(spark):
    return spark.createDataFrame(CONSTANTS, CALIBRATION)


def test_far_dates_drop_their_fraction(spark):
    far = spark.createDataFrame([("2300-01-01T00:00:00.999999",), ("1900-01-01T00:00:00.5",)], "t string")
    assert [r[0] for r in far.select(local_text("t")).collect()] == ["2300-01-01T05:30:00", "1900-01-01T05:30:00"]


def stored(spark, rows):
    """Rows of (sensor, time, type, calibrated value)."""
    return spark.createDataFrame([("f", s, t, k, v, None, v, 0, dt.date(2024, 3, 21)) for s, t, k, v in rows], STORED)


def test_drift_moves_with_a_constant(spark):
    station = [("W", f"2024-03-21T0{h}:00:00", "ph", float(h)) for h in range(4)] * 3
    sensor = [("S", f"2024-03-21T0{h}:30:00", "ph", h + d) for h, d in enumerate((1.0, 5.0, 2.0, 3.0, 99.0))]
    moved = [("T", t, k, v + 0.5) for _, t, k, v in sensor]
    found = {r.sensor_id: (r.shared_hours, r.median_difference) for r in devices.station_drift(stored(spark, station + sensor + moved), "W").collect()}
    assert found == {"S": (4, 2.5), "T": (4, 3.0)}


def test_weather_comes_from_the_hour_before_and_never_after(spark):
    station = [("W", "2024-03-21T10:00:00", "temperature", 1.0), ("W", "2024-03-21T10:00:00", "temperature", 3.0), ("W", "2024-03-21T11:30:00", "humidity", 7.0)]
    moments = ["09:59:59", "10:00:00", "11:00:00", "11:00:01", "11:30:00"]
    df = stored(spark, station + [("S", f"2024-03-21T{m}", "ph", 0.0) for m in moments])
    found = {r.timestamp[11:]: (r.weather_temperature, r.weather_humidity) for r in devices.attach_weather(df, "W").collect()}
    assert found == dict(zip(moments, [(None, None), (2.0, None), (2.0, None), (None, None), (None, 7.0)]))


def raw(spark, rows):
    return spark.createDataFrame([(f, s, t, k, v, b, None) for f, s, t, k, v, b in rows], RAW)


def test_file_days_and_resends(spark):
    names = ["x 2024-03-21.parquet", "X_20240322.PARQUET", "y20240322.parquet", "z120240322.parquet", "n_20240230.parquet"]
    days = spark.createDataFrame([(n,) for n in names], "n string").select(resends.file_day(F.col("n"))).collect()
    assert [str(r[0]) for r in days] == ["2024-03-21", "2024-03-22", "2024-03-22", "None", "None"]
    reading = lambda f, v: (f, "S", "2024-03-20T20:00:00", "ph", v, None)
    rows = [reading(names[0], v) for v in ("1", "2", "2", "3")] + [reading(names[1], v) for v in ("2", "3.0", "4")] + [reading(names[2], "2")]
    found = sorted(tuple(r) for r in resends.repeated_next_day(raw(spark, rows)).collect())
    assert found == [(names[0], names[1], 1, 3), (names[0], names[2], 1, 1)]
    late = {(r.source_file, r.days_late): r.readings for r in resends.late_readings(raw(spark, rows)).collect()}
    assert late == {(names[1], 1): 3, (names[2], 1): 1}
