"""The range-split rolling mean equals the row-frame window mean."""

from __future__ import annotations

import math
import os

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F
from sensorlake.schemas import SERIES


def _window_mean(df, keys, order, value, name, rows=7):
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-(rows - 1), 0)
    return df.withColumn(name, F.avg(value).over(w))


def _same(a, b, cols):
    ra = sorted((tuple(r[c] for c in cols) for r in a.collect()), key=repr)
    rb = sorted((tuple(r[c] for c in cols) for r in b.collect()), key=repr)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for p, q in zip(x, y):
            if isinstance(p, float) and isinstance(q, float):
                assert math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(p) and math.isnan(q))
            else:
                assert p == q


@pytest.mark.parametrize("hot_rows", [1, 200])
def test_store_numbering_with_hot_files(spark, folder, hot_rows):
    from sensorlake.operators.timeseries import with_position
    from sensorlake.plans.store_sql import SORT_BY_TIME_SQL
    from tests.sqlcheck import assert_matches

    df = spark.read.parquet(f"{folder}/processed_readings.parquet")
    rows = with_position(df, hot_group_rows=hot_rows).select(
        "source_file", "position", "timestamp", "value", "battery_level", "sensor_id", "reading_type"
    )
    assert_matches(rows, SORT_BY_TIME_SQL, folder)


def test_store_rolling_with_hot_series(spark, folder):
    from sensorlake.operators.timeseries import with_rolling_avg
    from sensorlake.plans.store_sql import ROLLING_AVG_SQL
    from tests.sqlcheck import assert_matches

    df = spark.read.parquet(f"{folder}/processed_readings.parquet")
    rows = with_rolling_avg(df, hot_group_rows=40).select(
        *SERIES, "timestamp", "value", "battery_level", "calibrated_value", "7day_rolling_avg"
    )
    assert_matches(rows, ROLLING_AVG_SQL, folder)
