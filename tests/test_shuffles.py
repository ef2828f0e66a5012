"""How often jobs move the raw readings, and what they hold in memory before they do.

All readings are made up for the tests.
"""

from __future__ import annotations

import pytest

from sensorlake.functions.timeparse import parse_timestamp_micros
from sensorlake.operators.resends import repeated_next_day
from sensorlake.plans import readings
from sensorlake.schemas import RAW_COLUMNS

ROW = ("S1", "2024-03-21T00:00:00", "temperature", "1", "9", "v")


def raw_rows(spark, *files: str):
    return spark.createDataFrame([(f, *ROW) for f in files], ", ".join(f"{c} string" for c in ["source_file", *RAW_COLUMNS]))


def plan_steps(df) -> list[str]:
    """The physical plan from the result down to the tables."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_one_pattern_is_matched_per_time(spark):
    rows = spark.range(1).selectExpr("cast(id as string) as t").select(parse_timestamp_micros("t").alias("micros"))
    plan = rows._jdf.queryExecution().analyzed().toString().lower()
    assert plan.count("rlike") == 1 and "regexp" not in plan


def test_resent_readings_are_moved_once(spark):
    found = repeated_next_day(raw_rows(spark, "a_20240321.parquet", "b_20240322.parquet", "b_20240322.parquet", "c_20240324.parquet", "no day"))
    moves = [s for s in plan_steps(found) if "Exchange hashpartitioning(" in s and "sensor_id" in s and "ReusedExchange" not in s]
    assert len(moves) == 1
    assert [tuple(r) for r in found.collect()] == [("a_20240321.parquet", "b_20240322.parquet", 1, 1)]


@pytest.mark.parametrize("job", [readings.distinct_rows, readings.duplicate_counts, readings.raw_missing_shares, readings.unparsed_values])
def test_repeats_are_looked_for_within_series(spark, tmp_path, job):
    raw_rows(spark, "a", "a", "b").write.parquet(str(tmp_path / "sensor_readings.parquet"))
    steps = plan_steps(job(spark, str(tmp_path)))
    first = max(k for k, s in enumerate(steps) if "Aggregate" in s)
    assert any("Exchange hashpartitioning(source_file" in s for s in steps[first:])
