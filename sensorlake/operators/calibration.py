"""Calibration lookup, linear correction and range flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A calibration table is one row per reading type; beyond this many rows it is
# joined with a shuffle instead of being broadcast.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def calibration_lookup(df: DataFrame, calibration: DataFrame) -> DataFrame:
    """Attach gain, offset, lo and hi by exact reading type.

    Unknown types get the identity correction (gain 1, offset 0) and no bounds.
    """
    cal = broadcast_if_small(
        calibration.select(
            "reading_type",
            F.col("gain").cast("double").alias("gain"),
            F.col("offset").cast("double").alias("offset"),
            F.col("lo").cast("double").alias("lo"),
            F.col("hi").cast("double").alias("hi"),
        )
    )
    return (
        df.join(cal, "reading_type", "left")
        .withColumn("gain", F.coalesce("gain", F.lit(1.0)))
        .withColumn("offset", F.coalesce("offset", F.lit(0.0)))
    )


def calibrate(df: DataFrame) -> DataFrame:
    """calibrated_value = value * gain + offset, in double arithmetic."""
    return df.withColumn("calibrated_value", F.col("value") * F.col("gain") + F.col("offset"))


def flag_anomalies(df: DataFrame) -> DataFrame:
    """1 when the calibrated value is strictly outside its bounds, else 0."""
    c = F.col("calibrated_value")
    out = (c < F.col("lo")) | (c > F.col("hi"))
    return df.withColumn("anomalous_reading", F.when(out, F.lit(1)).otherwise(F.lit(0)))


def calibrate_and_flag(df: DataFrame, calibration: DataFrame) -> DataFrame:
    """Lookup, correction and flag; drops the constant columns afterwards."""
    return flag_anomalies(calibrate(calibration_lookup(df, calibration))).drop(
        "gain", "offset", "lo", "hi"
    )
