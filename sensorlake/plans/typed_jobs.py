"""Jobs over landing folders whose files carry different column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.plans.landing_jobs import landed_files
from sensorlake.plans.transform import transform_readings
from sensorlake.sources import landing
from sensorlake.sources.typed_files import read_typed_files


def transform_typed_landing(spark: SparkSession, folder: str, calibration: DataFrame) -> DataFrame:
    """Read every raw file with its own schema, render it to text, and transform it."""
    audit = landing.audit_files(landed_files(spark, folder))
    return transform_readings(read_typed_files(spark, audit), calibration)
