"""Reading the named input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import configure


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
