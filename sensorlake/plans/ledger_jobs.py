"""Jobs over the landing-folder listing and the ingestion ledger of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import ledger
from sensorlake.plans.tables import table


def listing(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "landing_files")


def attempts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "ingestion_ledger")


def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw Parquet files the landing folder lists at its top level."""
    return ledger.discover_files(listing(spark, folder))


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listed raw files without a successful ingestion attempt."""
    return ledger.pending_files(listing(spark, folder), attempts(spark, folder))


def ledger_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current state per file: latest success, else latest attempt."""
    return ledger.ledger_current(attempts(spark, folder))


def failed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that never succeeded, with attempt count and latest error."""
    return ledger.failed_files(attempts(spark, folder))
