"""Jobs over the raw readings table (``sensor_readings``) of a data folder.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.names import output_name
from sensorlake.functions.numeric import coerce_numeric, percent_round
from sensorlake.functions.timeparse import local_date, local_text, parse_timestamp
from sensorlake.operators.calibration import calibrate_and_flag, calibration_lookup
from sensorlake.operators.cleaning import (
    add_windowed_zscore,
    add_zscore,
    by_series_size,
    clean_raw,
    coerce_values,
    count_copies,
    drop_incomplete,
    drop_unparsed,
    outlier_counts,
    series_together,
)
from sensorlake.plans.tables import table
from sensorlake.plans.transform import transform_readings
from sensorlake.schemas import RAW_COLUMNS, SERIES


def raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "sensor_readings").select("source_file", *RAW_COLUMNS)


def calibration_table(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "calibration")


def numeric_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct value or battery text with the number it stands for."""
    raw = raw_readings(spark, folder)
    texts = raw.select(F.col("value").alias("text")).union(
        raw.select(F.col("battery_level").alias("text"))
    )
    return (
        texts.where(F.col("text").isNotNull())
        .distinct()
        .select("text", coerce_numeric("text").alias("number"))
    )


def _distinct_times(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_readings(spark, folder)
    return raw.select(F.col("timestamp").alias("text")).where(F.col("text").isNotNull()).distinct()


def timestamp_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw time text with the UTC instant it names."""
    return _distinct_times(spark, folder).select("text", parse_timestamp("text").alias("utc"))


def localized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw time text as local wall-clock text and local date."""
    return _distinct_times(spark, folder).select(
        "text",
        local_text("text").alias("local_timestamp"),
        local_date("text").alias("local_date"),
    )


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw rows per file with their number of copies."""
    return series_together(raw_readings(spark, folder), count_copies)


def complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with all four required fields present, repeats kept."""
    return drop_incomplete(raw_readings(spark, folder))


def series_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, parsed raw readings with their z-score within the file's series."""
    parsed = lambda raw: drop_unparsed(coerce_values(clean_raw(raw)))
    scored = by_series_size(
        raw_readings(spark, folder),
        lambda raw: add_windowed_zscore(parsed(raw.repartition(*SERIES))),
        lambda raw: add_zscore(parsed(raw)),
    )
    return scored.select(*SERIES, "timestamp", "value", "zscore")


def series_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, parsed rows, outliers and kept rows per series of each file."""
    return outlier_counts(raw_readings(spark, folder))


def type_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Calibration constants for every reading type seen in the raw data."""
    types = raw_readings(spark, folder).select("reading_type").where(F.col("reading_type").isNotNull()).distinct()
    return calibration_lookup(types, calibration_table(spark, folder)).select(
        "reading_type", "gain", "offset", "lo", "hi"
    )


def calibrated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with a type and a parsed value, calibrated and flagged."""
    raw = raw_readings(spark, folder).where(F.col("reading_type").isNotNull())
    parsed = drop_unparsed(raw.withColumn("value", coerce_numeric("value")))
    return calibrate_and_flag(parsed, calibration_table(spark, folder)).select(
        "source_file", "sensor_id", "reading_type", "value", "calibrated_value", "anomalous_reading"
    )


def type_anomaly_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Complete parsed readings per type and the share flagged after calibration."""
    raw = drop_incomplete(raw_readings(spark, folder))
    parsed = drop_unparsed(raw.withColumn("value", coerce_numeric("value")))
    flagged = calibrate_and_flag(parsed, calibration_table(spark, folder))
    agg = flagged.groupBy("reading_type").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.sum("anomalous_reading").cast("long").alias("anomalous"),
    )
    return agg.withColumn(
        "anomalous_reading_pct", percent_round(F.col("anomalous"), F.col("total_records"))
    )


def raw_missing_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of unparseable values and battery levels per type, after cleaning."""
    cleaned = series_together(raw_readings(spark, folder), clean_raw)
    agg = cleaned.groupBy("reading_type").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(coerce_numeric("value").isNull()).alias("_kv"),
        F.count_if(coerce_numeric("battery_level").isNull()).alias("_kb"),
    )
    t = F.col("total_records")
    return agg.select(
        "reading_type",
        "total_records",
        percent_round(F.col("_kv"), t).alias("missing_value_pct"),
        percent_round(F.col("_kb"), t).alias("battery_level_missing_pct"),
    )


def duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows, distinct rows and removed repeats per landed file."""
    copies = series_together(raw_readings(spark, folder), count_copies)
    return (
        copies.groupBy("source_file")
        .agg(F.sum("copies").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("removed", F.col("raw_rows") - F.col("distinct_rows"))
    )


def unparsed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned complete rows per file and how many of their values do not parse."""
    cleaned = series_together(raw_readings(spark, folder), clean_raw)
    return cleaned.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(coerce_numeric("value").isNull()).alias("unparsed_values"),
    )


def file_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per landed file, repeats and incomplete rows included."""
    return raw_readings(spark, folder).groupBy("source_file").agg(F.count(F.lit(1)).alias("n_records"))


def output_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed file's processed output name."""
    files = raw_readings(spark, folder).select("source_file").distinct()
    return files.select("source_file", output_name(F.col("source_file")).alias("output_name"))


def transformed(spark: SparkSession, folder: str) -> DataFrame:
    """All raw readings cleaned, calibrated and enriched, file by file."""
    return transform_readings(raw_readings(spark, folder), calibration_table(spark, folder))


def output_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """The (source file, local date) partitions the transform writes, with row counts."""
    rows = transformed(spark, folder).where(F.col("date").isNotNull())
    return rows.groupBy("source_file", "date").agg(F.count(F.lit(1)).alias("rows"))


def pending_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Transform partitions that the processed store does not hold yet."""
    held = table(spark, folder, "processed_readings").select("source_file", "date").distinct()
    return output_partitions(spark, folder).join(held, ["source_file", "date"], "left_anti")


def unparsed_times(spark: SparkSession, folder: str) -> DataFrame:
    """Transform rows per file, those with an unparseable time, and the storable rest."""
    rows = transformed(spark, folder)
    return (
        rows.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("date").isNull()).alias("unparsed_time_rows"),
        )
        .withColumn("stored_rows", F.col("rows") - F.col("unparsed_time_rows"))
    )
