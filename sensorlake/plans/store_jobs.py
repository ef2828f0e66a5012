"""Jobs over the processed store (``processed_readings``) of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import quality
from sensorlake.operators.timeseries import (
    HOT_GROUP_ROWS,
    daily_means,
    with_position,
    with_rolling_avg,
    with_rolling_days,
)
from sensorlake.plans.tables import table
from sensorlake.schemas import SERIES, STORED_COLUMNS
from sensorlake.session import scratch_path
from sensorlake.sources.store import (
    read_report_csv,
    read_store,
    select_dates,
    write_partitioned,
    write_report_csv,
)


def stored(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "processed_readings").select(*STORED_COLUMNS)


def latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the store's greatest local date."""
    return select_dates(stored(spark, folder), "latest")


def rows_as_of(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Rows of one local date, by default the run's calendar day."""
    return select_dates(stored(spark, folder), "today", as_of=as_of)


def type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and missing, anomalous and missing-battery shares per reading type."""
    return quality.type_profile(stored(spark, folder))


def sensor_time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sensor_time_bounds(stored(spark, folder))


def observed_hours(spark: SparkSession, folder: str) -> DataFrame:
    return quality.observed_hours(stored(spark, folder))


def missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_hours(stored(spark, folder), "first_reading")


def missing_hours_by_clock(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_hours(stored(spark, folder), "hour")


def hour_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.hour_gaps(stored(spark, folder), "first_reading")


def hour_gaps_by_clock(spark: SparkSession, folder: str) -> DataFrame:
    return quality.hour_gaps(stored(spark, folder), "hour")


def daily_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and mean calibrated value per series of each file and local date."""
    return daily_means(stored(spark, folder), SERIES)


def global_daily_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and mean calibrated value per sensor, type and local date, all files pooled."""
    return daily_means(stored(spark, folder), ["sensor_id", "reading_type"])


def rolling_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-row rolling mean of calibrated values within each file's series."""
    rows = with_rolling_avg(stored(spark, folder), hot_group_rows=HOT_GROUP_ROWS)
    return rows.select(
        *SERIES, "timestamp", "value", "battery_level", "calibrated_value", "7day_rolling_avg"
    )


def rolling_avg_days(spark: SparkSession, folder: str) -> DataFrame:
    """Mean calibrated value over the row's local date and the six days before."""
    rows = with_rolling_days(stored(spark, folder))
    return rows.select(*SERIES, "timestamp", "date", "calibrated_value", "rolling_7d_avg")


def sort_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's rows numbered in the order the store writes them."""
    rows = with_position(stored(spark, folder))
    return rows.select(
        "source_file", "position", "timestamp", "value", "battery_level", "sensor_id", "reading_type"
    )


def written_report(selected: DataFrame, report_path: str) -> DataFrame:
    """Report over the selected rows, written as one CSV at ``report_path`` and read back.

    When nothing is selected, an earlier report at the path stays.
    """
    if not selected.isEmpty():
        write_report_csv(quality.quality_report(selected), report_path)
    return read_report_csv(selected.sparkSession, report_path)


def report_all(spark: SparkSession, folder: str) -> DataFrame:
    """Quality report over every stored date, written as one CSV."""
    selected = select_dates(stored(spark, folder), "all")
    return written_report(selected, scratch_path(spark, "report"))


def report_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Quality report over the store's latest date, written as one CSV."""
    selected = select_dates(stored(spark, folder), "latest")
    return written_report(selected, scratch_path(spark, "report"))


def report_as_of(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Quality report over one local date (by default the run's calendar day), written as one CSV."""
    selected = select_dates(stored(spark, folder), "today", as_of=as_of)
    return written_report(selected, scratch_path(spark, "report"))


def store_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the processed readings as a partitioned store and read it back.

    The store goes to a fresh folder under the session's checkpoint root.
    """
    path = scratch_path(spark, "store")
    write_partitioned(stored(spark, folder), path)
    return read_store(spark, path)


def report_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the all-dates quality report as one CSV file, twice, and read it back.

    The second write replaces the first.
    """
    path = scratch_path(spark, "report")
    report = quality.quality_report(select_dates(stored(spark, folder), "all"))
    write_report_csv(report, path)
    write_report_csv(report, path)
    return read_report_csv(spark, path)


def battery_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and battery levels (lowest, mean) per sensor and local date."""
    return quality.battery_daily(stored(spark, folder))
