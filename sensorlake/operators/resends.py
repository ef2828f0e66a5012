"""Readings that arrive late, twice, or in several versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.numeric import coerce_numeric
from sensorlake.functions.timeparse import local_date, local_text
from sensorlake.operators.cleaning import by_series_size, clean_raw, dedup_rows, drop_incomplete
from sensorlake.schemas import RAW_COLUMNS

# A date at the end of a file name, not preceded by a digit.
_DATED_NAME = r"(?i)(?:^|[^0-9])([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})\.parquet$"


def file_day(name: Column) -> Column:
    """The day a file is about, from the date at the end of its name; null without a real one."""
    digits = F.regexp_replace(F.regexp_extract(name, _DATED_NAME, 1), "-", "")
    return F.to_date(F.try_to_timestamp(F.when(digits != "", digits), F.lit("yyyyMMdd")))


def late_readings(raw: DataFrame) -> DataFrame:
    """Readings per file that are dated before the file's day, by the number of days."""
    day = file_day(F.col("source_file"))
    dated = clean_raw(raw).select("source_file", day.alias("file_day"), F.datediff(day, local_date("timestamp")).alias("days_late"))
    return dated.where("days_late > 0").groupBy("source_file", "file_day", "days_late").agg(F.count(F.lit(1)).alias("readings"))


def repeated_next_day(raw: DataFrame) -> DataFrame:
    """Readings that a file of the next day repeats, per pair of files.

    Files never meet each other, and every reading is moved once: equal ones
    come together and list the files that hold them.  Readings with the same
    list are counted together, and only then are the lists turned into pairs.
    Series with very many rows are rid of repeats before they are moved.
    """
    readings = drop_incomplete(by_series_size(raw, lambda rows: rows, dedup_rows)).repartition(*RAW_COLUMNS)
    held = readings.groupBy(*RAW_COLUMNS).agg(F.array_sort(F.collect_set("source_file")).alias("files"))
    alike = held.groupBy("files").agg(F.count(F.lit(1)).alias("n"))
    with_day = F.transform("files", lambda name: F.struct(name.alias("name"), F.unix_date(file_day(name)).alias("day")))
    dated = alike.select("n", F.filter(with_day, lambda file: file["day"].isNotNull()).alias("files"))
    each = dated.select("n", "files", F.explode("files").alias("file"))
    sizes = each.groupBy(F.col("file.name").alias("next_file")).agg(F.sum("n").alias("next_readings"))
    next_day = F.filter("files", lambda file: file["day"] == F.col("file.day") + 1)
    pairs = each.select("n", F.col("file.name").alias("source_file"), F.explode(next_day).alias("next"))
    counted = pairs.groupBy("source_file", F.col("next.name").alias("next_file")).agg(F.sum("n").alias("repeated"))
    return counted.join(sizes, "next_file").select("source_file", "next_file", "repeated", "next_readings")


def consolidate(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """One reading per sensor, type and moment: the version in the file that landed last.

    ``listing`` has ``filename`` and ``modified_at``; files it lacks count as
    older than all others.  Ties go to the greater file name, value and battery
    level.  ``files`` counts the files with a version, and ``conflicting`` tells
    whether their values differ as numbers.

    Versions are reduced to one per file before the shuffle that compares files.
    """
    key = ["sensor_id", "reading_type", "timestamp"]
    readings = raw.select(
        "source_file",
        "sensor_id",
        "reading_type",
        local_text("timestamp").alias("timestamp"),
        coerce_numeric("value").alias("value"),
        coerce_numeric("battery_level").alias("battery_level"),
    ).where("sensor_id is not null and reading_type is not null and timestamp is not null and value is not null")
    per_file = readings.groupBy(*key, "source_file").agg(
        F.max(F.struct("value", "battery_level")).alias("top"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    landed = listing.groupBy(F.col("filename").alias("source_file")).agg(F.max("modified_at").alias("landed"))
    winner = F.max(F.struct("landed", "source_file", "top")).alias("w")
    merged = per_file.join(landed, "source_file", "left").groupBy(*key)
    return merged.agg(winner, F.count(F.lit(1)).alias("files"), (F.min("low") != F.max("high")).alias("conflicting")).select(
        *key, "w.top.value", "w.top.battery_level", "w.source_file", "files", "conflicting"
    )
