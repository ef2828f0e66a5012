"""Raw-row cleaning: repeat removal, completeness, coercion and outliers.

Everything is computed per landed file: a series is
``(source_file, sensor_id, reading_type)`` and statistics never cross files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.numeric import coerce_numeric
from sensorlake.schemas import RAW_COLUMNS, REQUIRED, SERIES

#: Raw rows from which one series is too large for a task.
HOT_SERIES_ROWS = 5_000_000


def hot_series(raw: DataFrame, min_rows: int) -> DataFrame | None:
    """Keys of the series with at least ``min_rows`` raw rows; None if there are none.

    A series lies in one file, so rows per file are counted first, which reads
    one column and shuffles a row per file.  Only files that are large enough
    are counted by series.  At most (raw rows / ``min_rows``) files and keys
    qualify, so both lists are small by construction.
    """
    large = lambda rows, *keys: rows.groupBy(*keys).count().where(F.col("count") >= min_rows).select(*keys)
    files = large(raw, "source_file").collect()
    if not files:
        return None
    session = raw.sparkSession
    in_files = raw.join(F.broadcast(session.createDataFrame(files, "source_file string")), "source_file", "left_semi")
    keys = large(in_files, *SERIES).collect()
    return session.createDataFrame(keys, raw.select(*SERIES).schema) if keys else None


def by_series_size(
    raw: DataFrame,
    usual: Callable[[DataFrame], DataFrame],
    split: Callable[[DataFrame], DataFrame],
    min_rows: int | None = HOT_SERIES_ROWS,
) -> DataFrame:
    """``usual`` of all series that fit a task, and ``split`` of those with ``min_rows`` raw rows or more.

    Both give the same columns.  With None for ``min_rows`` every series counts as usual.
    """
    keys = hot_series(raw, min_rows) if min_rows else None
    if keys is None:
        return usual(raw)
    cold = raw.join(F.broadcast(keys), SERIES, "left_anti")
    return usual(cold).unionByName(split(raw.join(F.broadcast(keys), SERIES, "left_semi")))


def series_together(
    raw: DataFrame, job: Callable[[DataFrame], DataFrame], hot_series_rows: int | None = HOT_SERIES_ROWS
) -> DataFrame:
    """``job``, which compares rows within series, on rows that are first brought together by series.

    Raw rows hardly ever repeat, so comparing them where they are read saves no
    shuffling, and a task would hold all rows of its share of a file, however
    many.  Only oversized series are compared there first.
    """
    return by_series_size(raw, lambda rows: job(rows.repartition(*SERIES)), job, hot_series_rows)


def dedup_rows(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop exact repeats within each file; copies in other files stay.

    Nulls compare equal and text compares exactly.  ``source_file`` is part of
    the key, so the shuffle also groups rows by file.
    """
    columns = columns or ["source_file"] + RAW_COLUMNS
    return raw.dropDuplicates(columns)


def count_copies(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with how many times each occurs (map-side combined)."""
    return raw.groupBy("source_file", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def drop_incomplete(raw: DataFrame, required: list[str] = REQUIRED) -> DataFrame:
    """Drop rows missing any required field; empty or bad text is not missing."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return raw.where(cond)


def with_battery(df: DataFrame) -> DataFrame:
    """Coerce ``battery_level``, adding an all-null column when it is absent."""
    if "battery_level" in df.columns:
        return df.withColumn("battery_level", coerce_numeric("battery_level"))
    return df.withColumn("battery_level", F.lit(None).cast("double"))


def coerce_values(df: DataFrame) -> DataFrame:
    """Numeric ``value`` and ``battery_level``; unparseable text becomes null."""
    return with_battery(df.withColumn("value", coerce_numeric("value")))


def series_stats(df: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Mean, population deviation and count of each series' parsed values."""
    return df.groupBy(*keys).agg(
        F.avg("value").alias("_mean"),
        F.stddev_pop("value").alias("_sd"),
        F.count("value").alias("_n"),
    )


def zscore_expr(value="value", mean="_mean", sd="_sd"):
    """(value - mean) / sd, and 0 when the deviation is 0 (one-value series)."""
    return F.when(F.col(sd) == 0, F.lit(0.0)).otherwise((F.col(value) - F.col(mean)) / F.col(sd))


def add_zscore(df: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Population z-score of each parsed value within its series.

    The statistics come from a grouped aggregation (partial aggregation on the
    map side, so a heavy series costs no more than its row count) and are
    joined back on the series keys; adaptive execution chooses a broadcast or a
    skew-split sort-merge join from the measured size of the statistics.
    Rows are expected to carry only parsed values (see ``drop_unparsed``).
    """
    stats = series_stats(df, keys)
    return (
        df.join(stats, keys, "inner")
        .withColumn("zscore", zscore_expr())
        .drop("_mean", "_sd", "_n")
    )


def add_windowed_zscore(df: DataFrame) -> DataFrame:
    """:func:`add_zscore` for series that fit a task, without reading the rows a second time.

    Rows that are already partitioned by series are not shuffled again.
    """
    w = Window.partitionBy(*SERIES)
    stats = {"_mean": F.avg("value").over(w), "_sd": F.stddev_pop("value").over(w)}
    return df.withColumns(stats).withColumn("zscore", zscore_expr()).drop("_mean", "_sd")


def drop_unparsed(df: DataFrame) -> DataFrame:
    """Drop rows whose value did not parse."""
    return df.where(F.col("value").isNotNull())


def filter_outliers(df: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Keep rows with an absolute z-score of at most ``threshold``."""
    return df.where(F.abs(F.col("zscore")) <= F.lit(threshold))


def clean_raw(raw: DataFrame) -> DataFrame:
    """Repeat removal then completeness: the starting point of every series."""
    return drop_incomplete(dedup_rows(raw))


def outlier_counts(
    raw: DataFrame, threshold: float = 3.0, hot_series_rows: int | None = HOT_SERIES_ROWS
) -> DataFrame:
    """Per series: rows, parsed rows, outliers beyond ``threshold`` and kept rows.

    Usual series take one exchange, which repeat removal, scores and counts share.
    """

    def counted(scored: DataFrame) -> DataFrame:
        return scored.groupBy(*SERIES).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("value").alias("numeric_rows"),
            F.count_if(F.abs("zscore") > threshold).alias("outliers"),
        )

    values = lambda rows: coerce_values(clean_raw(rows)).select(*SERIES, "value")
    usual = lambda rows: counted(add_windowed_zscore(values(rows.repartition(*SERIES))))
    counts = by_series_size(raw, usual, lambda rows: counted(add_zscore(values(rows))), hot_series_rows)
    return counts.withColumn("kept", F.col("numeric_rows") - F.col("outliers"))
