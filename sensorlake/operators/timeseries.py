"""Per-series means over dates and rows, and the store's write order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.schemas import SERIES

# Row order inside a series: local time text, then value, then battery level.
ORDER_COLUMNS = ["timestamp", "value", "battery_level"]


def row_order() -> list:
    """Sort expressions of the row order inside a series, missing values last."""
    return [F.asc_nulls_last(c) for c in ORDER_COLUMNS]


def daily_means(df: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Row count and mean calibrated value per series and local date."""
    return (
        df.where(F.col("date").isNotNull())
        .groupBy(*keys, "date")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("calibrated_value").alias("daily_avg"))
    )


def hot_groups(df: DataFrame, keys: list[str], min_rows: int) -> list:
    """Key tuples of groups with at least ``min_rows`` rows (at most rows / ``min_rows``)."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= F.lit(min_rows))
        .select(*keys)
        .collect()
    )


def with_rolling_avg(
    df: DataFrame,
    keys: list[str] = SERIES,
    rows: int = 7,
    name: str = "7day_rolling_avg",
    hot_group_rows: int | None = None,
) -> DataFrame:
    """Mean of the row and up to ``rows - 1`` earlier rows of its series.

    The frame counts rows, not days, and crosses dates.  With
    ``hot_group_rows``, series of that many rows or more are computed by
    range-partitioned slices instead of one task each.
    """
    from sensorlake.operators.rolling_split import rolling_mean_split

    w = Window.partitionBy(*keys).orderBy(*row_order()).rowsBetween(-(rows - 1), 0)

    def windowed(part: DataFrame) -> DataFrame:
        return part.withColumn(name, F.avg("calibrated_value").over(w))

    hot = hot_groups(df, keys, hot_group_rows) if hot_group_rows else []
    if not hot:
        return windowed(df)
    hot_keys = F.broadcast(df.sparkSession.createDataFrame(hot, df.select(*keys).schema))
    cold = windowed(df.join(hot_keys, keys, "left_anti"))
    heavy = rolling_mean_split(
        df.join(hot_keys, keys, "left_semi"), keys, row_order(), "calibrated_value", name, rows
    )
    return cold.unionByName(heavy.select(*cold.columns))


def with_rolling_days(
    df: DataFrame, keys: list[str] = SERIES, days: int = 7, name: str = "rolling_7d_avg"
) -> DataFrame:
    """Mean over the series' rows dated from ``date - (days - 1)`` to ``date``.

    Computed on one row per series and date (sum and count), so the range
    window sorts daily aggregates rather than readings; the result is joined
    back to the rows on (series, date).
    """
    daily = (
        df.where(F.col("date").isNotNull())
        .groupBy(*keys, "date")
        .agg(F.sum("calibrated_value").alias("_s"), F.count("calibrated_value").alias("_n"))
    )
    w = Window.partitionBy(*keys).orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        *keys, "date", (F.sum("_s").over(w) / F.sum("_n").over(w)).alias(name)
    )
    return df.join(rolled, [*keys, "date"], "left")


# Rows from which one file is numbered by range-partitioned slices.
HOT_GROUP_ROWS = 5_000_000


def with_position(
    df: DataFrame, keys: list[str] = ["source_file"], hot_group_rows: int | None = HOT_GROUP_ROWS
) -> DataFrame:
    """Number rows from 1 within each file in the store's write order.

    A window numbers each file in one task; files with ``hot_group_rows``
    rows or more (found by one aggregation, at most rows / ``hot_group_rows``
    of them) are numbered by range-partitioned slices instead.
    """
    from sensorlake.operators.rolling_split import number_rows_split

    order = [*row_order(), F.asc("sensor_id"), F.asc("reading_type")]
    w = Window.partitionBy(*keys).orderBy(*order)

    def windowed(part: DataFrame) -> DataFrame:
        return part.withColumn("position", F.row_number().over(w).cast("long"))

    hot = hot_groups(df, keys, hot_group_rows) if hot_group_rows else []
    if not hot:
        return windowed(df)
    hot_keys = F.broadcast(df.sparkSession.createDataFrame(hot, df.select(*keys).schema))
    cold = windowed(df.join(hot_keys, keys, "left_anti"))
    heavy = number_rows_split(df.join(hot_keys, keys, "left_semi"), keys, order, "position")
    return cold.unionByName(heavy.select(*cold.columns))
