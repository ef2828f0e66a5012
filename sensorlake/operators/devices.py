"""What the stored readings tell about the devices: silence, drift, batteries, hourly series, weather.

Times are the stored local wall-clock texts; rows without a valid one are left
out.  Everything that needs an order works on one row per clock hour (or day),
so a sensor that sends most of the readings weighs no more than another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.timeparse import floor_hour_seconds, format_seconds, parse_wallclock_seconds
from sensorlake.operators.quality import sensor_times

HOUR = 3600


def sensor_outages(df: DataFrame) -> DataFrame:
    """Every unbroken run of clock hours between two readings in which a sensor sent nothing.

    ``last_seen`` and ``next_seen`` are the readings on either side.  The hours
    of a sensor add up to its missing clock hours; no grid of hours is built, so
    a clock stuck decades ago costs one row.
    """
    hours = (
        sensor_times(df)
        .groupBy("sensor_id", floor_hour_seconds(F.col("ts")).alias("h"))
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    )
    by_hour = Window.partitionBy("sensor_id").orderBy("h")
    silent = F.floor((F.lead("h").over(by_hour) - F.col("h")) / HOUR) - 1
    return (
        hours.select("sensor_id", "last", F.lead("first").over(by_hour).alias("next"), silent.cast("long").alias("hours"))
        .where("hours > 0")
        .select("sensor_id", format_seconds(F.col("last")).alias("last_seen"), format_seconds(F.col("next")).alias("next_seen"), "hours")
    )


def hourly_means(df: DataFrame) -> DataFrame:
    """Mean calibrated value and number of rows per sensor, reading type and clock hour ``h`` (epoch seconds)."""
    timed = df.select("sensor_id", "reading_type", "calibrated_value", parse_wallclock_seconds("timestamp").alias("ts"))
    return (
        timed.where("ts is not null and sensor_id is not null")
        .groupBy("sensor_id", "reading_type", floor_hour_seconds(F.col("ts")).alias("h"))
        .agg(F.avg("calibrated_value").alias("value"), F.count(F.lit(1)).alias("readings"))
    )


def station_drift(df: DataFrame, station: str) -> DataFrame:
    """Median difference of every sensor from the ``station``, over the hours in which both report a type.

    The median is exact.  Readings are reduced to hourly means first, and only
    those meet the station's.
    """
    means = hourly_means(df)
    at_station = means.where(F.col("sensor_id") == station).select("reading_type", "h", F.col("value").alias("_station"))
    return (
        means.where(F.col("sensor_id") != station)
        .join(at_station, ["reading_type", "h"])
        .groupBy("sensor_id", "reading_type")
        .agg(F.count(F.lit(1)).alias("shared_hours"), F.median(F.col("value") - F.col("_station")).alias("median_difference"))
    )


def hourly_series(df: DataFrame, max_gap: int = 6) -> DataFrame:
    """Hourly means per sensor and reading type, with gaps of up to ``max_gap`` hours filled in.

    Filled hours have no ``readings`` and lie on the line between the means
    beside the gap.  Longer gaps stay open.
    """
    by_hour = Window.partitionBy("sensor_id", "reading_type").orderBy("h")
    steps = F.floor((F.lead("h").over(by_hour) - F.col("h")) / HOUR).cast("int")
    spans = hourly_means(df).withColumns({"_steps": steps, "_next": F.lead("value").over(by_hour)})
    last = F.when(F.col("_steps") <= max_gap + 1, F.col("_steps") - 1).otherwise(0)
    rows = spans.withColumn("_k", F.explode(F.sequence(F.lit(0), F.coalesce(last, F.lit(0)))))
    filled = F.col("value") + (F.col("_next") - F.col("value")) * F.col("_k") / F.col("_steps")
    own = F.col("_k") == 0
    return rows.select(
        "sensor_id",
        "reading_type",
        format_seconds(F.col("h") + F.col("_k") * HOUR).alias("hour"),
        F.when(own, F.col("value")).otherwise(filled).alias("value"),
        F.when(own, F.col("readings")).otherwise(0).alias("readings"),
    )


def attach_weather(
    df: DataFrame, station: str, max_age: int = 60, types: tuple[str, ...] = ("temperature", "humidity")
) -> DataFrame:
    """Every reading of the other sensors with the station's latest means up to its moment.

    ``weather_<type>`` is the mean of the station's readings of that type at its
    latest time that is not after the reading and at most ``max_age`` minutes
    before it; null if there is none.

    Times are cut into spans of ``max_age``, so what a reading needs lies in its
    own span or the one before.  The station's times are listed per span, and
    readings meet that short list instead of the station's rows.
    """
    span = max_age * 60
    timed = df.withColumn("_ts", parse_wallclock_seconds("timestamp")).where("_ts is not null")
    at_station = (
        timed.where((F.col("sensor_id") == station) & F.col("reading_type").isin(*types))
        .groupBy("reading_type", "_ts")
        .agg(F.avg("calibrated_value").alias("_mean"))
        .withColumn("_span", F.explode(F.array(F.floor(F.col("_ts") / span), F.floor(F.col("_ts") / span) + 1)))
    )
    listed = [
        F.collect_list(F.when(F.col("reading_type") == t, F.struct("_ts", "_mean"))).alias(f"_{k}") for k, t in enumerate(types)
    ]
    spans = at_station.groupBy("_span").agg(*listed)
    fits = lambda x: (x["_ts"] <= F.col("_ts")) & (x["_ts"] >= F.col("_ts") - span)
    found = {f"weather_{t}": F.array_max(F.filter(f"_{k}", fits))["_mean"] for k, t in enumerate(types)}
    readings = timed.where(F.col("sensor_id") != station).withColumn("_span", F.floor(F.col("_ts") / span))
    return readings.join(spans, "_span", "left").withColumns(found).select(*df.columns, *found)


def battery_forecast(df: DataFrame, as_of: dt.date | None = None, days: int = 30, low: float = 10.0) -> DataFrame:
    """When each sensor's battery will fall to ``low`` percent, by the line through its latest daily levels.

    Daily levels are means over the ``days`` dates that end with ``as_of`` (the
    run's calendar day if None).  ``level`` is the line's value at ``as_of`` and
    ``days_left`` is null if the line does not fall.  Sensors with levels on one
    date only have no line and no row.
    """
    day = F.lit(as_of or dt.date.today())
    age = F.datediff(F.col("date"), day)
    daily = (
        df.where((age <= 0) & (age > -days) & F.col("battery_level").isNotNull())
        .groupBy("sensor_id", age.alias("x"))
        .agg(F.avg("battery_level").alias("y"))
    )
    lines = daily.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("dates"), F.regr_intercept("y", "x").alias("level"), F.regr_slope("y", "x").alias("change_per_day")
    )
    left = F.when(F.col("level") <= low + 1e-9, 0.0).when(F.col("change_per_day") < -1e-9, (low - F.col("level")) / F.col("change_per_day"))
    return lines.where("dates > 1").withColumn("days_left", left)
