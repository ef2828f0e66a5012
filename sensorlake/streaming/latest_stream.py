"""Keep each sensor's most recent reading per type current while files land.

Every batch of files is reduced to its latest readings, and those that are
later than what is known are appended under the batch's own run name.  The
current table is the latest of all appended rows, so the order in which files
arrive does not matter, a file that arrives late sets nothing back, and a batch
that is replayed after a failure replaces its own rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.numeric import coerce_numeric
from sensorlake.functions.timeparse import local_date, local_text
from sensorlake.operators.calibration import calibrate_and_flag
from sensorlake.operators.resends import file_day
from sensorlake.session import checkpoint_root, configure, path_exists
from sensorlake.sources.landed_rows import read_landed
from sensorlake.streaming.store_stream import landed_stream

SERIES = ["sensor_id", "reading_type"]
LATEST = "sensor_id string, reading_type string, timestamp string, value double, calibrated_value double, anomalous_reading int"


def latest_readings(spark: SparkSession, path: str) -> DataFrame:
    """The current table: the latest reading per sensor and type, the greatest value if several share its second."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], LATEST)
    top = F.max(F.struct("timestamp", "value", "calibrated_value", "anomalous_reading")).alias("top")
    return spark.read.schema(f"{LATEST}, run string").parquet(path).groupBy(*SERIES).agg(top).select(*SERIES, "top.*")


def latest_of_files(raw: DataFrame) -> DataFrame:
    """The latest reading per sensor and type of some raw rows.

    Readings dated more than a day after their file's day come from clocks that
    run ahead and do not count.
    """
    ahead = F.datediff(local_date("timestamp"), file_day(F.col("source_file"))) > 1
    readings = raw.where(~F.coalesce(ahead, F.lit(False))).select(*SERIES, local_text("timestamp").alias("timestamp"), coerce_numeric("value").alias("value"))
    valid = readings.where("sensor_id is not null and reading_type is not null and timestamp is not null and value is not null")
    return valid.groupBy(*SERIES).agg(F.max(F.struct("timestamp", "value")).alias("top")).select(*SERIES, "top.*")


def update_latest(files: DataFrame, path: str, calibration: DataFrame, run: str) -> None:
    """Take the readings of some landed files into the current table."""
    found = calibrate_and_flag(latest_of_files(read_landed(files)[0]), calibration)
    known = latest_readings(files.sparkSession, path).select(*SERIES, F.struct("timestamp", "value").alias("known"))
    later = found.join(known, SERIES, "left").where(F.col("known").isNull() | (F.struct("timestamp", "value") >= F.col("known")))
    rows = later.drop("known").withColumn("run", F.lit(run)).checkpoint()
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(path)


def start_latest_stream(
    spark: SparkSession,
    landing_path: str,
    path: str,
    checkpoint_path: str,
    calibration: DataFrame,
    files_per_batch: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the stream; ``available_now`` handles what has landed and stops."""
    configure(spark)
    checkpoint_root(spark)
    stream = hashlib.sha1(checkpoint_path.encode()).hexdigest()[:12]
    writer = (
        landed_stream(spark, landing_path, files_per_batch)
        .writeStream.foreachBatch(lambda batch, i: update_latest(batch, path, calibration, f"stream-{stream}-{i:012d}"))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
