"""Declared schemas of every table the library reads or writes."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The required raw fields, in the order the devices send them.
REQUIRED = ["sensor_id", "timestamp", "reading_type", "value"]
# A series: one sensor's readings of one measure within one landed file.
SERIES = ["source_file", "sensor_id", "reading_type"]

RAW_COLUMNS = ["sensor_id", "timestamp", "reading_type", "value", "battery_level", "firmware"]

RAW_FILE = StructType([StructField(c, StringType()) for c in RAW_COLUMNS])
RAW = StructType([StructField("source_file", StringType(), False)] + RAW_FILE.fields)

CALIBRATION = StructType(
    [
        StructField("reading_type", StringType(), False),
        StructField("gain", DoubleType(), False),
        StructField("offset", DoubleType(), False),
        StructField("lo", DoubleType()),
        StructField("hi", DoubleType()),
    ]
)

STORED = StructType(
    [
        StructField("source_file", StringType()),
        StructField("sensor_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("reading_type", StringType()),
        StructField("value", DoubleType()),
        StructField("battery_level", DoubleType()),
        StructField("calibrated_value", DoubleType()),
        StructField("anomalous_reading", IntegerType()),
        StructField("date", DateType()),
    ]
)
STORED_COLUMNS = [f.name for f in STORED.fields]

PROCESSED_COLUMNS = STORED_COLUMNS + ["daily_avg", "7day_rolling_avg"]
PROCESSED = StructType(
    STORED.fields + [StructField("daily_avg", DoubleType()), StructField("7day_rolling_avg", DoubleType())]
)
# Partitioned store layout: data columns first, partition columns last.
STORE_PARTITIONS = ["date", "source_file"]

LEDGER = StructType(
    [
        StructField("filename", StringType(), False),
        StructField("success", BooleanType(), False),
        StructField("n_records", LongType(), False),
        StructField("error_message", StringType()),
        StructField("attempted_at", TimestampType(), False),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

LISTING = StructType(
    [
        StructField("filename", StringType(), False),
        StructField("size_bytes", LongType(), False),
        StructField("modified_at", TimestampType(), False),
    ]
)

FILE_SCHEMA = StructType(
    [
        StructField("filename", StringType(), False),
        StructField("position", IntegerType(), False),
        StructField("column_name", StringType(), False),
        StructField("column_type", StringType(), False),
    ]
)

REPORT_COLUMNS = [
    "reading_type",
    "total_records",
    "missing_value_pct",
    "anomalous_reading_pct",
    "battery_level_missing_pct",
    "sensor_id",
    "missing_hours",
]
