"""The processed store: Parquet partitioned by local date and source file."""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.quality import quality_report
from sensorlake.schemas import REPORT_COLUMNS, STORE_PARTITIONS, STORED
from sensorlake.session import path_exists
from sensorlake.sources import landing

SCOPES = ("all", "today", "latest")

#: Rows that a task sorts and writes at a time; far fewer than would make adaptive execution split them.
WRITE_TASK_ROWS = 200_000


def select_dates(store: DataFrame, scope: str = "latest", as_of: dt.date | None = None) -> DataFrame:
    """Rows of the chosen dates: ``all``, ``today`` (``as_of``, default the run's
    calendar day) or ``latest`` (the greatest stored date; none gives no rows).

    ``latest`` is a scalar subquery on the partition column, which Spark turns
    into a partition filter on a partitioned store.
    """
    if scope == "all":
        return store
    if scope == "today":
        day = as_of or dt.date.today()
        return store.where(F.col("date") == F.lit(day))
    if scope == "latest":
        return store.where(F.col("date") == store.select(F.max("date")).scalar())
    raise ValueError(f"unknown scope {scope!r}; expected one of {SCOPES}")


def _in_shares(df: DataFrame) -> DataFrame:
    """The rows as they are written: whole partitions in shares that fit a task, sorted."""
    data_cols = [c for c in df.columns if c not in STORE_PARTITIONS]
    default = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = max(default, -(-df.count() // WRITE_TASK_ROWS))
    rows = df.select(*data_cols, *STORE_PARTITIONS).hint("rebalance", shares, *STORE_PARTITIONS)
    return rows.sortWithinPartitions(*STORE_PARTITIONS, F.asc_nulls_last("timestamp"))


def _folder_name(column: str, value) -> str:
    """``column=value`` as Spark names the folder of a partition."""
    if value is None or value == "":
        return f"{column}=__HIVE_DEFAULT_PARTITION__"
    return f"{column}=" + re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", str(value))


def _partition_runs(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    """The slices of a sorted batch that lie in one partition each, with the partition's folder."""
    ends = pc.run_end_encode(pc.binary_join_element_wise(
        *(pc.fill_null(batch.column(c).cast(pa.string()), "") for c in STORE_PARTITIONS), "/"
    )).run_ends.to_pylist()
    data = batch.drop_columns(STORE_PARTITIONS)
    for start, end in zip([0, *ends], ends):
        yield "/".join(_folder_name(c, batch.column(c)[start].as_py()) for c in STORE_PARTITIONS), data.slice(start, end - start)


def fill_folder(df: DataFrame, path: str) -> None:
    """Write ``df`` into the new folder ``path``, laid out as by :func:`write_partitioned`.

    For folders that nobody reads before this returns.  On a local disk, Spark's
    own writer starts a process for every new file and folder to set its
    permissions, which takes far longer than writing a small partition.  So tasks
    write their files with Arrow there.  A file takes its name once it is
    complete, and a task that runs again replaces what it wrote before.
    """
    target = landing.qualified_path(df.sparkSession, path)
    if not target.startswith("file:"):
        write_partitioned(df, path, mode="error")
        return
    root = landing._local_or_uri(target)[1]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}.gz.parquet"
        folder, draft, writer = None, None, None

        def finish() -> None:
            if writer is not None:
                writer.close()
                os.replace(draft, f"{root}/{folder}/{name}")

        for batch in batches:
            for place, rows in _partition_runs(batch):
                if place != folder:
                    finish()
                    folder = place
                    os.makedirs(f"{root}/{folder}", exist_ok=True)
                    # Readers pass over names that start with an underscore.
                    draft = f"{root}/{folder}/_{task.taskAttemptId()}-{name}"
                    writer = pq.ParquetWriter(draft, rows.schema, compression="gzip")
                writer.write_batch(rows)
        finish()
        yield from ()

    _in_shares(df).mapInArrow(write, "written long").write.format("noop").mode("overwrite").save()


def write_partitioned(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write gzip Parquet split by local date, then source file.

    Rows are rebalanced on the partition columns first, into shares that grow in
    number with the rows.  So a partition is written by one task as one file,
    sorted by local time, and only one that is oversized itself is split over
    several tasks (several sorted files); small ones are packed together.  Shares
    of a fixed number would outgrow a task, and splitting one cuts up every
    partition in it.  ``df`` is counted first.

    All files become visible at job commit.  Overwrites are dynamic: only
    partitions present in ``df`` are replaced, the rest stay.  They are replaced
    one after another, so a new folder is filled faster with :func:`fill_folder`.
    An empty ``df`` writes no partition.
    """
    (
        _in_shares(df)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*STORE_PARTITIONS)
        .option("compression", "gzip")
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str, schema=STORED, ignore_corrupt: bool = False) -> DataFrame:
    """Read the store back; ``date`` and ``source_file`` come from the paths.  A missing store has no rows.

    Declaring the schema keeps partition values as typed (a date and exact
    text) instead of inferring them.  ``ignore_corrupt`` skips unreadable files.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    if ignore_corrupt:
        reader = reader.option("ignoreCorruptFiles", "true")
    return reader.parquet(path).select(*[f.name for f in schema.fields])


def store_files(spark: SparkSession, path: str) -> DataFrame:
    """Every data file of the store, as (filename, path).  Only names are read."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], "filename string, path string")
    files = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter="*.parquet").load(path)
    return files.select(F.substring_index("path", "/", -1).alias("filename"), "path")


def unreadable_files(spark: SparkSession, path: str) -> DataFrame:
    """Store files that do not decode in full, with the error each one raised.

    These are exactly the files a tolerant read skips.
    """
    audit = landing.audit_files(store_files(spark, path))
    return audit.where(~F.col("success")).select(
        "path", F.col("error_message").alias("error")
    )


# Report header: the shares carry a ``%`` suffix in the written file.
REPORT_HEADER = [c[: -len("_pct")] + "_%" if c.endswith("_pct") else c for c in REPORT_COLUMNS]
REPORT_SCHEMA = (
    "reading_type string, total_records bigint, missing_value_pct double, "
    "anomalous_reading_pct double, battery_level_missing_pct double, "
    "sensor_id string, missing_hours bigint"
)


# Doubled quotes, and line breaks and white space kept as they are, so that every sensor id reads back exactly.
_CSV = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write the quality report as one CSV file with a header in the folder ``path``.

    An earlier report is replaced at once: the new file is written beside it
    and then takes its name, so readers find one of the two, whole, and a run
    that fails leaves the earlier one.

    Type rows come first, then sensor rows; missing values are empty cells.
    The report has one row per reading type and per sensor, so it is gathered
    into a single task to produce a single file.
    """
    ordered = report.select(*[F.col(c).alias(h) for c, h in zip(REPORT_COLUMNS, REPORT_HEADER)])
    # Readers pass over names that start with an underscore.
    draft = f"{path.rstrip('/')}/_draft-{uuid.uuid4().hex}"
    (
        ordered.repartition(1)
        .sortWithinPartitions(F.col("reading_type").isNull(), "reading_type", "sensor_id")
        .write.options(**_CSV)
        .csv(draft)
    )
    sc = report.sparkSession.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(draft)
    conf = sc._jsc.hadoopConfiguration()
    fs = folder.getFileSystem(conf)
    written = next(f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().endswith(".csv"))
    options = sc._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    target = fs.makeQualified(hadoop.Path(path, "report.csv"))
    hadoop.FileContext.getFileContext(target.toUri(), conf).rename(fs.makeQualified(written), target, options)
    fs.delete(folder, True)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report back with typed columns named ``*_pct``; without a report there are no rows."""
    if not path_exists(spark, f"{path.rstrip('/')}/report.csv"):
        return spark.createDataFrame([], REPORT_SCHEMA)
    # Only cells without quotes are missing values; the null mark cannot occur in a text.
    reader = spark.read.options(**_CSV, multiLine=True, nullValue="\0", emptyValue="").schema(REPORT_SCHEMA)
    return reader.csv(f"{path.rstrip('/')}/report.csv")


class PublishedReport(NamedTuple):
    """The ``report`` as it stands after a run, and the store files that the run ``skipped``, with their errors."""

    report: DataFrame
    skipped: DataFrame


def publish_report(
    spark: SparkSession, store_path: str, report_path: str, scope: str = "latest", as_of: dt.date | None = None
) -> PublishedReport:
    """Report on a partitioned store, whatever state it is in.

    Files that cannot be read are skipped and listed.  If nothing can be read,
    or the store is gone, the earlier report stays as it is.
    """
    skipped = unreadable_files(spark, store_path)
    selected = select_dates(read_store(spark, store_path, ignore_corrupt=True), scope, as_of)
    if not selected.isEmpty():
        write_report_csv(quality_report(selected), report_path)
    return PublishedReport(read_report_csv(spark, report_path), skipped)
