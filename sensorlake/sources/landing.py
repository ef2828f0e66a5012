"""The landing folder: its listing, a per-file audit and scans of raw files.

Listing a folder is a metadata call made once on the Spark driver, as Spark's
own file index does.  Everything that opens a file runs in tasks: the audit
ships file paths, not file contents, and each task decodes its share of files
with Arrow, so one damaged file only fails its own row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sensorlake.functions.names import is_listed_parquet
from sensorlake.schemas import RAW_FILE

FOLDER_LISTING = StructType(
    [
        StructField("filename", StringType(), False),
        StructField("size_bytes", LongType(), False),
        StructField("modified_at", TimestampType(), False),
        StructField("path", StringType(), False),
    ]
)

COLUMN = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("column_name", StringType(), False),
        StructField("column_type", StringType(), False),
    ]
)

AUDIT = StructType(
    [
        StructField("filename", StringType(), False),
        StructField("path", StringType(), False),
        StructField("success", BooleanType(), False),
        StructField("n_records", LongType(), False),
        StructField("error_message", StringType()),
        StructField("columns", ArrayType(COLUMN)),
    ]
)

# Rows decoded per Arrow batch while auditing a file.
AUDIT_BATCH_ROWS = 65_536


def list_folder(spark: SparkSession, path: str) -> DataFrame:
    """Files directly inside ``path`` (no recursion): name, size, mtime and full path.

    Subfolders are not entered and not listed.  A missing folder lists nothing.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    if fs.exists(folder):
        for st in fs.listStatus(folder):
            if st.isFile():
                p = st.getPath()
                modified = dt.datetime.fromtimestamp(st.getModificationTime() / 1000, dt.timezone.utc)
                rows.append((p.getName(), int(st.getLen()), modified.replace(tzinfo=None), p.toString()))
    return spark.createDataFrame(rows, FOLDER_LISTING)


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, as listings spell it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def listed_parquet(listing: DataFrame) -> DataFrame:
    """Entries of a folder listing that name raw Parquet files (any letter case)."""
    return listing.where(is_listed_parquet(F.col("filename")))


def _local_or_uri(path: str):
    """(filesystem, path) for Arrow from a Hadoop path string."""
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        rest = path[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return pafs.LocalFileSystem(), rest
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    scheme, rest = path.split("://", 1)
    if scheme in ("s3a", "s3n"):
        scheme = "s3"
    return pafs.FileSystem.from_uri(f"{scheme}://{rest}")


def spark_type_name(arrow_type) -> str:
    """Spark's name for the type an Arrow column is read as.

    Nanosecond timestamps are read as their epoch-nanosecond count (see
    ``sensorlake.session.configure``).
    """
    import pyarrow as pa
    import pyarrow.types as t

    if t.is_string(arrow_type) or t.is_large_string(arrow_type):
        return "string"
    if t.is_boolean(arrow_type):
        return "boolean"
    if t.is_int8(arrow_type):
        return "tinyint"
    if t.is_int16(arrow_type):
        return "smallint"
    if t.is_int32(arrow_type):
        return "int"
    if t.is_int64(arrow_type):
        return "bigint"
    if t.is_unsigned_integer(arrow_type):
        return {8: "smallint", 16: "int", 32: "bigint"}.get(arrow_type.bit_width, "decimal(20,0)")
    if t.is_float32(arrow_type):
        return "float"
    if t.is_float64(arrow_type):
        return "double"
    if t.is_decimal(arrow_type):
        return f"decimal({arrow_type.precision},{arrow_type.scale})"
    if t.is_timestamp(arrow_type):
        if arrow_type.unit == "ns":
            return "bigint"
        return "timestamp" if arrow_type.tz is not None else "timestamp_ntz"
    if t.is_date(arrow_type):
        return "date"
    if t.is_binary(arrow_type) or t.is_large_binary(arrow_type):
        return "binary"
    if arrow_type == pa.null():
        return "void"
    return str(arrow_type)


def _audit_one(path: str):
    """(success, rows, error, columns) for one file, decoding every row group."""
    import pyarrow.parquet as pq

    columns = None
    try:
        filesystem, inner = _local_or_uri(path)
        with filesystem.open_input_file(inner) as handle:
            pf = pq.ParquetFile(handle)
            schema = pf.schema_arrow
            columns = [
                {"position": i, "column_name": f.name, "column_type": spark_type_name(f.type)}
                for i, f in enumerate(schema)
            ]
            rows = 0
            for batch in pf.iter_batches(batch_size=AUDIT_BATCH_ROWS):
                rows += batch.num_rows
        return True, rows, None, columns
    except Exception as exc:
        message = f"{type(exc).__name__}: {exc}".strip() or type(exc).__name__
        return False, 0, message, columns


def _audit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for name, path in zip(pdf["filename"], pdf["path"]):
            ok, rows, error, columns = _audit_one(path)
            out.append(
                {
                    "filename": name,
                    "path": path,
                    "success": ok,
                    "n_records": rows,
                    "error_message": error,
                    "columns": columns,
                }
            )
        yield pd.DataFrame(out, columns=AUDIT.fieldNames())


def audit_files(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Open and decode every file of ``files`` (columns ``filename``, ``path``).

    One row per file: whether the whole file decodes, its row count (0 on
    failure), the error text on failure and its columns in file order (null
    when even the footer cannot be read).  Files are hash-spread over
    ``partitions`` tasks (default: the cluster's parallelism) with a fixed
    partition count, so adaptive execution does not fold the small list of
    names into a single task.
    """
    n = partitions or files.sparkSession.sparkContext.defaultParallelism
    return (
        files.select("filename", "path")
        .repartition(n, "filename")
        .mapInPandas(_audit_batches, AUDIT)
    )


def audit_ledger_rows(audit: DataFrame) -> DataFrame:
    """The ledger's view of an audit: filename, success, n_records, error_message."""
    return audit.select("filename", "success", "n_records", "error_message")


def describe_files(audit: DataFrame) -> DataFrame:
    """One row per column of every file whose footer could be read."""
    return audit.where(F.col("columns").isNotNull()).select(
        "filename", F.inline("columns")
    ).select("filename", "position", "column_name", "column_type")


def source_file_name() -> Column:
    """Plain name of the file a scanned row came from.

    Spark reports file names percent-encoded (a space as ``%20``) but leaves a
    ``+`` as is, so the ``+`` is protected before decoding.
    """
    encoded = F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B")
    return F.url_decode(encoded)


def read_raw_files(spark: SparkSession, paths, schema: StructType = RAW_FILE) -> DataFrame:
    """Raw readings of the given files or folders under a declared schema.

    Columns a file lacks come back null; ``source_file`` is the plain name of
    the file each row came from.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.schema(schema).parquet(*paths)
    return df.select(source_file_name().alias("source_file"), *schema.fieldNames())
