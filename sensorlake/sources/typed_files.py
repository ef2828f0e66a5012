"""Raw files that each carry their own column types.

Devices and gateways write the same raw columns with different physical
types: values as text or numbers, times as text, as timestamps with or without
zone, or as epoch nanoseconds.  The footers (read in tasks by the audit) group
the files by schema; each group is read with its own schema, its columns are
rendered to the raw text forms the cleaning rules expect, and the groups are
stacked by name.  Only the handful of distinct schemas is looped over on the
driver, never the files' rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.schemas import RAW_COLUMNS, REQUIRED
from sensorlake.session import configure
from sensorlake.sources import landing

# Instant text with microseconds; a trailing Z marks UTC.
_ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _as_raw_text(name: str, type_name: str) -> Column:
    """A raw column rendered as the text a device would have sent."""
    col = F.col(name)
    if name == "timestamp":
        if type_name == "timestamp":
            return F.concat(F.date_format(col, _ISO_MICROS), F.lit("Z"))
        if type_name == "timestamp_ntz":
            return F.date_format(col, _ISO_MICROS)
        if type_name in ("bigint", "int"):
            micros = F.floor(col.cast("decimal(38,0)") / F.lit(1000)).cast("long")
            return F.concat(F.date_format(F.timestamp_micros(micros), _ISO_MICROS), F.lit("Z"))
    if type_name in ("double", "float"):
        return F.when(~F.isnan(col), col.cast("string"))
    return col.cast("string")


def read_typed_files(spark: SparkSession, paths_audit: DataFrame) -> DataFrame:
    """Raw readings (all text) of audited files whose footers name the required columns.

    ``paths_audit`` is the output of ``landing.audit_files``.
    """
    configure(spark)
    usable = paths_audit.where(F.col("success")).select(
        "path", F.to_json(F.col("columns")).alias("signature")
    )
    groups = usable.groupBy("signature").agg(F.collect_list("path").alias("paths")).collect()
    parts = []
    for g in groups:
        cols = {c["column_name"]: c["column_type"] for c in _parse(g.signature)}
        if not all(r in cols for r in REQUIRED):
            continue
        ddl = ", ".join(f"`{n}` {t}" for n, t in cols.items() if n in RAW_COLUMNS)
        df = spark.read.schema(ddl).parquet(*g.paths)
        parts.append(
            df.select(
                landing.source_file_name().alias("source_file"),
                *[
                    (_as_raw_text(c, cols[c]) if c in cols else F.lit(None).cast("string")).alias(c)
                    for c in RAW_COLUMNS
                ],
            )
        )
    if not parts:
        return spark.createDataFrame([], "source_file string, " + ", ".join(f"{c} string" for c in RAW_COLUMNS))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _parse(signature: str) -> list[dict]:
    import json

    return json.loads(signature)
