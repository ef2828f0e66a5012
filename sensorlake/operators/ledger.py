"""The ingestion ledger: an append-only log of attempts and its current view.

Plain Parquet has no keyed upsert, so every attempt is appended and the
current state per file is derived: its latest successful attempt if any,
else its latest attempt.  Appends never rewrite a path that is being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.names import is_listed_parquet


def discover_files(listing: DataFrame) -> DataFrame:
    """Top-level ``.parquet`` names (any letter case) of a folder listing."""
    return listing.where(is_listed_parquet(F.col("filename"))).select("filename")


def pending_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed files with no successful attempt; failed ones are retried."""
    done = ledger.where(F.col("success")).select("filename")
    return discover_files(listing).join(done, "filename", "left_anti")


def ledger_current(ledger: DataFrame) -> DataFrame:
    """One row per file: its latest success, else its latest attempt, plus attempt count."""
    state = F.max_by(
        F.struct("success", "n_records", "error_message", "attempted_at"),
        F.struct(F.col("success"), F.col("attempted_at")),
    )
    return (
        ledger.groupBy("filename")
        .agg(state.alias("s"), F.count(F.lit(1)).alias("attempts"))
        .select(
            "filename",
            "s.success",
            F.col("s.n_records").cast("long").alias("n_records"),
            "s.error_message",
            "s.attempted_at",
            "attempts",
        )
    )


def failed_files(ledger: DataFrame) -> DataFrame:
    """Files whose every attempt failed, with attempt count and latest error."""
    return (
        ledger.groupBy("filename")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max(F.col("success").cast("int")).alias("_ok"),
            F.max_by("error_message", "attempted_at").alias("last_error"),
            F.max("attempted_at").alias("last_attempt"),
        )
        .where(F.col("_ok") == 0)
        .select("filename", "attempts", "last_error", "last_attempt")
    )


def reconcile_files(listing: DataFrame, ledger: DataFrame, raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Where each file stands: listed, ingested, and its rows in the raw data and in the store.

    A file has a row if any of the four knows its name.  Each is reduced to one
    row per name first; these are stacked and merged in one aggregation, so no
    source has to be complete and none is joined.
    """
    count = F.count(F.lit(1))
    listed = discover_files(listing).select("filename", F.lit(True).alias("listed"))
    state = ledger_current(ledger).select("filename", F.col("success").alias("ingested"), "n_records")
    raw_rows = raw.groupBy(F.col("source_file").alias("filename")).agg(count.alias("raw_rows"))
    dates = stored.groupBy("source_file", "date").agg(count.alias("n"))
    held = dates.groupBy(F.col("source_file").alias("filename")).agg(F.sum("n").alias("stored_rows"), F.count("date").alias("stored_dates"))
    known = listed
    for other in (state, raw_rows, held):
        known = known.unionByName(other, allowMissingColumns=True)
    merged = known.groupBy("filename").agg(*(F.max(c).alias(c) for c in known.columns[1:]))
    return merged.fillna(0, ["raw_rows", "stored_rows", "stored_dates"]).fillna(False, ["listed"])
