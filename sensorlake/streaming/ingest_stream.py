"""Ingest landing files as their arrival notices stream in.

An arrival notice is one row per landed file (filename, full path, size and
modification time), as a folder listing or an object-store notification gives
it; notices arrive as Parquet files in a notice folder.  Every micro-batch
audits its files that never succeeded and appends their attempts to the
ledger under the batch's own run name, so a batch replayed after a failure
replaces its own attempts instead of adding a second one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.plans.ingest import ingest_files
from sensorlake.session import configure
from sensorlake.sources.landing import FOLDER_LISTING, listed_parquet

# Notice files per micro-batch.
NOTICES_PER_BATCH = 4


def post_notices(listing: DataFrame, notices_path: str) -> None:
    """Append folder-listing rows (filename, size_bytes, modified_at, path) as notices."""
    listing.select(*FOLDER_LISTING.fieldNames()).write.mode("append").parquet(notices_path)


def ingest_batch(batch: DataFrame, batch_id: int, ledger_path: str, schema_path: str, stream: str) -> None:
    """Audit and record the batch's raw files that have no successful attempt.

    The run name joins the stream's name and the batch id, so a replayed batch
    replaces its own attempts and two streams never share a run.
    """
    files = listed_parquet(batch).select("filename", "path").dropDuplicates(["filename"])
    ingest_files(batch.sparkSession, files, ledger_path, schema_path, run=f"stream-{stream}-{batch_id:012d}")


def start_ingest_stream(
    spark: SparkSession,
    notices_path: str,
    ledger_path: str,
    schema_path: str,
    checkpoint_path: str,
    notices_per_batch: int = NOTICES_PER_BATCH,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` handles what has arrived and stops."""
    configure(spark)
    stream = hashlib.sha1(checkpoint_path.encode()).hexdigest()[:12]
    notices = (
        spark.readStream.schema(FOLDER_LISTING)
        .option("maxFilesPerTrigger", notices_per_batch)
        # Files count as new however old they are; the default passes over those a week behind the latest.
        .option("maxFileAge", "36500d")
        .parquet(notices_path)
        .where(F.col("filename").isNotNull())
    )
    writer = (
        notices.writeStream.foreachBatch(lambda b, i: ingest_batch(b, i, ledger_path, schema_path, stream))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
