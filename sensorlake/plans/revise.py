"""Replace what the processed store holds, partition by partition.

Both runs write only the partitions they change and switch to them together
(see ``sources.versions``): readers see the old rows of a partition or the new
ones, and a run that stopped midway can be started again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.calibration import calibrate_and_flag
from sensorlake.operators.timeseries import HOT_GROUP_ROWS, daily_means, with_rolling_avg
from sensorlake.plans.ingest import changed, read_ledger, record_attempts
from sensorlake.plans.transform import transform_readings
from sensorlake.schemas import PROCESSED, SERIES, STORE_PARTITIONS
from sensorlake.session import checkpoint_root, configure
from sensorlake.sources import landing, versions
from sensorlake.sources.landed_rows import read_landed


def refresh_changed_files(
    spark: SparkSession,
    files: DataFrame,
    ledger_path: str,
    schema_path: str,
    store_path: str,
    calibration: DataFrame,
    run: str | None = None,
) -> DataFrame:
    """Store ``files (filename, path, size_bytes, checksum)`` anew whose content changed since their last success.

    All partitions of a changed file go and its present rows come in, whatever
    dates either has.  A changed file that cannot be read keeps what is stored
    of it.  Files that never succeeded are left to an ingest run.  Returns the
    names of the files replaced.

    The ledger learns of the attempts last.  A run that stops before that finds
    the same files changed when it starts again, and replaces them again.
    """
    configure(spark)
    checkpoint_root(spark)
    run = run or uuid.uuid4().hex
    due = changed(files, read_ledger(spark, ledger_path).where(F.col("run") != run)).checkpoint()
    rows, failed = read_landed(due)
    replaced = due.join(failed, "filename", "left_anti").select(F.col("filename").alias("source_file")).checkpoint()
    fresh = transform_readings(rows, calibration).where("date is not null").checkpoint()
    held = versions.current_partitions(spark, store_path, without_run=run).join(replaced, "source_file", "left_semi")
    versions.commit(store_path, fresh, run, removed=held)
    record_attempts(landing.audit_files(due).checkpoint(), files, ledger_path, schema_path, run)
    return replaced


def recalibrate_store(spark: SparkSession, store_path: str, corrected: DataFrame, run: str | None = None) -> DataFrame:
    """Apply ``corrected`` calibration constants to the stored rows of their reading types.

    Values and flags of other types stay.  Daily and rolling means are those of
    the values after the correction.  Only partitions in which something
    changes are written, so applying the same constants again writes nothing.
    Returns the partitions written.
    """
    configure(spark)
    checkpoint_root(spark)
    run = run or uuid.uuid4().hex
    derived = ["calibrated_value", "anomalous_reading", "daily_avg", "7day_rolling_avg"]
    stored = versions.read_current(spark, store_path, without_run=run).withColumn("_before", F.struct(*derived))
    types = corrected.select("reading_type").distinct()
    new = calibrate_and_flag(stored.join(types, "reading_type", "left_semi"), corrected)
    rows = stored.join(types, "reading_type", "left_anti").unionByName(new).drop("daily_avg", "7day_rolling_avg")
    rows = with_rolling_avg(rows.checkpoint(), hot_group_rows=HOT_GROUP_ROWS)
    rows = rows.join(daily_means(rows).drop("rows"), [*SERIES, "date"], "left").checkpoint()
    # Means may differ in their last digits from run to run, as their terms are added in another order.
    close = lambda a, b: a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b), F.lit(1.0)), F.lit(False))
    same = F.lit(True)
    for name in derived:
        same = same & close(F.col(f"`{name}`"), F.col("_before").getField(name))
    differing = rows.where(~same).select(*STORE_PARTITIONS).distinct().checkpoint()
    versions.commit(store_path, rows.join(differing, STORE_PARTITIONS, "left_semi").select(*PROCESSED.fieldNames()).checkpoint(), run)
    return differing
