"""Each row beside the next one in the order of its number, however many rows there are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_of(value: Column, tops: list[int]) -> Column:
    """Index of the first of the rising ``tops`` that is not below ``value``, by binary search."""
    steps = [2**k for k in range(len(tops).bit_length() - 1, -1, -1)]
    lasts = F.array(*map(F.lit, tops))
    further = lambda at, step: F.when(F.get(lasts, at + step - 1) < value, at + step).otherwise(at)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), further)


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each row with ``next_<column>`` of the row of the next lower ``key`` (after the last: the first).

    A pass over the keys alone cuts them into ranges of about equal size, one
    per shuffle partition.  Then every row is sent to its range once.  The first
    row of a range is also sent to the range above, where it follows the last.
    Only one number per range reaches the driver.  Rows with a null key are
    left out; those with equal keys follow each other in any order.
    """
    keys = rows.select(F.col(key).cast("long").alias("_key")).where("_key is not null")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = keys.repartitionByRange(parts, "_key").groupBy(F.spark_partition_id()).agg(F.max("_key").alias("top"))
    tops = sorted({r["top"] for r in ranges.collect()})
    if not tops:
        return rows.withColumns({f"next_{c}": F.col(c) for c in columns}).limit(0)
    own = _range_of(F.col("_key"), tops)
    first = F.array_contains(F.array(*map(F.lit, tops)), F.col("_key"))
    places = F.when(first, F.array(own, -1 - own)).otherwise(F.array(own))
    # A negative place stands for a row lent to the range above; the highest range lends to the lowest.
    placed = rows.withColumn("_key", F.col(key).cast("long")).where("_key is not null").withColumn("_at", F.explode(places))
    lent = F.col("_at") < 0
    placed = placed.withColumns({"_lent": lent, "_range": F.when(lent, F.pmod(-F.col("_at"), F.lit(len(tops)))).otherwise(F.col("_at"))})
    in_range = Window.partitionBy("_range").orderBy("_lent", F.desc("_key"))
    found = placed.withColumns({f"next_{c}": F.lead(c).over(in_range) for c in columns})
    return found.where("not _lent").drop("_key", "_at", "_lent", "_range")
