"""Ingest and store runs, their streaming versions, and store files, on made-up folders."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from sensorlake.schemas import STORED
from sensorlake.sources import landing, store

CALIBRATION = [
    ("temperature", 1.02, -0.4, -30.0, 60.0),
    ("humidity", 0.98, 1.5, 0.0, 100.0),
]


def _calibration(spark):
    return spark.createDataFrame(CALIBRATION, "reading_type string, gain double, offset double, lo double, hi double")


def test_partitioned_store_round_trip_and_dynamic_overwrite(spark, tmp_path):
    path = str(tmp_path / "store")
    rows = [
        ("a b+c.parquet", "S1", "2024-03-21T05:30:00", "ph", 1.0, None, 1.0, 0, dt.date(2024, 3, 21)),
        ("a b+c.parquet", "S1", "2024-03-22T05:30:00", "ph", 2.0, 50.0, 2.0, 0, dt.date(2024, 3, 22)),
        ("x=y%z.parquet", "S2", "2024-03-22T06:30:00", "ph", 3.0, 60.0, 3.0, 1, dt.date(2024, 3, 22)),
    ]
    store.write_partitioned(spark.createDataFrame(rows, STORED), path)
    assert sorted(tuple(r) for r in store.read_store(spark, path).collect()) == sorted(rows)
    replacement = [("a b+c.parquet", "S1", "2024-03-22T07:30:00", "ph", 9.0, None, 9.0, 0, dt.date(2024, 3, 22))]
    store.write_partitioned(spark.createDataFrame(replacement, STORED), path)
    after = sorted(tuple(r) for r in store.read_store(spark, path).collect())
    assert after == sorted([rows[0], rows[2]] + replacement)
    store.write_partitioned(spark.createDataFrame([], STORED), str(tmp_path / "empty"))
    assert store.read_store(spark, str(tmp_path / "empty")).count() == 0


def test_partitions_stay_in_one_file_when_there_are_many_rows(spark, tmp_path, monkeypatch):
    """Small sizes stand for large tables: 40 partitions that together far exceed what a task should write."""
    settings = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "60000"}
    before = {k: spark.conf.get(k) for k in settings}
    monkeypatch.setattr(store, "WRITE_TASK_ROWS", 100)
    names = F.concat(F.lit("f"), F.col("id") % 40).alias("source_file")
    time = F.sha2(F.col("id").cast("string"), 256).alias("timestamp")
    rows = spark.range(0, 4_000, 1, 8).select(names, time, F.lit(dt.date(2024, 3, 21)).alias("date")).checkpoint()
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        store.write_partitioned(rows, str(tmp_path / "store"))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    files = [len([n for n in names if n.endswith(".parquet")]) for _, _, names in os.walk(tmp_path / "store" / "date=2024-03-21")]
    assert sum(files) == 40 and spark.read.parquet(str(tmp_path / "store")).count() == 4_000


def test_tolerant_read_skips_and_names_damaged_files(spark, tmp_path):
    path = str(tmp_path / "store")
    rows = [
        ("f.parquet", "S1", "2024-03-13T05:30:00", "ph", 1.0, None, 1.0, 0, dt.date(2024, 3, 13)),
        ("f.parquet", "S1", "2024-03-14T05:30:00", "ph", 2.0, None, 2.0, 0, dt.date(2024, 3, 14)),
    ]
    store.write_partitioned(spark.createDataFrame(rows, STORED), path)
    damaged = os.path.join(path, "date=2024-03-13", "source_file=f.parquet")
    for name in os.listdir(damaged):
        if name.endswith(".parquet"):
            with open(os.path.join(damaged, name), "wb") as fh:
                fh.write(b"bytes made up for the test")
    got = [tuple(r) for r in store.read_store(spark, path, ignore_corrupt=True).collect()]
    assert got == [rows[1]]
    skipped = store.unreadable_files(spark, path).collect()
    assert len(skipped) == 1 and "date=2024-03-13" in skipped[0].path and skipped[0].error


def test_report_csv_is_one_file_and_reads_back(spark, tmp_path):
    rows = [
        ("ph", 3, 0.0, 33.33, 0.0, None, None),
        (None, None, None, None, None, "S1 ", 4),
        ("co2", 1, 0.0, 0.0, 100.0, None, None),
    ]
    report = spark.createDataFrame(rows, store.REPORT_SCHEMA)
    path = str(tmp_path / "report")
    store.write_report_csv(report, path)
    store.write_report_csv(report, path)
    parts = [n for n in os.listdir(path) if n.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "reading_type,total_records,missing_value_%,anomalous_reading_%,battery_level_missing_%,sensor_id,missing_hours"
    assert lines[1].startswith("co2,") and lines[3] == ",,,,,S1 ,4"
    assert sorted(map(repr, store.read_report_csv(spark, path).collect())) == sorted(map(repr, report.collect()))


def test_report_ids_read_back_exactly(spark, tmp_path):
    ids = ["", " S ", 'a "quoted" id', "two\nlines", "comma, id", "back\\slash\\", "\\", "#hash", '"']
    report = spark.createDataFrame([(None, None, None, None, None, i, 1) for i in ids], store.REPORT_SCHEMA)
    store.write_report_csv(report, str(tmp_path / "report"))
    got = store.read_report_csv(spark, str(tmp_path / "report")).collect()
    assert sorted(r.sensor_id for r in got) == sorted(ids)


def test_damaged_and_missing_stores_keep_the_earlier_report(spark, tmp_path):
    path, report = str(tmp_path / "store"), str(tmp_path / "report")
    assert store.publish_report(spark, path, report).report.count() == 0
    rows = [
        ("a b+c.parquet", "S1", "2024-03-21T05:30:00", "ph", 1.0, None, 1.0, 0, dt.date(2024, 3, 21)),
        ("100%.parquet", "S2", "2024-03-22T05:30:00", "ph", 1.0, None, 1.0, 0, dt.date(2024, 3, 22)),
    ]
    store.write_partitioned(spark.createDataFrame(rows, STORED), path)
    whole = store.publish_report(spark, path, report, "all")
    assert whole.skipped.count() == 0 and whole.report.count() == 3
    for root, _, names in os.walk(path):
        for name in names:
            if name.endswith(".parquet"):
                with open(os.path.join(root, name), "wb") as fh:
                    fh.write(b"bytes made up for the test")
    damaged = store.publish_report(spark, path, report, "all")
    assert damaged.report.count() == 3
    assert sorted(r.error is not None for r in damaged.skipped.collect()) == [True, True]
    assert [n for n in os.listdir(report) if not n.startswith(".")] == ["report.csv"]


def test_small_files_share_a_batch(spark, tmp_path):
    """Any number of small files that have landed cost one batch, not one batch for every few of them."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    from sensorlake.streaming.latest_stream import latest_readings, start_latest_stream

    (tmp_path / "landing").mkdir()
    for i in range(40):
        texts = {"sensor_id": "s", "timestamp": f"2024-03-01T10:{i:02d}:00", "reading_type": "ph", "value": str(i), "battery_level": "9", "firmware": "f"}
        pq.write_table(pa.Table.from_pylist([texts]), tmp_path / "landing" / f"field{i}_20240301.parquet")
    progress, latest = tmp_path / "progress", str(tmp_path / "latest")
    start_latest_stream(spark, str(tmp_path / "landing"), latest, str(progress), _calibration(spark)).awaitTermination()
    assert [r["value"] for r in latest_readings(spark, latest).collect()] == [39.0]
    assert [f.name for f in (progress / "commits").iterdir() if f.name.isdigit()] == ["0"]
