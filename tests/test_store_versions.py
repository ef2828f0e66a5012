"""Stores whose partitions change all at once: stopped runs, refreshed files, new calibration.

All readings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sensorlake.schemas import CALIBRATION
from sensorlake.session import checkpoint_root
from sensorlake.sources import landing
from sensorlake.sources.store import write_partitioned
from sensorlake.streaming.latest_stream import latest_readings, update_latest
from tests import landing_fixture as fx

PLAIN = [("temperature", 1.0, 0.0, -30.0, 60.0)]


class Stopped(Exception):
    """Stands for a run that is killed."""


def rows_of(df) -> list:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def landed(path: str, name: str, values: list[int], day: str = "2024-03-21") -> None:
    os.makedirs(path, exist_ok=True)
    fx.write_file(os.path.join(path, name), [("S1", f"{day}T0{i}:00:00", "temperature", str(v), "9", "v") for i, v in enumerate(values)])


def hashed(spark, folder: str, sums: dict[str, str]):
    files = landing.listed_parquet(landing.list_folder(spark, folder))
    return files.join(spark.createDataFrame(list(sums.items()), "filename string, checksum string"), "filename")


def test_latest_readings_do_not_depend_on_the_order_of_files(spark, tmp_path):
    checkpoint_root(spark)
    folder = str(tmp_path / "landing")
    landed(folder, "a_20240321.parquet", [1, 2])
    landed(folder, "b_20240322.parquet", [5, 4], day="2024-03-22")
    landed(folder, "c_20240320.parquet", [9], day="2031-01-01")
    landed(folder, "no day.parquet", [6], day="2024-03-20")
    files = landing.listed_parquet(landing.list_folder(spark, folder)).orderBy("filename").collect()
    for order in (files, files[::-1]):
        path = str(tmp_path / f"latest{order is files}")
        for k, file in enumerate(order):
            for _ in range(2 if k == 1 else 1):
                update_latest(spark.createDataFrame([file], landing.FOLDER_LISTING), path, spark.createDataFrame(PLAIN, CALIBRATION), f"batch-{k}")
        assert [tuple(r) for r in latest_readings(spark, path).collect()] == [("S1", "temperature", "2024-03-22T06:30:00", 4.0, 4.0, 0)]
