"""A small landing folder built by the tests: good files, damaged ones and leftovers.

All readings and names are made up for the tests.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

RAW = ["sensor_id", "timestamp", "reading_type", "value", "battery_level", "firmware"]

# file name -> rows (sensor_id, timestamp, reading_type, value, battery_level, firmware)
GOOD = {
    "field001_20240321.parquet": [
        ("S1", "2024-03-21T00:00:00", "temperature", "20.0", "90", "v1"),
        ("S1", "2024-03-21T01:00:00", "temperature", "21.0", "89", "v1"),
        ("S1", "2024-03-21T01:00:00", "temperature", "21.0", "89", "v1"),
        ("S1", "bad", "temperature", "22.0", None, "v1"),
        ("S2", "2024-03-21T02:00:00Z", "humidity", "n/a", "low", None),
        (None, "2024-03-21T03:00:00", "humidity", "50", "80", "v2"),
    ],
    "Field 002+x.PARQUET": [
        ("S3", "2024-03-21T20:00:00", "ph", "6.5", "70", "v3"),
        ("S3", "2024-03-21T21:00:00+05:30", "ph", "6.6", None, "v3"),
    ],
    "_hidden_but_good.parquet": [("S4", "2024-03-22T00:00:00", "co2", "400", "50", "v4")],
}
JUNK = {"broken_b.parquet": b"not parquet at all, made up for the test", "empty_c.parquet": b""}
OTHER = {"notes.txt": b"made-up notes", "half.parquet.tmp": b"partial", "archive/old.parquet": None}


def write_file(path: str, rows, columns=RAW) -> None:
    cols = {c: [r[i] for r in rows] for i, c in enumerate(RAW) if c in columns}
    pq.write_table(pa.table(cols, schema=pa.schema([(c, pa.string()) for c in cols])), path)


def build(folder: str) -> str:
    os.makedirs(os.path.join(folder, "archive"), exist_ok=True)
    for name, rows in GOOD.items():
        write_file(os.path.join(folder, name), rows)
    for name, data in JUNK.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    for name, data in OTHER.items():
        if data is None:
            write_file(os.path.join(folder, name), GOOD["field001_20240321.parquet"])
        else:
            with open(os.path.join(folder, name), "wb") as fh:
                fh.write(data)
    return folder
