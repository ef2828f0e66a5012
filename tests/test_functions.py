"""Column expressions on small hand-made rows, odd forms included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sensorlake.functions import (
    coerce_numeric,
    is_listed_parquet,
    local_date,
    local_text,
    output_name,
    parse_timestamp,
    percent_round,
)


def _one_col(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_coerce_numeric_accepts_plain_decimals_only(spark):
    cases = {
        "21.37": 21.37,
        "21": 21.0,
        "2.137e1": 21.37,
        " 21.37 ": 21.37,
        "-999": -999.0,
        ".5": 0.5,
        "5.": 5.0,
        "+1E-2": 0.01,
        "n/a": None,
        "ERR": None,
        "--": None,
        "NaN": None,
        "": None,
        "inf": None,
        "1d": None,
        "0x10": None,
        "1,5": None,
        None: None,
    }
    rows = _one_col(spark, list(cases)).select("x", coerce_numeric("x").alias("n")).collect()
    got = {r.x: r.n for r in rows}
    for text, want in cases.items():
        if want is None:
            assert got[text] is None, text
        else:
            assert abs(got[text] - want) < 1e-12, text


def test_parse_timestamp_forms(spark):
    cases = {
        "2024-03-21T10:15:00": dt.datetime(2024, 3, 21, 10, 15),
        "2024-03-21T10:15:00Z": dt.datetime(2024, 3, 21, 10, 15),
        "2024-03-21T15:45:00+05:30": dt.datetime(2024, 3, 21, 10, 15),
        "2024-03-21T05:15:00-05:00": dt.datetime(2024, 3, 21, 10, 15),
        "2024-03-21 10:15:00.123456": dt.datetime(2024, 3, 21, 10, 15, 0, 123456),
        "2024-03-21T10:15:00.1234567": dt.datetime(2024, 3, 21, 10, 15, 0, 123456),
        "21/03/2024 10:15": None,
        "bad": None,
        "NULL": None,
        "": None,
        "0000-00-00T00:00:00": None,
        "2024-02-30T00:00:00": None,
        "2024-03-21T24:00:00": None,
    }
    rows = (
        _one_col(spark, list(cases))
        .select("x", F.date_format(parse_timestamp("x"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t"))
        .collect()
    )
    got = {r.x: r.t for r in rows}
    for text, want in cases.items():
        expect = None if want is None else want.strftime("%Y-%m-%d %H:%M:%S.%f")
        assert got[text] == expect, text


def test_local_time_is_fixed_offset_and_drops_fraction(spark):
    rows = (
        _one_col(spark, ["2024-03-21T18:29:59.999", "2024-03-21T18:30:00Z", "1970-01-01T00:00:00", "bad"])
        .select("x", local_text("x").alias("t"), local_date("x").alias("d"))
        .collect()
    )
    got = {r.x: (r.t, r.d) for r in rows}
    assert got["2024-03-21T18:29:59.999"] == ("2024-03-21T23:59:59", dt.date(2024, 3, 21))
    assert got["2024-03-21T18:30:00Z"] == ("2024-03-22T00:00:00", dt.date(2024, 3, 22))
    assert got["1970-01-01T00:00:00"] == ("1970-01-01T05:30:00", dt.date(1970, 1, 1))
    assert got["bad"] == (None, None)


def test_file_names(spark):
    names = {
        "field000_20240321.parquet": ("field000_20240321_transformed.parquet", True),
        "FIELD000_20240401.PARQUET": ("FIELD000_20240401_transformed.parquet", True),
        "field 000 2024-03-29.parquet": ("field 000 2024-03-29_transformed.parquet", True),
        "x.parquet.tmp": ("x.parquet_transformed.parquet", False),
        "notes_field000.txt": ("notes_field000_transformed.parquet", False),
        "archive/field000_20240304.parquet": ("archive/field000_20240304_transformed.parquet", False),
        "_staging_field000.parquet": ("_staging_field000_transformed.parquet", True),
        "noext": ("noext_transformed.parquet", False),
        ".hidden": (".hidden_transformed.parquet", False),
    }
    rows = (
        _one_col(spark, list(names))
        .select("x", output_name(F.col("x")).alias("o"), is_listed_parquet(F.col("x")).alias("p"))
        .collect()
    )
    for r in rows:
        assert (r.o, r.p) == names[r.x], r.x


def test_percent_round_half_even(spark):
    df = spark.createDataFrame([(1, 8), (1, 800), (3, 800), (0, 0), (5, 5)], "k long, n long")
    got = [r.p for r in df.select(percent_round(F.col("k"), F.col("n")).alias("p")).collect()]
    assert got == [12.5, 0.12, 0.38, 0.0, 100.0]
