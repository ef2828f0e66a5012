"""Folder listing, per-file audit, schema rows and raw scans on a made-up folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorlake.sources import landing
from tests import landing_fixture as fx


def test_listing_is_top_level_parquet_any_case(spark, tmp_path):
    folder = fx.build(str(tmp_path / "landing"))
    names = {r.filename for r in landing.listed_parquet(landing.list_folder(spark, folder)).collect()}
    assert names == set(fx.GOOD) | set(fx.JUNK)


def test_missing_folder_lists_nothing(spark, tmp_path):
    assert landing.list_folder(spark, str(tmp_path / "absent")).count() == 0


def test_audit_decodes_each_file(spark, tmp_path):
    folder = fx.build(str(tmp_path / "landing"))
    files = landing.listed_parquet(landing.list_folder(spark, folder))
    audit = {r.filename: r for r in landing.audit_files(files).collect()}
    for name, rows in fx.GOOD.items():
        assert audit[name].success and audit[name].n_records == len(rows)
        assert audit[name].error_message is None
    for name in fx.JUNK:
        assert not audit[name].success and audit[name].n_records == 0
        assert audit[name].error_message
        assert audit[name].columns is None


def test_schema_rows_in_file_order(spark, tmp_path):
    folder = fx.build(str(tmp_path / "landing"))
    files = landing.listed_parquet(landing.list_folder(spark, folder))
    rows = landing.describe_files(landing.audit_files(files)).collect()
    assert {r.filename for r in rows} == set(fx.GOOD)
    got = sorted((r.position, r.column_name, r.column_type) for r in rows if r.filename == "Field 002+x.PARQUET")
    assert got == [(i, c, "string") for i, c in enumerate(fx.RAW)]


def test_scan_names_rows_by_plain_file_name_and_pads_columns(spark, tmp_path):
    folder = str(tmp_path / "raw")
    (tmp_path / "raw").mkdir()
    fx.write_file(f"{folder}/a b+c.parquet", fx.GOOD["field001_20240321.parquet"])
    fx.write_file(f"{folder}/x%41.parquet", fx.GOOD["Field 002+x.PARQUET"], columns=fx.RAW[:4])
    df = landing.read_raw_files(spark, folder)
    counts = {r.source_file: r["count"] for r in df.groupBy("source_file").count().collect()}
    assert counts == {"a b+c.parquet": 6, "x%41.parquet": 2}
    padded = df.where(F.col("source_file") == "x%41.parquet")
    assert padded.where(F.col("battery_level").isNotNull() | F.col("firmware").isNotNull()).count() == 0
    assert df.columns == ["source_file"] + fx.RAW
