"""Written tables: snapshots read back identically, publishes never expose partial versions."""

import os

from pyspark.sql import functions as F

from oracle import spark_rows
from sitecensus.plans import feed_jobs
from sitecensus.sources import snapshot
from sitecensus.sources.tables import load_statement_units


def rows_of(df):
    cols, rows = spark_rows(df)
    return sorted(map(repr, rows))


def test_snapshot_round_trip(spark, small_dir, tmp_path):
    files = spark.read.parquet(os.path.join(small_dir, "inventory_files.parquet"))
    units = spark.read.parquet(os.path.join(small_dir, "statement_units.parquet"))
    path = str(tmp_path / "snap")
    record = snapshot.write_snapshot(files, units, path, "2026-07-27 10:00:00.123456").first()
    assert (record.file_count, record.unit_count) == (files.count(), units.count())
    assert record.exported_at.microsecond == 123456
    assert rows_of(spark.read.parquet(os.path.join(path, "inventory_files.parquet"))) == rows_of(files)
    assert rows_of(spark.read.parquet(os.path.join(path, "statement_units.parquet"))) == rows_of(units)
    again = snapshot.read_metadata(spark, path).first()
    assert again == record
    kinds = spark.read.parquet(os.path.join(path, "summaries", "kind_counts"))
    want = files.where(F.col("format").isin("excel", "pdf") & F.col("content_kind").isNotNull()).count()
    assert kinds.agg(F.sum("file_count")).first()[0] == want


def test_missing_metadata_is_empty(spark, tmp_path):
    assert snapshot.read_metadata(spark, str(tmp_path / "none")).count() == 0
    assert load_statement_units(spark, str(tmp_path / "none.parquet")).count() == 0


def test_publish_keeps_the_newest_complete_version(spark, tmp_path):
    table = str(tmp_path / "t")
    snapshot.publish(spark.range(3).toDF("x"), table)
    snapshot.publish(spark.range(5).toDF("x"), table)
    assert snapshot.read_published(spark, table).count() == 5
    # A version folder that was never logged (a run that died mid-write) is not read.
    spark.range(9).toDF("x").write.parquet(os.path.join(table, "data", "zzz-unfinished"))
    assert snapshot.read_published(spark, table).count() == 5


def test_refresh_is_repeatable(spark, small_dir):
    first = rows_of(feed_jobs.refresh_inventory_from_listing(spark, small_dir))
    second = rows_of(feed_jobs.refresh_inventory_from_listing(spark, small_dir))
    assert first == second


def test_exporter_metadata_is_typed(spark, tmp_path):
    # Made-up metadata object in the exporter's layout.
    text = """{
      "generated_at": "2026-07-21T08:00:00Z",
      "exported_at": "2026-07-27T09:30:00+00:00",
      "totals": {"all_files": 10, "all_size_mb": 1.5, "excel_pdf": 6, "excel": 2, "pdf": 4, "excel_pdf_size_mb": 1.25},
      "content_kind_counts": {"model": 3, "other": 3},
      "extension_top": [[".pdf", 4], [".xlsx", 2], ["(none)", 1]],
      "download_scopes": {"statements": {"files": 1, "size_mb": 0.5, "eta_minutes_at_3MBps": 0.0, "note": "x"}},
      "statement_files_by_top_folder": {"a": 1},
      "candidate_files_by_top_folder": {"a": 2},
      "site": {"displayName": "Example", "webUrl": "https://docs.example.net", "id": "site-1"},
      "source_inventory": "inventory.parquet", "file_count": 10, "unit_count": 4, "precomputed": true
    }"""
    path = tmp_path / "meta.json"
    path.write_text(text)
    row = snapshot.read_export_metadata(spark, str(path)).first()
    assert row.exported_at.hour == 9 and row.totals.excel == 2
    assert [(e.extension, e.files) for e in row.extension_top] == [(".pdf", 4), (".xlsx", 2), ("(none)", 1)]
    assert row.download_scopes["statements"].files == 1
    assert snapshot.read_export_metadata(spark, str(tmp_path / "absent.json")).count() == 0
