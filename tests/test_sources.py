"""Reading tables: required columns, missing tables, per-row time parsing and month lists."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from edge_tables import files_df, units_df
from sitecensus.functions import columns as C
from sitecensus.sources import tables


def test_missing_inventory_fails(spark, tmp_path):
    with pytest.raises(Exception):
        tables.load_files(spark, str(tmp_path / "absent.parquet"))


def test_missing_required_column_fails(spark, tmp_path):
    path = str(tmp_path / "files.parquet")
    files_df(spark).drop("fund").write.parquet(path)
    with pytest.raises(ValueError, match="fund"):
        tables.load_files(spark, path)


def test_missing_units_table_is_empty(spark, tmp_path):
    units = tables.load_statement_units(spark, str(tmp_path / "absent.parquet"))
    assert units.count() == 0 and "periods_clean" in units.columns


def test_timestamps_parsed_row_by_row(spark):
    texts = [
        ("2020-03-18T01:13:58Z", dt.datetime(2020, 3, 18, 1, 13, 58)),
        ("2021-09-08T23:39:00.177Z", dt.datetime(2021, 9, 8, 23, 39, 0, 177000)),
        ("2021-12-05T13:37:41+00:00", dt.datetime(2021, 12, 5, 13, 37, 41)),
        ("2021-12-05T13:37:41+05:30", dt.datetime(2021, 12, 5, 8, 7, 41)),
        ("2023-02-30T10:00:00Z", None),
        ("12/03/2021 09:15", None),
        ("not a date", None),
        ("2021-12-05", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "s string")
    got = [r.t for r in df.select(C.iso_timestamp("s").alias("t")).collect()]
    assert got == [want for _, want in texts]


def test_periods_normalised_without_other_cleaning(spark):
    u = units_df(spark, [("p", "A", "x", None, [None, "", " 2024-01", "FY2024", "2024-01", "2024-01"])])
    clean = tables.normalize_periods(u).first().periods_clean
    assert clean == [" 2024-01", "FY2024", "2024-01", "2024-01"]


def test_string_periods_column_becomes_one_element(spark):
    u = units_df(spark).withColumn("periods", F.lit("2024-05"))
    assert tables.normalize_periods(u).first().periods_clean == ["2024-05"]


@pytest.mark.parametrize(
    "name,ext",
    [("a.PDF", ".pdf"), (".gitignore", "(none)"), ("a.", "(none)"), ("noext", "(none)"), ("a.b.xlsx", ".xlsx"),
     (None, "(none)")],
)
def test_extension_rule(spark, name, ext):
    df = spark.createDataFrame([(name,)], "file_name string")
    assert df.select(C.extension("file_name").alias("e")).first().e == ext


def test_half_even_rounding_of_megabytes(spark):
    df = spark.createDataFrame([(786432,), (1310720,)], "size long")
    got = [r.mb for r in df.select(C.mb("size", 1).alias("mb")).collect()]
    assert got == [0.8, 1.2]
