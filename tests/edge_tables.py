"""Small hand-made inventories with nulls, the unassigned sentinel, unknown kinds and odd periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sitecensus.functions import vocab

FILE_ROWS = [
    ("a/fs.xlsx", "A", "north", "live", "financial_statement", "excel", 1048576),
    ("a/budget.pdf", "A", "south", "final", "budget", "pdf", 131072),
    ("a/deck.pptx", "A", "north", "live", "board_deck", "other", 131072),
    ("b/fs (v2).pdf", "B", "north", "live", "financial_statement", "pdf", 786432),
    ("b/memo.pdf", "B", "north", "live", "memo", "pdf", None),
    ("c/notes.docx", "C", "north", "live", "other", "other", None),
    ("x/fs.pdf", "(unassigned)", "north", "live", "financial_statement", "pdf", 0),
    ("x/old.pdf", "A", "north", "archive", "model", "pdf", 0),
    ("x/nofund.pdf", "A", None, "live", "model", "pdf", 0),
    ("x/noco.pdf", None, "north", "live", "model", "pdf", 0),
]

FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("fund", T.StringType()),
        T.StructField("site_copy", T.StringType()),
        T.StructField("content_kind", T.StringType()),
        T.StructField("kind_source", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("is_excel_pdf", T.BooleanType()),
        T.StructField("is_core_kind", T.BooleanType()),
        T.StructField("size", T.LongType()),
        T.StructField("size_mb", T.DoubleType()),
        T.StructField("top_folder", T.StringType()),
        T.StructField("webUrl", T.StringType()),
        T.StructField("lastModifiedDateTime", T.StringType()),
    ]
)

UNIT_ROWS = [
    ("a/fs.xlsx", "A", "balance_sheet", None, ["2024-01", "2024-01", "2024-02"]),
    ("a/fs.xlsx", "A", "cash_flow", None, ["2023-13", "FY2024", ""]),
    ("a/fs.xlsx", "A", "unclassified", "2024-03", None),
    ("b/fs (v2).pdf", "B", "income_statement", None, ["2019-06"]),
    ("b/fs (v2).pdf", "B", "unclassified", None, []),
    ("x/fs.pdf", "(unassigned)", "balance_sheet", None, ["2024-02"]),
    ("gone.pdf", "A", "balance_sheet", None, ["2024-03"]),
]

UNIT_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("statement_family", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("periods", T.ArrayType(T.StringType())),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("unit_index", T.IntegerType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)


def file_row(path, company, fund, copy, kind, fmt, size, modified="2024-01-15T10:00:00Z"):
    name = None if path is None else path.rsplit("/", 1)[-1]
    return (
        path,
        name,
        company,
        fund,
        copy,
        kind,
        "filename",
        fmt,
        None if fmt is None else fmt != "other",
        None if kind is None else kind in vocab.CORE_KINDS,
        size,
        None if size is None else round(size / 1048576, 2),
        None if path is None else path.split("/", 1)[0],
        None if path is None else "https://docs.example.net/" + path,
        modified,
    )


def files_df(spark: SparkSession, rows=FILE_ROWS) -> DataFrame:
    return spark.createDataFrame([file_row(*r) for r in rows], FILE_SCHEMA)


def units_df(spark: SparkSession, rows=UNIT_ROWS) -> DataFrame:
    stamp = dt.datetime(2024, 4, 1, 12, 0, 0)
    return spark.createDataFrame(
        [(*r, "Sheet1", i, stamp) for i, r in enumerate(rows)], UNIT_SCHEMA
    )
