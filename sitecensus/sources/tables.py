"""Readers for the inventory tables.

Tables live as Parquet datasets named ``<table>.parquet`` in one folder. The
readers check required columns while building the plan (from the schema only,
without reading rows) and adapt to optional columns by branching on
``df.columns``.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitecensus.functions import columns as C
from sitecensus.functions import vocab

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

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("drive_item_id", T.StringType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("fund", T.StringType()),
        T.StructField("site_copy", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("webUrl", T.StringType()),
        T.StructField("lastModifiedDateTime", T.StringType()),
        T.StructField("etag", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    code = cond() if cond else None
    return code == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def require_columns(df: DataFrame, required: tuple[str, ...], table: str) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required column(s): {', '.join(missing)}")
    return df


def with_last_modified(files: DataFrame) -> DataFrame:
    """Add ``last_modified``, the UTC instant of ``lastModifiedDateTime``.

    Each row is parsed on its own; text that is not an ISO-8601 date-time with
    a zone ('not a date', '12/03/2021 09:15', an impossible date) gives null.
    Nothing is added when the raw column is absent or the parsed one exists.
    """
    if "last_modified" in files.columns or "lastModifiedDateTime" not in files.columns:
        return files
    return files.withColumn("last_modified", C.iso_timestamp("lastModifiedDateTime"))


def load_files(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported inventory and add ``last_modified``.

    Fails when the table is missing or lacks a required column; optional
    columns may be absent. An empty table yields an empty result.
    """
    files = spark.read.parquet(path)
    require_columns(files, vocab.REQUIRED_FILE_COLUMNS, "inventory")
    return with_last_modified(files)


def normalize_periods(units: DataFrame) -> DataFrame:
    """Add ``periods_clean``: the unit's months without null or '' elements.

    The choice of source column is made per table, not per row: ``periods``
    when the table has it (a plain string becomes a one-element list), else
    ``period``. Order and repeats are kept and nothing else is cleaned.
    """
    empty = F.array().cast("array<string>")
    fields = {f.name: f.dataType for f in units.schema.fields}
    if "periods" in fields:
        if isinstance(fields["periods"], T.ArrayType):
            source = F.col("periods").cast("array<string>")
        else:
            source = F.array(F.col("periods").cast("string"))
    elif "period" in fields:
        source = F.array(F.col("period").cast("string"))
    else:
        source = empty
    return units.withColumn("periods_clean", C.clean_periods(source))


def load_units(spark: SparkSession, path: str) -> DataFrame:
    """Read statement units; a missing table gives an empty one."""
    try:
        units = spark.read.parquet(path)
    except AnalysisException as err:
        if not _is_missing_path(err):
            raise
        units = spark.createDataFrame([], UNIT_SCHEMA)
    require_columns(units, ("file_path", "company_id"), "statement units")
    return units


def load_statement_units(spark: SparkSession, path: str) -> DataFrame:
    """Statement units with the normalised month list ``periods_clean``."""
    units = normalize_periods(load_units(spark, path))
    keep = [c for c in units.columns if c not in ("period", "periods")]
    return units.select(*keep)
