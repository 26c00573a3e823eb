"""Which file holds a statement, how late companies report, and which months extraction missed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecensus.functions import columns as C
from sitecensus.operators.scope import filter_inventory
from sitecensus.operators.summaries import download_conditions

DAY_MICROS = 24 * 3600 * 10**6

MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december",
)
_MONTH = "(?:0[1-9]|1[0-2])"
_NAMED_MONTH = "(?i:" + "|".join(f"{m[:3]}(?:{m[3:]})?" for m in MONTH_NAMES) + ")"
_SPACE = r"\p{IsWhite_Space}?"


def covered_months(units: DataFrame, *keys: str) -> DataFrame:
    """Distinct (``keys``, file_path, period) of the real months that units of assigned companies cover."""
    months = F.filter("periods", C.is_valid_month)
    return units.where(C.not_unassigned("company_id")).select(*keys, "file_path", F.explode(months).alias("period")).distinct()


def statement_source_index(units: DataFrame, files: DataFrame) -> DataFrame:
    """The newest file of the default view for each company, statement family and month.

    ``files`` counts the paths that hold such a statement. Ties go to the
    smallest path, and paths without a valid modification time come last.
    """
    paths = filter_inventory(files).groupBy("file_path").agg(F.max(C.iso_timestamp()).alias("modified"))
    held = covered_months(units.where(F.col("statement_family").isNotNull()), "company_id", "statement_family")
    age = -F.unix_micros("modified")
    first = F.min(F.struct(F.col("modified").isNull().alias("undated"), age.alias("age"), "file_path")).alias("first")
    found = held.join(paths, "file_path").groupBy("company_id", "statement_family", "period").agg(first, F.count(F.lit(1)).alias("files"))
    return found.select(
        "company_id", "statement_family", "period", "first.file_path", F.timestamp_micros(-F.col("first.age")).alias("modified"), "files"
    )


def statement_reporting_lag(units: DataFrame, files: DataFrame) -> DataFrame:
    """Per company: months reported, and the median and longest wait in whole days.

    A month's first report is the earliest modification of one of its files at
    or after the month's end. A company has one lag per calendar month, so its
    median is taken in place.
    """
    times = files.select("file_path", F.unix_micros(C.iso_timestamp()).alias("at")).where(F.col("at").isNotNull()).distinct()
    month_end = F.unix_date(F.add_months(F.to_date(F.concat("period", F.lit("-01"))), 1)).cast("long") * DAY_MICROS
    months = covered_months(units, "company_id").withColumn("month_end", month_end)
    lags = months.join(times, "file_path").where(F.col("at") >= F.col("month_end")).groupBy("company_id", "period").agg(
        F.min(F.floor((F.col("at") - F.col("month_end")) / DAY_MICROS)).alias("days")
    )
    return lags.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("months"), F.median("days").alias("median_days"), F.max("days").alias("longest_days")
    )


def announced_months(name: Column) -> Column:
    """The months that dates in a file name stand for, as an array of ``YYYY-MM``.

    Dates are ``2023-04``, ``04.2023``, ``Apr 2023``, ``April 2023``, ``Q2 2023``
    (three months) and ``FY 2023`` (twelve), in any case and with or without the
    space; a date can't be part of a longer word or number.
    """

    def dates(pattern: str) -> Column:
        return F.regexp_extract_all(name, F.lit(rf"(?<![\p{{L}}\p{{Nd}}]){pattern}(?![\p{{L}}\p{{Nd}}])"), F.lit(0))

    def month(year: Column, number: Column) -> Column:
        return F.concat(year, F.lit("-"), F.lpad(number.cast("string"), 2, "0"))

    def months(found: Column, first: Callable[[Column], Column], n: int) -> Column:
        return F.flatten(F.transform(found, lambda d: F.transform(F.sequence(first(d), first(d) + n - 1), lambda m: month(F.right(d, F.lit(4)), m))))

    starts = F.array(*[F.lit(m[:3]) for m in MONTH_NAMES])
    return F.array_distinct(
        F.concat(
            dates(rf"[0-9]{{4}}-{_MONTH}"),
            months(dates(rf"{_MONTH}\.[0-9]{{4}}"), lambda d: F.left(d, F.lit(2)).cast("int"), 1),
            months(dates(rf"{_NAMED_MONTH}{_SPACE}[0-9]{{4}}"), lambda d: F.array_position(starts, F.lower(F.left(d, F.lit(3)))).cast("int"), 1),
            months(dates(rf"[Qq][1-4]{_SPACE}[0-9]{{4}}"), lambda d: F.substring(d, 2, 1).cast("int") * 3 - 2, 3),
            months(dates(rf"[Ff][Yy]{_SPACE}[0-9]{{4}}"), lambda d: F.lit(1), 12),
        )
    )


def named_months_without_units(units: DataFrame, files: DataFrame) -> DataFrame:
    """(file_path, month, has_units): months a statement file's name announces but none of its units covers.

    ``has_units`` parts files with a wrong or missing month from those from
    which nothing was extracted.
    """
    statements = files.where(download_conditions()["statements"] & F.col("file_path").isNotNull()).select("file_path").distinct()
    named = statements.select("file_path", F.explode(announced_months(F.substring_index("file_path", "/", -1))).alias("month"))
    entries = units.select("file_path", F.explode_outer("periods").alias("period"))
    # A file has no more distinct months than there are.
    covered = entries.groupBy("file_path").agg(F.collect_set(F.when(F.col("period").rlike(rf"^[0-9]{{4}}-{_MONTH}\z"), F.col("period"))).alias("covered"))
    met = named.join(covered, "file_path", "left")
    missing = F.col("covered").isNull() | ~F.array_contains("covered", F.col("month"))
    return met.where(missing).select("file_path", "month", F.col("covered").isNotNull().alias("has_units"))
