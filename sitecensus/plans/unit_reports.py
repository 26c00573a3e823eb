"""Statement-unit jobs: month expansion, company-by-month grids, streaks and latest months.

The lookback window of the month grids ends, unless a date is given, at the
month of the latest extraction in the units table: the as-of month of the
units data, so the grids stay the same however late they are run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecensus.operators import matrices as M
from sitecensus.operators import periods as P
from sitecensus.operators import statements
from sitecensus.plans.inventory_reports import view_units
from sitecensus.sources.tables import load_statement_units as read_units
from sitecensus.sources.tables import load_units, read_table, table_path


def all_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_units(spark, table_path(tables_dir, "statement_units"))


def latest_extraction(spark: SparkSession, tables_dir: str) -> Column:
    """Scalar subquery: the latest ``extracted_at`` of the units table."""
    return all_units(spark, tables_dir).agg(F.max("extracted_at")).scalar()


def _end(spark: SparkSession, tables_dir: str, end: dt.date | str | None) -> Column | dt.date | str:
    return latest_extraction(spark, tables_dir) if end is None else end


def load_statement_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    units = read_units(spark, table_path(tables_dir, "statement_units"))
    order = ["file_path", "company_id", "statement_family", "periods_clean", "sheet_name", "unit_index", "extracted_at"]
    return units.select(*[c for c in order if c in units.columns], *[c for c in units.columns if c not in order])


def explode_unit_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    exploded = P.explode_periods(all_units(spark, tables_dir))
    return exploded.select("file_path", "company_id", "statement_family", "unit_index", "period", "valid_shape")


def company_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.company_month_counts(P.month_entries(view_units(spark, tables_dir)))


def company_month_presence(
    spark: SparkSession, tables_dir: str, end: dt.date | str | None = None, years: int = 4
) -> DataFrame:
    entries = P.month_entries(view_units(spark, tables_dir))
    return P.company_month_presence(entries, _end(spark, tables_dir, end), years)


def month_presence_top_rows(
    spark: SparkSession, tables_dir: str, end: dt.date | str | None = None, years: int = 4, n: int = 80
) -> DataFrame:
    """Cells of the ``n`` companies with the most unit-months in the window (the month grid's first page)."""
    grid = company_month_presence(spark, tables_dir, end, years)
    return M.matrix_top_rows(grid, "company_rank", n)


def units_by_period(spark: SparkSession, tables_dir: str, end: dt.date | str | None = None, years: int = 4) -> DataFrame:
    entries = P.month_entries(view_units(spark, tables_dir))
    return P.units_by_period(entries, _end(spark, tables_dir, end), years)


def company_period_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.company_period_streaks(P.month_entries(all_units(spark, tables_dir)))


def latest_statement_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.latest_statement_period(all_units(spark, tables_dir))


def statement_period_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months covered and months missing per company and statement family, over all units."""
    return P.statement_period_gaps(P.month_entries(all_units(spark, tables_dir)))


def company_family_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.company_family_matrix(view_units(spark, tables_dir))


def statement_source_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file to open for every company, statement family and month."""
    return statements.statement_source_index(
        read_table(spark, tables_dir, "statement_units"), read_table(spark, tables_dir, "inventory_files")
    )


def statement_reporting_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after a month's end companies report it."""
    return statements.statement_reporting_lag(
        read_table(spark, tables_dir, "statement_units"), read_table(spark, tables_dir, "inventory_files")
    )


def named_months_without_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months named by statement files that none of their units covers."""
    return statements.named_months_without_units(
        read_table(spark, tables_dir, "statement_units"), read_table(spark, tables_dir, "inventory_files")
    )
