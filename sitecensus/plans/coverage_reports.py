"""Company coverage jobs over a view of the inventory, the default one unless ``view`` is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitecensus.operators import coverage as cov
from sitecensus.operators.scope import ScopeSpec, filter_inventory
from sitecensus.sources.tables import load_files, table_path


def scoped_files(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    """The inventory rows that ``view`` selects."""
    return filter_inventory(load_files(spark, table_path(tables_dir, "inventory_files")), view)


def company_coverage_scorecard(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    """Scorecard per company: core-kind coverage of Excel/PDF files, counts, size, rank."""
    return cov.company_coverage(scoped_files(spark, tables_dir, view))


def company_profile(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    return cov.company_profile(scoped_files(spark, tables_dir, view))


def company_kind_counts(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    return cov.company_kind_counts(scoped_files(spark, tables_dir, view))


def coverage_metrics(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    return cov.coverage_metrics(cov.company_coverage(scoped_files(spark, tables_dir, view), ranked=False))


def coverage_distribution(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    return cov.coverage_distribution(cov.company_coverage(scoped_files(spark, tables_dir, view), ranked=False))


def coverage_gaps(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    return cov.coverage_gaps(scoped_files(spark, tables_dir, view))


def fund_coverage_summary(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    return cov.fund_coverage_summary(scoped_files(spark, tables_dir, view))
