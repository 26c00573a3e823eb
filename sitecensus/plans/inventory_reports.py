"""Inventory summary jobs: headline counts, mixes, rankings and download plans.

Jobs over "the view" take the selections of ``view``, by default those of
:class:`sitecensus.operators.scope.ScopeSpec`; jobs over "the whole
inventory" read every row, as the snapshot exporter does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitecensus.operators import scope as scope_ops
from sitecensus.operators import selection
from sitecensus.operators import summaries as S
from sitecensus.operators.scope import ScopeSpec, filter_inventory
from sitecensus.operators.selection import ReportSpec
from sitecensus.sources.tables import load_files, load_units, table_path


def all_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_files(spark, table_path(tables_dir, "inventory_files"))


def view_files(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    return filter_inventory(all_files(spark, tables_dir), view)


def view_units(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    """Statement units whose file is in the view."""
    units = load_units(spark, table_path(tables_dir, "statement_units"))
    return scope_ops.units_in_scope(units, view_files(spark, tables_dir, view))


def inventory_overview(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    return S.overview_metrics(view_files(spark, tables_dir, view))


def scope_counts(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    return S.scope_counts(view_files(spark, tables_dir, view))


def kind_metrics(spark: SparkSession, tables_dir: str, scope: str = "all", view: ScopeSpec | None = None) -> DataFrame:
    return S.kind_metrics(view_files(spark, tables_dir, view), scope)


def kind_source_mix(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    return S.kind_source_mix(view_files(spark, tables_dir, view))


def content_mix(spark: SparkSession, tables_dir: str, scope: str = "all", view: ScopeSpec | None = None) -> DataFrame:
    return S.content_mix(view_files(spark, tables_dir, view), scope)


def files_by_company(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    return S.files_by_company(view_files(spark, tables_dir, view))


def files_by_fund(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    return S.files_by_fund(view_files(spark, tables_dir, view))


def files_by_site_copy(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    return S.files_by_site_copy(view_files(spark, tables_dir, view))


def statement_unit_count(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    return S.unit_count(view_units(spark, tables_dir, view))


def units_by_family(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    return S.units_by_family(view_units(spark, tables_dir, view))


def units_in_scope(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    """The statement units of files in the view, unchanged."""
    return view_units(spark, tables_dir, view).select(
        "file_path", "company_id", "statement_family", "period", "periods", "sheet_name", "unit_index", "extracted_at"
    )


def inventory_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.inventory_totals(all_files(spark, tables_dir))


def inventory_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.inventory_kind_counts(all_files(spark, tables_dir))


def top_extensions(spark: SparkSession, tables_dir: str, n: int = 25) -> DataFrame:
    return S.top_extensions(all_files(spark, tables_dir), n)


def download_scopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.download_scopes(all_files(spark, tables_dir))


def statements_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.statements_by_folder(all_files(spark, tables_dir))


def candidates_by_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.candidates_by_folder(all_files(spark, tables_dir))


def download_plan_by_company(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    return S.download_plan_by_company(view_files(spark, tables_dir, view))


def download_lists(spark: SparkSession, tables_dir: str, scope: str = "candidates", lists: int = 8) -> DataFrame:
    """The files to download, in work lists of about equal size."""
    return S.download_lists(all_files(spark, tables_dir), scope, lists)


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.filter_options(all_files(spark, tables_dir))


def browser_options(spark: SparkSession, tables_dir: str, view: ScopeSpec | None = None) -> DataFrame:
    return S.browser_options(view_files(spark, tables_dir, view))


def default_site_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope_ops.default_site_copies(all_files(spark, tables_dir))


def selection_reports(spark: SparkSession, tables_dir: str, spec: ReportSpec | None = None) -> DataFrame:
    """All count reports of a selection of site copies, funds, companies and switches."""
    return selection.selection_reports(all_files(spark, tables_dir), load_units(spark, table_path(tables_dir, "statement_units")), spec)
