"""Count-matrix jobs and the file search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitecensus.functions import vocab
from sitecensus.operators import matrices as M
from sitecensus.operators.scope import ScopeSpec, corpus_scope, matrix_scope
from sitecensus.operators.search import browse_files
from sitecensus.plans.inventory_reports import all_files, view_files
from sitecensus.sources.tables import load_files, table_path


def company_kind_matrix(
    spark: SparkSession,
    tables_dir: str,
    view: ScopeSpec | None = None,
    scope: str = "all",
    hide_other: bool = True,
    core_only: bool = False,
) -> DataFrame:
    """Company by kind Excel/PDF counts of the view, kind 'other' hidden unless asked for."""
    files = corpus_scope(view_files(spark, tables_dir, view), scope)
    return M.company_kind_matrix(matrix_scope(files, hide_other, core_only))


def kind_matrix_top_rows(spark: SparkSession, tables_dir: str, n: int = 80) -> DataFrame:
    """Cells of the ``n`` companies with the most files in the company by kind matrix."""
    return M.matrix_top_rows(company_kind_matrix(spark, tables_dir), "company_rank", n)


def fund_site_copy_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.fund_site_copy_matrix(all_files(spark, tables_dir))


def file_search(
    spark: SparkSession,
    tables_dir: str,
    q: str = "",
    kinds: list[str] | None = None,
    formats: list[str] | None = None,
    limit: int = 5000,
) -> DataFrame:
    return browse_files(view_files(spark, tables_dir), q, kinds, formats, limit)


def load_inventory_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported inventory with its parsed UTC modification time."""
    files = load_files(spark, table_path(tables_dir, "inventory_files"))
    order = [*vocab.FILE_COLUMNS, "last_modified"]
    return files.select(*[c for c in order if c in files.columns])
