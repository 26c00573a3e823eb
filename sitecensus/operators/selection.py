"""All count reports of one selection of the inventory, from a single aggregate."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecensus.functions import columns as C
from sitecensus.functions import vocab
from sitecensus.operators.scope import ScopeSpec, core_flag, corpus_condition, excel_pdf_flag, filter_inventory, units_in_scope


@dataclass(frozen=True)
class ReportSpec:
    """A view of the inventory, and what the kind reports keep of it.

    ``corpus`` narrows the kind reports ('all', 'core' or 'statements'). The
    coverage matrix ignores it: ``matrix_core_only`` keeps core kinds there,
    otherwise ``hide_other`` drops kind 'other'.
    """

    view: ScopeSpec = field(default_factory=ScopeSpec)
    corpus: str = "all"
    matrix_core_only: bool = False
    hide_other: bool = True


def _label(report: str, row: str | Column, column: str | Column | None = None, where: Column | None = None) -> Column:
    """A cell that a row counts towards; null if a label is null or ``where`` doesn't hold."""
    row = C.col_of(row)
    column = F.lit("") if column is None else C.col_of(column)
    counts = row.isNotNull() & column.isNotNull() & (F.lit(True) if where is None else C.is_true(where))
    return F.when(counts, F.struct(F.lit(report).alias("report"), row.alias("row_label"), column.alias("column_label")))


def selection_reports(files: DataFrame, units: DataFrame, spec: ReportSpec | None = None) -> DataFrame:
    """(report, row_label, column_label, rows): every cell of every report that has rows.

    Each selected row names the cells it counts towards, and one aggregate over
    (report, labels) counts them all; a company that holds most files is summed
    within each task first. Statement units are counted by family.
    """
    spec = spec or ReportSpec()
    view = spec.view
    if view.companies is not None:
        # The sentinel is selected by its switch alone.
        view = replace(view, companies=tuple(c for c in view.companies if c != vocab.UNASSIGNED))
    selected = filter_inventory(files, view)
    assigned = C.not_unassigned("company_id")
    corpus = corpus_condition(files, spec.corpus)
    kept = core_flag(files) if spec.matrix_core_only else (F.col("content_kind") != "other") if spec.hide_other else F.lit(True)
    cells = F.array(
        _label("company", "company_id", where=assigned),
        _label("fund", "fund"),
        _label("site_copy", "site_copy"),
        _label("kind", "content_kind", where=corpus),
        _label("mix_matrix", "company_id", "content_kind", assigned & corpus),
        _label("coverage_matrix", "company_id", "content_kind", assigned & excel_pdf_flag(files) & kept),
    )
    counted = selected.select(F.inline(F.array_compact(cells))).groupBy("report", "row_label", "column_label").agg(
        F.count(F.lit(1)).alias("rows")
    )
    families = units_in_scope(units, selected).where(F.col("statement_family").isNotNull()).groupBy("statement_family").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counted.unionByName(
        families.select(F.lit("family").alias("report"), F.col("statement_family").alias("row_label"), F.lit("").alias("column_label"), "rows")
    )
