"""Inventory scoping: the filters every report starts from.

The default view keeps the 'live' and 'final' site copies (or, on a site that
has neither, every non-null copy), every non-null fund, and every assigned
company. Whether 'live' or 'final' occurs is a one-row scalar subquery, so
the choice stays lazy and is never collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecensus.functions import columns as C
from sitecensus.functions import vocab


def _has_default_copy(files: DataFrame) -> Column:
    """Scalar subquery: does any row carry one of the default site copies.

    Written as "first matching row": the filter reaches the Parquet scan and
    the limit lets Spark stop at the first hit instead of reading the column.
    """
    hit = files.where(F.col("site_copy").isin(*vocab.DEFAULT_SITE_COPIES)).select(F.lit(True).alias("has_default"))
    return F.coalesce(hit.limit(1).scalar(), F.lit(False))


def default_site_copy_condition(files: DataFrame) -> Column:
    """Row condition for the default site copies of ``files``."""
    sc = F.col("site_copy")
    return sc.isin(*vocab.DEFAULT_SITE_COPIES) | (~_has_default_copy(files) & sc.isNotNull())


def default_site_copies(files: DataFrame) -> DataFrame:
    """The site copies a default view includes, one row each."""
    return files.select("site_copy").where(default_site_copy_condition(files)).distinct()


@dataclass(frozen=True)
class ScopeSpec:
    """Selections of an inventory view.

    ``None`` means the default (see module doc); an empty list selects
    nothing. The three switches keep only Excel/PDF files, only core-kind
    files, and add the unassigned sentinel to the selected companies.
    """

    site_copies: tuple[str, ...] | None = None
    funds: tuple[str, ...] | None = None
    companies: tuple[str, ...] | None = None
    include_unassigned: bool = False
    excel_pdf_only: bool = False
    core_only: bool = False

    def condition(self, files: DataFrame) -> Column:
        sc, fund, co = F.col("site_copy"), F.col("fund"), F.col("company_id")
        cond = default_site_copy_condition(files) if self.site_copies is None else sc.isin(*self.site_copies)
        cond = cond & (fund.isNotNull() if self.funds is None else fund.isin(*self.funds))
        if self.companies is None:
            company_ok = C.not_unassigned(co)
        else:
            company_ok = co.isin(*self.companies)
        if self.include_unassigned:
            company_ok = company_ok | (co == F.lit(vocab.UNASSIGNED))
        cond = cond & company_ok
        if self.excel_pdf_only and "is_excel_pdf" in files.columns:
            cond = cond & C.is_true("is_excel_pdf")
        if self.core_only and "is_core_kind" in files.columns:
            cond = cond & C.is_true("is_core_kind")
        return cond


def filter_inventory(files: DataFrame, spec: ScopeSpec | None = None) -> DataFrame:
    """Apply a view's selections in one filter that reaches the Parquet scan."""
    return files.where((spec or ScopeSpec()).condition(files))


def excel_pdf_flag(files: DataFrame) -> Column:
    """The row's Excel/PDF flag, null as false; all rows when the flag is absent."""
    return C.is_true("is_excel_pdf") if "is_excel_pdf" in files.columns else F.lit(True)


def core_flag(files: DataFrame) -> Column:
    return C.is_true("is_core_kind") if "is_core_kind" in files.columns else F.lit(True)


def format_is_excel_pdf() -> Column:
    """Excel/PDF by the format column: exactly 'excel' or 'pdf'."""
    return F.col("format").isin("excel", "pdf")


SCOPES = ("all", "core", "statements")


def corpus_condition(files: DataFrame, scope: str = "all") -> Column:
    """Excel/PDF rows, narrowed to core kinds or to financial statements."""
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, not {scope!r}")
    cond = excel_pdf_flag(files)
    if scope == "core":
        cond = cond & core_flag(files)
    elif scope == "statements":
        cond = cond & (F.col("content_kind") == F.lit("financial_statement"))
    return cond


def corpus_scope(files: DataFrame, scope: str = "all") -> DataFrame:
    return files.where(corpus_condition(files, scope))


def matrix_scope(files: DataFrame, hide_other: bool = True, core_only: bool = False) -> DataFrame:
    """Assigned Excel/PDF rows for the company-by-kind matrix.

    ``core_only`` uses the stored core flag when the table has it; otherwise
    ``hide_other`` drops kind 'other'. Null kinds never form a column.
    """
    cond = C.not_unassigned("company_id") & excel_pdf_flag(files) & F.col("content_kind").isNotNull()
    if core_only and "is_core_kind" in files.columns:
        cond = cond & C.is_true("is_core_kind")
    elif hide_other:
        cond = cond & (F.col("content_kind") != F.lit("other"))
    return files.where(cond)


def units_in_scope(units: DataFrame, files: DataFrame) -> DataFrame:
    """Units whose file_path is a path of ``files`` (exact text).

    A left semi join: repeated inventory paths never multiply units and null
    paths never match. The inventory side is reduced to its distinct paths,
    which Spark combines map-side, so a path repeated very many times costs
    one row per task in the shuffle; no broadcast hint, since the path set
    grows with the inventory.
    """
    paths = (
        files.select(F.col("file_path").alias("__scope_path")).where(F.col("__scope_path").isNotNull()).distinct()
    )
    return units.join(paths, units["file_path"] == paths["__scope_path"], "left_semi")
