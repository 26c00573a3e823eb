"""File search: facet filters, a regular-expression match and a sorted first page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecensus.functions.ranking import top_n

BROWSER_COLUMNS = [
    "company_id",
    "fund",
    "site_copy",
    "content_kind",
    "kind_source",
    "format",
    "file_name",
    "top_folder",
    "size_mb",
    "file_path",
    "webUrl",
]


def filter_kind_format(files: DataFrame, kinds: list[str] | None = None, formats: list[str] | None = None) -> DataFrame:
    """Facet filters.

    ``kinds``: None means every non-null kind, [] selects nothing.
    ``formats``: None means every non-null format, [] means no format filter.
    """
    cond = F.col("content_kind").isNotNull() if kinds is None else F.col("content_kind").isin(*kinds)
    if formats is None:
        cond = cond & F.col("format").isNotNull()
    elif formats:
        cond = cond & F.col("format").isin(*formats)
    return files.where(cond)


def search_files(files: DataFrame, query: str = "") -> DataFrame:
    """Rows whose lower-cased name or path contains a match of the trimmed, lower-cased query.

    The query is a Java regular expression; a blank query matches every row
    and null text never matches. An invalid pattern fails the job.
    """
    q = (query or "").strip().lower()
    if not q:
        return files
    return files.where(
        F.coalesce(F.lower(F.col("file_name")).rlike(q), F.lit(False))
        | F.coalesce(F.lower(F.col("file_path")).rlike(q), F.lit(False))
    )


def project_columns(df: DataFrame, wanted: list[str]) -> DataFrame:
    """The wanted columns that exist, in the wanted order."""
    return df.select(*[c for c in wanted if c in df.columns])


def browse_files(
    files: DataFrame,
    query: str = "",
    kinds: list[str] | None = None,
    formats: list[str] | None = None,
    limit: int = 5000,
) -> DataFrame:
    """The first ``limit`` matches, sorted, with ``position`` and the total ``match_count``.

    The sort is company, kind, name (nulls last), then path and the other
    shown columns, planned as a top-k; the match count is a scalar subquery.
    """
    matches = search_files(filter_kind_format(files, kinds, formats), query)
    shown = project_columns(matches, BROWSER_COLUMNS)
    match_count = matches.agg(F.count(F.lit(1))).scalar()
    keys = ["company_id", "content_kind", "file_name", "file_path"]
    order = [F.col(c).asc_nulls_last() for c in keys] + [
        F.col(c).asc_nulls_last() for c in shown.columns if c not in keys
    ]
    page = top_n(shown, order, limit, "position")
    return page.select("position", *shown.columns, match_count.alias("match_count"))
