"""Zero-filled count matrices with margins, in long form.

The input is counted once per (row, column) pair. Everything else, totals,
ranks and zero-filled cells, comes from that much smaller result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecensus.functions import columns as C
from sitecensus.functions.ranking import with_ordinal
from sitecensus.session import ensure_checkpoint_dir

#: Labels that one row of the label table holds.
LABELS_PER_BLOCK = 1000


def _ranked_totals(counts: DataFrame, axis: str, rank: str) -> DataFrame:
    totals = counts.groupBy(axis).agg(F.sum("__n").alias("__total"))
    return with_ordinal(totals, [F.col("__total").desc(), F.col(axis).asc()], rank)


def count_matrix(df: DataFrame, row: str, col: str, count_name: str = "file_count") -> DataFrame:
    """Long-form crosstab of row counts with margins.

    Output columns: ``row``, ``col``, ``count_name``, ``is_margin``,
    ``row_rank`` and ``col_rank``. Cells cover every observed row value and
    every observed label, zero-filled. Row margins have ``col`` null, column
    margins ``row`` null and the grand total both. Ranks are 1.. by total
    descending, then label, and null on the other axis's margins. Rows whose
    row or column value is null are left out; no input gives no rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = kept.groupBy(row, col).agg(F.count(F.lit(1)).alias("__n")).checkpoint()
    rows = _ranked_totals(counts, row, "row_rank")
    cols = _ranked_totals(counts, col, "col_rank")

    # Row values meet the labels block by block, so no task and no join row holds all labels.
    block = F.floor((F.col("col_rank") - 1) / LABELS_PER_BLOCK).cast("int").alias("__block")
    blocks = cols.groupBy(block).agg(F.collect_list(F.struct(F.col(col), "col_rank")).alias("__labels"))
    last = cols.agg(F.max(block)).scalar()
    wanted = rows.select(row, "row_rank", F.explode(F.sequence(F.lit(0), last)).alias("__block"))
    dense = wanted.join(blocks, "__block").select(row, "row_rank", F.inline("__labels"))
    cells = dense.join(counts, [row, col], "left").withColumn("__total", F.coalesce("__n", F.lit(0)))

    def part(found: DataFrame, margin: bool) -> DataFrame:
        """The output columns of ``found``, null where it has no such axis."""
        types = {row: "string", col: "string", "row_rank": "int", "col_rank": "int"}
        axis = {c: (F.col(c) if c in found.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()}
        count = F.col("__total").cast("long").alias(count_name)
        return found.select(axis[row], axis[col], count, F.lit(margin).alias("is_margin"), axis["row_rank"], axis["col_rank"])

    grand = rows.agg(F.sum("__total").alias("__total")).where(F.col("__total").isNotNull())
    return part(cells, False).unionByName(part(rows, True)).unionByName(part(cols, True)).unionByName(part(grand, True))


def company_kind_matrix(scoped_files: DataFrame) -> DataFrame:
    """Company by kind Excel/PDF counts with company, kind and grand totals.

    ``company_rank`` is set on cells and company totals only.
    """
    m = count_matrix(scoped_files, "company_id", "content_kind")
    return m.select("company_id", "content_kind", "file_count", F.col("row_rank").alias("company_rank"))


def matrix_top_rows(matrix: DataFrame, rank_col: str = "company_rank", n: int = 80) -> DataFrame:
    """Cells of the ``n`` best-ranked rows, margins removed."""
    row_col = matrix.columns[0]
    col_col = matrix.columns[1]
    return matrix.where(
        F.col(row_col).isNotNull() & F.col(col_col).isNotNull() & (F.col(rank_col) <= n)
    )


def fund_site_copy_matrix(files: DataFrame) -> DataFrame:
    """Fund by site copy file counts with margins, both axes ranked."""
    m = count_matrix(files, "fund", "site_copy")
    return m.select(
        "fund",
        "site_copy",
        "file_count",
        "is_margin",
        F.col("row_rank").alias("fund_rank"),
        F.col("col_rank").alias("site_copy_rank"),
    )


def company_family_matrix(units: DataFrame) -> DataFrame:
    """Company by statement family unit counts with margins and a company rank."""
    kept = units.where(C.not_unassigned("company_id") & F.col("statement_family").isNotNull())
    m = count_matrix(kept, "company_id", "statement_family", count_name="unit_count")
    return m.select("company_id", "statement_family", "unit_count", F.col("row_rank").alias("company_rank"))
