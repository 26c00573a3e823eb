"""Company coverage: which core document kinds each company has as Excel/PDF.

All per-company figures come from one ``groupBy("company_id")`` with
conditional aggregates, so the two populations a scorecard mixes (all of a
company's files, and its Excel/PDF files) cost one shuffle and a company with
no Excel/PDF file keeps its row with zero counts. The distinct folder count
is planned by Spark as a two-level aggregate keyed first by
(company, folder), which spreads a very large company over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecensus.functions import columns as C
from sitecensus.functions import vocab
from sitecensus.functions.ranking import with_ordinal
from sitecensus.operators.scope import excel_pdf_flag, filter_inventory

KIND_COUNT_COLUMNS = list(vocab.KINDS)
HAS_COLUMNS = [f"has_{k}" for k in vocab.CORE_KINDS]


def _kind_counts(files: DataFrame) -> list[Column]:
    xp = excel_pdf_flag(files)
    kind = F.col("content_kind")
    return [C.count_where(xp & (kind == F.lit(k))).alias(k) for k in vocab.KINDS]


def score_coverage(kind_counts: DataFrame) -> DataFrame:
    """Add ``has_<kind>`` for the core kinds, ``coverage_score`` and ``coverage_label``."""
    flags = [(F.col(k) > 0).alias(f"has_{k}") for k in vocab.CORE_KINDS]
    df = kind_counts.select("*", *flags)
    score = sum((F.col(h).cast("int") for h in HAS_COLUMNS), F.lit(0)).cast("int")
    return df.withColumn("coverage_score", score).withColumn("coverage_label", C.coverage_label("coverage_score"))


def _profile_aggs(files: DataFrame) -> list[Column]:
    xp = excel_pdf_flag(files)
    cols = set(files.columns)
    fmt = F.col("format") if "format" in cols else F.lit(None).cast("string")
    size = F.col("size") if "size" in cols else F.lit(None).cast("long")
    folders = F.count_distinct(F.col("top_folder")) if "top_folder" in cols else F.lit(0).cast("long")
    return [
        F.count(F.lit(1)).alias("total_files"),
        C.count_where(xp).alias("excel_pdf"),
        C.count_where(xp & (fmt == F.lit("excel"))).alias("excel"),
        C.count_where(xp & (fmt == F.lit("pdf"))).alias("pdf"),
        C.size_mb_sum(size, 1).alias("size_mb"),
        C.sorted_distinct_joined("fund").alias("funds"),
        C.sorted_distinct_joined("site_copy").alias("site_copies"),
        folders.alias("top_folders"),
    ]


def _assigned(files: DataFrame) -> DataFrame:
    return files.where(C.not_unassigned("company_id"))


def company_profile(files: DataFrame) -> DataFrame:
    """Per assigned company: totals over all files, Excel/PDF counts, size, funds, copies, folders."""
    return (
        _assigned(files)
        .groupBy("company_id")
        .agg(*_profile_aggs(files))
        .select(
            "company_id", "total_files", "size_mb", "funds", "site_copies", "top_folders", "excel_pdf", "excel", "pdf"
        )
    )


def company_kind_counts(files: DataFrame) -> DataFrame:
    """Per assigned company: zero-filled Excel/PDF counts of the eleven kinds, flags and score."""
    counts = _assigned(files).groupBy("company_id").agg(*_kind_counts(files))
    return score_coverage(counts)


def rank_companies(coverage: DataFrame, name: str = "rank") -> DataFrame:
    """Rank by score, statements, budgets and Excel/PDF files (all descending), then company."""
    order = [
        F.col("coverage_score").desc(),
        F.col("financial_statement").desc(),
        F.col("budget").desc(),
        F.col("excel_pdf").desc(),
        F.col("company_id").asc(),
    ]
    return with_ordinal(coverage, order, name)


SCORECARD_COLUMNS = [
    "company_id",
    "total_files",
    "excel_pdf",
    "excel",
    "pdf",
    "size_mb",
    *KIND_COUNT_COLUMNS,
    *HAS_COLUMNS,
    "coverage_score",
    "coverage_label",
    "funds",
    "site_copies",
    "top_folders",
]


def company_coverage(files: DataFrame, ranked: bool = True) -> DataFrame:
    """The company scorecard: profile, kind counts, flags, score, label and rank in one aggregate."""
    agg = _assigned(files).groupBy("company_id").agg(*_profile_aggs(files), *_kind_counts(files))
    scored = score_coverage(agg).select(*SCORECARD_COLUMNS)
    if not ranked:
        return scored
    return rank_companies(scored).select(*SCORECARD_COLUMNS, "rank")


def coverage_change(before: DataFrame, now: DataFrame) -> DataFrame:
    """(company_id, content_kind, change): core kinds a company has in only one of two inventories.

    Each inventory is seen in its own default view; only Excel and PDF files count.
    """

    def held(files: DataFrame, name: str) -> DataFrame:
        core = filter_inventory(files).where(C.is_true("is_excel_pdf") & F.col("content_kind").isin(*vocab.CORE_KINDS))
        return core.select("company_id", "content_kind").distinct().withColumn(name, F.lit(True))

    both = held(before, "__before").join(held(now, "__now"), ["company_id", "content_kind"], "full")
    change = F.when(F.col("__before").isNull(), "gained").when(F.col("__now").isNull(), "lost")
    return both.select("company_id", "content_kind", change.alias("change")).where(F.col("change").isNotNull())


def coverage_metrics(coverage: DataFrame) -> DataFrame:
    """Companies, fully covered ones, and those without statements or budgets."""
    return coverage.agg(
        F.count(F.lit(1)).alias("companies"),
        C.count_where(F.col("coverage_score") == 6).alias("full_coverage"),
        C.count_where(F.col("financial_statement") == 0).alias("no_financial_statement"),
        C.count_where(F.col("budget") == 0).alias("no_budget"),
    )


def coverage_distribution(coverage: DataFrame) -> DataFrame:
    """Companies per observed coverage label, with the label's display order."""
    return (
        coverage.groupBy("coverage_label")
        .agg(F.count(F.lit(1)).alias("companies"))
        .withColumn("label_order", C.category_position("coverage_label", vocab.LABEL_ORDER))
    )


def coverage_gaps(files: DataFrame) -> DataFrame:
    """One row per assigned company and core kind it has no Excel/PDF file of."""
    counts = _assigned(files).groupBy("company_id").agg(*_kind_counts(files)[: len(vocab.CORE_KINDS)])
    entries = F.array(
        *[
            F.struct(F.lit(k).alias("missing_kind"), F.lit(i).alias("kind_order"), (F.col(k) == 0).alias("gap"))
            for i, k in enumerate(vocab.CORE_KINDS, start=1)
        ]
    )
    return (
        counts.select("company_id", F.inline(F.filter(entries, lambda e: e["gap"])))
        .select("company_id", "missing_kind", F.col("kind_order").cast("int").alias("kind_order"))
    )


def fund_coverage_summary(files: DataFrame) -> DataFrame:
    """Companies per fund and coverage label; a company counts in every fund it has rows in.

    The company's fund set is gathered in the same aggregate as its score, so
    no join back to the files is needed.
    """
    per_company = (
        _assigned(files)
        .groupBy("company_id")
        .agg(F.collect_set("fund").alias("__funds"), *_kind_counts(files)[: len(vocab.CORE_KINDS)])
    )
    scored = score_coverage(per_company)
    return (
        scored.select(F.explode("__funds").alias("fund"), "coverage_label")
        .groupBy("fund", "coverage_label")
        .agg(F.count(F.lit(1)).alias("companies"))
    )
