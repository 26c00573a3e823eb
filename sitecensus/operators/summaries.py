"""Headline counts, mixes and rankings of an inventory.

Each summary is one aggregate with conditional counts, so it needs one scan
and at most one shuffle; rankings are added after grouping, over one row per
label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecensus.functions import columns as C
from sitecensus.functions import vocab
from sitecensus.functions.ranking import top_n, with_ordinal
from sitecensus.operators.scope import core_flag, corpus_condition, excel_pdf_flag, format_is_excel_pdf


def overview_metrics(files: DataFrame) -> DataFrame:
    """Files, distinct companies, Excel/PDF, core and 'other' Excel/PDF files, size in MB."""
    xp = excel_pdf_flag(files)
    return files.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("company_id").alias("companies"),
        C.count_where(xp).alias("excel_pdf_files"),
        C.count_where(xp & core_flag(files)).alias("core_files"),
        C.count_where(xp & (F.col("content_kind") == "other")).alias("other_files"),
        C.size_mb_sum("size", 1).alias("size_mb"),
    )


def scope_counts(files: DataFrame) -> DataFrame:
    """Rows in each of the three nested corpus scopes."""
    return files.agg(
        C.count_where(corpus_condition(files, "all")).alias("excel_pdf"),
        C.count_where(corpus_condition(files, "core")).alias("core"),
        C.count_where(corpus_condition(files, "statements")).alias("statements"),
    )


def kind_metrics(files: DataFrame, scope: str = "all") -> DataFrame:
    """Zero-filled counts of the six core kinds and 'other' within a corpus scope."""
    in_scope = corpus_condition(files, scope)
    kinds = [*vocab.CORE_KINDS, "other"]
    return files.agg(*[C.count_where(in_scope & (F.col("content_kind") == k)).alias(k) for k in kinds])


def count_by(df: DataFrame, key: str, count_name: str = "file_count") -> DataFrame:
    """Rows per non-null value of ``key``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def ranked_counts(df: DataFrame, key: str, count_name: str = "file_count", small: bool = False) -> DataFrame:
    """Rows per non-null ``key`` with rank 1.. by count descending, then key."""
    counts = count_by(df, key, count_name)
    return with_ordinal(counts, [F.col(count_name).desc(), F.col(key).asc()], "rank", small=small)


def kind_source_mix(files: DataFrame) -> DataFrame:
    """Excel/PDF files by what decided their kind (name, folder or nothing)."""
    return ranked_counts(files.where(excel_pdf_flag(files)), "kind_source", small=True)


def kind_order(kind: str | Column, known: tuple[str, ...] = vocab.KINDS) -> Column:
    """Window-free part of the kind order: position in ``known``, null for unknown kinds."""
    return C.category_position(kind, known)


def with_kind_order(df: DataFrame, kind: str = "content_kind", name: str = "kind_order") -> DataFrame:
    """Known kinds by vocabulary position, then unknown kinds in text order.

    The input has one row per kind label, so the window over the unknown
    labels sees only those labels.
    """
    known = kind_order(kind)
    unknown_rank = F.dense_rank().over(Window.partitionBy(known.isNull()).orderBy(F.col(kind)))
    order = F.coalesce(known, F.lit(len(vocab.KINDS)) + unknown_rank)
    return df.withColumn(name, order.cast("int"))


def share_of_total(counts: DataFrame, value: str, name: str = "share_pct") -> DataFrame:
    """Each row's percentage of the column total.

    The total is a scalar subquery, computed once and inlined, so the rows
    stay in their partitions.
    """
    total = counts.agg(F.sum(value)).scalar()
    return counts.withColumn(name, F.try_divide(F.lit(100.0) * F.col(value), total))


def kind_mix(files: DataFrame, scope: str = "all") -> DataFrame:
    """File counts per kind label within a corpus scope, in kind order."""
    scoped = files.where(corpus_condition(files, scope))
    return with_kind_order(count_by(scoped, "content_kind"))


def content_mix(files: DataFrame, scope: str = "all") -> DataFrame:
    """File count, share of the scope and kind order per kind label."""
    mix = share_of_total(kind_mix(files, scope), "file_count")
    return mix.select("content_kind", "file_count", "share_pct", "kind_order")


def files_by(files: DataFrame, key: str, small: bool) -> DataFrame:
    return ranked_counts(files, key, small=small).select(key, "file_count", "rank")


def files_by_company(files: DataFrame) -> DataFrame:
    """Files of every format per assigned company, largest first."""
    return files_by(files.where(C.not_unassigned("company_id")), "company_id", small=False)


def files_by_fund(files: DataFrame) -> DataFrame:
    return files_by(files, "fund", small=True)


def files_by_site_copy(files: DataFrame) -> DataFrame:
    return files_by(files, "site_copy", small=True)


def unit_count(units: DataFrame) -> DataFrame:
    """Number of units, before periods are expanded."""
    return units.agg(F.count(F.lit(1)).alias("units"))


def units_by_family(units: DataFrame) -> DataFrame:
    """Units per non-null statement family, largest first."""
    return ranked_counts(units, "statement_family", "unit_count", small=True).select(
        "statement_family", "unit_count", "rank"
    )


def inventory_totals(files: DataFrame) -> DataFrame:
    """Whole-inventory files and MB, overall and for Excel and PDF files (by format)."""
    xp = format_is_excel_pdf()
    return files.agg(
        F.count(F.lit(1)).alias("all_files"),
        C.size_mb_sum("size", 2).alias("all_size_mb"),
        C.count_where(xp).alias("excel_pdf"),
        C.count_where(F.col("format") == "excel").alias("excel"),
        C.count_where(F.col("format") == "pdf").alias("pdf"),
        C.size_mb_sum("size", 2, where=xp).alias("excel_pdf_size_mb"),
    )


def inventory_kind_counts(files: DataFrame) -> DataFrame:
    """Excel/PDF files (by format) per kind label over the whole inventory."""
    return count_by(files.where(format_is_excel_pdf()), "content_kind")


def top_extensions(files: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` commonest lower-cased extensions, as a top-k."""
    counts = files.groupBy(C.extension("file_name").alias("extension")).agg(F.count(F.lit(1)).alias("file_count"))
    return top_n(counts, [F.col("file_count").desc(), F.col("extension").asc()], n)


def download_conditions() -> dict[str, Column]:
    """Which files each of the three nested download scopes holds."""
    xp = format_is_excel_pdf()
    kind = F.col("content_kind")
    return {
        "statements": xp & (kind == "financial_statement"),
        "candidates": xp & kind.isin(*vocab.CANDIDATE_KINDS),
        "all_excel_pdf": xp,
    }


def download_lists(files: DataFrame, scope: str = "candidates", lists: int = 8) -> DataFrame:
    """(file_path, size, list): the files of a download scope in ``lists`` work lists of about equal size.

    Files are dealt out in turn, largest first, so no two lists differ by more
    than the largest file. A repeated path is listed once, with its largest size.
    """
    size = F.greatest(F.coalesce(F.max("size"), F.lit(0)), F.lit(0)).cast("long").alias("size")
    wanted = files.where(download_conditions()[scope] & F.col("file_path").isNotNull()).groupBy("file_path").agg(size)
    dealt = with_ordinal(wanted, [F.col("size").desc(), F.col("file_path").asc()], "turn")
    return dealt.select("file_path", "size", (F.pmod(F.col("turn") - 1, F.lit(lists)) + 1).cast("int").alias("list"))


def download_scopes(files: DataFrame, mb_per_s: float = vocab.DOWNLOAD_MB_PER_S) -> DataFrame:
    """Files, MB and transfer minutes of three nested Excel/PDF scopes."""
    scopes = download_conditions()
    aggs = []
    for name, cond in scopes.items():
        aggs += [
            C.count_where(cond).alias(f"{name}__files"),
            F.sum(F.when(cond, F.col("size"))).alias(f"{name}__bytes"),
        ]
    wide = files.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("scope"),
                F.col(f"{name}__files").alias("files"),
                C.mb(F.col(f"{name}__bytes"), 2).alias("size_mb"),
                C.eta_minutes(F.col(f"{name}__bytes"), mb_per_s).alias("eta_minutes"),
            )
            for name in scopes
        ]
    )
    return wide.select(F.inline(rows))


def files_by_top_folder(files: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Excel/PDF files (by format) of the given kinds per top folder, largest first."""
    kept = files.where(format_is_excel_pdf() & F.col("content_kind").isin(*kinds))
    return ranked_counts(kept, "top_folder").select("top_folder", "file_count", "rank")


def statements_by_folder(files: DataFrame) -> DataFrame:
    return files_by_top_folder(files, ("financial_statement",))


def candidates_by_folder(files: DataFrame, kinds: tuple[str, ...] = vocab.CANDIDATE_KINDS) -> DataFrame:
    return files_by_top_folder(files, kinds)


def download_plan_by_company(files: DataFrame, mb_per_s: float = vocab.DOWNLOAD_MB_PER_S) -> DataFrame:
    """Per company: candidate Excel/PDF files, statements among them, MB and transfer minutes."""
    kept = files.where(
        format_is_excel_pdf() & F.col("content_kind").isin(*vocab.CANDIDATE_KINDS) & C.not_unassigned("company_id")
    )
    agg = kept.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("files"),
        C.count_where(F.col("content_kind") == "financial_statement").alias("statements"),
        F.sum("size").alias("__bytes"),
    )
    return agg.select(
        "company_id",
        "files",
        "statements",
        C.mb("__bytes", 2).alias("size_mb"),
        C.eta_minutes(F.col("__bytes"), mb_per_s).alias("eta_minutes"),
    )


def _facets(df: DataFrame, facets: dict[str, Column]) -> DataFrame:
    parts = [df.select(F.lit(name).alias("facet"), value.alias("value")) for name, value in facets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull()).distinct()


def filter_options(files: DataFrame) -> DataFrame:
    """Selectable site copies, funds and companies, each facet in text order.

    Positions come from one global ordinal over (facet, value), less each
    facet's first ordinal, so the long company list is never one task.
    """
    company = F.when(F.col("company_id") != F.lit(vocab.UNASSIGNED), F.col("company_id"))
    values = _facets(files, {"site_copy": F.col("site_copy"), "fund": F.col("fund"), "company": company})
    ranked = with_ordinal(values, [F.col("facet").asc(), F.col("value").asc()], "__ord")
    starts = ranked.groupBy("facet").agg(F.min("__ord").alias("__start"))
    return (
        ranked.join(F.broadcast(starts), "facet")
        .select("facet", "value", (F.col("__ord") - F.col("__start") + 1).cast("int").alias("position"))
    )


def browser_options(files: DataFrame) -> DataFrame:
    """Kind and format choices of a view: kinds in vocabulary order then unknown ones, formats by text."""
    values = _facets(files, {"content_kind": F.col("content_kind"), "format": F.col("format")})
    known = F.when(F.col("facet") == "content_kind", kind_order("value"))
    w = Window.partitionBy("facet").orderBy(known.asc_nulls_last(), F.col("value").asc())
    return values.withColumn("position", F.row_number().over(w).cast("int"))


def snapshot_summary(files: DataFrame, units: DataFrame) -> DataFrame:
    """(section, label, rows, size_mb): what a snapshot holds, from one aggregate over its files.

    Totals and download scopes are listed even when they are empty. Kinds and
    folders count Excel and PDF files; null labels are left out.
    """
    documents = F.col("format").isin("excel", "pdf")
    statements = documents & (F.col("content_kind") == "financial_statement")
    candidates = documents & F.col("content_kind").isin(*vocab.CANDIDATE_KINDS)
    fixed = {
        "totals": {"all_files": F.lit(True), "excel_pdf": documents, "excel": F.col("format") == "excel", "pdf": F.col("format") == "pdf"},
        "scopes": {"statements": statements, "candidates": candidates, "all_excel_pdf": documents},
    }
    cells = [(s, F.lit(label), where) for s, labels in fixed.items() for label, where in labels.items()]
    cells += [("kinds", F.col("content_kind"), documents), ("statement_folders", F.col("top_folder"), statements)]
    cells += [("candidate_folders", F.col("top_folder"), candidates)]
    named = F.array(*[F.when(w & x.isNotNull(), F.struct(F.lit(s).alias("section"), x.alias("label"))) for s, x, w in cells])
    counted = files.select(F.coalesce("size", F.lit(0)).alias("size"), F.inline(F.array_compact(named))).select(
        "section", "label", F.lit(1).cast("long").alias("n"), "size"
    )
    none = files.sparkSession.createDataFrame(
        [(s, label, 0, 0) for s, labels in fixed.items() for label in labels], "section string, label string, n long, size long"
    )
    sums = counted.unionByName(none).groupBy("section", "label").agg(F.sum("n").alias("rows"), C.size_mb_sum("size", 2).alias("size_mb"))
    total = units.agg(F.count(F.lit(1)).alias("rows"))
    return sums.unionByName(total.select(F.lit("totals").alias("section"), F.lit("units").alias("label"), "rows", F.lit(None).cast("double").alias("size_mb")))
