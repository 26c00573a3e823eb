"""Data-quality and housekeeping jobs over the inventory and its statement units."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitecensus.functions import columns as C
from sitecensus.functions import vocab
from sitecensus.functions.ranking import group_medians
from sitecensus.operators.scope import excel_pdf_flag

DEDUP_COLUMNS = ["file_path", "file_name", "company_id", "content_kind", "format", "size", "lastModifiedDateTime"]


def deduplicate_inventory(files: DataFrame) -> DataFrame:
    """One row per non-null path: the newest version (parsed time, then size; nulls last) and its copy count.

    A single aggregate keeps the maximum of a struct ordered by (has time,
    time, has size, size, remaining values), so a path with very many copies
    is reduced map-side before the shuffle.
    """
    mod = C.iso_timestamp("lastModifiedDateTime")
    key = F.struct(
        mod.isNotNull().alias("k1"),
        mod.alias("k2"),
        F.col("size").isNotNull().alias("k3"),
        F.col("size").alias("k4"),
        *[F.col(c) for c in DEDUP_COLUMNS if c != "file_path"],
    )
    best = files.where(F.col("file_path").isNotNull()).groupBy("file_path").agg(
        F.max(key).alias("__best"), F.count(F.lit(1)).alias("copies")
    )
    return best.select(
        "file_path", *[F.col(f"__best.{c}").alias(c) for c in DEDUP_COLUMNS if c != "file_path"], "copies"
    )


@F.pandas_udf(T.StringType())
def normal_name(names: pd.Series) -> pd.Series:
    """NFKC form, lower-cased, white space trimmed and runs collapsed to one space."""
    return names.map(lambda s: None if s is None else " ".join(unicodedata.normalize("NFKC", s).lower().split()))


def unified_names(*tables: DataFrame) -> DataFrame:
    """(company_id, unified): one spelling for all that differ in case, spaces or Unicode form only.

    The spelling with the most rows in all tables together wins, the first in
    code-point order among equals. Spellings of the unassigned sentinel become
    the sentinel. Names that were unified before stay as they are.
    """
    counts = None
    for table in tables:
        own = table.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(F.count(F.lit(1)).alias("n"))
        counts = own if counts is None else counts.unionByName(own)
    names = counts.groupBy("company_id").agg(F.sum("n").alias("n")).withColumn("normal_name", normal_name("company_id"))
    best = names.groupBy("normal_name").agg(F.min(F.struct((-F.col("n")).alias("rank"), "company_id")).alias("best"))
    unified = F.when(F.col("normal_name") == vocab.UNASSIGNED, F.lit(vocab.UNASSIGNED)).otherwise(F.col("best.company_id"))
    return names.join(best, "normal_name").select("company_id", unified.alias("unified"))


def with_unified_names(table: DataFrame, names: DataFrame) -> DataFrame:
    """The table with every company under its unified name; null stays null."""
    joined = table.join(names, "company_id", "left").withColumn("company_id", F.col("unified"))
    return joined.select(*table.columns)


def company_name_variants(files: DataFrame, units: DataFrame) -> DataFrame:
    """Company names that collide with another raw name once case, spaces and Unicode form are ignored.

    Names are counted per table first, so the Python normalisation runs once
    per distinct name, in Arrow batches.
    """
    named = C.not_unassigned("company_id")
    f = files.where(named).groupBy("company_id").agg(F.count(F.lit(1)).alias("file_rows"))
    u = units.where(named).groupBy("company_id").agg(F.count(F.lit(1)).alias("unit_rows"))
    names = f.join(u, "company_id", "full").select(
        "company_id",
        F.coalesce("file_rows", F.lit(0)).alias("file_rows"),
        F.coalesce("unit_rows", F.lit(0)).alias("unit_rows"),
    )
    normed = names.withColumn("normal_name", normal_name("company_id"))
    shared = F.count(F.lit(1)).over(Window.partitionBy("normal_name"))
    return normed.withColumn("__n", shared).where(F.col("__n") > 1).select(
        "normal_name", "company_id", "file_rows", "unit_rows"
    )


def folder_owner_conflicts(files: DataFrame) -> DataFrame:
    """Folders whose own files name two or more companies, with each company's share of the files.

    Spellings that differ in case, spaces or Unicode form are one company. The
    names are normalised once each, apart from the files.
    """
    owned = files.where(F.col("company_id").isNotNull() & F.col("file_path").contains("/")).select("file_path", "company_id").distinct()
    names = owned.select("company_id").distinct().withColumn("company", normal_name("company_id"))
    named = owned.join(names.where(F.col("company") != F.lit(vocab.UNASSIGNED)), "company_id").select("file_path", "company").distinct()
    counts = named.groupBy(C.parent_folder("file_path").alias("folder"), "company").agg(F.count(F.lit(1)).alias("files"))
    totals = counts.groupBy("folder").agg(F.sum("files").alias("__all"), F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    return counts.join(totals, "folder").select("folder", "company", "files", (F.col("files") / F.col("__all")).alias("share"))


def unit_company_mismatch(units: DataFrame, files: DataFrame) -> DataFrame:
    """Units whose own company differs (null-safely) from a company recorded for their file."""
    owners = files.where(F.col("file_path").isNotNull()).select(
        "file_path", F.col("company_id").alias("file_company_id")
    ).distinct()
    pairs = units.select("file_path", "unit_index", F.col("company_id").alias("unit_company_id")).join(
        owners, "file_path"
    )
    return pairs.where(~F.col("unit_company_id").eqNullSafe(F.col("file_company_id"))).select(
        "file_path", "unit_index", "unit_company_id", "file_company_id"
    )


def statement_files_without_units(scoped_files: DataFrame, units: DataFrame) -> DataFrame:
    """Excel/PDF statement files of a view from which no unit was extracted, one row per path."""
    statements = scoped_files.where(
        excel_pdf_flag(scoped_files) & (F.col("content_kind") == "financial_statement")
    )
    unit_paths = units.select("file_path").where(F.col("file_path").isNotNull()).distinct()
    missing = statements.join(unit_paths, "file_path", "left_anti")
    return missing.groupBy("file_path").agg(F.min("company_id").alias("company_id"), F.count(F.lit(1)).alias("rows"))


def unit_extraction_backlog(files: DataFrame, units: DataFrame) -> DataFrame:
    """Statement files changed since their units were last extracted, or never extracted."""
    statements = files.where(
        F.col("format").isin("excel", "pdf") & (F.col("content_kind") == "financial_statement")
    ).where(F.col("file_path").isNotNull())
    modified = statements.groupBy("file_path").agg(F.max(C.iso_timestamp("lastModifiedDateTime")).alias("modified"))
    extracted = units.groupBy("file_path").agg(F.max("extracted_at").alias("extracted"))
    both = modified.join(extracted, "file_path", "left")
    reason = F.when(F.col("extracted").isNull(), F.lit("never_extracted")).when(
        F.col("modified").isNotNull() & (F.col("modified") > F.col("extracted")), F.lit("changed_since")
    )
    return both.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "file_path", "modified", "extracted", "reason"
    )


def validate_statement_units(units: DataFrame, files: DataFrame) -> DataFrame:
    """Every unit with ``reason``, its first failed check (null when usable)."""
    paths = files.select(F.col("file_path").alias("__p")).where(F.col("__p").isNotNull()).distinct()
    known = units.join(paths.withColumn("__known", F.lit(True)), units["file_path"] == paths["__p"], "left").drop("__p")
    clean = C.clean_periods(F.col("periods")) if "periods" in units.columns else F.array().cast("array<string>")
    checks = [
        ("orphan", F.col("file_path").isNull() | ~C.is_true("__known")),
        ("no_company", F.col("company_id").isNull()),
        ("no_valid_period", ~F.exists(clean, lambda p: C.is_valid_month(p))),
        ("unknown_family", F.coalesce(~F.col("statement_family").isin(*vocab.STATEMENT_FAMILIES), F.lit(True))),
    ]
    reason = None
    for name, failed in checks:
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return known.withColumn("reason", reason).drop("__known")


def folder_prefixes(folder: Column) -> Column:
    """Array of struct(folder, depth) for every ancestor prefix of a folder path, itself included."""
    parts = F.split(folder, "/", -1)
    return F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda i: F.struct(F.array_join(F.slice(parts, F.lit(1), i), "/").alias("folder"), i.alias("depth")),
    )


def folder_size_rollup(files: DataFrame) -> DataFrame:
    """Files, MB and distinct companies beneath every folder at every depth.

    Rows are first reduced to (parent folder, company) totals, so each
    distinct folder, not each file, is expanded into its ancestors.
    """
    with_dir = files.where(F.col("file_path").contains("/")).select(
        C.parent_folder("file_path").alias("__dir"), "company_id", "size"
    )
    pre = with_dir.groupBy("__dir", "company_id").agg(F.count(F.lit(1)).alias("__n"), F.sum("size").alias("__bytes"))
    expanded = pre.select(F.inline(folder_prefixes(F.col("__dir"))), "company_id", "__n", "__bytes")
    return expanded.groupBy("folder", "depth").agg(
        F.sum("__n").alias("files"),
        C.mb(F.sum("__bytes"), 2).alias("size_mb"),
        F.count_distinct("company_id").alias("companies"),
    ).select("folder", F.col("depth").cast("int").alias("depth"), "files", "size_mb", "companies")


def stale_companies(files: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """Assigned companies with no file modified in the 12 months before ``as_of`` (or none at all).

    ``as_of`` defaults to the newest modification time in the inventory.
    """
    mod = C.iso_timestamp("lastModifiedDateTime")
    if as_of is None:
        as_of_col = files.agg(F.max(mod)).scalar()
    elif isinstance(as_of, Column):
        as_of_col = as_of
    else:
        as_of_col = F.lit(as_of).cast("timestamp")
    cutoff = as_of_col - F.expr("INTERVAL 12 MONTHS")
    per = files.where(C.not_unassigned("company_id")).groupBy("company_id").agg(
        F.max(mod).alias("latest_modified"), F.count(F.lit(1)).alias("files")
    )
    return per.where(F.col("latest_modified").isNull() | (F.col("latest_modified") < cutoff))


def monthly_file_activity(files: DataFrame) -> DataFrame:
    """Files modified and their MB per company (null kept) and UTC month."""
    mod = C.iso_timestamp("lastModifiedDateTime")
    dated = files.withColumn("__mod", mod).where(F.col("__mod").isNotNull())
    # Days since 1970 in UTC; formatting the time itself would use the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("__mod") / 86400).cast("int"))
    return dated.groupBy("company_id", F.date_format(day, "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("files"), C.size_mb_sum("size", 2).alias("size_mb")
    )


def size_outliers_by_kind(files: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Excel/PDF files whose log size is extreme for their kind by the median absolute deviation."""
    kept = files.where(excel_pdf_flag(files) & F.col("content_kind").isNotNull() & (F.col("size") > 0)).select(
        "file_path", "content_kind", "size", F.log(F.col("size").cast("double")).alias("__ln")
    )
    # Both medians come from the number of files per kind and size, not from the files.
    sizes = kept.groupBy("content_kind", "__ln").agg(F.count(F.lit(1)).alias("__files"))
    med = group_medians(sizes, "content_kind", "__ln", "__m", "__files")
    dev = sizes.join(med, "content_kind").withColumn("__dev", F.abs(F.col("__ln") - F.col("__m")))
    mad = group_medians(dev, "content_kind", "__dev", "__mad", "__files").where(F.col("__mad") != 0)
    z = (F.col("__ln") - F.col("__m")) / (F.lit(1.4826) * F.col("__mad"))
    scored = kept.join(med.join(mad, "content_kind"), "content_kind").withColumn("robust_z", z)
    return scored.where(F.abs(F.col("robust_z")) > threshold).select("file_path", "content_kind", "size", "robust_z")


def infer_unassigned_company(files: DataFrame) -> DataFrame:
    """For unassigned files, the owner of the nearest ancestor folder that holds assigned files.

    Assigned rows are reduced to (parent folder, company) counts and spread
    to every ancestor folder; each folder keeps its leading company. Each
    distinct folder of unassigned files looks up its own ancestors there and
    keeps the deepest hit, and the files take over what their folder found.
    """
    assigned = files.where(C.not_unassigned("company_id") & F.col("file_path").contains("/"))
    pre = assigned.groupBy(C.parent_folder("file_path").alias("__dir"), "company_id").agg(
        F.count(F.lit(1)).alias("__n")
    )
    per_folder = (
        pre.select(F.inline(folder_prefixes(F.col("__dir"))), "company_id", "__n")
        .groupBy("folder", "company_id")
        .agg(F.sum("__n").alias("rows"))
    )
    leader = per_folder.groupBy("folder").agg(
        F.min(F.struct((-F.col("rows")).alias("neg"), F.col("company_id").alias("company"))).alias("__lead")
    ).select("folder", F.col("__lead.company").alias("inferred_company"), (-F.col("__lead.neg")).alias("rows"))
    orphans = (
        files.where(
            F.col("file_path").contains("/")
            & (F.col("company_id").isNull() | (F.col("company_id") == F.lit(vocab.UNASSIGNED)))
        )
        .select("file_path", C.parent_folder("file_path").alias("__dir"))
        .distinct()
    )
    ancestors = orphans.select("__dir").distinct().select("__dir", F.inline(folder_prefixes(F.col("__dir"))))
    best = ancestors.join(leader, "folder").groupBy("__dir").agg(
        F.max(F.struct("depth", "folder", "inferred_company", "rows")).alias("__b")
    )
    return orphans.join(best, "__dir").select(
        "file_path", F.col("__b.inferred_company").alias("inferred_company"), F.col("__b.folder").alias("folder"),
        F.col("__b.rows").cast("long").alias("rows"),
    )
