"""Turning a raw listing into inventory rows: file attributes and document kinds.

Kind rules are a small configuration table (an ordered list of patterns).
They are read once and compiled into a single ``CASE WHEN ... RLIKE`` chain,
so classification is a projection that runs inside whole-stage code
generation, with no join between files and rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecensus.functions import columns as C
from sitecensus.functions import vocab


def derive_file_attributes(listing: DataFrame) -> DataFrame:
    """Add extension, format, Excel/PDF flag, size in MB (2 decimals) and top folder."""
    ext = C.extension("file_name")
    return (
        listing.withColumn("extension", ext)
        .withColumn("format", C.file_format(F.col("extension")))
        .withColumn("is_excel_pdf", F.col("format") != F.lit("other"))
        .withColumn("size_mb", F.bround(F.col("size") / F.lit(C.BYTES_PER_MB), 2))
        .withColumn("top_folder", C.top_folder("file_path"))
    )


@dataclass(frozen=True)
class KindRule:
    rule_id: int
    priority: int
    applies_to: str
    pattern: str
    content_kind: str


def read_rules(rules: DataFrame) -> list[KindRule]:
    """Active rules in the order they are tried: priority, then rule id."""
    active = rules.where(C.is_true("active")).orderBy("priority", "rule_id")
    rows = active.select("rule_id", "priority", "applies_to", "pattern", "content_kind").collect()
    return [KindRule(r.rule_id, r.priority, r.applies_to, r.pattern, r.content_kind) for r in rows]


def _first_match(text: Column, rules: list[KindRule], offset: int) -> Column:
    """1-based position (plus ``offset``) of the first rule whose pattern matches ``text``, else null."""
    expr = None
    for i, r in enumerate(rules, start=offset + 1):
        hit = F.coalesce(text.rlike("(?i)" + r.pattern), F.lit(False))
        expr = F.when(hit, F.lit(i)) if expr is None else expr.when(hit, F.lit(i))
    return expr if expr is not None else F.lit(None).cast("int")


def rule_position(rules: list[KindRule], file_name: str = "file_name", file_path: str = "file_path") -> Column:
    """Position of the deciding rule in ``name_rules + path_rules`` order, null when none matches.

    Name rules test the file name; path rules test the folder part of the
    path (everything before its last '/', with a leading '/'). Only this
    integer comes out of the pattern chain, so the chain is evaluated once
    per row however many columns are derived from it.
    """
    name_rules = [r for r in rules if r.applies_to == "name"]
    path_rules = [r for r in rules if r.applies_to == "path"]
    folder = F.when(F.col(file_path).isNotNull(), F.concat(F.lit("/"), C.parent_folder(file_path)))
    return F.coalesce(_first_match(F.col(file_name), name_rules, 0), _first_match(folder, path_rules, len(name_rules)))


def _ordered(rules: list[KindRule]) -> list[tuple[KindRule, str]]:
    return [(r, "filename") for r in rules if r.applies_to == "name"] + [
        (r, "path") for r in rules if r.applies_to == "path"
    ]


def _lookup(values: list, position: Column, default) -> Column:
    arr = F.array(*[F.lit(v) for v in values]) if values else None
    if arr is None:
        return F.lit(default)
    return F.coalesce(F.try_element_at(arr, position), F.lit(default))


def with_rule_kind(files: DataFrame, rules: list[KindRule]) -> DataFrame:
    """Add ``content_kind``, ``kind_source`` and ``rule_id`` of the deciding rule ('other', 'none', null)."""
    ordered = _ordered(rules)
    positioned = files.withColumn("__rule", rule_position(rules))
    return positioned.select(
        *[c for c in files.columns if c not in ("content_kind", "kind_source", "rule_id")],
        _lookup([r.content_kind for r, _ in ordered], F.col("__rule"), "other").alias("content_kind"),
        _lookup([src for _, src in ordered], F.col("__rule"), "none").alias("kind_source"),
        F.when(F.col("__rule").isNotNull(), _lookup([int(r.rule_id) for r, _ in ordered], F.col("__rule"), None))
        .cast("long")
        .alias("rule_id"),
    )


def classify_content(files: DataFrame, rules: DataFrame | list[KindRule]) -> DataFrame:
    """Add ``content_kind``, ``kind_source``, ``rule_id`` and ``is_core_kind`` from ordered rules."""
    compiled = read_rules(rules) if isinstance(rules, DataFrame) else rules
    base = files.drop(*[c for c in ("is_core_kind",) if c in files.columns])
    return with_rule_kind(base, compiled).withColumn("is_core_kind", F.col("content_kind").isin(*vocab.CORE_KINDS))


def classification_agreement(files: DataFrame, rules: DataFrame | list[KindRule]) -> DataFrame:
    """Files per (exported kind, rule kind) pair, and whether the two agree."""
    compiled = read_rules(rules) if isinstance(rules, DataFrame) else rules
    ordered = _ordered(compiled)
    position = rule_position(compiled)
    pairs = files.select("content_kind", position.alias("__rule")).select(
        "content_kind", _lookup([r.content_kind for r, _ in ordered], F.col("__rule"), "other").alias("rule_kind")
    )
    return pairs.groupBy("content_kind", "rule_kind").agg(F.count(F.lit(1)).alias("files")).withColumn(
        "agrees", F.coalesce(F.col("content_kind") == F.col("rule_kind"), F.lit(False))
    )


INVENTORY_FROM_LISTING_COLUMNS = [
    "drive_item_id",
    "file_path",
    "file_name",
    "company_id",
    "fund",
    "site_copy",
    "content_kind",
    "kind_source",
    "extension",
    "format",
    "is_excel_pdf",
    "is_core_kind",
    "size",
    "size_mb",
    "top_folder",
    "webUrl",
    "lastModifiedDateTime",
]


def inventory_from_items(items: DataFrame, rules: DataFrame | list[KindRule]) -> DataFrame:
    """Classified inventory rows of the exported shape from present listing items."""
    enriched = classify_content(derive_file_attributes(items), rules)
    return enriched.select(*INVENTORY_FROM_LISTING_COLUMNS)
