"""Column expressions shared by the operators.

Each helper returns a ``Column`` built from Spark built-ins only, so it stays
inside whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitecensus.functions import vocab

BYTES_PER_MB = 1048576

# ISO-8601 date-time: date, 'T', time, optional fraction, then 'Z' or an offset.
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
# A period of the right shape: four digits, '-', two digits (month not checked).
MONTH_SHAPE_PATTERN = r"^[0-9]{4}-[0-9]{2}\z"
# A real calendar month 'YYYY-MM' with month 01-12.
VALID_MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
# Extension: the last '.' and what follows it, when something precedes it.
EXTENSION_PATTERN = r"(?s)^.+(\.[^.]+)\z"
# Version number of an etag: the digits right after its last comma.
ETAG_VERSION_PATTERN = r",([0-9]+)[^,]*\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mb(total_bytes: str | Column, digits: int) -> Column:
    """Bytes to MB, rounded half to even; a null total counts as 0."""
    return F.bround(F.coalesce(col_of(total_bytes), F.lit(0)) / F.lit(BYTES_PER_MB), digits)


def size_mb_sum(size: str | Column = "size", digits: int = 1, where: Column | None = None) -> Column:
    """Aggregate: summed bytes (nulls as 0) as MB, rounded half to even."""
    c = col_of(size)
    if where is not None:
        c = F.when(where, c)
    return mb(F.sum(c), digits)


def eta_minutes(size_sum: Column, mb_per_s: float = vocab.DOWNLOAD_MB_PER_S, digits: int = 1) -> Column:
    """Transfer minutes of an unrounded byte total at ``mb_per_s``."""
    raw_mb = F.coalesce(size_sum, F.lit(0)) / F.lit(BYTES_PER_MB)
    return F.bround(raw_mb / F.lit(mb_per_s) / F.lit(60), digits)


def is_true(c: str | Column) -> Column:
    """A boolean flag where null counts as false."""
    return F.coalesce(col_of(c), F.lit(False))


def count_where(cond: Column) -> Column:
    """Aggregate: rows where ``cond`` is true (0 for no rows)."""
    return F.count(F.when(cond, F.lit(1)))


def extension(file_name: str | Column = "file_name") -> Column:
    """Lower-cased extension with its dot, or '(none)'."""
    ext = F.lower(F.regexp_extract(col_of(file_name), EXTENSION_PATTERN, 1))
    return F.when(F.coalesce(ext, F.lit("")) == "", F.lit("(none)")).otherwise(ext)


def file_format(ext: str | Column) -> Column:
    """'excel', 'pdf' or 'other' from a lower-cased extension."""
    e = col_of(ext)
    return (
        F.when(e.isin(*vocab.EXCEL_EXTENSIONS), F.lit("excel"))
        .when(e.isin(*vocab.PDF_EXTENSIONS), F.lit("pdf"))
        .otherwise(F.lit("other"))
    )


def top_folder(file_path: str | Column = "file_path") -> Column:
    """First path segment; the whole path when it has no '/'."""
    return F.substring_index(col_of(file_path), "/", 1)


def parent_folder(file_path: str | Column = "file_path") -> Column:
    """Everything before the last '/' of a path ('' when there is none)."""
    return F.regexp_extract(col_of(file_path), r"(?s)^(.*)/", 1)


def iso_timestamp(text: str | Column = "lastModifiedDateTime") -> Column:
    """UTC instant of an ISO-8601 date-time text; null for any other text.

    The shape is checked first, so dates without a time or zone are refused;
    impossible dates such as February 30 become null through ``try_cast``.
    """
    t = col_of(text)
    return F.when(t.rlike(ISO_DATETIME_PATTERN), t.try_cast("timestamp"))


def etag_version(etag: str | Column = "etag") -> Column:
    """Version number after the last comma of an etag, as int (null if none)."""
    digits = F.regexp_extract(col_of(etag), ETAG_VERSION_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def change_kind(change_type: str | Column = "change_type") -> Column:
    """Trimmed, lower-cased change type."""
    return F.lower(F.trim(col_of(change_type)))


def is_valid_month(period: str | Column) -> Column:
    return col_of(period).rlike(VALID_MONTH_PATTERN)


def has_month_shape(period: str | Column) -> Column:
    return col_of(period).rlike(MONTH_SHAPE_PATTERN)


def clean_periods(periods: str | Column = "periods") -> Column:
    """Period list without null or empty elements; a null list gives []."""
    arr = F.coalesce(col_of(periods), F.array().cast("array<string>"))
    return F.filter(arr, lambda p: p.isNotNull() & (p != F.lit("")))


def coverage_label(score: str | Column) -> Column:
    """Coverage label of a score 0-6."""
    labels = F.array(*[F.lit(x) for x in vocab.COVERAGE_LABELS])
    return F.element_at(labels, col_of(score) + 1)


def category_position(c: str | Column, order: tuple[str, ...]) -> Column:
    """1-based position of a value in ``order``, null when it is not listed."""
    return F.nullif(F.array_position(F.array(*[F.lit(x) for x in order]), col_of(c)), F.lit(0)).cast("int")


def sorted_distinct_joined(c: str | Column, sep: str = ", ") -> Column:
    """Aggregate: sorted distinct non-null values joined by ``sep``.

    Only for low-cardinality attributes (funds, site copies): the distinct set
    is combined map-side, so each task ships at most that many values.
    """
    return F.array_join(F.array_sort(F.collect_set(col_of(c))), sep)


def not_unassigned(company: str | Column = "company_id") -> Column:
    """Company is set and is not the unassigned sentinel."""
    c = col_of(company)
    return c.isNotNull() & (c != F.lit(vocab.UNASSIGNED))
