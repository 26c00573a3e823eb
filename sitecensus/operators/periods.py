"""Statement-unit months: expansion, month windows and company-by-month figures.

A unit lists the months its statement covers. Months stay text ('YYYY-MM')
and are checked by shape; membership in a window is a lookup in the window's
month list, which has ``12 * years`` entries, so no join against a calendar
table is needed. The lookback end may be a Python date or a ``Column`` (for
example a scalar subquery over the data), which keeps the plan lazy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecensus.functions import columns as C
from sitecensus.functions.ranking import with_ordinal
from sitecensus.sources.tables import normalize_periods


def explode_periods(units: DataFrame) -> DataFrame:
    """One row per unit and month in list order; a unit without months keeps one row with ''.

    Adds ``valid_shape``: the month has the 'YYYY-MM' shape (ASCII digits).
    """
    with_clean = units if "periods_clean" in units.columns else normalize_periods(units)
    keep = [c for c in with_clean.columns if c not in ("period", "periods", "periods_clean")]
    exploded = with_clean.select(*keep, F.explode_outer("periods_clean").alias("period"))
    return exploded.withColumn("period", F.coalesce(F.col("period"), F.lit(""))).withColumn(
        "valid_shape", C.has_month_shape("period")
    )


def month_entries(units: DataFrame) -> DataFrame:
    """One row per unit and non-blank month; units without months give none."""
    with_clean = units if "periods_clean" in units.columns else normalize_periods(units)
    keep = [c for c in with_clean.columns if c not in ("period", "periods", "periods_clean")]
    return with_clean.select(*keep, F.explode("periods_clean").alias("period"))


def _end_month(end: dt.date | dt.datetime | str | Column | None) -> Column:
    if end is None:
        end_col = F.current_date()
    elif isinstance(end, Column):
        end_col = end
    else:
        end_col = F.lit(str(end)[:10]).cast("date")
    return F.trunc(end_col.cast("date"), "month")


def window_bounds(end: dt.date | str | Column | None = None, years: int = 4) -> tuple[Column, Column]:
    """First days of the window's first and last months (``12 * years`` months ending with end's)."""
    if years < 1:
        raise ValueError("years must be at least 1")
    last = _end_month(end)
    return F.add_months(last, 1 - 12 * years), last


def window_month_days(end=None, years: int = 4) -> Column:
    """The window's months as an ascending array of first days."""
    first, last = window_bounds(end, years)
    return F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))


def in_window(period: str | Column, end=None, years: int = 4) -> Column:
    """The text is a real month 'YYYY-MM' inside the window."""
    p = C.col_of(period)
    first, last = window_bounds(end, years)
    # Fixed-width 'YYYY-MM' text sorts like the months it names.
    return C.is_valid_month(p) & p.between(F.date_format(first, "yyyy-MM"), F.date_format(last, "yyyy-MM"))


def periods_in_lookback(entries: DataFrame, end=None, years: int = 4) -> DataFrame:
    """Entries whose month is one of the window's months."""
    return entries.where(in_window("period", end, years))


def company_month_counts(entries: DataFrame) -> DataFrame:
    """Unit-month counts per assigned company and real calendar month (month 01-12)."""
    kept = entries.where(C.not_unassigned("company_id") & C.is_valid_month("period"))
    return kept.groupBy("company_id", "period").agg(F.count(F.lit(1)).alias("unit_count"))


def company_month_presence(entries: DataFrame, end=None, years: int = 4) -> DataFrame:
    """Dense company-by-month grid of a lookback window, with 0/1 presence and a company rank.

    Companies are the assigned ones with any month of the right shape, even
    when none falls in the window. Counts are pre-aggregated per (company,
    month); each company then carries a map of at most ``12 * years`` window
    months, and the grid is generated per company by exploding the window, so
    the grid needs no join and its size is companies x months.
    """
    kept = entries.where(C.not_unassigned("company_id") & C.has_month_shape("period"))
    per_month = kept.groupBy("company_id", "period").agg(F.count(F.lit(1)).alias("n"))
    inside = in_window("period", end, years)
    per_company = per_month.groupBy("company_id").agg(
        F.map_from_entries(F.collect_list(F.when(inside, F.struct("period", "n")))).alias("__counts"),
        F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0)).alias("__total"),
    )
    ranked = with_ordinal(per_company, [F.col("__total").desc(), F.col("company_id").asc()], "company_rank")
    grid = ranked.select(
        "company_id", "company_rank", "__counts", F.explode(window_month_days(end, years)).alias("__day")
    ).withColumn("period", F.date_format("__day", "yyyy-MM"))
    count = F.coalesce(F.try_element_at(F.col("__counts"), F.col("period")), F.lit(0)).cast("long")
    return grid.select(
        "company_id",
        "period",
        count.alias("unit_count"),
        (count > 0).cast("int").alias("present"),
        "company_rank",
    )


def units_by_period(entries: DataFrame, end=None, years: int = 4) -> DataFrame:
    """Unit-month counts per window month, any company; months without entries are absent."""
    return (
        periods_in_lookback(entries, end, years)
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("unit_count"))
    )


def _month_number(period: Column) -> Column:
    return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int") - 1


def _month_text(n: Column) -> Column:
    year = F.floor(n / 12).cast("int")
    month = (n - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def company_period_streaks(entries: DataFrame) -> DataFrame:
    """Per assigned company: distinct valid months, longest run of consecutive months, and gaps.

    Gaps-and-islands over distinct (company, month) pairs: a month's number
    minus its ordinal within the company is constant along a run. The window
    sees at most one row per calendar month per company.
    """
    months = (
        entries.where(C.not_unassigned("company_id") & C.is_valid_month("period"))
        .select("company_id", _month_number(F.col("period")).alias("m"))
        .distinct()
    )
    w = Window.partitionBy("company_id").orderBy("m")
    islands = months.withColumn("island", F.col("m") - F.row_number().over(w))
    runs = islands.groupBy("company_id", "island").agg(
        F.count(F.lit(1)).alias("len"), F.min("m").alias("start"), F.max("m").alias("stop")
    )
    best = runs.groupBy("company_id").agg(
        F.min(F.struct((-F.col("len")).alias("neg_len"), F.col("start"), F.col("stop"))).alias("best"),
        F.sum("len").alias("months"),
        F.min("start").alias("first"),
        F.max("stop").alias("last"),
    )
    return best.select(
        "company_id",
        F.col("months").cast("long").alias("months"),
        (-F.col("best.neg_len")).cast("int").alias("longest_run"),
        _month_text(F.col("best.start")).alias("run_start"),
        _month_text(F.col("best.stop")).alias("run_end"),
        (F.col("last") - F.col("first") + 1 - F.col("months")).cast("long").alias("gap_months"),
    )


def latest_statement_period(units: DataFrame) -> DataFrame:
    """Per assigned company and statement family: first and latest valid month, and units covering the latest.

    A unit covers the group's latest month exactly when its own latest month
    equals it, so units are first counted per (company, family, own latest
    month) and the group keeps the count at its greatest month (``max_by``):
    two pre-aggregated shuffles and no join back.
    """
    with_clean = units if "periods_clean" in units.columns else normalize_periods(units)
    valid = F.filter("periods_clean", lambda p: C.is_valid_month(p))
    rows = with_clean.where(C.not_unassigned("company_id") & F.col("statement_family").isNotNull()).select(
        "company_id", "statement_family", F.array_max(valid).alias("row_max"), F.array_min(valid).alias("row_min")
    )
    rows = rows.where(F.col("row_max").isNotNull())
    per_max = rows.groupBy("company_id", "statement_family", "row_max").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_min").alias("row_min")
    )
    return per_max.groupBy("company_id", "statement_family").agg(
        F.min("row_min").alias("first_period"),
        F.max("row_max").alias("latest_period"),
        F.max_by("n", "row_max").alias("units"),
    )


def statement_period_gaps(entries: DataFrame) -> DataFrame:
    """Per assigned company and statement family: months covered, first and latest month, months missing between.

    Months are reduced to distinct (company, family, month) triples first,
    so the per-group work is bounded by the calendar, not by the units.
    """
    kept = entries.where(
        C.not_unassigned("company_id") & F.col("statement_family").isNotNull() & C.is_valid_month("period")
    )
    months = kept.select("company_id", "statement_family", _month_number(F.col("period")).alias("m")).distinct()
    agg = months.groupBy("company_id", "statement_family").agg(
        F.count(F.lit(1)).alias("months"), F.min("m").alias("__first"), F.max("m").alias("__last")
    )
    return agg.select(
        "company_id",
        "statement_family",
        _month_text(F.col("__first")).alias("first_period"),
        _month_text(F.col("__last")).alias("latest_period"),
        "months",
        (F.col("__last") - F.col("__first") + 1 - F.col("months")).cast("long").alias("gap_months"),
    )
