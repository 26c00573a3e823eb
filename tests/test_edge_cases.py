"""Hand-worked answers on a ten-file inventory with nulls, the sentinel and odd periods."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from edge_tables import files_df, units_df
from sitecensus.operators import coverage, matrices, periods, scope, search, summaries


@pytest.fixture(scope="module")
def files(spark):
    return files_df(spark)


@pytest.fixture(scope="module")
def units(spark):
    return units_df(spark)


@pytest.fixture(scope="module")
def view(files):
    return scope.filter_inventory(files)


def test_default_view_keeps_first_six_files(view):
    assert sorted(r.file_path for r in view.collect()) == sorted(
        ["a/fs.xlsx", "a/budget.pdf", "a/deck.pptx", "b/fs (v2).pdf", "b/memo.pdf", "c/notes.docx"]
    )


def test_overview(view):
    r = summaries.overview_metrics(view).first()
    assert (r.files, r.companies, r.excel_pdf_files, r.core_files, r.other_files, r.size_mb) == (6, 3, 4, 3, 0, 2.0)


def test_scorecard_rows(view):
    rows = {r.company_id: r for r in coverage.company_coverage(view).collect()}
    a, b, c = rows["A"], rows["B"], rows["C"]
    assert (a.total_files, a.excel_pdf, a.size_mb, a.coverage_score, a.coverage_label) == (3, 2, 1.2, 2, "partial")
    assert a.has_board_deck is False and a.funds == "north, south"
    assert (b.total_files, b.excel_pdf, b.size_mb, b.coverage_score, b.coverage_label, b.other) == (
        2, 2, 0.8, 1, "thin", 0
    )
    assert (c.total_files, c.excel_pdf, c.size_mb, c.coverage_score, c.coverage_label) == (1, 0, 0.0, 0, "none")
    assert [rows[k].rank for k in ("A", "B", "C")] == [1, 2, 3]


def test_score_equals_number_of_flags(view):
    for r in coverage.company_coverage(view).collect():
        flags = [r[f"has_{k}"] for k in ("financial_statement", "budget", "model", "board_deck", "investor_update",
                                          "cap_table")]
        assert r.coverage_score == sum(flags)


def test_kind_mix_keeps_unknown_label_last(view):
    rows = summaries.kind_mix(view).orderBy("kind_order").collect()
    assert [(r.content_kind, r.file_count) for r in rows] == [("financial_statement", 2), ("budget", 1), ("memo", 1)]
    assert rows[-1].kind_order == 12


def test_company_kind_matrix_margins(view):
    m = matrices.company_kind_matrix(scope.matrix_scope(view)).collect()
    company_totals = {r.company_id: r.file_count for r in m if r.content_kind is None and r.company_id is not None}
    grand = [r.file_count for r in m if r.content_kind is None and r.company_id is None]
    assert company_totals == {"A": 2, "B": 2} and grand == [4]
    cells = [r for r in m if r.company_id is not None and r.content_kind is not None]
    assert sum(r.file_count for r in cells) == 4
    assert len(cells) == 2 * 3  # companies x observed kinds, zero-filled


def test_company_named_total_is_an_ordinary_label(spark):
    rows = [("t/fs.pdf", "Total", "f", "live", "budget", "pdf", 1), ("u/fs.pdf", "U", "f", "live", "budget", "pdf", 1)]
    m = matrices.company_kind_matrix(scope.matrix_scope(files_df(spark, rows))).collect()
    assert {r.company_id for r in m if r.content_kind is None} == {"Total", "U", None}


def test_units_in_scope_explode_and_shape(units, view):
    scoped = scope.units_in_scope(units, view)
    assert scoped.count() == 5
    exploded = periods.explode_periods(scoped)
    assert exploded.count() == 8
    assert exploded.where("valid_shape").count() == 5


def test_repeated_paths_do_not_multiply_units(spark, units):
    doubled = files_df(spark).unionByName(files_df(spark))
    assert scope.units_in_scope(units, scope.filter_inventory(doubled)).count() == 5


def test_null_paths_never_match(spark):
    f = files_df(spark, [(None, "A", "n", "live", "budget", "pdf", 1)])
    u = units_df(spark, [(None, "A", "balance_sheet", None, ["2024-01"])])
    assert scope.units_in_scope(u, f).count() == 0


def test_month_presence_grid(units, view):
    entries = periods.month_entries(scope.units_in_scope(units, view))
    grid = periods.company_month_presence(entries, dt.date(2024, 3, 15), 1).collect()
    assert len(grid) == 2 * 12
    a_present = sorted(r.period for r in grid if r.company_id == "A" and r.present == 1)
    assert a_present == ["2024-01", "2024-02"]
    assert all(r.present == 0 for r in grid if r.company_id == "B")
    assert {r.company_id: r.company_rank for r in grid} == {"A": 1, "B": 2}


def test_units_by_period(spark, units, files, view):
    entries = periods.month_entries(scope.units_in_scope(units, view))
    got = {r.period: r.unit_count for r in periods.units_by_period(entries, "2024-03-15", 1).collect()}
    assert got == {"2024-01": 2, "2024-02": 1}
    wider = scope.filter_inventory(files, scope.ScopeSpec(include_unassigned=True))
    entries = periods.month_entries(scope.units_in_scope(units, wider))
    got = {r.period: r.unit_count for r in periods.units_by_period(entries, "2024-03-15", 1).collect()}
    assert got["2024-02"] == 2


def test_period_column_is_used_only_without_periods(spark):
    u = units_df(spark).drop("periods")
    clean = {r.unit_index: r.periods_clean for r in periods.normalize_periods(u).collect()}
    assert clean[2] == ["2024-03"] and clean[0] == []


def test_search_is_a_trimmed_lower_case_regex(view):
    assert search.search_files(view, " FS ").count() == 2
    assert search.search_files(view, "fs (v2)").count() == 0
    with pytest.raises(Exception):
        search.search_files(view, "(").count()


def test_browse_counts_before_the_limit(view):
    page = search.browse_files(view, "", limit=2).collect()
    assert [r.position for r in page] == [1, 2]
    assert {r.match_count for r in page} == {6}


def test_empty_selection_passes_nothing(files):
    assert scope.filter_inventory(files, scope.ScopeSpec(funds=())).count() == 0


def test_no_default_copy_means_every_copy(spark):
    rows = [("a/x.pdf", "A", "n", "archive", "budget", "pdf", 1), ("a/y.pdf", "A", "n", None, "budget", "pdf", 1)]
    f = files_df(spark, rows)
    assert [r.site_copy for r in scope.default_site_copies(f).collect()] == ["archive"]
    assert scope.filter_inventory(f).count() == 1


def test_null_flag_counts_as_false(spark):
    f = files_df(spark).withColumn("is_excel_pdf", F.lit(None).cast("boolean"))
    r = summaries.scope_counts(scope.filter_inventory(f)).first()
    assert (r.excel_pdf, r.core, r.statements) == (0, 0, 0)


def test_missing_optional_columns(spark):
    f = files_df(spark).drop("is_excel_pdf", "is_core_kind", "size", "top_folder", "format")
    card = {r.company_id: r for r in coverage.company_coverage(scope.filter_inventory(f)).collect()}
    assert card["A"].excel_pdf == 3 and card["A"].size_mb == 0.0 and card["A"].top_folders == 0


def test_empty_inventory_gives_empty_results(spark):
    f = files_df(spark, [])
    assert coverage.company_coverage(scope.filter_inventory(f)).count() == 0
    r = coverage.coverage_metrics(coverage.company_coverage(f, ranked=False)).first()
    assert (r.companies, r.full_coverage) == (0, 0)
    assert matrices.company_kind_matrix(scope.matrix_scope(f)).count() == 0


def test_company_counts_in_every_fund_it_has_rows_in(view):
    rows = {(r.fund, r.coverage_label): r.companies for r in coverage.fund_coverage_summary(view).collect()}
    # A has files in north and south (score 2), B in north (score 1), C in north (score 0).
    assert rows == {("north", "partial"): 1, ("south", "partial"): 1, ("north", "thin"): 1, ("north", "none"): 1}


def test_coverage_gaps_list_missing_core_kinds(view):
    gaps = {}
    for r in coverage.coverage_gaps(view).collect():
        gaps.setdefault(r.company_id, []).append((r.kind_order, r.missing_kind))
    assert len(gaps["C"]) == 6 and len(gaps["A"]) == 4 and len(gaps["B"]) == 5
    assert sorted(gaps["A"])[0] == (3, "model")
