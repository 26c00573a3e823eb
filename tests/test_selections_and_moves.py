"""Selections, moved files, published sets and statement sources, worked out by hand on made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitecensus.operators import moves, quality, statements, summaries
from sitecensus.operators.scope import ScopeSpec
from sitecensus.operators.selection import ReportSpec, selection_reports
from sitecensus.sources import snapshot

FILES = "file_path string, company_id string, fund string, site_copy string, content_kind string, is_excel_pdf boolean, is_core_kind boolean"


def cells(df):
    return {tuple(r)[:-1]: r["rows"] for r in df.collect()}


def test_selection_reports_follow_every_switch(spark):
    files = spark.createDataFrame(
        [
            ("a", "Acme", "F1", "live", "budget", True, True),
            ("a", "Acme", "F1", "live", "budget", True, True),
            ("b", "Acme", "F2", "final", "other", True, False),
            ("c", "(unassigned)", "F1", "live", "financial_statement", True, True),
            ("d", "Beta", "F1", "archive", "legal", None, None),
            ("e", "Beta", None, "live", "budget", True, True),
        ],
        FILES,
    )
    units = spark.createDataFrame([("a", "cash_flow"), ("a", None), ("c", "cash_flow"), ("x", "cash_flow")], "file_path string, statement_family string")
    default = {
        ("company", "Acme", ""): 3, ("fund", "F1", ""): 2, ("fund", "F2", ""): 1, ("site_copy", "live", ""): 2,
        ("site_copy", "final", ""): 1, ("kind", "budget", ""): 2, ("kind", "other", ""): 1, ("mix_matrix", "Acme", "budget"): 2,
        ("mix_matrix", "Acme", "other"): 1, ("coverage_matrix", "Acme", "budget"): 2, ("family", "cash_flow", ""): 1,
    }
    assert cells(selection_reports(files, units)) == default
    assert cells(selection_reports(files, units, ReportSpec(ScopeSpec(funds=())))) == {}
    unassigned = ReportSpec(ScopeSpec(companies=("(unassigned)",)))
    assert cells(selection_reports(files, units, unassigned)) == {}
    unassigned = ReportSpec(ScopeSpec(companies=(), include_unassigned=True), corpus="statements")
    assert cells(selection_reports(files, units, unassigned)) == {
        ("fund", "F1", ""): 1, ("site_copy", "live", ""): 1, ("kind", "financial_statement", ""): 1, ("family", "cash_flow", ""): 1,
    }
    archive = cells(selection_reports(files, units, ReportSpec(ScopeSpec(site_copies=("archive",)), hide_other=False)))
    assert archive == {("company", "Beta", ""): 1, ("fund", "F1", ""): 1, ("site_copy", "archive", ""): 1}
    core = cells(selection_reports(files, units, ReportSpec(corpus="core", hide_other=False)))
    assert ("kind", "other", "") not in core and core["coverage_matrix", "Acme", "other"] == 1


def feed(spark, rows):
    """(item, path, version, day, change) rows of one crawl."""
    listing = spark.createDataFrame(
        [(i, 1, dt.datetime(2026, 3, day), change, path, f'"{{x}},{v}"') for i, path, v, day, change in rows],
        "drive_item_id string, crawl_id long, observed_at timestamp, change_type string, file_path string, etag string",
    )
    for name in ("file_name", "company_id", "fund", "site_copy", "webUrl", "lastModifiedDateTime"):
        listing = listing.withColumn(name, F.lit(None).cast("string"))
    return listing.withColumn("size", F.lit(1).cast("long")), spark.createDataFrame([(1,)], "crawl_id long")


def test_units_follow_moved_files(spark):
    listing, crawls = feed(
        spark,
        [
            ("moved", "old", 1, 1, "upsert"), ("moved", "new", 2, 2, "upsert"),
            ("left", "reused", 1, 1, "upsert"), ("left", "elsewhere", 2, 2, "upsert"), ("came", "reused", 1, 3, "upsert"),
            ("gone", "gone", 1, 1, "upsert"), ("gone", None, 2, 2, "delete"),
            ("t1", "tie", 1, 5, "upsert"), ("t2", "tie", 1, 5, "upsert"), ("t1", "tie1", 2, 6, "upsert"), ("t2", "tie2", 2, 6, "upsert"),
        ],
    )
    paths = ["old", "reused", "gone", "tie", "unknown", "new", "old"]
    units = spark.createDataFrame(list(enumerate(paths)), "unit_index long, file_path string")
    linked = moves.relink_units(units, listing, crawls)
    assert {r["unit_index"]: (r["link"], r["present_path"]) for r in linked.collect()} == {
        0: ("moved", "new"), 1: ("kept", "reused"), 2: ("deleted", None), 3: ("moved", "tie1"), 4: ("kept", "unknown"),
        5: ("kept", "new"), 6: ("moved", "new"),
    }
    present = moves.present_units(linked)
    assert present.columns == units.columns
    assert sorted(r["file_path"] for r in present.collect()) == ["new", "new", "new", "reused", "tie1", "unknown"]


def test_a_set_of_tables_is_replaced_as_a_whole(spark, tmp_path):
    """The made-up second version fails after its first two tables."""
    files = spark.createDataFrame(
        [("excel", "budget", "A", 1048576), ("pdf", "financial_statement", None, None), ("other", "budget", "A", 5)],
        "format string, content_kind string, top_folder string, size long",
    )
    target = str(tmp_path / "set")
    summarise = lambda done: summaries.snapshot_summary(done["files"], done["units"])
    path = snapshot.publish_together({"files": files, "units": spark.range(4)}, target, summarise)
    got = {(r["section"], r["label"]): (r["rows"], r["size_mb"]) for r in spark.read.json(f"{path}/summary.json").collect()}
    assert got == {
        ("totals", "all_files"): (3, 1.0), ("totals", "excel_pdf"): (2, 1.0), ("totals", "excel"): (1, 1.0), ("totals", "pdf"): (1, 0.0),
        ("totals", "units"): (4, None), ("scopes", "statements"): (1, 0.0), ("scopes", "candidates"): (2, 1.0), ("scopes", "all_excel_pdf"): (2, 1.0),
        ("kinds", "budget"): (1, 1.0), ("kinds", "financial_statement"): (1, 0.0), ("candidate_folders", "A"): (1, 1.0),
    }
    broken = spark.range(3).select(F.raise_error(F.lit("broken")).cast("long").alias("id"))
    with pytest.raises(Exception, match="broken"):
        snapshot.publish_together({"files": files.limit(1), "units": spark.range(1), "more": broken}, target, summarise)
    assert snapshot.published_path(spark, target) == path
    assert spark.read.parquet(f"{path}/files").count() == 3


def test_company_names_are_unified_once(spark):
    files = spark.createDataFrame([(x,) for x in ["Acme", "ACME ", "acme", "acme", "(Unassigned)", None, "Beta", "beta"]], "company_id string")
    units = spark.createDataFrame([("ACME ", 1), ("ACME ", 2), ("Ｂeta", 3)], "company_id string, n int")
    names = quality.unified_names(files, units)
    new_files, new_units = quality.with_unified_names(files, names), quality.with_unified_names(units, names)
    assert sorted(str(r[0]) for r in new_files.collect()) == ["(unassigned)", "ACME ", "ACME ", "ACME ", "ACME ", "Beta", "Beta", "None"]
    assert sorted(map(tuple, new_units.collect())) == [("ACME ", 1), ("ACME ", 2), ("Beta", 3)]
    again = quality.unified_names(new_files, new_units)
    assert again.where("company_id <> unified").count() == 0


def test_sources_and_lags_use_the_right_modification(spark):
    times = [("p", "2024-01-20T00:00:00Z"), ("p", "2024-02-03T12:00:00Z"), ("p", "2024-05-01T00:00:00Z"), ("q", "2024-02-01T00:00:00Z"), ("a", None), ("z", "bad")]
    files = spark.createDataFrame([(p, t, "A", "F", "live") for p, t in times], "file_path string, lastModifiedDateTime string, company_id string, fund string, site_copy string")
    units = spark.createDataFrame(
        [("p", "A", "cash_flow", ["2024-01", "2024-03", "2024-13", None]), ("z", "A", "cash_flow", ["2024-02"]), ("a", "A", "cash_flow", ["2024-02"]),
         ("q", "B", None, ["2024-01"]), ("q", "(unassigned)", "cash_flow", ["2024-01"]), ("q", "A", "cash_flow", ["2024-01"])],
        "file_path string, company_id string, statement_family string, periods array<string>",
    )
    index = {r["period"]: (r["file_path"], r["modified"] is None, r["files"]) for r in statements.statement_source_index(units, files).collect()}
    assert index == {"2024-01": ("p", False, 2), "2024-03": ("p", False, 1), "2024-02": ("a", True, 2)}
    # January is first reported by q at its very end, March by p after 30 days; B has January alone.
    lags = {tuple(r) for r in statements.statement_reporting_lag(units, files).collect()}
    assert lags == {("A", 2, 15.0, 30), ("B", 1, 0.0, 0)}
