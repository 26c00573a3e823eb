"""Results worked out by hand on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitecensus.operators import coverage, enrich, learn, listing, matrices, quality
from sitecensus.operators.scope import ScopeSpec
from sitecensus.plans import coverage_reports, feed_jobs, inventory_reports, matrix_reports


def rows(df, *sort):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(x is None, str(x)) for x in r])


def test_count_matrix_ranks_and_margins(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), ("b", "y"), ("b", "y"), ("c", None)], "r string, c string")
    assert rows(matrices.count_matrix(df, "r", "c", "n")) == rows(
        spark.createDataFrame(
            [
                ("a", "x", 2, False, 1, 2), ("a", "y", 1, False, 1, 1), ("b", "x", 0, False, 2, 2), ("b", "y", 2, False, 2, 1),
                ("a", None, 3, True, 1, None), ("b", None, 2, True, 2, None), (None, "x", 2, True, None, 2), (None, "y", 3, True, None, 1),
                (None, None, 5, True, None, None),
            ],
            "r string, c string, n long, m boolean, rr int, cr int",
        )
    )
    assert matrices.count_matrix(df.where("r = 'c'"), "r", "c").count() == 0


def test_count_matrix_takes_any_number_of_labels(spark):
    df = spark.range(1200).selectExpr("cast(id % 2 as string) r", "cast(id as string) c")
    m = matrices.count_matrix(df, "r", "c")
    assert m.where("not is_margin").count() == 2400 and m.where("not is_margin and file_count = 1").count() == 1200


def test_months_do_not_depend_on_the_session_time_zone(spark):
    df = spark.createDataFrame([("a", "2024-01-31T23:30:00Z", 1048576), ("a", "2024-02-01T00:30:00Z", 0)], "company_id string, lastModifiedDateTime string, size long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert rows(quality.monthly_file_activity(df)) == [("a", "2024-01", 1, 1.0), ("a", "2024-02", 1, 0.0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_building_the_inventory_again_replaces_it(spark, small_dir, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    first = feed_jobs.build_inventory_from_listing(spark, small_dir, table).count()
    assert feed_jobs.build_inventory_from_listing(spark, small_dir, table).count() == first
    assert feed_jobs.read_published(spark, table).count() == first

    def broken(spark, tables_dir):
        return spark.range(5).selectExpr("raise_error('stopped') as x")

    monkeypatch.setattr(feed_jobs, "inventory_from_listing", broken)
    try:
        feed_jobs.build_inventory_from_listing(spark, small_dir, table)
    except Exception as err:
        assert "stopped" in str(err)
    assert feed_jobs.read_published(spark, table).count() == first


def test_coverage_change(spark):
    kinds = "company_id string, fund string, site_copy string, content_kind string, is_excel_pdf boolean"
    before = spark.createDataFrame([("a", "f", "live", "budget", True), ("a", "f", "live", "model", True), ("b", "f", "live", "budget", None)], kinds)
    now = spark.createDataFrame([("a", "f", "old", "budget", True), ("a", "f", "old", "model", True), ("b", "f", "old", "budget", True), ("c", None, "old", "model", True)], kinds)
    assert rows(coverage.coverage_change(before, now)) == [("b", "budget", "gained")]
    assert rows(coverage.coverage_change(now, before)) == [("b", "budget", "lost")]


def test_folder_owner_conflicts(spark):
    files = spark.createDataFrame(
        [("d/1", "Acme"), ("d/1", "ACME "), ("d/2", "acme"), ("d/3", "Bolt"), ("d/e/4", "Cord"), ("d/5", "(Unassigned)"), ("d/6", None), ("7", "Bolt"), ("d/e/8", "cord")],
        "file_path string, company_id string",
    )
    assert rows(quality.folder_owner_conflicts(files)) == [("d", "acme", 2, 2 / 3), ("d", "bolt", 1, 1 / 3)]


def test_company_name_variants(spark):
    files = spark.createDataFrame([("Acme",), ("Acme",), ("ACME  ",), ("Bolt",), (None,)], "company_id string")
    units = spark.createDataFrame([("Acme",), ("ac­me",)], "company_id string")
    got = rows(quality.company_name_variants(files, units).select("normal_name", "company_id", "file_rows"))
    assert [(n, c) for n, c, _ in got] == [("acme", "ACME  "), ("acme", "Acme")]


def test_crawl_throughput(spark):
    t = lambda h: dt.datetime(2026, 3, 2, h)
    crawls = spark.createDataFrame(
        [(1, "s", t(0), t(2), "complete"), (2, "s", t(5), None, "stopped"), (3, "s", t(9), None, "running"), (4, "z", t(1), t(1), "complete")],
        "crawl_id long, site_id string, started_at timestamp, finished_at timestamp, status string",
    )
    seen = spark.createDataFrame(
        [(1, "a", t(1)), (1, "a", t(1)), (1, "b", t(2)), (1, "c", t(3)), (2, "a", t(6)), (2, "d", t(9))],
        "crawl_id long, drive_item_id string, observed_at timestamp",
    )
    assert rows(listing.crawl_throughput(seen, crawls)) == [
        (1, "complete", 2, 1.0, 0.5), (2, "stopped", 2, 0.5, 0.5), (3, "running", 0, None, 0.0), (4, "complete", 0, None, None),
    ]


def test_classification_tries_names_before_folders(spark):
    rules = spark.createDataFrame(
        [(1, 2, "name", "budget", "budget", True), (2, 1, "name", "bud", "model", False), (3, 1, "path", "/legal", "legal", True)],
        "rule_id long, priority int, applies_to string, pattern string, content_kind string, active boolean",
    )
    files = spark.createDataFrame([("x/Legal/My BUDGET.xls", "My BUDGET.xls"), ("x/Legal/a.pdf", "a.pdf"), ("x/a.pdf", "a.pdf")], "file_path string, file_name string")
    got = enrich.classify_content(files, rules).select("file_path", "content_kind", "kind_source", "rule_id", "is_core_kind")
    assert rows(got) == [
        ("x/Legal/My BUDGET.xls", "budget", "filename", 1, True), ("x/Legal/a.pdf", "legal", "path", 3, False), ("x/a.pdf", "other", "none", None, False),
    ]


def test_owner_of_the_nearest_folder(spark):
    files = spark.createDataFrame(
        [("s/a/1", "Acme"), ("s/a/2", "Acme"), ("s/b/3", "Bolt"), ("s/b/c/4", None), ("s/b/c/5", "(unassigned)"), ("s/6", None), ("t/7", None), ("8", None)],
        "file_path string, company_id string",
    )
    assert rows(quality.infer_unassigned_company(files)) == [
        ("s/6", "Acme", "s", 2), ("s/b/c/4", "Bolt", "s/b", 1), ("s/b/c/5", "Bolt", "s/b", 1),
    ]


def test_size_outliers_with_one_dominant_size(spark):
    def sizes(kind, *values):
        return [(f"{kind}/{i}", kind, v, True) for i, v in enumerate(values)]

    # Log sizes of "model" have the median ln 4 and the deviation ln 2; more than half of "budget" has one size.
    data = sizes("model", 1, 2, 4, 8, 1 << 20) + sizes("budget", *[100] * 50, 1, 1 << 30)
    files = spark.createDataFrame(data, "file_path string, content_kind string, size long, is_excel_pdf boolean")
    (found,) = quality.size_outliers_by_kind(files).collect()
    assert found.file_path == "model/4" and abs(found.robust_z - 18 / 1.4826) < 1e-9


def test_reports_follow_the_selected_view(spark, small_dir):
    files = inventory_reports.all_files(spark, small_dir)
    fund, company = files.where("site_copy = 'live' and fund is not null and company_id != '(unassigned)'").select("fund", "company_id").first()
    view = ScopeSpec(site_copies=("live",), funds=(fund,), companies=(company,), include_unassigned=True)
    expected = files.where((F.col("site_copy") == "live") & (F.col("fund") == fund) & F.col("company_id").isin(company, "(unassigned)"))
    assert inventory_reports.view_files(spark, small_dir, view).count() == expected.count() > 0
    cards = coverage_reports.company_coverage_scorecard(spark, small_dir, view)
    assert company in {r.company_id for r in cards.collect()}
    assert coverage_reports.company_profile(spark, small_dir, ScopeSpec(funds=())).count() == 0
    kinds = matrix_reports.company_kind_matrix(spark, small_dir, hide_other=False).select("content_kind").distinct()
    assert "other" in {r.content_kind for r in kinds.collect()}


def test_classifiers_without_labels(spark, small_dir):
    files = inventory_reports.all_files(spark, small_dir)
    assert learn.kind_classifier(files.limit(0))[0].count() == 0
    assert learn.kind_label_disagreements(files.limit(0)).count() == 0
    with pytest.raises(ValueError, match="no labelled rows"):
        learn.kind_classifier(files.limit(5).withColumn("content_kind", F.lit(None).cast("string")))
    units = spark.read.parquet(f"{small_dir}/statement_units.parquet")
    assert learn.statement_family_classifier(units.limit(0))[0].count() == 0
