"""Plan shape: filters reach the scan, no Python in the hot paths, the search page is a top-k."""

import pytest

from sitecensus.plans import coverage_reports, feed_jobs, matrix_reports, unit_reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        coverage_reports.company_coverage_scorecard,
        unit_reports.company_month_presence,
        matrix_reports.company_kind_matrix,
        feed_jobs.current_listing_state,
        feed_jobs.classify_content,
    ],
)
def test_no_python_evaluation(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_view_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(coverage_reports.company_profile(spark, small_dir))
    assert "PushedFilters: [IsNotNull(fund), IsNotNull(company_id), Not(EqualTo(company_id,(unassigned)))]" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(coverage_reports.coverage_gaps(spark, small_dir))
    assert "webUrl" not in text and "lastModifiedDateTime" not in text


def test_search_page_is_a_top_k(spark, small_dir):
    text = plan_text(matrix_reports.file_search(spark, small_dir, q="budget"))
    assert "TakeOrderedAndProject" in text
