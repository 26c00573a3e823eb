"""Approximate jobs stay within their error bounds; samples obey their laws; models meet quality bars."""

import math
import os

import pytest
from pyspark.sql import functions as F

from sitecensus.functions import columns as C
from sitecensus.operators import learn, sampling
from sitecensus.operators.scope import filter_inventory


@pytest.fixture(scope="module")
def files(spark, mid_dir):
    return spark.read.parquet(os.path.join(mid_dir, "inventory_files.parquet"))


def test_companies_estimate_within_five_percent(files):
    est = {r.top_folder: r.companies_estimate for r in sampling.approx_companies_by_folder(files).collect()}
    company = F.when(C.not_unassigned("company_id"), F.col("company_id"))
    exact = {r.top_folder: r.n for r in files.where(F.col("top_folder").isNotNull()).groupBy("top_folder")
             .agg(F.count_distinct(company).alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert (est[k] == 0) if n == 0 else abs(est[k] - n) <= 0.05 * n


def test_quantile_ranks_within_one_percent(files):
    kept = files.where(C.is_true("is_excel_pdf") & F.col("content_kind").isNotNull() & F.col("size").isNotNull())
    sizes = {}
    for r in kept.select("content_kind", "size").collect():
        sizes.setdefault(r.content_kind, []).append(r.size)
    for r in sampling.approx_size_quantiles_by_kind(files).collect():
        s = sorted(sizes[r.content_kind])
        n = len(s)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_review_sample_laws(files):
    view = filter_inventory(files)
    sample = sampling.review_sample_by_kind(view, seed=3)
    rows = sample.collect()
    strata = view.where(C.is_true("is_excel_pdf") & F.col("content_kind").isNotNull())
    avail = {r.content_kind: r.n for r in strata.groupBy("content_kind")
             .agg(F.count_distinct("file_path").alias("n")).collect()}
    per = {}
    for r in rows:
        per.setdefault(r.content_kind, []).append(r.file_path)
    for kind, n in avail.items():
        assert len(per.get(kind, [])) == min(20, n)
        assert len(set(per[kind])) == len(per[kind])
    members = {(r.content_kind, r.file_path) for r in strata.select("content_kind", "file_path").collect()}
    assert all((r.content_kind, r.file_path) in members for r in rows)
    assert sorted(map(tuple, sampling.review_sample_by_kind(view, seed=3).collect())) == sorted(map(tuple, rows))


def test_kind_classifier_quality(files):
    predictions, _ = learn.kind_classifier(files)
    labels = learn.kind_examples(files).select("file_path", "label")
    held = predictions.where("held_out").join(labels, "file_path").collect()
    assert held and sum(r.label == r.predicted_kind for r in held) / len(held) >= 0.90
    for kind in ("financial_statement", "budget", "model", "board_deck", "investor_update", "cap_table"):
        mine = [r for r in held if r.label == kind]
        assert mine and sum(r.predicted_kind == kind for r in mine) / len(mine) >= 0.70
    assert predictions.count() == files.where(F.col("file_path").isNotNull()).select("file_path").distinct().count()


def test_statement_family_classifier_quality(spark, mid_dir):
    units = spark.read.parquet(os.path.join(mid_dir, "statement_units.parquet"))
    predictions, _ = learn.statement_family_classifier(units)
    assert predictions.count() == units.count()
    scored, _ = learn.scored_units(units)
    excel = scored.where(F.col("held_out") & F.lower("file_path").rlike(r"\.(xlsx|xls|xlsm|xlsb)$"))
    rows = excel.select("label", "predicted_family").collect()
    assert rows and sum(r.label == r.predicted_family for r in rows) / len(rows) >= 0.75
