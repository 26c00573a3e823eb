"""Invariants: partitioning never changes answers; margins add up; joins never multiply rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from oracle import spark_rows
from sitecensus.operators import coverage, matrices, periods, scope


def rows_of(df):
    cols, rows = spark_rows(df)
    return sorted(map(repr, rows))


def test_scorecard_is_independent_of_partitioning(spark, small_dir):
    files = spark.read.parquet(os.path.join(small_dir, "inventory_files.parquet"))
    base = rows_of(coverage.company_coverage(scope.filter_inventory(files)))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of(coverage.company_coverage(scope.filter_inventory(files.repartition(5))))
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = rows_of(coverage.company_coverage(scope.filter_inventory(files.repartition(11))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base == few == many


def test_hot_company_keeps_exact_counts(spark, small_dir):
    files = spark.read.parquet(os.path.join(small_dir, "inventory_files.parquet"))
    hot = files.where(F.col("company_id").isNotNull()).limit(1).select("company_id").first()[0]
    # Copies of the table where one company holds well over a third of the rows.
    copies = files.where(F.col("company_id") == hot)
    skewed = files
    for _ in range(6):
        skewed = skewed.unionByName(copies)
    card = {r.company_id: r for r in coverage.company_coverage(scope.filter_inventory(skewed)).collect()}
    plain = {r.company_id: r for r in coverage.company_coverage(scope.filter_inventory(files)).collect()}
    assert card.keys() == plain.keys()
    if hot in plain:
        assert card[hot].total_files == 7 * plain[hot].total_files
        assert card[hot].top_folders == plain[hot].top_folders
    for k in plain:
        if k != hot:
            assert card[k].total_files == plain[k].total_files


def test_matrix_margins_equal_cell_sums(spark, small_dir):
    files = spark.read.parquet(os.path.join(small_dir, "inventory_files.parquet"))
    m = matrices.company_kind_matrix(scope.matrix_scope(scope.filter_inventory(files))).collect()
    cells = [r for r in m if r.company_id is not None and r.content_kind is not None]
    by_company, by_kind = {}, {}
    for r in cells:
        by_company[r.company_id] = by_company.get(r.company_id, 0) + r.file_count
        by_kind[r.content_kind] = by_kind.get(r.content_kind, 0) + r.file_count
    assert {r.company_id: r.file_count for r in m if r.content_kind is None and r.company_id} == by_company
    assert {r.content_kind: r.file_count for r in m if r.company_id is None and r.content_kind} == by_kind
    grand = [r.file_count for r in m if r.company_id is None and r.content_kind is None]
    assert grand == [sum(by_company.values())]
    assert len(cells) == len(by_company) * len(by_kind)


def test_unit_scope_never_adds_rows(spark, odd_dir):
    files = spark.read.parquet(os.path.join(odd_dir, "inventory_files.parquet"))
    units = spark.read.parquet(os.path.join(odd_dir, "statement_units.parquet"))
    doubled = files.unionByName(files)
    assert scope.units_in_scope(units, doubled).count() <= units.count()
    assert scope.units_in_scope(units, doubled).count() == scope.units_in_scope(units, files).count()


def test_month_grid_is_companies_by_months(spark, odd_dir):
    files = spark.read.parquet(os.path.join(odd_dir, "inventory_files.parquet"))
    units = spark.read.parquet(os.path.join(odd_dir, "statement_units.parquet"))
    entries = periods.month_entries(scope.units_in_scope(units, scope.filter_inventory(files)))
    grid = periods.company_month_presence(entries, dt.date(2025, 6, 1), 2)
    companies = grid.select("company_id").distinct().count()
    assert grid.count() == companies * 24
    assert grid.select("period").distinct().count() == 24
