"""Download work lists, and months named by files, against plain Python."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from edge_tables import files_df, units_df
from sitecensus.operators.statements import MONTH_NAMES, announced_months, named_months_without_units
from sitecensus.operators.summaries import download_lists
from sitecensus.plans import inventory_reports, unit_reports
from table_folders import data_dir


def test_lists_differ_by_no_more_than_the_largest_file(spark):
    sizes = [900, 850, 40, 40, 39, 7, 7, 3, 1, None, -4, 0]
    rows = [(f"f/{i}.pdf", "A", "f", "live", "budget", "pdf", s) for i, s in enumerate(sizes)]
    rows += [("f/0.pdf", "A", "f", "live", "budget", "pdf", 5), ("f/x.pdf", "A", "f", "live", "legal", "pdf", 5), (None, "A", "f", "live", "budget", "pdf", 5)]
    for lists in (1, 3, 20):
        got = download_lists(files_df(spark, rows), lists=lists).collect()
        assert {r.file_path: r["size"] for r in got} == {f"f/{i}.pdf": max(s or 0, 0) for i, s in enumerate(sizes)}
        assert len(got) == len(sizes)
        totals = dict.fromkeys(range(1, lists + 1), 0)
        for r in got:
            totals[r["list"]] += r["size"]
        assert len(totals) == lists and max(totals.values()) - min(totals.values()) <= 900


def test_lists_hold_every_candidate_of_an_inventory(spark, odd_dir):
    files = spark.read.parquet(f"{odd_dir}/inventory_files.parquet")
    wanted = files.where("format in ('excel', 'pdf') and content_kind in ('financial_statement', 'budget', 'model', 'board_deck')")
    got = [r.file_path for r in inventory_reports.download_lists(spark, odd_dir).collect()]
    assert sorted(got) == sorted(r.file_path for r in wanted.select("file_path").distinct().collect() if r.file_path is not None)


def plain_months(name):
    """Every date at every place of the name, one by one."""
    found = set()
    for i in range(len(name)):
        if i and name[i - 1].isalnum():
            continue
        for end in range(i + 5, min(len(name), i + 15) + 1):
            if end < len(name) and name[end].isalnum():
                continue
            text = name[i:end].lower()
            if m := re.fullmatch(r"([0-9]{4})-(0[1-9]|1[0-2])", text):
                found.add(text)
            elif m := re.fullmatch(r"(0[1-9]|1[0-2])\.([0-9]{4})", text):
                found.add(f"{m[2]}-{m[1]}")
            elif m := re.fullmatch(r"([a-z]+)\s?([0-9]{4})", text):
                if m[1] == "fy":
                    found |= {f"{m[2]}-{k:02}" for k in range(1, 13)}
                found |= {f"{m[2]}-{k:02}" for k, long in enumerate(MONTH_NAMES, 1) if m[1] in (long, long[:3])}
            elif m := re.fullmatch(r"q([1-4])\s?([0-9]{4})", text):
                found |= {f"{m[2]}-{int(m[1]) * 3 - k:02}" for k in range(3)}
    return found


NAMES = [
    "P&L 2023-04.xlsx", "04.2023-05 report", "APR2023", "april 2023_final", "Apr  2023", "xApr 2023", "Q2 2023 and q42022", "Q5 2023", "FY 2023-04", "fy2021.pdf",
    "2023-13", "12023-04", "2023-041", "é2023-04", "(2023-04)", "2023", "", "May 2020 Sept 2020 sep 2020", "13.2023", "01.2023.2024", "2023-04-05",
]


def test_dates_in_names(spark):
    rows = spark.createDataFrame([(n,) for n in NAMES], "name string").select("name", announced_months(F.col("name")).alias("m")).collect()
    got = {r["name"]: set(r["m"]) for r in rows}
    assert got["FY 2023-04"] == {f"2023-{k:02}" for k in range(1, 13)} and got["04.2023-05 report"] == {"2023-04", "2023-05"}
    assert got == {n: plain_months(n) for n in NAMES}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_missing_months_match_a_plain_search(spark, folder):
    tables = data_dir(folder)
    files = spark.read.parquet(f"{tables}/inventory_files.parquet").where("format in ('excel', 'pdf') and content_kind = 'financial_statement'")
    covered = defaultdict(set)
    for r in spark.read.parquet(f"{tables}/statement_units.parquet").select("file_path", "periods").collect():
        covered[r.file_path] |= set(r.periods or ())
    paths = {r.file_path for r in files.select("file_path").collect()} - {None}
    want = {(p, m, p in covered) for p in paths for m in plain_months(p.rsplit("/", 1)[-1]) if m not in covered.get(p, ())}
    got = [tuple(r) for r in unit_reports.named_months_without_units(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_files_without_units_are_told_apart(spark):
    rows = [(f"f/{n} Q1 2024.pdf", "A", "f", "live", "financial_statement", "pdf", 1) for n in "abc"]
    units = units_df(spark, [("f/a Q1 2024.pdf", "A", "cash_flow", None, ["2024-01", "2024-03"]), ("f/b Q1 2024.pdf", "A", "cash_flow", "2024-01", None)])
    got = {tuple(r) for r in named_months_without_units(units, files_df(spark, rows)).collect()}
    months = [f"2024-0{k}" for k in (1, 2, 3)]
    assert got == {("f/a Q1 2024.pdf", "2024-02", True)} | {("f/b Q1 2024.pdf", m, True) for m in months} | {("f/c Q1 2024.pdf", m, False) for m in months}
