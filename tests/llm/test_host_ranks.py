import pytest
from pyspark.sql import functions as F

from sitecensus.llm.url_filter import host_ranks, judge_pages


def test_distrust_reaches_hosts_at_any_distance(spark):
    urls = [f"http://h{i}.net/" for i in range(12)] + ["http://bad.com/de/1"]
    hosts = [u.split("/")[2] for u in urls]
    pages = [(i, u, f'<a href="http://{to}/">') for i, (u, to) in enumerate(zip(urls, [*hosts[1:], "else.net"]))]
    got = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["verdict"] for r in got} == {"block"} and all(r["distrust"] > 0 for r in got)


def test_ranks_settle(spark):
    # Two hosts that link to each other: all trust starts at one, and its limit is 1 / (1 + damping).
    pages = [("a.net", '<a href="//b.net/">', "allow"), ("b.net", '<a href="//a.net/">', None)]
    ranks = host_ranks(spark.createDataFrame(pages, "host string, html string, verdict string"))
    got = {r["host"]: r["trust"] for r in ranks.select("host", F.col("trust")).collect()}
    assert got == {"a.net": pytest.approx(1 / 1.85, abs=1e-6), "b.net": pytest.approx(0.85 / 1.85, abs=1e-6)}
