"""The distributed ordinal and exact medians agree with single-machine answers."""

import random
import statistics

from pyspark.sql import functions as F

from sitecensus.functions.ranking import group_medians, top_n, with_ordinal


def test_ordinal_matches_a_sorted_list(spark):
    rng = random.Random(3)
    rows = [(f"k{i:05d}", rng.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, n int").repartition(13)
    ranked = with_ordinal(df, [F.col("n").desc(), F.col("key").asc()], "rank")
    got = {r.key: r.rank for r in ranked.collect()}
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_ordinal_small_path_matches(spark):
    df = spark.createDataFrame([("a", 2), ("b", 2), ("c", 5)], "key string, n int")
    got = {r.key: r.rank for r in with_ordinal(df, [F.col("n").desc(), F.col("key")], "rank", small=True).collect()}
    assert got == {"c": 1, "a": 2, "b": 3}


def test_ordinal_of_empty_input(spark):
    df = spark.createDataFrame([], "key string, n int")
    assert with_ordinal(df, [F.col("n")], "rank").count() == 0


def test_group_medians_match_statistics(spark):
    rng = random.Random(5)
    rows = [("hot", rng.random()) for _ in range(2001)] + [("even", float(x)) for x in (4, 1, 3, 2)]
    rows += [("one", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(9)
    got = {r.g: r.median for r in group_medians(df, "g", "v").collect()}
    for g in ("hot", "even", "one"):
        assert abs(got[g] - statistics.median([v for k, v in rows if k == g])) < 1e-12


def test_top_n_ranks_first_rows(spark):
    df = spark.createDataFrame([(str(i), i % 7) for i in range(100)], "key string, n int")
    rows = top_n(df, [F.col("n").desc(), F.col("key")], 5).collect()
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
    assert all(r.n == 6 for r in rows)
