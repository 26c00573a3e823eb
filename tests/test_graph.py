from sitecensus.functions.graph import connected_components


def components(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    return {r["node"]: r["component"] for r in rows}


def test_chain_of_a_thousand_links_needs_few_rounds(spark, monkeypatch):
    rounds = []
    kind = type(spark.range(1))
    real = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda self, *a, **k: rounds.append(1) or real(self, *a, **k))
    # Labels along the chain jump about, so that no order of nodes helps.
    names = [(i * 617) % 1009 for i in range(1001)]
    got = components(spark, list(zip(names, names[1:])))
    assert set(got.values()) == {min(names)} and len(got) == 1001
    assert len(rounds) <= 14


def test_separate_parts_loops_and_nulls(spark):
    got = components(spark, [(1, 2), (2, 1), (5, 5), (7, 6), (8, 7), (None, 3), (9, None)])
    assert got == {1: 1, 2: 1, 5: 5, 6: 6, 7: 6, 8: 6}


def test_no_edges(spark):
    assert components(spark, []) == {}
