import hashlib

import pyarrow as pa

from sitecensus.llm import fingerprints as P


def prints(*texts):
    return P.encoded(P.fingerprint_vectors(pa.array(texts)))


def test_fingerprints_ignore_the_order_of_paragraphs_and_can_be_updated():
    a, b, both, swapped, twice = prints("first line\nsecond", "third\n", "first line\nsecond\nthird\n", "third\n\nsecond\nfirst line", "third\n\nthird\n")
    assert both == swapped == P.combined(a, b) and both != twice
    assert P.without(both, b) == a and P.combined(b, b) == twice
    assert prints("") == [P.without(a, a)] != prints("\n")


def test_texts_are_compared_row_by_row(spark):
    text = "\n".join(" ".join(f"w{k * 40 + j}" for j in range(40)) for k in range(30))
    half = text[: len(text) // 2] + text.replace("w", "x")[len(text) // 2 :]
    cases = [(1, text, half), (2, text, text.replace("w", "x")), (2, text, text), (None, None, ""), (3, "", "one"), (4, "long " * 300_000, "é")]
    rows = spark.createDataFrame([(*c, "x", 1.0) for c in cases], "doc_id long, text string, edited string, fingerprint string, size double")
    got = [tuple(r) for r in P.compare_texts(rows, "text", ("edited",)).collect()]
    near = [r[-1] for r in got]
    assert [r[:4] for r in got] == [(i, 1.0, *prints(a or "", b or "")) for i, a, b in cases]
    assert 0.3 < near[0] < 0.7 and near[1] < 0.3 and near[2:4] == [1, 1] and near[4] == 0 and 0 <= near[5] < 0.3
    assert P.compare_texts(rows.limit(0)).count() == 0


def test_a_text_that_the_next_row_has_too_is_read_once(monkeypatch):
    texts = pa.array(["a b c d", "e f g", "", "h i j k"])
    others = pa.array(["e f g", "x y z", "h i j k", "a b c d"])
    own, want = P.fingerprint_vectors(texts), P.fingerprint_vectors(others)
    read, real = [], P.fingerprint_vectors
    monkeypatch.setattr(P, "fingerprint_vectors", lambda rows: read.extend(rows.to_pylist()) or real(rows))
    got = P.other_vectors(others, texts, own)
    assert all((g == w).all() for g, w in zip(got, want)) and read == ["x y z", "a b c d"]
    assert [len(part) for part in P.other_vectors(texts[:0], texts[:0], tuple(part[:0] for part in own))] == [0, 0]
