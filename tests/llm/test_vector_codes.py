import hashlib
import math
import random

import numpy as np

from sitecensus.llm import vector_codes as V

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error int"


def plain_codes(rows):
    """The same codebooks by measuring every entry."""
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    parts = [[v[k * width : (k + 1) * width] for _, v, _ in kept] for k in range(4)]
    books = [p[:256] for p in parts]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(4):
        for k, book in enumerate(books):
            groups = {}
            for x in parts[k]:
                groups.setdefault(nearest(x, book)[1], []).append(x)
            books[k] = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    result = []
    for n, (i, _, label) in enumerate(kept):
        found = [nearest(parts[k][n], books[k]) for k in range(4)]
        result.append((i, "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), label))
    sums = {}
    for _, _, error, label in result:
        sums[label] = sums.get(label, 0) + error
    return sorted((i, code, error, sums[label], digest) for i, code, error, label in result)


def test_codes_equal_those_of_a_plain_search(spark):
    rng = random.Random(3)
    rows = [(i * 3, [float(np.float32(rng.gauss(i % 5, 0.4))) for _ in range(8)], rng.choice([1, 2, None])) for i in range(330)]
    rows += [(1000 + i, rows[i][1], 1) for i in range(40)] + [(2000, [0.5] * 8, 2), (2001, [-300.0] * 8, 2)]
    odd = [(-1, None, 1), (-2, [1.0] * 7 + [None], 1), (-3, [float("nan")] * 8, 1), (-4, [float("-inf")] * 8, 1), (-5, [], 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA).repartition(6)
    assert sorted(map(tuple, V.compress(table).collect())) == plain_codes(rows)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(None, [0.1, 0.2, 0.3, 0.4], None, "x", 1)], SCHEMA)
    assert [tuple(r)[:4] for r in V.compress(one).collect()] == [(None, "00000000", 0, 0)]
    assert V.compress(one.limit(0)).count() == 0


def test_slicing_finds_the_nearest_entry_far_outside_and_among_equals():
    entries = np.array([[0, 0], [5, 5], [5, 5], [10, 0]])
    entry, error = V.Codebook(entries).nearest(np.array([[5, 4], [5, 0], [10**6, 0], [0, 0]]))
    assert entry.tolist() == [1, 0, 3, 0] and error.tolist() == [1, 25, (10**6 - 10) ** 2, 0]
