import random
from collections import Counter

import numpy as np
import pytest

from sitecensus.llm import spelling as S


def near(a, b):
    """Whether one edit turns ``a`` into ``b``, by trying them all."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_forms(counts):
    rows = {}
    for word, n in counts.items():
        others = [(-m, o) for o, m in counts.items() if near(word, o)]
        best = min(others, default=(0, None))
        rows[word] = [best[1] if -best[0] >= 10 * n else None, None, n, len(others), -best[0] if -best[0] >= 10 * n else None]
    for word, row in rows.items():
        row[1] = word
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return sorted((w, *r) for w, r in rows.items())


@pytest.mark.parametrize("box_words", [8000, 40])
def test_forms_equal_those_of_all_pairs(spark, monkeypatch, box_words):
    """Made-up words with chains of misspellings, anagrams, letters outside a to z and a very long word."""
    monkeypatch.setattr(S, "BOX_WORDS", box_words)
    rng = random.Random(2)
    counts = Counter()
    for k in range(40):
        word, n = "".join(rng.choice("aeinstéü") for _ in range(rng.randrange(7, 12))), 5000
        while n >= 2:
            counts[word] += n
            for _ in range(4):
                at = rng.randrange(len(word))
                edit = rng.choice([word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "z" + word[at + 1 :]])
                counts[edit] += rng.randrange(2, max(n // 8, 3))
            word, n = word[: at] + "q" + word[at:], n // 12
    for k in range(80):
        counts["".join(rng.sample("abcdefg", 7))] += 3
    counts["long" * 3000] += 20
    counts["long" * 3000 + "s"] += 2
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    assert sorted(map(tuple, S.spelling_forms(words).collect()), key=lambda r: r[0]) == plain_forms(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße École, TESTING testing-Testing short", None, "", "École12Écoles testing " * 2]
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    assert {r["word"]: r["n"] for r in S.count_words(S.word_runs(docs, 5), 5).collect()} == {"testing": 5, "École": 3, "Écoles": 2}
    assert S.spelling_forms(S.count_words(S.word_runs(docs.limit(0)))).count() == 0


def test_a_word_can_hold_every_place_of_one_box():
    words = ["abcdefg"[k:] + "abcdefg"[:k] for k in range(7)] * 20
    same = np.array([S.letter_counts(S._codes([w]))[0] for w in words])
    found = {(int(a), int(b)) for q, p in S.within(same, same[:3], 0) for a, b in zip(q, p)}
    assert found == {(a, b) for a in range(3) for b in range(len(words))}
