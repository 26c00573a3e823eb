import math
import random
from collections import Counter
from itertools import combinations

from sitecensus.llm import near_dedup


def test_texts_join_through_one_that_is_tied_to_the_central_text(spark):
    """Each family has many copies of one text, a text like it, and one that is only like the latter."""
    texts, families = [], 30
    for family in range(families):
        rng = random.Random(family)
        words = [f"w{rng.randrange(10**6)}" for _ in range(340)]
        texts += [" ".join([*words[:299], f"end{k}"]) for k in range(12)]
        texts += [" ".join(words[20:320]), " ".join(words[40:340])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert [i for i in got if got[i] != i // 14 * 14] == []


def weighted(texts):
    """Five-word shingles of every text, with their weights."""
    seen = Counter(w for t in texts for w in set(t.split()))
    idf = {w: math.log1p(len(texts) / max(n, near_dedup.RARE * len(texts))) for w, n in seen.items()}
    for text in texts:
        words = text.split()
        found = Counter()
        for k in range(len(words) - 4):
            found[tuple(words[k : k + 5])] += sum(idf[w] for w in words[k : k + 5]) / 5
        yield found


def test_a_large_family_around_the_threshold_keeps_its_links(spark):
    """Variants of one template differ in scattered words, so that some pairs are similar and most are just not."""
    rng = random.Random(5)
    template = [f"t{k}" for k in range(200)]
    texts = []
    for k in range(500):
        words = (texts[-1].split() if k % 5 else template)[:]
        for at in rng.sample(range(200), 4 if k % 5 else 9):
            words[at] = f"v{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(docs).collect()}
    similar, joined = 0, 0
    for (i, a), (j, b) in combinations(enumerate(weighted(texts)), 2):
        if (shared := sum(min(w, b[s]) for s, w in a.items() if s in b)) >= near_dedup.THRESHOLD * (sum(a.values()) + sum(b.values()) - shared):
            similar += 1
            joined += got[i] == got[j]
    assert similar > 200 and joined >= 0.9 * similar, (similar, joined)


def test_every_similar_pair_of_a_band_is_left_for_comparison(spark, monkeypatch):
    """A band larger than a block loses no pair, however far apart its texts are when sorted."""
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(50)]
    texts += [f"{t} end" for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    drawn = near_dedup.outlines(docs, near_dedup.inverse_frequencies(docs))
    # The last pair is in one component already.
    rows = spark.createDataFrame([(7, k, 49 if k == 99 else k) for k in range(100)], "band long, node long, component long")
    got = [tuple(r) for r in near_dedup.unmet_pairs(rows, drawn, 0.8).collect()]
    assert sorted(got) == [(k, k + 50) for k in range(49)]


def test_a_band_yields_links_and_not_its_pairs(spark, monkeypatch):
    """Of texts that are all alike, fewer links than texts join each two blocks; texts just too different yield none."""
    monkeypatch.setattr(near_dedup, "BLOCK", 30)
    template = [f"t{k}" for k in range(1200)]

    def links(changed):
        rng = random.Random(changed)
        texts = []
        for k in range(90):
            words = template[:]
            for at in rng.sample(range(0, 1200, 6), changed):
                words[at] = f"v{k}x{at}"
            texts.append(" ".join(words))
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        rows = spark.createDataFrame([(7, k, k) for k in range(90)], "band long, node long, component long")
        idf = near_dedup.inverse_frequencies(docs)
        return near_dedup.unmet_pairs(rows, near_dedup.outlines(docs, idf), 0.8), list(weighted(texts))

    near, _ = links(3)
    assert near.count() < 3 * 90
    assert {r["component"] for r in near_dedup.connected_components(near).collect()} == {0}
    assert near_dedup.connected_components(near).count() == 90

    apart, texts = links(20)
    found = [sum(min(w, b[s]) for s, w in a.items() if s in b) / sum((a | b).values()) for a, b in combinations(texts[:40], 2)]
    assert 0.7 < max(found) < 0.8 and apart.count() == 0


def test_long_texts_meet_in_smaller_blocks_and_lose_no_link(spark, monkeypatch):
    """Few texts of many shingles are cut into blocks, too."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1000)
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(300)) for _ in range(10)]
    texts += [f"{t} end" for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = spark.createDataFrame([(7, k, k) for k in range(20)], "band long, node long, component long")
    pairs = near_dedup.unmet_pairs(rows, near_dedup.outlines(docs, near_dedup.inverse_frequencies(docs)), 0.8)
    assert sorted(tuple(r) for r in pairs.collect()) == [(k, k + 10) for k in range(10)]
