"""Near-duplicate documents by weighted shingles.

A text is the weighted set of its five-word shingles: a shingle weighs its
number of occurrences times the mean inverse document frequency of its words.
Improved consistent weighted sampling draws samples that two texts share with
a probability equal to their weighted Jaccard similarity; samples are joined
into bands, and texts that share a band are candidates. Every reported link is
verified on the whole texts.

Equal texts are reduced to one before candidates are formed. Texts of a band
are not compared all with all: they are compared with the band's most central
text, the one that shares bands with the most others. Texts that turn out
different from it, often variants of one template, are sampled again into more
and longer bands, which only closer texts share, together with the texts they
shared a band with. What no chain of links joins yet is sorted within each band
by further samples, which puts close texts next to each other, and each text is
compared with the next one in two of its bands. So far the work grows with the number of
texts, not with the pairs of a band.

These steps only save comparisons. In the end, every pair of texts that shares
a band and that no chain of links joins is settled: an upper bound of the
similarity, from small outlines of both texts, rules it out, or all their
shingles are compared. This happens where the texts of a band meet, and only
links that join something leave there, so that pairs are never stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecensus.functions.graph import connected_components
from sitecensus.llm import textbytes as T
from sitecensus.llm.tables import DOCUMENT_COLUMNS, kept_rows, numbered, read_table, text_digest, whole_text, written

SHINGLE = 5
THRESHOLD = 0.8
IDF_BITS = 16
#: Words in fewer documents than this share all count as equally rare; only frequent ones weigh less.
RARE = 0.2
#: (samples, samples per band, bands) for all texts, and for those that the first comparison leaves open.
#: Texts at the threshold share a band with a chance of 0.999 and 0.99; texts at a similarity of 0.5 with a chance
#: of 0.7 and 0.004.
COARSE, FINE = (30, 3, 10), (320, 16, 250)
#: How many samples the texts of a band are sorted by.
SORT_SAMPLES = 8
#: Numbers in the outline of a text, and about how many texts of a band, with how many shingles, at most meet as many others in one group.
OUTLINE, BLOCK, BLOCK_SHINGLES = 128, 512, 1 << 20


def _gamma_quantiles(n: int = 1 << 16) -> np.ndarray:
    """Midpoint quantiles of the gamma distribution with shape 2, whose tail is (1 + x) exp(-x)."""
    tail = (np.arange(n) + 0.5) / n
    low, high = np.zeros(n), np.full(n, 40.0)
    for _ in range(60):
        x = (low + high) / 2
        above = (1 + x) * np.exp(-x) > tail
        low, high = np.where(above, x, low), np.where(above, high, x)
    return (low + high) / 2


_STEP = _gamma_quantiles().astype(np.float32)
_LOG_TOP = np.log(_gamma_quantiles()).astype(np.float32)
_SHIFT = ((np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float32)


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """log(1 + documents / documents with the word), by word hash, over all documents, at most that of ``RARE`` words.

    Without the limit, the words that tell a near copy from its original would
    outweigh those they share, the more so the more copies there are. The table has a fixed number of rows. Words that share a row only make
    each other look a little more frequent, by the same share at any corpus
    size.
    """
    buckets = 1 << IDF_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, docs = np.zeros(buckets, np.int64), 0
        for batch in batches:
            for _, _, data, offsets in T.blocks(batch.column(0)):
                words, first = T.word_hashes(data, offsets)
                own = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                once = np.unique(own << IDF_BITS | (words >> np.uint64(64 - IDF_BITS)).astype(np.int64))
                total += np.bincount(once & buckets - 1, minlength=buckets)
                docs += len(offsets) - 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": np.append(at, -1), "n": np.append(total[at], docs)})

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(buckets + 1)
    table[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return np.log1p(table[-1] / np.maximum(table[:-1], table[-1] * RARE + 1e-9)).astype(np.float32)


def weighted_shingles(
    data: np.ndarray, offsets: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct shingles, their weights, each document's first one and the total) of a block; sorted per document."""
    words, first = T.word_hashes(data, offsets)
    shingles, start, bounds = T.shingle_hashes(words, first, SHINGLE)
    sums = np.concatenate(([0.0], np.cumsum(idf[(words >> np.uint64(64 - IDF_BITS)).astype(np.int64)], dtype=np.float64)))
    end = np.minimum(start + SHINGLE, np.repeat(first[1:], np.diff(bounds)))
    mean = (sums[end] - sums[start]) / np.maximum(end - start, 1)
    own = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    order = np.lexsort((shingles, own))
    shingles, own = shingles[order], own[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (own[1:] != own[:-1])
    at = np.flatnonzero(new)
    times = np.diff(np.append(at, len(order)))
    return shingles[at], (times * mean[order][at]).astype(np.float32), np.searchsorted(own[at], np.arange(len(offsets)))


def band_keys(
    shingles: np.ndarray, weights: np.ndarray, bounds: np.ndarray, layout: tuple[int, int, int] = COARSE
) -> tuple[np.ndarray, np.ndarray]:
    """(documents by bands, documents by samples of 16 bits); documents without shingles are left out.

    For each sample, a shingle of weight w draws a step r, a shift b and a top
    c from its own hash. Its weight is rounded down to the grid exp(r(t - b)),
    and the shingle with the least c / exp(r(t - b + 1)) is the sample, so
    that texts in which it weighs nearly the same choose alike.
    """
    start = bounds[:-1][np.diff(bounds) > 0]
    samples, rows, bands = layout
    rng = np.random.default_rng(samples)
    salts = rng.integers(1, 1 << 63, samples, dtype=np.uint64) | np.uint64(1)
    # Bands share no samples where there are enough of them.
    picks = np.concatenate([rng.permutation(samples) for _ in range(-(-rows * bands // samples))])[: rows * bands]
    drawn = np.zeros((samples, len(start)), np.uint64)
    log_weight = np.log(weights)
    low = shingles & np.uint64(0xFFFFFFFF)
    for k, salt in enumerate(salts):
        h = T.mixed(shingles * salt)
        step, shift = _STEP[h >> np.uint64(48)], _SHIFT[h >> np.uint64(32) & np.uint64(0xFFFF)]
        grid = np.floor(log_weight / step + shift) - shift + np.float32(1)
        value = _LOG_TOP[h >> np.uint64(16) & np.uint64(0xFFFF)] - step * grid + np.float32(128)
        packed = value.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | low
        drawn[k] = np.minimum.reduceat(packed, start) & np.uint64(0xFFFFFFFF)
    keys = np.repeat(np.arange(1, bands + 1, dtype=np.uint64)[:, None], len(start), axis=1)
    for column in picks.reshape(bands, rows).T:
        keys = T.mixed(keys * np.uint64(31) + drawn[column])
    return keys.T, drawn.T.astype(np.uint16)


def signatures(docs: DataFrame, idf: np.ndarray, layout: tuple[int, int, int] = COARSE) -> DataFrame:
    """(doc_id, digest, bands, samples) for every document; texts without words have no bands.

    ``samples`` holds two bytes of each sample.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in T.blocks(batch.column(2)):
                shingles, weights, bounds = weighted_shingles(data, offsets, idf)
                filled = np.diff(bounds) > 0
                keys, drawn = np.zeros((0, 0), np.uint64), np.zeros((0, layout[0]), np.uint16)
                if len(shingles):
                    keys, drawn = band_keys(shingles, weights, bounds, layout)
                ends = np.concatenate(([0], np.cumsum(filled * layout[2]))).astype(np.int32)
                bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))
                samples = np.zeros((len(filled), layout[0]), np.uint16)
                samples[filled] = drawn
                part = batch.slice(first, last - first)
                columns = [part.column(0), part.column(1), bands, pa.array([row.tobytes() for row in samples], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "bands", "samples"])

    return docs.select("doc_id", text_digest().alias("digest"), whole_text().alias("text")).mapInArrow(
        sign, "doc_id long, digest binary, bands array<long>, samples binary"
    )


def similarities(pairs: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """(a, b, similarity): the weighted Jaccard similarity of each pair, on the whole texts."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, right = None, None
        for batch in batches:
            found = []
            ids = batch.column(1).to_pylist()
            for first, _, data, offsets in T.blocks(batch.column(2)):
                shingles, weights, bounds = weighted_shingles(data, offsets, idf)
                for i in range(len(offsets) - 1):
                    row = first + i
                    if ids[row] != last:
                        last = ids[row]
                        right = weighted_shingles(*T.buffers(batch.column(3).slice(row, 1).take(pa.array([0]))), idf)
                    a, wa = shingles[bounds[i] : bounds[i + 1]], weights[bounds[i] : bounds[i + 1]]
                    _, x, y = np.intersect1d(a, right[0], assume_unique=True, return_indices=True)
                    shared = np.minimum(wa[x], right[1][y]).sum(dtype=np.float64)
                    total = wa.sum(dtype=np.float64) + right[1].sum(dtype=np.float64) - shared
                    found.append(shared / total)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())], ["a", "b", "similarity"])

    with_a = pairs.hint("merge").join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = with_a.hint("merge").join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long, similarity double")


def _distinct_groups(rows: DataFrame, least: int) -> DataFrame:
    """(band, n) for bands of at least ``least`` texts; of bands with the same texts only one stays.

    Close texts share many bands, which would all yield the same pairs. Two
    hashes of all texts of a band tell whether bands are equal.
    """
    marks = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"mark{k}") for k in (1, 2)]
    groups = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n"), *marks).where(F.col("n") >= least)
    return groups.groupBy("n", "mark1", "mark2").agg(F.min("band").alias("band")).select("band", "n")


def shared_bands(signed: DataFrame) -> DataFrame:
    """(band, node, n): the distinct texts of every band that ``n`` > 1 of them share; a text's node is its least id."""
    texts = signed.groupBy("digest").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    keys = texts.select(F.col("first.doc_id").alias("node"), F.explode("first.bands").alias("band"))
    return written(keys.join(_distinct_groups(keys, 2), "band"), "shared_bands")


class _Comparison:
    """Pairs of candidate texts compared so far, with their similarity.

    ``weights`` has (node, weight): how many texts each one meets over all
    bands, which tells the central texts from the rest.
    """

    def __init__(self, texts: DataFrame, weights: DataFrame, idf: np.ndarray, threshold: float):
        self.texts, self.weights, self.idf, self.threshold = texts, weights, idf, threshold
        self.tested: DataFrame | None = None

    def links(self) -> DataFrame:
        return self.tested.where(F.col("similarity") >= self.threshold).select("a", "b")

    def _compare(self, pairs: DataFrame) -> None:
        """Test the pairs not tested before."""
        pairs = pairs.distinct()
        if self.tested is not None:
            ends = [F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")]
            pairs = pairs.select("a", "b", *ends).join(self.tested.select(*ends), ["low", "high"], "left_anti").select("a", "b")
        found = written(similarities(written(pairs, "pairs"), self.texts, self.idf), "similarities")
        self.tested = found if self.tested is None else self.tested.unionByName(found)

    def meet_leaders(self, rows: DataFrame) -> DataFrame:
        """Compare the texts of each band with its most central one; return the (band, node) still open.

        A band's text is settled when it hangs on the same text as the band's
        first one.
        """
        rank = F.struct("weight", -F.col("node"))
        rows = rows.select("band", "node").join(self.weights, "node")
        heads = rows.groupBy("band").agg(F.max(F.struct("weight", -F.col("node"))).alias("head"))
        pairs = rows.join(heads, "band").where(rank < F.col("head"))
        self._compare(pairs.select(F.col("node").alias("a"), (-F.col("head")["col2"]).alias("b")))

        hubs = self.links().join(self.weights.withColumnRenamed("node", "b"), "b").groupBy("a").agg(
            F.max_by("b", F.struct("weight", -F.col("b"))).alias("hub")
        )
        hung = rows.join(hubs.withColumnRenamed("a", "node"), "node", "left").withColumn("hub", F.coalesce("hub", "node"))
        first = hung.groupBy("band").agg(F.max_by("hub", rank).alias("main"))
        return written(hung.join(first, "band").where(F.col("hub") != F.col("main")).select("band", "node"), "open_bands")

    def meet_neighbours(self, rows: DataFrame, samples: DataFrame) -> None:
        """Compare texts that no chain of links joins with the next one in two of their bands.

        ``rows`` has (band, node, n), ``samples`` has (node, samples). The two
        bands are a text's most crowded one and a random one. They are sorted by
        samples that differ from band to band, which puts similar texts next to
        each other. That joins most of a large group by a few pairs for each
        text, and all further pairs within it are spared.
        """
        bands = rows.groupBy("node").agg(F.collect_list(F.struct("n", "band")).alias("bands")).join(samples, "node")
        drawn = F.transform("bands", lambda b: F.struct(F.xxhash64("node", b["band"]), b["n"].alias("n"), b["band"].alias("band")))
        random = F.array_max(drawn)
        two = F.array_distinct(F.array(F.array_max("bands"), F.struct(random["n"].alias("n"), random["band"].alias("band"))))
        placed = bands.withColumn("bands", two).join(connected_components(self.links()), "node", "left")
        placed = placed.select("node", F.coalesce("component", "node").alias("component"), "samples", F.inline("bands"))
        at = F.pmod(F.xxhash64("band"), F.lit(FINE[0] - SORT_SAMPLES + 1)).cast("int") * 2 + 1
        key = F.substr("samples", at, F.lit(2 * SORT_SAMPLES))
        self._compare(neighbour_pairs(placed.select("band", key.alias("key"), "node", "component")))

    def meet_rest(self, rows: DataFrame) -> DataFrame:
        """Settle every pair of texts of a band that no chain of links joins; return the (a, b) that join them.

        ``rows`` has (band, node).
        """
        parts = connected_components(self.links())
        placed = rows.join(parts, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
        split = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
        placed = written(placed.join(split.select("band"), "band"), "split_bands")
        needed = placed.select(F.col("node").alias("doc_id")).distinct()
        drawn = written(outlines(self.texts.join(needed, "doc_id"), self.idf), "outlines")
        return written(unmet_pairs(placed, drawn, self.threshold), "last_links")


def outlines(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """(node, size, shingles, weights): the distinct shingles of each text, how many there are and what they weigh."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in T.blocks(batch.column(1)):
                shingles, weights, bounds = weighted_shingles(data, offsets, idf)
                ends = pa.array(bounds.astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (shingles.view(np.int64), weights)]
                columns = [batch.column(0).slice(first, last - first), pa.array(np.diff(bounds).astype(np.int64)), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["node", "size", "shingles", "weights"])

    return texts.select("doc_id", "text").mapInArrow(draw, "node long, size long, shingles array<long>, weights array<float>")


def unmet_pairs(rows: DataFrame, drawn: DataFrame, threshold: float) -> DataFrame:
    """(a, b) with a similarity of at least ``threshold`` that join the components which share a band.

    ``rows`` has (band, node, component), ``drawn`` is made by :func:`outlines`.
    Every pair of texts of one band but different components is settled. A
    large band is cut into blocks, and each two blocks meet in a group of their
    own, so that groups stay small and are spread over tasks. Within a group, a
    link makes one component of two, so a group yields fewer links than it has
    texts.
    """

    def meet(group: pa.Table) -> pa.Table:
        node, component, block, size = (group.column(k).to_numpy().copy() for k in ("node", "component", "block", "size"))
        shingles, weights = (pc.list_flatten(group.column(k)).to_numpy() for k in ("shingles", "weights"))
        within = group.column("low")[0] == group.column("high")[0]
        first = np.concatenate(([0], np.cumsum(size)))
        # What two texts share of a class of shingles is at most the smaller of its two sums.
        kind = (T.mixed(shingles.view(np.uint64)) % np.uint64(OUTLINE)).astype(np.int64)
        sums = np.bincount(np.repeat(np.arange(len(node)) * OUTLINE, size) + kind, weights, len(node) * OUTLINE)
        outline = sums.astype(np.float32).reshape(-1, OUTLINE)
        total = np.add.reduceat(weights, first[:-1], dtype=np.float64)
        different, place = np.unique(shingles, return_inverse=True)
        own = np.zeros(len(different), np.float32)
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        # A little less than the threshold, for sums that were rounded.
        least = threshold * (1 - 1e-4)
        for i in range(len(node) - 1):
            apart = (component[i + 1 :] != component[i]) & (within | (block[i + 1 :] != block[i]))
            apart &= np.minimum(total[i + 1 :], total[i]) >= least * np.maximum(total[i + 1 :], total[i])
            at = i + 1 + np.flatnonzero(apart)
            shared = np.minimum(outline[at], outline[i]).sum(axis=1)
            at = at[shared >= least * (total[at] + total[i] - shared)]
            if not len(at):
                continue
            ends = np.cumsum(size[at])
            start = ends - size[at]
            each = np.arange(ends[-1]) + np.repeat(first[at] - start, size[at])
            mine = slice(first[i], first[i + 1])
            own[place[mine]] = weights[mine]
            shared = np.add.reduceat(np.minimum(own[place[each]], weights[each]), start, dtype=np.float64)
            own[place[mine]] = 0
            at = at[shared / (total[at] + total[i] - shared) >= threshold]
            joined, one = np.unique(component[at], return_index=True)
            a.append(np.minimum(node[at[one]], node[i]))
            b.append(np.maximum(node[at[one]], node[i]))
            component[np.isin(component, joined)] = component[i]
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("size") / BLOCK_SHINGLES))
    bands = rows.join(drawn.select("node", "size"), "node").groupBy("band").agg(blocks.alias("blocks"))
    placed = rows.join(bands, "band").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).join(drawn, "node")
    ends = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    groups = placed.select("band", "node", "component", "block", "size", "shingles", "weights", *ends).groupBy("band", "low", "high")
    return groups.applyInArrow(meet, "a long, b long")


def neighbour_pairs(rows: DataFrame) -> DataFrame:
    """(a, b) of texts of different components that are next to each other when a band is sorted by ``key``.

    One range sort serves all bands, so a crowded band is spread over tasks.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((3, 0), np.int64)
        for batch in batches:
            band, node, component = now = np.hstack([last, np.array([batch.column(k).to_numpy() for k in range(3)])])
            meet = (band[1:] == band[:-1]) & (component[1:] != component[:-1])
            low, high = np.minimum(node[1:], node[:-1])[meet], np.maximum(node[1:], node[:-1])[meet]
            last = now[:, -1:]
            yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], ["a", "b"])

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "band", "key").sortWithinPartitions("band", "key", "node")
    return ordered.select("band", "node", "component").mapInArrow(pair, "a long, b long")


def link_texts(docs: DataFrame, signed: DataFrame, idf: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """Verified (a, b) links that join all similar texts that share a band."""
    bands = shared_bands(signed)
    weights = written(bands.groupBy("node").agg(F.sum("n").alias("weight")), "weights")
    needed = weights.select(F.col("node").alias("doc_id"))
    texts = written(docs.select("doc_id", whole_text().alias("text")).join(needed.hint("merge"), "doc_id"), "candidate_texts")
    compared = _Comparison(texts, weights, idf, threshold)
    # Two texts have met when one of them was the leader.
    larger = bands.where("n > 2")
    left = compared.meet_leaders(bands).join(larger.select("band").distinct(), "band", "left_semi")
    if not left.isEmpty():
        crowded = larger.join(left.select("band").distinct(), "band", "left_semi")
        around = crowded.select(F.col("node").alias("doc_id")).distinct()
        signed = written(signatures(texts.join(around, "doc_id"), idf, FINE), "fine_signatures")
        fine = shared_bands(signed)
        compared.meet_neighbours(fine, signed.select(F.col("doc_id").alias("node"), "samples"))
        return compared.links().unionByName(compared.meet_rest(crowded.select("band", "node")))
    return compared.links()


def classify_rows(rows: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(row, doc_id, class_id, class_size, kept) of numbered rows; see :func:`near_duplicate_classes`."""
    texts = rows.select(F.col("row").alias("doc_id"), "text")
    idf = inverse_frequencies(texts.select(whole_text().alias("text")))
    signed = written(signatures(texts, idf).drop("samples"), "signatures")
    groups = connected_components(link_texts(texts, signed, idf, threshold)).select(F.col("node").alias("first"), "component")
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("best")
    distinct = rows.groupBy("digest").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"), best)
    classes = distinct.join(groups, "first", "left").withColumn("class", F.coalesce("component", "first"))
    whole = classes.groupBy("class").agg(F.sum("n").alias("class_size"), F.min("best").alias("best"))
    return (
        rows.select("row", "doc_id", "digest")
        .join(classes.select("digest", "class").join(whole, "class"), "digest")
        .select("row", "doc_id", F.col("best.doc_id").alias("class_id"), "class_size", (F.col("row") == F.col("best.row")).alias("kept"))
    )


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, class_id, class_size, kept), one row per document.

    Documents are in one class when a chain of similar texts joins them.
    ``class_id`` is the least id of the class, and that document is kept; one
    row of it, if several have that id. Rows are told apart by themselves, not
    by their ids: different texts with one id can be in different classes, and
    a class whose rows all lack an id has a null ``class_id``. Equal texts are
    always in one class; null counts as empty, and a text without words is only
    like its equals. An empty table gives an empty result.
    """
    return classify_rows(numbered(docs, "doc_id", "text"), threshold).drop("row")


def drop_near_copies(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One document of each class, as a document table."""
    rows = numbered(docs, *DOCUMENT_COLUMNS)
    return kept_rows(rows, classify_rows(rows, threshold))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
