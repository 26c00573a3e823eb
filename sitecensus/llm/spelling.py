"""Spelling variants: words that differ by one inserted, deleted or replaced letter.

A word is placed by how often each letter occurs in it. One edit moves it by
at most two in that space, so its variants lie in a small ball around it. A k-d
tree finds them: its boxes are skipped when they lie farther away. Words of the
same length are searched within a distance of two, those one letter longer
within one. What is left is verified letter by letter.

Each length has its own tree, whose upper levels spread the words over tasks: a
word is kept in the box it lies in and sent as a query to the boxes of its own
and the next length that its ball touches. Boxes are laid out from a sample of
fixed size; every word is indexed and searched, and the result doesn't depend on
the sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecensus.llm.tables import whole_text, written

LEAST_LETTERS, LEAST_COUNT, FORM_RATIO = 7, 2, 10
#: Letters a to z, and all others in the remaining dimensions.
DIMENSIONS = 32
#: Words to lay out the upper levels from, and words of a task's box.
SAMPLE, BOX_WORDS = 16384, 8000
#: Words of a box of a task's own tree, and queries measured at a time.
LEAF, BLOCK = 24, 512


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_runs(docs: DataFrame, least: int = LEAST_LETTERS) -> DataFrame:
    """(doc_id, word) for every run of at least ``least`` Latin letters of whole texts, with A to Z lower-cased."""
    runs = F.regexp_extract_all(whole_text(), F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def count_words(words: DataFrame, least: int = LEAST_LETTERS, times: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of words with enough letters and occurrences."""
    return words.where(F.char_length("word") >= least).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= times)


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    letter = np.where((codes >= 97) & (codes < 123), codes - 97, 26 + codes % (DIMENSIONS - 26)).astype(np.int64)
    at = letter + np.arange(len(codes))[:, None] * DIMENSIONS
    counts = np.bincount(at.ravel(), minlength=len(codes) * DIMENSIONS).reshape(-1, DIMENSIONS)
    # Distances are summed in the same type, and two words are at most both their lengths apart.
    return counts.astype(np.int16 if codes.shape[1] < 1 << 13 else np.int64)


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def _split(points: np.ndarray) -> tuple[int, int] | None:
    """(dimension, greatest value of the lower side) that parts the points most evenly; None if all are equal."""
    middle = np.minimum(np.median(points, axis=0).astype(np.int64), points.max(axis=0) - 1)
    lower = (points <= middle).sum(axis=0)
    even = np.minimum(lower, len(points) - lower)
    dimension = int(even.argmax())
    return (dimension, int(middle[dimension])) if even[dimension] else None


def _distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How far each point is from a box, summed over dimensions."""
    return (np.maximum(low - points, 0) + np.maximum(points - high, 0)).sum(axis=1, dtype=points.dtype)


def boxes(points: np.ndarray, count: int) -> np.ndarray:
    """(boxes, 2, dimensions): least and greatest letter counts of about ``count`` boxes that fill the whole space."""
    found = []
    pending = [(points, np.zeros(DIMENSIONS, points.dtype), np.full(DIMENSIONS, np.iinfo(points.dtype).max, points.dtype))]
    while pending:
        inside, low, high = pending.pop()
        cut = _split(inside) if len(inside) > max(len(points) / max(count, 1), 2) else None
        if cut is None:
            found.append((low, high))
            continue
        dimension, value = cut
        left_high, right_low = high.copy(), low.copy()
        left_high[dimension], right_low[dimension] = value, value + 1
        below = inside[:, dimension] <= value
        pending += [(inside[below], low, left_high), (inside[~below], right_low, high)]
    return np.array(found)


def within(points: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, point) indexes of all pairs at most ``radius`` apart, from a k-d tree over the points."""
    pending = [(np.arange(len(points)), np.arange(len(queries)))]
    while pending:
        inside, asking = pending.pop()
        if not len(inside) or not len(asking):
            continue
        own = points[inside]
        asking = asking[_distance(queries[asking], own.min(axis=0), own.max(axis=0)) <= radius]
        cut = _split(own) if len(inside) > LEAF else None
        if cut:
            below = own[:, cut[0]] <= cut[1]
            pending += [(inside[below], asking), (inside[~below], asking)]
            continue
        for first in range(0, len(asking), BLOCK):
            some = asking[first : first + BLOCK]
            # Without a split, more than LEAF words are all at one place.
            if len(inside) > LEAF:
                some = some[np.abs(queries[some] - own[0]).sum(axis=1) <= radius]
                for point in inside:
                    yield some, np.full(len(some), point)
            else:
                query, point = np.nonzero(np.abs(queries[some][:, None] - own[None]).sum(axis=2, dtype=own.dtype) <= radius)
                yield some[query], inside[point]


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of code points differ by one edit; those of ``b`` are as long as those of ``a`` or one longer."""
    width = a.shape[1]
    if b.shape[1] == width:
        return (a != b).sum(axis=1) == 1
    start = np.logical_and.accumulate(a == b[:, :width], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= width


def near_words(words: list[str], own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes (a, b) of near words, each pair once, where b is one of ``own``.

    The words of ``own`` have one length, the others the same or one letter less.
    """
    index = np.flatnonzero(own)
    found = [(np.zeros(0, np.int64),) * 2]
    codes = _codes([words[i] for i in index]) if len(index) else np.zeros((0, 1), np.uint32)
    for length, at in _by_length(words):
        asking = _codes([words[i] for i in at])
        radius = 2 if length == codes.shape[1] else 1
        for query, point in within(letter_counts(codes), letter_counts(asking), radius):
            near = _one_edit(asking[query], codes[point])
            a, b = at[query[near]], index[point[near]]
            # Two own words of this length find each other; one finding is enough.
            once = ~own[a] | (a < b)
            found.append((a[once], b[once]))
    return tuple(np.concatenate(side) for side in zip(*found))


def layout(sample: list[str], count: int) -> dict[int, np.ndarray]:
    """Boxes for the words of each length of a sample, about ``count`` in all."""
    return {
        length: boxes(letter_counts(_codes([sample[i] for i in at])), math.ceil(count * len(at) / len(sample)))
        for length, at in _by_length(sample)
    }


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for all near words among distinct (word, n) rows, in both directions."""
    sample = [r["word"] for r in words.orderBy(F.xxhash64("word"), "word").limit(SAMPLE).select("word").collect()]
    parts, everything = layout(sample, math.ceil(words.count() / BOX_WORDS)), boxes(np.zeros((0, DIMENSIONS), np.int64), 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for length, at in _by_length(texts):
                counts = letter_counts(_codes([texts[i] for i in at]))
                home = np.full(len(at), -1)
                for longer in (0, 1):
                    for box, (low, high) in enumerate(parts.get(length + longer, everything)):
                        distance = _distance(counts, low, high)
                        own = (distance == 0) & (longer == 0)
                        home[own] = box
                        # Words of one length that lie in two boxes need to meet in one of them only.
                        sent = np.flatnonzero(own | (distance <= 1 if longer else (distance <= 2) & (home >= 0)))
                        keys = [pa.array(np.full(len(sent), k, np.int32)) for k in (length + longer, box)]
                        columns = [*keys, *batch.take(pa.array(at[sent])).columns, pa.array(own[sent])]
                        yield pa.RecordBatch.from_arrays(columns, ["length", "box", "word", "n", "own"])

    def match(table: pa.Table) -> pa.Table:
        texts, own = table["word"].to_pylist(), table["own"].to_numpy()
        a, b = near_words(texts, own)
        one, other = (table.select(["word", "n"]).take(pa.array(np.concatenate(i))) for i in ((a, b), (b, a)))
        return pa.table([*one.columns, *other.columns], ["word", "n", "other", "other_n"])

    placed = words.select("word", "n").mapInArrow(place, "length int, box int, word string, n long, own boolean")
    return placed.groupBy("length", "box").applyInArrow(match, "word string, n long, other string, other_n long")


def spelling_forms(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every (word, n) row; words are distinct and not null.

    ``form`` is the near word with the most occurrences, the first in
    code-point order among equals, if it has at least ``ratio`` times as many
    as the word itself. ``root`` is where following forms ends: the word itself
    if it has none. An empty table gives an empty result.
    """
    words = written(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best")
    near = near_pairs(words).groupBy(F.col("word").alias("of")).agg(F.count(F.lit(1)).alias("n_near"), best)
    has_form = -F.col("best.rank") >= ratio * F.col("n")
    known = words.join(near, words["word"] == near["of"], "left").select(
        "word",
        F.when(has_form, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(has_form, -F.col("best.rank")).alias("form_n"),
    )
    known = written(known, "spelling_forms")
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by the ratio at each step, so chains are short; each round doubles the steps taken.
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(math.log(most, ratio), 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
