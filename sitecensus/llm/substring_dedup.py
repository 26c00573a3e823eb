"""Removing long repeated passages with suffix arrays.

Every byte covered by a ``MATCH``-byte string that also starts elsewhere in
the corpus goes. No single machine could sort all suffixes of a corpus, so the
strings are dealt out by content first: each string belongs to the least hash
among its 64-byte grams, its anchor. Equal strings have equal anchors, wherever
they are, and the consecutive strings of a text that share an anchor travel
together as one segment. Anchors with a single place need no further work.

The segments of repeated anchors are reduced to distinct ones, and each task
builds suffix arrays over blocks of them by two-stage sorting: only suffixes
smaller than their successor are compared directly; the order of all others
follows from scanning the sorted buckets. Neighbours in a suffix array with a
common prefix of ``MATCH`` bytes are repeats.

A passage shorter than ``MATCH`` that very many documents hold, each with other
text around it, gives one anchor a large group. Such groups are dealt out again
by longer grams, which tell the texts around the passage apart, until every
group fits a suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecensus.llm import textbytes as T
from sitecensus.llm.tables import read_table, whole_text, written

MATCH = 200
#: Bytes of the grams that serve as anchors; each is used on the groups that are too large under the one before.
#: With the last, only equal strings share an anchor.
GRAMS = (64, 132, 184, MATCH)
#: Text that one suffix array covers, about, and the most that the distinct segments of one anchor may have.
ARRAY_BYTES = 4 << 20
#: Ends each segment in a suffix array; the byte never occurs in UTF-8.
_END = b"\xff"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def anchored_segments(data: np.ndarray, offsets: np.ndarray, gram: int = GRAMS[0]) -> tuple[np.ndarray, ...]:
    """(anchor, content hash, row, start in the document, number of strings, holds its anchor twice) of every segment of a block."""
    rows = np.flatnonzero(np.diff(offsets) >= MATCH)
    if not len(rows):
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64, bool))
    power, inverse = T.powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(T.BYTE_VALUES[data] * power[:-1], out=sums[1:])
    grams = T.mixed((sums[gram:] - sums[:-gram]) * inverse[: len(data) - gram + 1])
    least = _sliding_least(grams, MATCH - gram + 1)
    inside = np.zeros(len(least) + 1, np.int8)
    inside[offsets[rows]] += 1
    np.subtract.at(inside, offsets[rows + 1] - MATCH + 1, 1)
    valid = np.cumsum(inside[:-1]).astype(bool)
    new = np.ones(len(least), bool)
    new[1:] = least[1:] != least[:-1]
    new[offsets[rows]] = True
    start = np.flatnonzero(new & valid)
    row = np.searchsorted(offsets, start, "right") - 1
    # A segment ends where the next one starts or with the document's last string.
    end = np.minimum(np.append(start[1:], len(least)), offsets[row + 1] - MATCH + 1)
    stop = end + MATCH - 1
    content = T.mixed((sums[stop] - sums[start]) * inverse[start] + (stop - start).astype(np.uint64))
    # Only a segment with two places of its anchor can hold equal strings itself. Such places follow each other
    # among all grams that are the least of some string, and one string starts with both in it or next to it.
    width = MATCH - gram + 1
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(~_sliding_least(~np.concatenate((edge, least, edge)), width) == grams)
    pair = (grams[chosen[1:]] == grams[chosen[:-1]]) & (np.diff(chosen) <= width)
    second = chosen[1:][pair]
    string = np.maximum(second - width + 1, offsets[np.searchsorted(offsets, second, "right") - 1])
    twice = np.zeros(len(start), bool)
    twice[np.maximum(np.searchsorted(start, string, "right") - 1, 0)] = True
    return least[start], content, row, start - offsets[row], end - start, twice


def text_segments(texts: DataFrame, gram: int = GRAMS[0]) -> DataFrame:
    """(anchor, content, doc_id, start, n, twice): the segments of every text; shorter texts than ``MATCH`` have none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, _, data, offsets in T.blocks(batch.column(1)):
                anchor, content, row, start, n, twice = anchored_segments(data, offsets, gram)
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchor.view(np.int64), "content": content.view(np.int64), "doc_id": ids[first + row],
                    "start": start.astype(np.int32), "n": n.astype(np.int32), "twice": twice,
                })

    return texts.mapInArrow(cut, "anchor long, content long, doc_id long, start int, n int, twice boolean")


def suffix_array(text: bytes, wanted: np.ndarray) -> np.ndarray:
    """The ``wanted`` positions of ``text`` in the order of their suffixes, up to the first ``MATCH`` bytes.

    Two-stage sorting. A suffix smaller than its successor is sorted directly.
    Any other suffix follows its successor's order within its own first byte,
    so one scan over the buckets, from the smallest first byte up, puts each
    suffix in front of the one just scanned into place. Only positions on the
    way from a wanted suffix to the next directly sorted one take part.
    """
    data = np.frombuffer(text, np.uint8)
    n = len(data)
    differs = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    turn = differs[np.searchsorted(differs, np.arange(n))]
    smaller = np.append(data, 0)[turn] < np.append(data, 0)[turn + 1]
    direct = np.append(np.flatnonzero(smaller), n)
    at = np.flatnonzero(wanted)
    marks = np.zeros(n + 2, np.int32)
    np.add.at(marks, at, 1)
    np.subtract.at(marks, direct[np.searchsorted(direct, at)] + 1, 1)
    needed = np.cumsum(marks[:n]) > 0
    induced = needed & ~smaller

    seeds = np.array(sorted(np.flatnonzero(needed & smaller).tolist(), key=lambda i: text[i : i + MATCH]), np.int64)
    bounds = np.searchsorted(data[seeds], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if induced[n - 1]:
        waiting[data[n - 1]].append(np.array([n - 1]))
    order: list[np.ndarray] = []

    def place_before(scanned: np.ndarray, byte: int) -> np.ndarray:
        """Hand the induced suffixes before the scanned ones to their buckets; return those of the present bucket."""
        before = scanned[scanned > 0] - 1
        before = before[induced[before]]
        first = data[before]
        for b in np.unique(first[first > byte]):
            waiting[b].append(before[first == b])
        return before[first == byte]

    for byte in range(256):
        scanned = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        while len(scanned):
            order.append(scanned)
            scanned = place_before(scanned, byte)
        own = seeds[bounds[byte] : bounds[byte + 1]]
        if len(own):
            order.append(own)
            place_before(own, byte)
    found = np.concatenate(order) if order else np.zeros(0, np.int64)
    return found[wanted[found]]


def repeats_next(text: bytes, order: np.ndarray) -> np.ndarray:
    """For each suffix but the last, whether its common prefix with the next one has ``MATCH`` bytes."""
    words = np.ndarray(max(0, len(text) - 7), np.uint64, text, strides=(1,))
    same = np.ones(max(0, len(order) - 1), bool)
    for at in (*range(0, MATCH - 8, 8), MATCH - 8):
        left = np.flatnonzero(same)
        same[left] = words[order[left] + at] == words[order[left + 1] + at]
    return same


def repeated_strings(segments: list[bytes], copies: np.ndarray) -> list[np.ndarray]:
    """For each distinct segment, the starts of its strings that occur more than once.

    ``copies`` tells how often each segment occurs in the corpus.
    """
    text = _END.join([*segments, b""])
    sizes = np.array([len(s) for s in segments])
    begin = np.concatenate(([0], np.cumsum(sizes + 1)))
    wanted = np.zeros(len(text), bool)
    for start, size in zip(begin[:-1], sizes, strict=True):
        wanted[start : start + size - MATCH + 1] = True
    order = suffix_array(text, wanted)
    same = repeats_next(text, order)
    repeated = np.repeat(np.append(copies > 1, False), np.append(sizes + 1, 0)) & wanted
    repeated[order[:-1][same]] = True
    repeated[order[1:][same]] = True
    return [np.flatnonzero(repeated[a:b]) for a, b in zip(begin[:-1], begin[1:], strict=True)]


def _runs(starts: np.ndarray) -> list[dict[str, int]]:
    """Byte ranges covered by strings at sorted ``starts``."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > MATCH)
    first, last = starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)]
    return [{"start": int(a), "end": int(b) + MATCH} for a, b in zip(first, last, strict=True)]


_RUNS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_RUNS_SQL = "array<struct<start:int,end:int>>"


def distinct_segments(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """(anchor, content, copies, body): the text of each distinct segment."""
    distinct = segments.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "start", "n")).alias("at")
    )
    places = distinct.groupBy(F.col("at.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("at.start", "at.n", "anchor", "content", "copies")).alias("places")
    )
    bodies = texts.join(places, "doc_id").select("text", F.explode("places").alias("p"))
    return bodies.select(
        "p.anchor", "p.content", "p.copies", F.substring("text", F.col("p.start") + 1, F.col("p.n") + MATCH - 1).alias("body")
    )


def repeated_segments(bodies: DataFrame) -> DataFrame:
    """(anchor, content, runs): the repeated byte ranges of each distinct segment."""

    def sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, bytes]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            found = repeated_strings([h[3] for h in held], np.array([h[2] for h in held]))
            return pa.RecordBatch.from_arrays(
                [pa.array([h[0] for h in held]), pa.array([h[1] for h in held]), pa.array([_runs(s) for s in found], _RUNS)],
                ["anchor", "content", "runs"],
            )

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= ARRAY_BYTES and row[0] != held[-1][0]:
                    yield flush()
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield flush()

    dealt = bodies.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(sort_blocks, f"anchor long, content long, runs {_RUNS_SQL}").where(F.size("runs") > 0)


def _crowded_anchors(segments: DataFrame, limit: int) -> DataFrame:
    """(anchor) of groups whose distinct segments have more than ``limit`` bytes."""
    distinct = segments.where("large").groupBy("anchor", "content").agg(F.first("n").alias("n"))
    size = F.sum(F.col("n") + MATCH - 1)
    return distinct.groupBy("anchor").agg(size.alias("size")).where(F.col("size") > limit).select("anchor")


def _repeats_in_crowds(texts: DataFrame, segments: DataFrame, grams: tuple[int, ...], limit: int) -> DataFrame:
    """Like :func:`repeated_segments`, with the distinct segments dealt out anew as texts of their own."""
    bodies = written(distinct_segments(texts, segments), "crowded_segments")
    # Equal segments have equal anchors, so the content alone names a segment.
    inner = repeated_ranges(bodies.select(F.col("content").alias("doc_id"), F.col("body").alias("text")), grams, limit)
    whole = F.array(F.struct(F.lit(0).alias("start"), F.length("body").alias("end")))
    copied = bodies.where("copies > 1").select("anchor", "content", whole.alias("runs"))
    single = bodies.where("copies = 1").select("anchor", "content")
    return copied.unionByName(single.join(inner.withColumnRenamed("doc_id", "content"), "content"))


def repeated_ranges(texts: DataFrame, grams: tuple[int, ...] = GRAMS, limit: int = ARRAY_BYTES) -> DataFrame:
    """(doc_id, runs) for the (doc_id, text) rows that hold repeated strings; runs may overlap."""
    segments = written(text_segments(texts, grams[0]), "segments")
    places = F.sum(F.when(F.col("twice"), 2).otherwise(1))
    large = F.sum(F.col("n") + MATCH - 1) > limit
    shared = segments.groupBy("anchor").agg(places.alias("places"), large.alias("large")).where("places > 1").drop("places")
    segments = written(segments.drop("twice").join(shared, "anchor"), "shared_segments")
    crowded = written(_crowded_anchors(segments, limit), "crowded_anchors") if grams[1:] else None
    if crowded is None or crowded.isEmpty():
        repeats = repeated_segments(distinct_segments(texts, segments))
    else:
        rest = segments.join(crowded, "anchor", "left_anti")
        repeats = repeated_segments(distinct_segments(texts, rest)).unionByName(
            _repeats_in_crowds(texts, segments.join(crowded, "anchor", "left_semi"), grams[1:], limit)
        )
    found = segments.join(repeats, ["anchor", "content"])
    moved = F.transform("runs", lambda r: F.struct((r["start"] + F.col("start")).alias("start"), (r["end"] + F.col("start")).alias("end")))
    return found.select("doc_id", moved.alias("runs")).groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def remove_repeats(docs: DataFrame, limit: int = ARRAY_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept), one row per document.

    ``kept`` holds the bytes that remain, joined; characters are cut where
    repeats begin or end within them. Null counts as empty, and texts shorter
    than ``MATCH`` bytes stay whole. Ids are expected to be unique. Groups of
    segments with over ``limit`` bytes are split; the result doesn't depend on it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column(1), batch.column(2), strict=True):
                text, kept, done, removed, spans = text.as_py(), [], 0, 0, 0
                for start, end in sorted((r["start"], r["end"]) for r in runs.as_py() or ()):
                    if start > done or not spans:
                        kept.append(text[done:start])
                        spans += 1
                        removed += end - start
                        done = end
                    elif end > done:
                        removed += end - done
                        done = end
                rows.append((len(text), removed, spans, b"".join([*kept, text[done:]])))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select("doc_id", whole_text().cast("binary").alias("text"))
    return texts.join(repeated_ranges(texts, limit=limit), "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what remains."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
