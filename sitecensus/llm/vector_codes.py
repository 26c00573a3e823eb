"""Compression of vectors to a few bytes by codebooks, with exact nearest-entry search.

Vectors are cut into parts, and each part is replaced by the index of the
nearest entry in its codebook. Codebooks are improved in rounds: every part is
assigned to its nearest entry, and entries move to the mean of their parts.

The nearest entry is found by slicing. For every dimension the entries are
sorted by their coordinate, and each place in that order carries a bitmask of
the entries before it. The entries within a radius of one coordinate are the
difference of two masks, and those within it in all dimensions are the
intersection over dimensions. Only they are measured. A radius that holds no
entry is doubled; one that holds entries farther away than itself is widened to
the nearest of them. The result is therefore exact.

Only codebooks pass through the driver. Each task sums its own parts per entry
before anything is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecensus.llm.tables import read_table, written

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Scaled components are limited to this size, so that squared distances fit 64 bits.
LARGEST = 1 << 28
#: Vectors searched at a time.
BLOCK = 4096


class Codebook:
    """Entries of one part position, ready for slicing."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, width = entries.shape
        own = np.zeros((count, -(-count // 64)), np.uint64)
        own[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = [entries[order[:, d], d] for d in range(width)]
        nothing = np.zeros((1, own.shape[1]), np.uint64)
        self.before = [np.vstack([nothing, np.bitwise_or.accumulate(own[order[:, d]])]) for d in range(width)]
        self.radius = max(int(entries.std(axis=0).max(initial=0)), 1)

    def _within(self, x: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Bitmasks of the entries at most ``radius`` away in every dimension."""
        found = np.full((len(x), self.before[0].shape[1]), ~np.uint64(0))
        for d, (places, masks) in enumerate(zip(self.sorted, self.before)):
            low = np.searchsorted(places, x[:, d] - radius, "left")
            high = np.searchsorted(places, x[:, d] + radius, "right")
            found &= masks[high] ^ masks[low]
        return found

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) of the nearest entry to each row; ties go to the lower index."""
        entry, error = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        left, radius = np.arange(len(x)), np.full(len(x), self.radius)
        while len(left):
            masks = self._within(x[left], radius)
            row, candidate = np.nonzero(np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little"))
            apart = ((x[left[row]] - self.entries[candidate]) ** 2).sum(axis=1)
            start = np.flatnonzero(np.diff(row, prepend=-1))
            has = row[start]
            least = np.minimum.reduceat(apart, start) if len(start) else apart
            # Candidates come in order of their index, so the first one at the least distance wins.
            at = np.flatnonzero(apart == np.repeat(least, np.diff(np.append(start, len(row)))))
            at = at[np.flatnonzero(np.diff(row[at], prepend=-1))]
            entry[left[has]], error[left[has]] = candidate[at], least
            again = np.ones(len(left), bool)
            again[has] = least > radius[has] ** 2
            wider = radius * 2
            wider[has] = np.sqrt(least).astype(np.int64) + 1
            left, radius = left[again], wider[again]
        return entry, error


def scaled(vector: Column) -> Column:
    """Components times ``SCALE``, rounded down."""
    def whole(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))

    return F.transform(vector, lambda x: whole(x).cast("int"))


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or undefined components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.coalesce(~bad, F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def _assigned(vectors: np.ndarray, books: list[Codebook]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(part position, parts, entries, squared distances) for blocks of vectors."""
    for first in range(0, len(vectors), BLOCK):
        for k, parts in enumerate(np.split(vectors[first : first + BLOCK], len(books), axis=1)):
            yield k, parts, *books[k].nearest(parts)


def _improved(vectors: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks whose entries are the rounded-down means of their parts; unused entries stay."""
    count, width = books[0].shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced = [Codebook(b) for b in books]
        sums, used = np.zeros((len(books), count, width), np.int64), np.zeros((len(books), count), np.int64)
        for batch in batches:
            for k, parts, entry, _ in _assigned(_matrix(batch.column(0)), sliced):
                np.add.at(sums[k], entry, parts)
                used[k] += np.bincount(entry, minlength=count)
        k, entry = np.nonzero(used)
        columns = {"part": k, "entry": entry, "n": used[k, entry]} | {f"s{d}": sums[k, entry, d] for d in range(width)}
        yield pa.RecordBatch.from_pydict({name: pa.array(v, pa.int64()) for name, v in columns.items()})

    names = ["n", *[f"s{d}" for d in range(width)]]
    rows = vectors.select("vector").mapInArrow(total, ", ".join(f"{c} long" for c in ["part", "entry", *names]))
    # One row per entry, whatever the number of vectors.
    means = rows.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in names]).collect()
    books = [b.copy() for b in books]
    for r in means:
        books[r["part"]][r["entry"]] = [r[c] // r["n"] for c in names[1:]]
    return books


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One (entries, width) matrix per part position from (vec_id, vector) rows.

    Codebooks start as the parts of the vectors with the smallest ids. Without
    vectors there are none.
    """
    first = vectors.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    if not first:
        return []
    books = np.split(np.array([r["vector"] for r in first], np.int64), parts, axis=1)
    for _ in range(rounds):
        books = _improved(vectors, books)
    return books


def encode(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """(vec_id, label, code, error): two hex digits per part, and the summed squared distances to the entries."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced = [Codebook(b) for b in books]
        for batch in batches:
            found = list(_assigned(_matrix(batch.column(2)), sliced))
            codes = np.stack([np.concatenate([e for k, _, e, _ in found if k == p]) for p in range(len(books))], axis=1)
            error = sum(np.concatenate([d for k, _, _, d in found if k == p]) for p in range(len(books)))
            text = pa.array([row.tobytes().hex() for row in codes.astype(np.uint8)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), text, pa.array(error)], ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "vector").mapInArrow(code, f"vec_id long, label {label}, code string, error long")


def codebooks_digest(books: list[np.ndarray]) -> str:
    """Hash of all numbers by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def compress(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for every usable vector of (vec_id, label, vector) rows.

    ``label_error`` sums the error over all vectors with the same label; null
    is a label of its own. Null vectors and those with null or non-finite
    components are left out, and so are empty ones. All others must have one
    length, a multiple of ``PARTS``. Rows that repeat an id are coded each. An
    empty table gives an empty result.
    """
    kept = table.where(usable(F.col(vector)) & (F.size(vector) > 0)).select("vec_id", "label", scaled(F.col(vector)).alias("vector"))
    kept = written(kept, "scaled_vectors")
    books = train_codebooks(kept)
    coded = written(encode(kept, books), "vector_codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, and how much it loses."""
    return compress(read_table(spark, tables_dir, "embeddings"))
