"""Fingerprints of documents as multisets of paragraphs.

Every paragraph (a line) is hashed to a wide vector, and a document's
fingerprint is the sum of its paragraphs' vectors, each number modulo a power
of two. The order of paragraphs doesn't matter, and a paragraph can be added
to or taken from a fingerprint without the rest of the text.

A vector has two parts. The first, ``WIDE`` numbers of 64 bits, is a
cryptographic hash of the paragraph and tells whether two documents are equal.
The second, ``SIGNS`` numbers of 16 bits, sums a random sign for each of the
paragraph's three-word shingles; the squared distance of two such sums
estimates how many shingles the documents don't share, which gives a likeness.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sitecensus.llm import textbytes as T
from sitecensus.llm.tables import whole_text

WIDE, SIGNS, SHINGLE = 8, 128, 3
_SECOND_HALF = np.uint64(0xC2B2AE3D27D4EB4F)

#: The two parts of the fingerprints of several texts, one row each.
Vectors = tuple[np.ndarray, np.ndarray]


def _paragraph_sums(text: bytes) -> np.ndarray:
    digests = b"".join(hashlib.blake2b(part).digest() for part in text.split(b"\n"))
    return np.frombuffer(digests, "<u8").reshape(-1, WIDE).sum(axis=0, dtype=np.uint64)


def _sign_sums(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the shingles' signs per document; shingles don't cross paragraphs."""
    lines = np.union1d(offsets, np.flatnonzero(data == 10) + 1)
    shingles, _, bounds = T.shingle_hashes(*T.word_hashes(data, lines), SHINGLE)
    first = bounds[np.searchsorted(lines, offsets)]
    sums = np.zeros((len(offsets) - 1, SIGNS), np.int64)
    filled = np.diff(first) > 0
    if len(shingles):
        both = np.stack([shingles, T.mixed(shingles ^ _SECOND_HALF)], axis=1)
        ones = np.unpackbits(both.view(np.uint8), axis=1)
        sums[filled] = np.add.reduceat(ones, first[:-1][filled], axis=0, dtype=np.int32)
    return (2 * sums - np.diff(first)[:, None]).astype(np.uint16)


def fingerprint_vectors(texts: pa.Array) -> Vectors:
    """Fingerprints of texts without nulls; an empty text has no paragraphs and only zeros."""
    wide, signs = np.zeros((len(texts), WIDE), np.uint64), np.zeros((len(texts), SIGNS), np.uint16)
    for first, last, data, offsets in T.blocks(texts):
        for i in np.flatnonzero(np.diff(offsets)):
            wide[first + i] = _paragraph_sums(data[offsets[i] : offsets[i + 1]].tobytes())
        signs[first:last] = _sign_sums(data, offsets)
    return wide, signs


def other_vectors(others: pa.Array, texts: pa.Array, own: Vectors) -> Vectors:
    """Fingerprints of ``others``; one that is the next row's own text is taken from ``own``, the fingerprints of ``texts``."""
    known = np.zeros(len(texts), bool)
    if len(texts) > 1:
        known[:-1] = pc.equal(others.slice(0, len(texts) - 1), texts.slice(1)).to_numpy(zero_copy_only=False)
    found = tuple(np.roll(part, -1, axis=0) for part in own)
    for part, new in zip(found, fingerprint_vectors(others.filter(pa.array(~known)))):
        part[~known] = new
    return found


def encoded(vectors: Vectors) -> list[str]:
    wide, signs = vectors[0].astype("<u8"), vectors[1].astype("<u2")
    return [base64.b64encode(w.tobytes() + s.tobytes()).decode() for w, s in zip(wide, signs)]


def decoded(fingerprints: Iterable[str]) -> Vectors:
    raw = [base64.b64decode(f) for f in fingerprints]
    wide = np.array([np.frombuffer(r, "<u8", WIDE) for r in raw]).reshape(-1, WIDE)
    return wide, np.array([np.frombuffer(r, "<u2", SIGNS, 8 * WIDE) for r in raw]).reshape(-1, SIGNS)


def combined(one: str, other: str) -> str:
    """The fingerprint of both documents' paragraphs together."""
    a, b = decoded([one]), decoded([other])
    return encoded((a[0] + b[0], a[1] + b[1]))[0]


def without(whole: str, part: str) -> str:
    """The fingerprint that is left when the paragraphs of ``part`` are taken away."""
    a, b = decoded([whole]), decoded([part])
    return encoded((a[0] - b[0], a[1] - b[1]))[0]


def likeness(one: Vectors, other: Vectors) -> np.ndarray:
    """Estimated share of shingles in common, from 0 to 1 row by row; exactly 1 for equal fingerprints."""
    a, b = (v[1].view(np.int16).astype(np.float64) for v in (one, other))
    apart = (one[1] - other[1]).view(np.int16).astype(np.float64)
    total = (a**2).sum(axis=1) + (b**2).sum(axis=1)
    near = np.clip(1 - (apart**2).sum(axis=1) / np.maximum(total, 1), 0, 1)
    near[total == 0] = 0
    return np.where((one[0] == other[0]).all(axis=1), 1.0, near)


def compare_texts(rows: DataFrame, text: str = "text", others: tuple[str, ...] = ()) -> DataFrame:
    """Fingerprints of one text column, and how like it the texts of ``others`` are, row by row.

    Adds ``fingerprint`` and, for each column ``x`` of ``others``,
    ``x_fingerprint`` and ``near_x`` from 0 to 1; the texts are dropped and all
    other columns stay, except those with the names of new ones. Null texts
    count as empty. Every row is kept, whatever repeats; an empty table gives
    an empty result.
    """
    new = StructType().add("fingerprint", "string")
    for name in others:
        new.add(f"{name}_fingerprint", "string").add(f"near_{name}", "double")
    stay = [c for c in rows.columns if c not in (text, *others, *new.names)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own_texts = batch.column(len(stay))
            own = fingerprint_vectors(own_texts)
            columns = [*batch.columns[: len(stay)], pa.array(encoded(own), pa.string())]
            for k in range(len(others)):
                other = other_vectors(batch.column(len(stay) + 1 + k), own_texts, own)
                columns += [pa.array(encoded(other), pa.string()), pa.array(likeness(own, other))]
            yield pa.RecordBatch.from_arrays(columns, [*stay, *new.names])

    texts = [whole_text(c).alias(c) for c in (text, *others)]
    return rows.select(*stay, *texts).mapInArrow(run, StructType([*rows.select(*stay).schema, *new]))
