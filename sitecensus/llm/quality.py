"""Quality classifier from supervised subword embeddings.

A document is the average of learned vectors of its words, word pairs and
character trigrams, each hashed into a fixed number of rows; a softmax layer
turns the average into class probabilities. A word pair is hashed by the
difference of its words' hashes, so that any word said twice in a row meets the
same row: stuttering text is recognised whatever it repeats. Training is plain stochastic gradient
descent in numpy over a bounded sample of labelled documents, run in one task.
Scoring covers every text whole: since the layer is linear, each hashed row
contributes one number, and a document's score is their average.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecensus.llm import textbytes as T
from sitecensus.llm.tables import DOCUMENT_COLUMNS, read_table, whole_text

PART = 1 << 16  # rows for each of words, trigrams and word pairs
ROWS = 3 * PART
DIMENSIONS = 8
EPOCHS = 8
RATE = 0.5
MAX_TRAINING_DOCUMENTS = 4000
THRESHOLD = 0.3

_SPACED = np.arange(256, dtype=np.uint8)
_SPACED[[0, 9, 10, 11, 12, 13, 32]] = 0


@dataclass
class Model:
    """``gains``: what each hashed row adds to the log-odds of good quality; ``bias``: those of a text without features."""

    gains: np.ndarray
    bias: float


def features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For words, word pairs and trigrams of a block: (rows, each document's start in them, its end).

    Words keep their case and punctuation, which tell much about quality.
    Pairs and trigrams that would cross documents lie outside every range.
    """
    words, first = T.word_hashes(data, offsets, _SPACED)
    pairs = T.mixed(words[1:] - words[:-1])
    wide = data.astype(np.uint32)
    grams = ((wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    found = []
    for k, (rows, bounds, lost) in enumerate(
        ((words >> np.uint64(48), first, 0), (pairs >> np.uint64(48), first, 1), (grams, offsets, 2))
    ):
        start = np.minimum(bounds[:-1], len(rows))
        found.append((rows.astype(np.int64) + k * PART, start, np.maximum(bounds[1:] - lost, start)))
    return found


def train(texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, rate: float = RATE) -> Model:
    """Learn row vectors and the softmax layer; ``labels`` are 0 or 1.

    Without documents the model answers 0.5 for every text.
    """
    rng = np.random.default_rng(3)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (ROWS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((DIMENSIONS, 2), np.float32)
    bags = []
    for text in texts:
        data = np.frombuffer(text, np.uint8)
        found = features(data, np.array([0, len(data)]))
        rows, n = np.unique(np.concatenate([rows for rows, _, _ in found]), return_counts=True)
        bags.append((rows, (n / max(1, n.sum())).astype(np.float32)))
    steps, done = epochs * len(bags), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            rows, share = bags[i]
            step = np.float32(rate * (1 - done / steps))
            done += 1
            hidden = share @ vectors[rows]
            odds = np.exp((z := hidden @ layer) - z.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= step * np.outer(hidden, error)
            vectors[rows] -= step * share[:, None] * back
    good = float(np.mean(labels)) if len(labels) else 0.5
    good = min(max(good, 0.01), 0.99)
    return Model(vectors @ (layer[:, 1] - layer[:, 0]), float(np.log(good / (1 - good))))


def score_block(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Probability of good quality for each document of a block."""
    total, n = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
    for rows, start, end in features(data, offsets):
        sums = np.concatenate(([0.0], np.cumsum(model.gains[rows], dtype=np.float64)))
        total += sums[end] - sums[start]
        n += end - start
    return 1 / (1 + np.exp(-np.where(n > 0, total / np.maximum(n, 1), model.bias)))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the ids, by checksum, that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> Model:
    """Train on about ``max_documents`` labelled documents, chosen by a hash of the id.

    Null labels and held-out ids are left out; an id labelled more than once
    counts once, with its lower label. Labels are 0 or 1.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, max_documents / max(1, usable.count()))
    picked = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = docs.select("doc_id", whole_text().alias("text")).join(picked, "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            (i, t.encode(), q)
            for b in batches
            for i, t, q in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2).to_pylist(), strict=True)
        )
        model = train([t for _, t, _ in rows], np.array([q for *_, q in rows], np.int64))
        yield pa.RecordBatch.from_pydict({"gains": [model.gains.astype(np.float32).tobytes()], "bias": [model.bias]})

    row = sample.select("doc_id", "text", F.col("quality").cast("int")).repartition(1).mapInArrow(
        learn, "gains binary, bias double"
    ).first()
    return Model(np.frombuffer(row["gains"], np.float32), row["bias"]) if row else train([], np.zeros(0, np.int64))


def with_scores(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every document, from 0 to 1; null texts score like empty ones."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score_block(model, data, offsets) for _, _, data, offsets in T.blocks(batch.column(1))]
            if scores:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores))], ["doc_id", "score"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with the columns of a document table."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score_block(model, data, offsets) for _, _, data, offsets in T.blocks(batch.column(batch.num_columns - 1))]
            if scores:
                yield batch.select(list(DOCUMENT_COLUMNS)).filter(pa.array(np.concatenate(scores) >= threshold))

    rows = docs.select(*DOCUMENT_COLUMNS)
    return rows.withColumn("__text", whole_text()).mapInArrow(keep, rows.schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model learned from the labelled ones that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs, read_table(spark, tables_dir, "labels"))
    return with_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
