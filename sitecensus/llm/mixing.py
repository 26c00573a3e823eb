"""Mixing sources to target weights.

Tokens are summed per source, the sources' weights are turned into target
sizes, and each source's repetition rate is its target over its size. A
document is then taken floor(rate) times, plus once more when a hash of its
id and the seed, read as a number from 0 to 1, falls below the rest of the
rate. The draw depends on the id and seed alone, so reruns, other
partitionings and lost executors give the same mix.

In a source of few documents one draw can miss the target by far. So every
source tries several seeds, in one further aggregate over the documents' sizes,
and takes the one that brings it nearest to its target.

Only one row per source is shuffled; a source that holds most documents is
summed within each task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitecensus.llm.tables import DOCUMENT_COLUMNS, read_table, whole_text, written

MAX_REPEATS = 3.0
WEIGHTS = (1.0, 2.0, 3.0)
SEED = 17
#: Seeds that each source tries.
TRIALS = 32


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than space, tab and line breaks; null has none."""
    return F.regexp_count(whole_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Add ``weight``: sources in code-point order, null last, take ``weights`` in turn.

    The input has one row per source of the mix, a list as long as a
    configuration file, so one task numbers it.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights)) + 1))


def target_sizes(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` and ``rate`` to (source, source_size, weight) rows.

    The targets share the sum of all sizes by weight. No target exceeds
    ``max_repeats`` times its source; what that cuts off is shared again by
    weight among the others until none is above. In order of size over weight
    the limited sources come first, so running sums find the final share: a
    source is limited when sharing the remaining total at its place would
    still lift it above its limit. Empty sources get a target of 0.
    """
    limit = F.col("source_size") * F.lit(max_repeats)
    every = Window.partitionBy()
    ordered = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    later = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    share = left / F.sum("weight").over(later)
    return (
        sources.withColumn("__share", share)
        .withColumn("__limited", F.col("weight") * F.col("__share") >= limit)
        .withColumn("__final", F.min(F.when(~F.col("__limited"), F.struct(limit / F.col("weight"), "__share"))).over(every))
        .withColumn("target", F.when(F.col("__limited"), limit).otherwise(F.col("weight") * F.col("__final")["__share"]))
        .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
        .drop("__share", "__limited", "__final")
    )


def draw_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """What a document's draw hangs on: its id, or its text if it has none."""
    return F.coalesce(F.col(doc_id).cast("long"), F.xxhash64(whole_text(text)))


def copies(rate: str | Column, key: str | Column, seed: int | str) -> Column:
    """How often a document is taken: floor(rate), and one more with the fraction as its probability.

    ``seed`` is a number or names a column of type long.
    """
    seed = F.col(seed) if isinstance(seed, str) else F.lit(seed).cast("long")
    draw = F.pmod(F.xxhash64(key, seed), F.lit(1 << 52)) / F.lit(float(1 << 52))
    whole = F.floor(rate)
    return (whole + (draw < F.col(rate) - whole).cast("long")).cast("long")


def _with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Join the sources' rates; the null source is a source like any other."""
    return rows.join(rates.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source"))).drop(
        "__source"
    )


def source_rates(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS, seed: int = SEED
) -> DataFrame:
    """(source, source_size, weight, target, rate, seed) from (source, key, size) rows.

    ``seed`` is the one of ``TRIALS`` seeds, from the given one on, whose draws
    take nearest to the source's target; the smallest of equally near ones.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = written(target_sizes(cyclic_weights(sources, weights), max_repeats), "source_targets")
    trials = range(seed, seed + TRIALS)
    taken = (
        _with_rates(sizes, rates)
        .groupBy(*rates.columns)
        .agg(*(F.sum(copies("rate", "key", s) * F.col("size")).alias(f"__taken_{s}") for s in trials))
    )
    misses = [F.struct(F.abs(F.col(f"__taken_{s}") - F.col("target")), F.lit(s).cast("long").alias("seed")) for s in trials]
    return written(taken.select(*rates.columns, F.array_min(F.array(*misses))["seed"].alias("seed")), "source_rates")


def document_sizes(docs: DataFrame) -> DataFrame:
    return written(docs.select("doc_id", "source", draw_key().alias("key"), word_count().alias("size")), "document_sizes")


def mix_report(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """(doc_id, size, source_size, target, taken, copies), one row per input row; ``taken`` counts repeats.

    Rows that repeat an id draw alike; rows without id draw by their text.
    """
    sizes = document_sizes(docs)
    return (
        _with_rates(sizes, source_rates(sizes, seed=seed))
        .withColumn("copies", copies("rate", "key", "seed"))
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
    )


def mix(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with ``copy`` numbered from 1.

    Columns are those of a document table plus ``copy``. Empty and null texts
    have no words but are taken like others of their source.
    """
    return (
        _with_rates(docs.select(*DOCUMENT_COLUMNS), source_rates(document_sizes(docs), seed=seed))
        .withColumn("__n", copies("rate", draw_key(), "seed"))
        .where(F.col("__n") > 0)
        .select(*DOCUMENT_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("__n").cast("int"))).alias("copy"))
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes each document, with its source's size and target."""
    return mix_report(read_table(spark, tables_dir, "documents"))
