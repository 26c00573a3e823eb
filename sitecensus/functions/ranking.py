"""Ordering helpers: category order and a distributed global ordinal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecensus.session import ensure_checkpoint_dir

_PART = "__part"
_ROW_ID = "__row_id"
#: Bins of a median search in each unit of the value.
BINS_PER_UNIT = 1024


def with_ordinal(df: DataFrame, order: list[Column], name: str = "rank", small: bool = False) -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order.

    ``small=True`` is for inputs bounded by a label vocabulary (site copies,
    funds, kind sources): a plain window in one task. Otherwise a window
    without a partition would pull every row into one task, so the rows are
    range-partitioned and sorted by ``order``; each row's place inside its
    partition comes from ``monotonically_increasing_id`` (consecutive within
    a partition), and the sizes of the preceding partitions are added from a
    table with one row per partition, the only part that is broadcast.

    The sorted rows are checkpointed, so that the sizes and the rows come from
    one range shuffle whatever executors are lost later.
    """
    if small:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_ROW_ID))
        .checkpoint()
    )
    sizes = ordered.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    local = F.col(_ROW_ID) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        ordered.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col("__offset") + local + 1).cast("int"))
        .drop(_PART, _ROW_ID, "__offset")
    )


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their rank; planned as a top-k, not a full sort."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def group_medians(df: DataFrame, group: str, value: str, name: str = "median", weight: str | None = None) -> DataFrame:
    """Exact median of ``value`` per ``group`` (mean of the two middle values for even counts).

    ``weight`` names a column that tells how often a row counts. Equal values
    are counted before anything is sorted, and the counts are summed in narrow
    bins of the value. Running sums over a group's bins, whose number depends
    on the range of the values only, find the bins that hold the middle; just
    the distinct values in those are put in order.
    """
    n = F.count(F.lit(1)) if weight is None else F.sum(weight)
    bin_of = F.floor(F.col(value) * BINS_PER_UNIT).alias("__bin")
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(n.alias("__n"))
    bins = counts.groupBy(group, bin_of).agg(F.sum("__n").alias("__in_bin"))
    whole = Window.partitionBy(group)
    bins = (
        bins.withColumn("__before", F.sum("__in_bin").over(whole.orderBy("__bin")) - F.col("__in_bin"))
        .withColumn("__lower", F.floor((F.sum("__in_bin").over(whole) + 1) / 2))
        .withColumn("__upper", F.floor(F.sum("__in_bin").over(whole) / 2) + 1)
        .where((F.col("__before") < F.col("__upper")) & (F.col("__before") + F.col("__in_bin") >= F.col("__lower")))
    )
    near = counts.withColumn("__bin", bin_of).join(bins, [group, "__bin"])
    end = F.col("__before") + F.sum("__n").over(Window.partitionBy(group, "__bin").orderBy(value))
    near = near.withColumn("__end", end)

    def at(place: str) -> Column:
        return F.max(F.when((F.col(place) <= F.col("__end")) & (F.col(place) > F.col("__end") - F.col("__n")), F.col(value)))

    return near.groupBy(group).agg(((at("__lower") + at("__upper")) / 2).alias(name))
