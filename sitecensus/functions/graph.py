"""Connected components of large graphs given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecensus.session import ensure_checkpoint_dir


def _point_to_least(edges: DataFrame, keep_smaller: bool) -> DataFrame:
    """One star step over (a, b) edges with a > b.

    Every node looks at its neighbours and itself, finds the least of them,
    and hands that least node to its larger neighbours (``keep_smaller=False``)
    or to its smaller ones and itself (``keep_smaller=True``).
    """
    if keep_smaller:
        seen = edges
    else:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = seen.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    told = seen.join(least, "a")
    if keep_smaller:
        moved = told.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
    else:
        moved = told.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where(F.col("a") > F.col("b")).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): ``component`` is the least node reachable from ``node``.

    Alternates two star steps, which shorten every path by a constant factor,
    so rounds grow with the logarithm of the longest path rather than with its
    length. Nodes that only occur in an edge to themselves form their own
    component; edges with a null end are ignored. Each round is checkpointed,
    and a round that leaves the edge set unchanged ends the loop.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ends = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    ends = ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct().checkpoint()
    links = ends.where(F.col("a") > F.col("b"))
    before = None
    while True:
        links = _point_to_least(_point_to_least(links, False), True).checkpoint()
        state = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(links.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )
