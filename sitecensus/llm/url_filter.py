"""URL filtering by rules and by link-graph propagation.

Rules decide the pages they fit. For all others the host decides: trust flows
along links from hosts with allowed pages, distrust flows against links from
hosts with blocked pages, since linking to a bad host speaks against the one
that links. Both are personalised PageRanks over the host graph, computed by
joins and sums in Spark until they settle. A host is blocked when it holds more distrust than trust.

The graph has a link for each pair of hosts where a page of one names the
other, and one each way between a host and the domain above it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecensus.llm.tables import read_table, written


@dataclass(frozen=True)
class Rule:
    """``place`` is a host and the start of a path, like ``example.org/en/``."""

    verdict: str
    place: str


RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)
DAMPING = 0.85
#: Ranks have settled when all of them together, 1 for each walk, change by less between two written states.
TOLERANCE = 1e-6
#: Rounds between written states; keeps plans short.
WRITE_EVERY = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (after the first ``://``, A-Z lower-cased) and ``path``; both empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(F.col(url), at + 3)).otherwise("")
    return (
        pages.withColumn("__rest", rest)
        .withColumn("host", F.translate(F.regexp_extract("__rest", r"^[^/?#]*", 0), _UPPER, _LOWER))
        .withColumn("path", F.regexp_extract("__rest", r"^[^/?#]*([^?#]*)", 1))
        .drop("__rest")
    )


def matching_rule(rules: tuple[Rule, ...] = RULES) -> Column:
    """(place, verdict) of the longest rule that fits ``host`` or a domain above it and the start of ``path``; else null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.place)):
        host, slash, path = rule.place.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(rule.place).alias("place"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, share): distinct links between hosts, each with its share of the source's links."""
    named = pages.select("host", F.explode(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINK), F.lit(1))).alias("to"))
    links = named.select(F.col("host").alias("source"), F.translate("to", _UPPER, _LOWER).alias("target"))
    hosts = pages.select("host").distinct()
    above = hosts.select("host", F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1).alias("domain")).where("domain != ''")
    links = links.union(above.select("host", "domain")).union(above.select("domain", "host"))
    return links.where((F.col("source") != F.col("target")) & (F.col("source") != "")).distinct()


def _shared_out(links: DataFrame, walk: str) -> DataFrame:
    degree = links.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    return links.join(degree, "source").select(F.lit(walk).alias("walk"), "source", "target", (1 / F.col("n")).alias("share"))


def host_ranks(pages: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """(host, trust, distrust) from pages with ``host``, ``html`` and the rules' ``verdict``.

    A host's start value is its share of all allowed, or blocked, pages. Rounds
    go on until the ranks change by less than ``tolerance`` and no walk reaches
    a new host, however far it is from the start. Hosts that neither walk
    reaches are left out.
    """
    links = host_links(pages)
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"))
    steps = written(_shared_out(links, "trust").union(_shared_out(back, "distrust")), "host_links")
    walk = F.when(F.col("verdict") == "allow", "trust").otherwise("distrust").alias("walk")
    seeds = pages.where(F.col("verdict").isNotNull()).groupBy(walk, "host").agg(F.count(F.lit(1)).alias("n"))
    totals = seeds.groupBy("walk").agg(F.sum("n").alias("total"))
    seeds = written(seeds.join(totals, "walk").select("walk", "host", (F.col("n") / F.col("total")).alias("rank")), "seeds")
    ranks = seeds
    start = seeds.withColumn("rank", F.col("rank") * (1 - damping))
    settled = False
    while not settled:
        before = ranks.withColumnRenamed("rank", "before")
        for _ in range(WRITE_EVERY):
            passed = ranks.withColumnRenamed("host", "source").join(steps, ["walk", "source"])
            passed = passed.select("walk", F.col("target").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank"))
            ranks = passed.union(start).groupBy("walk", "host").agg(F.sum("rank").alias("rank"))
        ranks = written(ranks, "host_ranks")
        change = F.sum(F.abs(F.col("rank") - F.coalesce("before", F.lit(0.0))))
        moved, new = ranks.join(before, ["walk", "host"], "left").agg(change, F.count_if(F.col("before").isNull())).first()
        settled = not new and (moved or 0.0) < tolerance
    part = {w: F.sum(F.when(F.col("walk") == w, F.col("rank")).otherwise(0.0)).alias(w) for w in ("trust", "distrust")}
    return ranks.groupBy("host").agg(*part.values())


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust), one row per page.

    ``rule`` is null where the host's ranks decide. Pages without a host, and
    hosts that neither trust nor distrust reaches, are allowed.
    """
    judged = with_host_and_path(pages.select("page_id", "url", "html")).withColumn("__rule", matching_rule(rules))
    judged = judged.withColumn("rule", F.col("__rule.place")).withColumn("verdict", F.col("__rule.verdict"))
    ranks = written(host_ranks(judged.select("host", "html", "verdict")), "final_host_ranks")
    trust, distrust = (F.coalesce(c, F.lit(0.0)).alias(c) for c in ("trust", "distrust"))
    by_host = F.when(F.col("distrust") > F.coalesce("trust", F.lit(0.0)), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", "verdict").join(ranks, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"), trust, distrust
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, and by which rule."""
    return judge_pages(read_table(spark, tables_dir, "pages"))
