"""Licence scanning with a positional index of rare words.

Licence templates are short word patterns with a key phrase that must be there
in full. The corpus tells how rare each template word is; every template is
looked up by the rarest word of its key phrase. In a document that has that word, each template
word at position p that the template expects at offset o votes for a match
starting at p - o. Starts that gather the whole key phrase are matches, scored
by the rarity-weighted share of the template's words in place.

Everything is a DataFrame expression. The corpus is scanned once, keeping only
the positions of template words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecensus.llm.tables import read_table, whole_text, written

#: (label, words in order, key phrase). ``_`` stands for any one word.
BASE_TEMPLATES = (
    ("gpl", "gnu general public license", "gnu general public license"),
    ("apache", "apache license", "apache license"),
    ("cc-by", "cc by", "cc by"),
    ("mit", "mit license", "mit license"),
)
TEMPLATES = (
    ("agpl", "gnu affero general public license", "gnu affero general public license"),
    ("apache-2.0", "licensed under _ apache license version 2 0", "apache license version 2"),
    ("bsd", "redistribution _ use _ source _ binary forms", "source _ binary forms"),
    ("creative-commons", "licensed under _ creative commons attribution", "creative commons attribution"),
    ("gpl-2", "gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mit-grant", "permission _ hereby granted free _ charge", "hereby granted free _ charge"),
    ("mpl", "subject _ _ terms _ _ mozilla public license", "mozilla public license"),
)

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _postings() -> list[tuple[int, str, bool, str, int, bool]]:
    """(template, label, base, word, offset, key) for every word of every template."""
    rows = []
    for number, (label, text, key) in enumerate((*BASE_TEMPLATES, *TEMPLATES)):
        words, keys = text.split(), key.split()
        at = next(i for i in range(len(words)) if words[i : i + len(keys)] == keys)
        for offset, word in enumerate(words):
            if word != "_":
                rows.append((number, label, number < len(BASE_TEMPLATES), word, offset, at <= offset < at + len(keys)))
    return rows


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z lower-cased.

    The Kelvin sign is put out of the way first: it is the one other character
    whose lower case is a plain letter.
    """
    return F.regexp_extract_all(F.lower(F.replace(text, F.lit("K"), F.lit("ĸ"))), F.lit(WORD), F.lit(0))


def word_places(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, places): positions of all template words in each document."""
    vocabulary = sorted({word for _, _, _, word, _, _ in _postings()})
    words = docs.select("doc_id", words_of(whole_text()).alias("words"))
    places = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda x: x["word"].isin(vocabulary))
    return words.select("doc_id", F.size("words").cast("long").alias("n_words"), places.alias("places"))


def rare_word_index(places: DataFrame) -> DataFrame:
    """The postings with each word's inverse document frequency and the rarest word of each template's key phrase.

    Other words of a template may be missing where it matches, so none of them can tell where to look. One row per template word, whatever the corpus.
    """
    spark = places.sparkSession
    rows = F.array(*[F.struct(*map(F.lit, row)) for row in _postings()])
    postings = spark.range(1).select(F.inline(rows)).toDF("template", "label", "base", "word", "offset", "key")
    seen = places.select(F.explode(F.array_distinct(F.transform("places", lambda p: p["word"]))).alias("word"))
    frequency = seen.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    total = places.agg(F.count(F.lit(1)).alias("n"))
    weighed = postings.join(frequency, "word", "left").join(F.broadcast(total))
    weighed = weighed.withColumn("idf", F.log1p(F.col("n") / (F.coalesce("df", F.lit(0)) + 1)))
    templates = weighed.groupBy("template").agg(
        F.max_by("word", F.when(F.col("key"), F.struct("idf", "offset"))).alias("rarest"),
        F.sum("idf").alias("total_idf"),
        F.count_if("key").alias("n_key"),
    )
    return written(weighed.drop("n", "df").join(templates, "template"), "licence_index")


def license_matches(places: DataFrame) -> DataFrame:
    """(doc_id, template, label, base, start, score) for every place where a template's key phrase stands."""
    index = rare_word_index(places)
    hits = places.where(F.size("places") > 0).select(
        "doc_id", F.transform("places", lambda p: p["word"]).alias("present"), F.explode("places").alias("p")
    )
    hits = hits.join(index, F.col("p.word") == F.col("word")).where(F.array_contains("present", F.col("rarest")))
    votes = hits.groupBy("doc_id", "template", (F.col("p.at") - F.col("offset")).alias("start")).agg(
        F.first("label").alias("label"),
        F.first("base").alias("base"),
        F.least(F.sum("idf") / F.first("total_idf"), F.lit(1.0)).alias("score"),
        (F.count_if("key") >= F.first("n_key")).alias("complete"),
    )
    return votes.where("complete").drop("complete")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score), one row per document.

    ``n_base`` counts the places of the basic phrases; ``first_word`` and
    ``last_word`` are their least and greatest start, null without any.
    ``score`` is that of the best match, 0 without one. Null and empty texts
    have no words. Ids are expected to be unique.
    """
    places = written(word_places(docs), "licence_words")
    found = license_matches(places).groupBy("doc_id").agg(
        F.count_if("base").alias("n_base"),
        F.min(F.when(F.col("base"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("base"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("score").alias("score"),
    )
    return places.select("doc_id", "n_words").join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
