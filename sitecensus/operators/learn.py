"""Learned labels: document kinds from names and folders, statement families from sheet titles.

Both models are Spark ML pipelines: word tokens and word pairs of the text,
hashed term frequencies weighted by inverse document frequency, and a
multinomial naive Bayes classifier. Training, scoring and the held-out split
all run on the executors; the split is a seeded hash of each example, so it
is repeatable and needs no random state.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecensus.functions import columns as C
from sitecensus.functions import vocab

HOLDOUT_PERCENT = 20


def held_out(key: Column, seed: int) -> Column:
    """True for about ``HOLDOUT_PERCENT`` percent of keys, fixed by ``seed``."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(100)) < HOLDOUT_PERCENT


def text_pipeline(num_features: int = 1 << 16, smoothing: float = 0.1) -> Pipeline:
    """Tokens and token pairs of ``text`` -> TF-IDF -> multinomial naive Bayes on ``label_idx``."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{N}&]+", toLowercase=True),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            HashingTF(inputCol="words", outputCol="tf_words", numFeatures=num_features),
            HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=num_features),
            VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="tf"),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            NaiveBayes(featuresCol="features", labelCol="label_idx", modelType="multinomial", smoothing=smoothing),
        ]
    )


def fit_text_model(train: DataFrame) -> tuple[PipelineModel | None, list[str]]:
    """Index the labels seen in training and fit the text pipeline; no model without training rows.

    The indexed training set is persisted for the fit, since the IDF and the
    optimiser's iterations each read it again, and released afterwards.
    """
    if train.isEmpty():
        return None, []
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc").fit(train)
    indexed = indexer.transform(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = text_pipeline().fit(indexed)
    finally:
        indexed.unpersist()
    return model, list(indexer.labels)


def _predict(model: PipelineModel | None, labels: list[str], df: DataFrame, out: str) -> DataFrame:
    """Add ``out`` and ``confidence``. Without a model, only an empty table has an answer."""
    if model is None:
        if not df.isEmpty():
            raise ValueError("no labelled rows to learn from")
        return df.withColumn(out, F.lit(None).cast("string")).withColumn("confidence", F.lit(None).cast("double"))
    scored = model.transform(df)
    to_label = IndexToString(inputCol="prediction", outputCol=out, labels=labels)
    return to_label.transform(scored).withColumn(
        "confidence", F.array_max(vector_to_array(F.col("probability")))
    )


def _folder_words(path: str = "file_path") -> Column:
    return F.coalesce(C.parent_folder(path), F.lit(""))


def kind_examples(files: DataFrame) -> DataFrame:
    """One example per distinct non-null path: its text and its label, when the label is a known kind."""
    rows = files.where(F.col("file_path").isNotNull())
    known = F.when(F.col("content_kind").isin(*vocab.KINDS), F.col("content_kind"))
    per_path = rows.groupBy("file_path").agg(
        F.min("file_name").alias("file_name"), F.min(known).alias("label")
    )
    text = F.concat_ws(" ", F.coalesce(F.col("file_name"), F.lit("")), _folder_words())
    return per_path.withColumn("text", text)


def kind_classifier(files: DataFrame, seed: int = 7) -> tuple[DataFrame, PipelineModel | None]:
    """Predicted kind and confidence for every distinct path, trained on 80% of labelled paths."""
    examples = kind_examples(files).withColumn("held_out", held_out(F.col("file_path"), seed))
    train = examples.where(F.col("label").isNotNull() & ~F.col("held_out"))
    model, labels = fit_text_model(train)
    scored = _predict(model, labels, examples, "predicted_kind")
    out = scored.select(
        "file_path",
        "predicted_kind",
        "confidence",
        (F.col("held_out") & F.col("label").isNotNull()).alias("held_out"),
    )
    return out, model


def kind_label_disagreements(files: DataFrame, min_confidence: float = 0.9, seed: int = 7) -> DataFrame:
    """Files whose exported kind the learned model contradicts with at least ``min_confidence``."""
    predictions, _ = kind_classifier(files, seed)
    labelled = files.where(F.col("file_path").isNotNull()).select("file_path", "content_kind").distinct()
    return (
        labelled.join(predictions, "file_path")
        .where(
            (F.col("confidence") >= min_confidence)
            & ~F.col("content_kind").eqNullSafe(F.col("predicted_kind"))
        )
        .select("file_path", "content_kind", "predicted_kind", "confidence", "held_out")
    )


def scored_units(units: DataFrame, seed: int = 11) -> tuple[DataFrame, PipelineModel | None]:
    """Every unit row with its label (null if unknown), ``predicted_family`` and ``held_out``.

    Features are the sheet title, as one whole-title token and as words
    (counted twice, since the title is the main evidence), and the words of
    the file name.
    """
    title = F.lower(F.trim(F.coalesce(F.col("sheet_name"), F.lit(""))))
    whole = F.concat(F.lit("title_"), F.regexp_replace(title, "[^\\p{L}\\p{N}&]+", "_"))
    file_name = F.regexp_extract(F.coalesce(F.col("file_path"), F.lit("")), "([^/]*)$", 1)
    text = F.concat_ws(" ", whole, title, title, file_name)
    key = F.concat_ws(
        "\u0001",
        F.coalesce(F.col("file_path"), F.lit("")),
        F.coalesce(F.col("unit_index").cast("string"), F.lit("")),
        F.coalesce(F.col("sheet_name"), F.lit("")),
        F.coalesce(F.col("extracted_at").cast("string"), F.lit("")),
    )
    label = F.when(F.col("statement_family").isin(*vocab.STATEMENT_FAMILIES), F.col("statement_family"))
    examples = units.select(
        "*", text.alias("text"), label.alias("label"), held_out(key, seed).alias("held_out")
    )
    train = examples.where(F.col("label").isNotNull() & ~F.col("held_out"))
    model, labels = fit_text_model(train)
    scored = _predict(model, labels, examples, "predicted_family")
    return scored.withColumn("held_out", F.col("held_out") & F.col("label").isNotNull()), model


def statement_family_classifier(units: DataFrame, seed: int = 11) -> tuple[DataFrame, PipelineModel | None]:
    """Predicted family for every unit row, trained on 80% of labelled rows (sheet title and file name)."""
    scored, model = scored_units(units, seed)
    return scored.select("file_path", "unit_index", "predicted_family", "held_out"), model
