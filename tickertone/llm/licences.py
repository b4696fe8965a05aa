"""Detect licence notices with a paragraph classifier.

A logistic regression over word n-grams predicts whether each paragraph is a notice, and for which
family. A family is assigned only if its calibrated probability exceeds a threshold tuned on unknown
licences and the paragraph matches one of the family's templates. Other notices are ``unknown``.
"""

import json
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    exists,
    exp,
    explode,
    from_json,
    get,
    lit,
    lower,
    posexplode,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tickertone.llm.columns import constant_array
from tickertone.llm.licence_catalogue import NONE, UNKNOWN, Catalogue
from tickertone.llm.tables import (
    create_constant_table,
    select_hashed_texts,
    sample_training_texts,
)
from tickertone.operators.joins import null_safe_join
from tickertone.sources.scratch import materialise


@dataclass(frozen=True)
class LicenceModel:
    """Classifier weights for each catalogue feature and class, plus calibration parameters."""

    catalogue: Catalogue
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float = 1.0
    min_probability: float = 0.5

    def logits(self, features: Column) -> Column:
        """Compute the temperature-scaled logit of each class from an array of feature indices."""
        num_classes = len(self.catalogue.classes)
        weights = constant_array(self.weights.ravel() / self.temperature)
        return transform(
            constant_array(self.intercepts / self.temperature),
            lambda intercept, label: aggregate(
                features,
                intercept,
                lambda acc, feature: acc + weights[feature * num_classes + label],
            ),
        )


def fit_licence_model(
    docs: DataFrame,
    max_documents: int = 500,
    unknown_recall: float = 0.95,
    catalogue: Catalogue | None = None,
) -> LicenceModel:
    """Train on the catalogue's examples, plus negatives from up to ``max_documents`` documents.

    The temperature is calibrated on held-out examples. The probability threshold for assigning a
    family is set so that it rejects at least ``unknown_recall`` of the held-out unknown notices.
    """
    spark = docs.sparkSession
    catalogue = catalogue or Catalogue()
    examples = create_constant_table(
        spark, catalogue.examples(), "text string, label int, held boolean"
    )
    sampled = sample_training_texts(docs, max_documents).select(
        explode(split("text", "\n")).alias("text"), lit(0), lit(None).cast("boolean")
    )
    all_examples = examples.union(sampled.filter(~col("text").rlike("(?i)licen[cs]")))
    keyed = all_examples.withColumn("example", xxhash64("text"))
    # Use a sampled paragraph as a negative example unless it closely matches a template.
    is_usable = col("held").isNotNull() | (
        _template_similarity(col("features"), catalogue) < 0.5
    )
    featurised = materialise(
        _with_features(keyed, ["example", "label", "held"], catalogue).filter(is_usable)
    )
    empty_example = spark.range(1).select(lit(0), array().cast("array<int>"))
    training = featurised.filter(~col("held").eqNullSafe(True)).select(
        "label", "features"
    )
    model = _train_classifier(training.union(empty_example), catalogue)

    holdout = (
        featurised.filter("held")
        .select("label", model.logits(col("features")))
        .collect()
    )
    labels, logits = (np.array(column) for column in zip(*holdout, strict=True))

    def softmax(temperature: float) -> np.ndarray:
        exp_logits = np.exp((logits - logits.max(axis=1, keepdims=True)) / temperature)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    temperature = max(
        np.geomspace(0.25, 4, 33),
        key=lambda t: np.log(softmax(t)[np.arange(len(labels)), labels]).sum(),
    )
    is_unknown = labels == catalogue.classes.index(UNKNOWN)
    max_family_probs = softmax(temperature)[is_unknown, 2:].max(axis=1)
    threshold = (
        np.quantile(max_family_probs, unknown_recall, method="higher")
        if len(max_family_probs)
        else 0
    )
    return replace(
        model,
        temperature=float(temperature),
        min_probability=max(0.5, float(threshold)),
    )


def find_licence_notices(
    docs: DataFrame,
    model: LicenceModel,
    min_similarity: float = 0.8,
    paragraph_break: str = "\n",
) -> DataFrame:
    """Return one row per paragraph classified as a licence notice.

    The columns are ``doc_id``, ``text_hash``, ``paragraph_no`` (zero-based), ``licence``, the
    ``predicted`` class, its ``probability``, and ``similarity``: the highest fraction of a template's
    n-grams found in the paragraph, across the predicted family's templates. Ties between classes
    are broken by catalogue order. ``paragraph_break`` is a regular expression; use one that matches
    blank lines for hard-wrapped text. Null and empty texts produce no notices, and duplicate rows
    are counted once.
    """
    paragraphs = select_hashed_texts(docs).select(
        "doc_id",
        "text_hash",
        posexplode(split("text", paragraph_break)).alias("paragraph_no", "text"),
    )
    logits = col("logits")
    max_logit = array_max("logits")
    predicted = col("predicted")
    sum_exp = aggregate(
        logits, lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
    )
    is_confirmed = (col("probability") > model.min_probability) & (
        col("similarity") >= min_similarity
    )
    catalogue = model.catalogue
    return (
        _with_features(paragraphs, ["doc_id", "text_hash", "paragraph_no"], catalogue)
        .withColumn("logits", model.logits(col("features")))
        .withColumn(
            "predicted", lit(catalogue.classes)[array_position(logits, max_logit) - 1]
        )
        .filter(predicted != NONE)
        .withColumn("probability", 1 / sum_exp)
        .withColumn(
            "similarity", _template_similarity(col("features"), catalogue, predicted)
        )
        .withColumn("licence", when(is_confirmed, predicted).otherwise(UNKNOWN))
        .drop("features", "logits")
    )


def detect_document_licences(
    docs: DataFrame, model: LicenceModel, **options
) -> DataFrame:
    """Return each row's ``doc_id`` and sorted, distinct ``licences`` from ``find_licence_notices``.

    ``n_notices`` counts the notices. ``probability`` is their minimum, or null if there are none.
    """
    doc_licences = (
        find_licence_notices(docs, model, **options)
        .groupBy("doc_id", "text_hash")
        .agg(
            sort_array(collect_set("licence")).alias("licences"),
            count("*").alias("n_notices"),
            F.min("probability").alias("probability"),
        )
    )
    return null_safe_join(
        select_hashed_texts(docs).drop("text"), doc_licences, ["doc_id", "text_hash"]
    ).select(
        "doc_id",
        coalesce("licences", array()).alias("licences"),
        coalesce("n_notices", lit(0)).alias("n_notices"),
        "probability",
    )


def _with_features(
    paragraphs: DataFrame, keys: list[str], catalogue: Catalogue
) -> DataFrame:
    """Return the keys and feature indices (``features``) of each ``text`` with at least one feature."""
    spark = paragraphs.sparkSession
    words = col("words")
    # Every feature contains a content word, so skip n-gram generation for the many texts with none.
    content_words = catalogue.telling_words()
    candidate_words = F.filter(
        array(split(lower("text"), r"[^\p{L}\p{N}]+")),
        lambda words: exists(words, lambda word: word.isin(content_words)),
    )
    word_window = [get(words, col("at") + offset) for offset in range(3)]
    ngrams = [concat_ws(" ", *word_window[:size]) for size in (1, 2, 3)]
    vocabulary = create_constant_table(
        spark, enumerate(catalogue.features), "feature int, gram string"
    )
    return (
        paragraphs.select(*keys, explode(candidate_words).alias("words"))
        .select(*keys, "words", posexplode(words).alias("at", "word"))
        .select(*keys, explode(array(*ngrams)).alias("gram"))
        .join(broadcast(vocabulary), "gram")
        .groupBy(*keys)
        .agg(sort_array(collect_set("feature")).alias("features"))
    )


def _train_classifier(examples: DataFrame, catalogue: Catalogue) -> LicenceModel:
    vocabulary = [str(i) for i in range(len(catalogue.features))]
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "vector"
    ).transform(examples.withColumn("terms", col("features").cast("array<string>")))
    estimator = LogisticRegression(
        featuresCol="vector", regParam=1e-4, standardization=False, maxIter=40
    )
    lr_model = estimator.fit(
        vectors.coalesce(1).sortWithinPartitions("label", "features")
    )
    weights = lr_model.coefficientMatrix.toArray().T
    return LicenceModel(catalogue, weights, lr_model.interceptVector.toArray())


def _template_similarity(
    features: Column, catalogue: Catalogue, family: Column | None = None
) -> Column:
    """Return the highest fraction of a template's n-grams in ``features``, optionally for one family."""
    template_records = [
        {"family": name, "grams": sorted(map(catalogue.features.index, ngrams))}
        for name, ngrams in catalogue.templates
    ]
    schema = "array<struct<family: string, grams: array<int>>>"
    templates = from_json(lit(json.dumps(template_records)), schema)
    if family is not None:
        templates = F.filter(templates, lambda template: template["family"] == family)
    similarities = transform(
        templates["grams"],
        lambda ngrams: F.size(array_intersect(ngrams, features)) / F.size(ngrams),
    )
    return coalesce(array_max(similarities), lit(0.0))
