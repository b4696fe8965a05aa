"""Per-headline sentiment scores for each scoring method."""

from collections.abc import Mapping
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, signum, when

from tickertone.operators.english import with_english_sentiment
from tickertone.operators.sentiment import (
    Scorer,
    Scoring,
    with_custom_sentiment,
    with_modified_sentiment,
    with_sentiment,
)
from tickertone.plans.inputs import read_titles, read_verdicts
from tickertone.sources.tables import read_table


def make_balance_scorer(lexicon: DataFrame, max_words: int = 500_000) -> Scorer:
    """Build a Python scorer based on word counts: (positive - negative) / (positive + negative).

    The scorer raises for a title with no polar words. Its word list is broadcast and must fit in
    memory, so a lexicon with more than ``max_words`` polar words raises ``ValueError``.
    ``with_sentiment`` supports lexicons of any size.
    """
    word_signs = lexicon.filter(col("polarity") != 0).select("word", signum("polarity"))
    entries = word_signs.take(max_words + 1)
    if len(entries) > max_words:
        raise ValueError(f"a Python scorer holds at most {max_words} lexicon words")
    broadcast_signs = lexicon.sparkSession.sparkContext.broadcast(dict(entries))

    def score(title: str) -> float:
        sign_by_word = broadcast_signs.value
        tokens = (
            "".join(chars)
            for is_word, chars in groupby(title.lower(), str.isalpha)
            if is_word
        )
        signs = [sign_by_word[word] for word in tokens if word in sign_by_word]
        return sum(signs) / len(signs)

    return score


def compute_label_agreement(
    labels: DataFrame, methods: Mapping[str, Scoring]
) -> DataFrame:
    """Compute confusion matrix counts and the agreement rate per method and reader ``label``."""
    label_counts = labels.groupBy("title", "label").agg(count("*").alias("verdicts"))
    scored = [
        score_fn(label_counts).select(
            lit(name).alias("method"), "label", "verdicts", "sentiment_score"
        )
        for name, score_fn in methods.items()
    ]

    def count_predictions(sign: int | Column) -> Column:
        return F.sum(
            when(signum("sentiment_score") == sign, col("verdicts")).otherwise(0)
        )

    return (
        reduce(DataFrame.union, scored)
        .groupBy("method", "label")
        .agg(
            F.sum("verdicts").alias("verdict_count"),
            count_predictions(-1).alias("negative_count"),
            count_predictions(0).alias("neutral_count"),
            count_predictions(1).alias("positive_count"),
            (count_predictions(col("label")) / F.sum("verdicts")).alias("agreement"),
        )
    )


def sentiment_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each headline by the mean lexicon polarity of its words, as Silver does by default."""
    lexicon = read_table(spark, data_dir, "lexicon")
    return with_sentiment(read_titles(spark, data_dir), lexicon).drop("title")


def sentiment_with_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each headline both with and without negations and intensifiers applied."""
    lexicon = read_table(spark, data_dir, "lexicon")
    return with_modified_sentiment(read_titles(spark, data_dir), lexicon).drop("title")


def sentiment_custom_scorer(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Score each headline with a custom Python function, falling back to neutral on failure.

    ``scorer`` defaults to the one that ``make_balance_scorer`` builds from the lexicon.
    """
    scorer = scorer or make_balance_scorer(read_table(spark, data_dir, "lexicon"))
    return with_custom_sentiment(read_titles(spark, data_dir), scorer).drop("title")


def sentiment_full_analyser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each headline with the built-in English analyser, which needs no lexicon table."""
    return with_english_sentiment(read_titles(spark, data_dir)).drop("title")


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the scoring methods against reader labels, to choose which to use for Silver."""
    lexicon = read_table(spark, data_dir, "lexicon")
    methods = {
        "lexicon": partial(with_sentiment, lexicon=lexicon),
        "modifiers": partial(with_modified_sentiment, lexicon=lexicon),
        "english": with_english_sentiment,
    }
    return compute_label_agreement(read_verdicts(spark, data_dir), methods)
