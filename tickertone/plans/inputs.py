"""Read the cleaned inputs shared by the reports from a directory of raw tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators.daily import weighted_news_aggregates
from tickertone.operators.headlines import get_distinct_news, count_titles_per_day
from tickertone.operators.quotes import compute_daily_returns, get_valid_quotes
from tickertone.operators.sentiment import Scoring, with_sentiment
from tickertone.sources.locations import Location
from tickertone.sources.tables import read_with_schema, read_table, table_path


def lexicon_scoring(
    lexicon_path: str,
    score_fn: Callable[[DataFrame, DataFrame], DataFrame] = with_sentiment,
) -> Scoring:
    """Return a scoring step that reloads the lexicon on each call and fails if it is missing."""

    def score(df: DataFrame) -> DataFrame:
        Location(df.sparkSession, lexicon_path).require("The lexicon")
        return score_fn(df, read_with_schema(df.sparkSession, lexicon_path, "lexicon"))

    return score


def default_scoring(data_dir: str) -> Scoring:
    """Return a scoring step that uses the ``lexicon`` table in ``data_dir``."""
    return lexicon_scoring(table_path(data_dir, "lexicon"))


def read_priced_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read quotes with a positive price, deduplicated by asset and timestamp."""
    return get_valid_quotes(read_table(spark, data_dir, "price_quotes"))


def read_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's daily mean price and its change from the previous calendar day."""
    return compute_daily_returns(read_priced_quotes(spark, data_dir))


def read_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read headlines, deduplicated by timestamp and title."""
    return get_distinct_news(read_table(spark, data_dir, "headlines"))


def read_scored_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read headlines, deduplicated by timestamp and title, and add their lexicon scores."""
    return with_sentiment(
        read_news(spark, data_dir), read_table(spark, data_dir, "lexicon")
    )


def read_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean sentiment score and headline count for each date with news."""
    title_counts = count_titles_per_day(read_news(spark, data_dir))
    scored = with_sentiment(title_counts, read_table(spark, data_dir, "lexicon"))
    return scored.groupBy("calc_date").agg(*weighted_news_aggregates())


def read_returns_and_sentiment(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the daily return and sentiment series used by the statistics and models."""
    return read_daily_returns(spark, data_dir), read_daily_sentiment(spark, data_dir)


def read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read distinct ``(headline_id, title)`` pairs."""
    return (
        read_table(spark, data_dir, "headlines")
        .select("headline_id", "title")
        .distinct()
    )


def read_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read distinct human annotations that have a title and a label of -1, 0 or 1."""
    labels = read_table(spark, data_dir, "headline_labels")
    return labels.filter(
        labels.title.isNotNull() & labels.label.isin(-1, 0, 1)
    ).distinct()
