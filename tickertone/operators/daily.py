"""Compute daily Gold metrics from Silver rows that have a ``calc_date`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, desc_nulls_last

from tickertone.functions.stats import round_mean
from tickertone.operators.joins import join_by_date

GOLD_VALUE_COLUMNS = ("price_usd", "peak_volume", "sentiment_index", "news_count")

# Fill values for periods with no news.
NO_NEWS_DEFAULTS = {"sentiment_index": 0.0, "news_count": 0}


def market_aggregates() -> list[Column]:
    """Return the aggregate expressions for quotes: mean ``price_usd`` and ``peak_volume``."""
    return [
        avg("price_usd").alias("price_usd"),
        F.max("volume_24h").alias("peak_volume"),
    ]


def news_aggregates() -> list[Column]:
    """Return the aggregate expressions for scored news: ``sentiment_index`` and ``news_count``."""
    return [
        avg("sentiment_score").alias("sentiment_index"),
        F.count("*").alias("news_count"),
    ]


def weighted_news_aggregates() -> list[Column]:
    """Return the equivalent of ``news_aggregates`` for scored titles weighted by ``news_count``."""
    count = F.sum("news_count")
    score_sum = F.sum(col("sentiment_score").cast("double") * col("news_count"))
    return [(score_sum / count).alias("sentiment_index"), count.alias("news_count")]


def aggregate_market_by_day(quotes: DataFrame) -> DataFrame:
    """Aggregate market metrics by date and asset."""
    return quotes.groupBy("calc_date", "coin_id").agg(*market_aggregates())


def aggregate_news_by_day(scored_news: DataFrame) -> DataFrame:
    """Aggregate news metrics by date."""
    return scored_news.groupBy("calc_date").agg(*news_aggregates())


def compute_daily_metrics(quotes: DataFrame, scored_news: DataFrame) -> DataFrame:
    """Join each asset's daily market metrics to that date's news metrics, without rounding."""
    return join_by_date(
        aggregate_market_by_day(quotes), aggregate_news_by_day(scored_news)
    ).fillna(NO_NEWS_DEFAULTS)


def build_gold_rows(quotes: DataFrame, scored_news: DataFrame) -> DataFrame:
    """Compute daily metrics for Gold, rounding prices to cents and sentiment to four decimals."""
    market = aggregate_market_by_day(quotes).withColumn(
        "price_usd", round_mean("price_usd", 2)
    )
    return with_gold_news_metrics(market, scored_news)


def with_gold_news_metrics(gold: DataFrame, scored_news: DataFrame) -> DataFrame:
    """Join rounded news metrics to daily rows by date, replacing any existing news metrics."""
    metrics = join_by_date(
        gold.drop(*NO_NEWS_DEFAULTS), aggregate_news_by_day(scored_news)
    ).fillna(NO_NEWS_DEFAULTS)
    return metrics.withColumn("sentiment_index", round_mean("sentiment_index", 4))


def sort_gold(gold: DataFrame) -> DataFrame:
    """Sort by date descending with nulls last, then by asset."""
    return gold.orderBy(desc_nulls_last("calc_date"), "coin_id")


def with_lagged_sentiment(
    daily: DataFrame, sentiment: DataFrame, days_before: int = 0
) -> DataFrame:
    """Add the ``sentiment_index`` from ``days_before`` days earlier, or null if there was no news."""
    shifted_date = date_add("calc_date", days_before).alias("calc_date")
    return join_by_date(daily, sentiment.select(shifted_date, "sentiment_index"))
