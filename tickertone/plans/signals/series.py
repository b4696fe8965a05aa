"""Resampled, time-zone-adjusted, forward-filled and smoothed series of the Gold metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    inline,
    last,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
)

from tickertone.functions.times import (
    SECONDS_PER_HOUR,
    to_local_date,
    start_of_day,
    truncate_to_month,
    time_bucket_start,
    truncate_to_week,
)
from tickertone.operators.daily import (
    NO_NEWS_DEFAULTS,
    compute_daily_metrics,
    market_aggregates,
    news_aggregates,
)
from tickertone.operators.headlines import get_distinct_news
from tickertone.operators.joins import join_by_date, null_safe_join
from tickertone.operators.quotes import (
    asset_date_window,
    compute_daily_prices,
    get_valid_quotes,
)
from tickertone.operators.sentiment import with_sentiment
from tickertone.plans.inputs import (
    read_daily_sentiment,
    read_priced_quotes,
    read_scored_news,
)
from tickertone.sources.scratch import materialise
from tickertone.sources.tables import read_tables

# Weights range from 2 ** -400 to 2 ** 400 around the start of a block, well short of overflow.
# Rows more than one block back have weights that are negligible at double precision.
_HALF_LIVES_PER_BLOCK = 400


def aggregate_by_period(quotes: DataFrame, scored_news: DataFrame) -> DataFrame:
    """Aggregate market and news metrics by hour, week and month, each from row-level data."""
    period_starts = {
        "hour": time_bucket_start("timestamp", SECONDS_PER_HOUR),
        "week": start_of_day(truncate_to_week("timestamp")),
        "month": start_of_day(truncate_to_month("timestamp")),
    }
    period_keys = ["grain", "period_start"]
    periods = inline(
        array(
            *[
                struct(lit(grain).alias("grain"), start.alias("period_start"))
                for grain, start in period_starts.items()
            ]
        )
    )
    market = (
        quotes.select("*", periods)
        .groupBy(*period_keys, "coin_id")
        .agg(count("*").alias("quote_count"), *market_aggregates())
    )
    news = (
        scored_news.select("*", periods).groupBy(*period_keys).agg(*news_aggregates())
    )
    return null_safe_join(market, news, period_keys).fillna(NO_NEWS_DEFAULTS)


def forward_fill_prices(prices: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Forward-fill each asset's daily prices across gaps and join each date's news metrics."""
    days_covered = datediff(lead("calc_date").over(asset_date_window()), "calc_date")
    filled_prices = (
        prices.withColumn("days_covered", coalesce(days_covered, lit(1)))
        .withColumn("stale_days", explode(sequence(lit(0), col("days_covered") - 1)))
        .withColumn("calc_date", date_add("calc_date", "stale_days"))
    )
    return (
        join_by_date(filled_prices, sentiment)
        .fillna(NO_NEWS_DEFAULTS)
        .select("coin_id", "calc_date", "price_usd", "stale_days", *NO_NEWS_DEFAULTS)
    )


def with_ewma(
    daily: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    half_life: int,
) -> DataFrame:
    """Add an exponentially weighted moving average of ``value_col``, with ``half_life`` in days.

    The average is a ratio of two running sums. Their weights grow over time and would overflow
    within decades, so they reset in each time block. Every block also receives a copy of the
    previous block's rows to preserve history.
    """
    block_days = _HALF_LIVES_PER_BLOCK * half_life
    epoch_day = unix_date("calc_date")
    block_index = floor(epoch_day / block_days)
    weight = F.pow(lit(2.0), (epoch_day - col("era") * block_days) / half_life)
    running_window = Window.partitionBy(*keys, "era").orderBy("calc_date")
    ewma = F.sum(weight * col(value_col)).over(running_window) / F.sum(weight).over(
        running_window
    )
    replicated = daily.withColumn("era", explode(array(block_index, block_index + 1)))
    return (
        replicated.withColumn(output_col, ewma)
        .filter(col("era") == block_index)
        .drop("era")
    )


def compute_trend_lines(
    prices: DataFrame, sentiment: DataFrame, half_life: int = 7
) -> DataFrame:
    """Return daily prices with exponentially smoothed price and news sentiment."""
    prices = materialise(prices)
    smoothed_sentiment = with_ewma(
        sentiment, [], "sentiment_index", "sentiment_trend", half_life
    )
    # A day without news decays all weights equally, so the last trend value can be forward-filled.
    # The window is unpartitioned because its input has only one row per date.
    filled_trend = last("sentiment_trend", ignorenulls=True).over(
        Window.orderBy("calc_date")
    )
    filled_sentiment = (
        prices.select("calc_date")
        .distinct()
        .join(smoothed_sentiment, "calc_date", "full")
        .select("calc_date", filled_trend.alias("sentiment_trend"))
    )
    smoothed_prices = with_ewma(
        prices, ["coin_id"], "price_usd", "price_trend", half_life
    )
    return join_by_date(smoothed_prices, filled_sentiment).select(
        "coin_id", "calc_date", "price_usd", "price_trend", "sentiment_trend"
    )


def period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gold metrics by hour, week and month, for charts at a non-daily grain."""
    return aggregate_by_period(
        read_priced_quotes(spark, data_dir), read_scored_news(spark, data_dir)
    )


def local_day_metrics(
    spark: SparkSession,
    data_dir: str,
    scraper_zone: str = "America/New_York",
    reporting_zone: str = "Asia/Tokyo",
) -> DataFrame:
    """Compute daily metrics by local date in ``reporting_zone``.

    Quote timestamps are instants, but headline timestamps are wall-clock times in
    ``scraper_zone``. Without this conversion, the two would be joined on misaligned dates.
    """
    quotes, headlines, lexicon = read_tables(
        spark, data_dir, "price_quotes", "headlines", "lexicon"
    )
    news = with_sentiment(get_distinct_news(headlines, scraper_zone), lexicon)
    local_date = to_local_date("timestamp", reporting_zone)
    return compute_daily_metrics(
        get_valid_quotes(quotes).withColumn("calc_date", local_date),
        news.withColumn("calc_date", local_date),
    )


def daily_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free daily series per asset, with forward-filled prices and their staleness."""
    prices = compute_daily_prices(read_priced_quotes(spark, data_dir))
    return forward_fill_prices(prices, read_daily_sentiment(spark, data_dir))


def smoothed_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each asset's price and the news sentiment into trend lines for the dashboard."""
    prices = compute_daily_prices(read_priced_quotes(spark, data_dir))
    return compute_trend_lines(prices, read_daily_sentiment(spark, data_dir))
