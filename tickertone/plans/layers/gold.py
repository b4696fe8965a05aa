"""Gold layer: price, volume and news sentiment, aggregated to one row per asset and day."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators.daily import build_gold_rows, sort_gold
from tickertone.operators.quotes import parse_quotes
from tickertone.operators.sentiment import Scoring
from tickertone.plans.inputs import default_scoring
from tickertone.plans.layers.silver import (
    write_silver_news,
    write_silver_quotes,
    make_scoring_excluding_withdrawn,
)
from tickertone.session import run_concurrently
from tickertone.sources.lake import Gold, Lake, SilverMarket, SilverNews, write_gold_csv
from tickertone.sources.scratch import cached
from tickertone.sources.tables import read_tables


def register_silver_views(
    spark: SparkSession, lake: Lake
) -> tuple[DataFrame, DataFrame]:
    """Register the ``silver_market`` and ``silver_news`` temp views and return their DataFrames."""
    market = SilverMarket(spark, lake.silver_market).read()
    news = SilverNews(spark, lake.silver_news).read()
    market.createOrReplaceTempView("silver_market")
    news.createOrReplaceTempView("silver_news")
    return market, news


def build_gold(spark: SparkSession, lake: Lake) -> Gold:
    """Overwrite Gold and its CSV export. Fails before writing either if Silver is missing."""
    SilverMarket(spark, lake.silver_market).recover()
    SilverNews(spark, lake.silver_news).recover()
    gold = Gold(spark, lake.gold)
    with cached(build_gold_rows(*register_silver_views(spark, lake))) as daily_metrics:
        gold.replace(daily_metrics)
        write_gold_csv(sort_gold(daily_metrics), lake.gold_csv)
    return gold


def write_flat_feeds_to_silver(
    lake: Lake, quotes: DataFrame, headlines: DataFrame, scoring: Scoring
) -> None:
    """Overwrite Silver from the flat feeds, which have one quote or headline per row."""
    run_concurrently(
        quotes.sparkSession,
        lambda: write_silver_quotes(parse_quotes(quotes), lake.silver_market),
        lambda: write_silver_news(
            headlines, make_scoring_excluding_withdrawn(lake, scoring), lake.silver_news
        ),
    )


def load_flat_feeds(
    lake: Lake, quotes: DataFrame, headlines: DataFrame, scoring: Scoring
) -> Gold:
    """Build Silver from the flat feeds, then build Gold from Silver."""
    write_flat_feeds_to_silver(lake, quotes, headlines, scoring)
    return build_gold(quotes.sparkSession, lake)


def build_lake_from_flat_feeds(spark: SparkSession, data_dir: str) -> Lake:
    """Build Silver and Gold in a scratch lake from all ``price_quotes`` and ``headlines``."""
    lake = Lake.scratch(spark)
    feeds = read_tables(spark, data_dir, "price_quotes", "headlines")
    load_flat_feeds(lake, *feeds, default_scoring(data_dir))
    return lake


def gold_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each asset's daily mean price and peak volume, joined with daily news sentiment.

    Loads the flat feeds into Silver, builds Gold and its CSV export, and returns Gold sorted by
    date descending.
    """
    return sort_gold(
        Gold(spark, build_lake_from_flat_feeds(spark, data_dir).gold).read()
    )
