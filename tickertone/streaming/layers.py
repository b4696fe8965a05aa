"""Incrementally update the lake from raw streams, using the same merge logic as the batch jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickertone.operators.headlines import file_records, with_parsed_timestamp
from tickertone.operators.quotes import QUOTE_VALUE_COLUMNS
from tickertone.operators.sentiment import Scoring
from tickertone.operators.snapshots import extract_snapshot_quotes
from tickertone.plans.inputs import default_scoring
from tickertone.plans.layers.incremental import append_news, merge_quotes, refresh_gold
from tickertone.plans.layers.medallion import advance_chain
from tickertone.sources.lake import Gold, Lake, SilverMarket, SilverNews
from tickertone.sources.scratch import cached
from tickertone.streaming.batches import for_each_batch, replay


def follow_price_files(silver: SilverMarket, responses: DataFrame) -> DataStreamWriter:
    """Flatten a stream of raw price responses and upsert the quotes into Silver market."""

    def upsert_batch(batch_df: DataFrame) -> None:
        with cached(extract_snapshot_quotes(batch_df)) as quotes:
            merge_quotes(silver, quotes)

    return for_each_batch(upsert_batch, responses)


def follow_headline_files(
    silver: SilverNews, scoring: Scoring, files: DataFrame
) -> DataStreamWriter:
    """Score new headlines from a stream of raw files and append them to Silver news."""

    def append_batch(batch_df: DataFrame) -> None:
        with cached(
            with_parsed_timestamp(file_records(batch_df.select("body")))
        ) as headlines:
            append_news(silver, headlines, scoring)

    return for_each_batch(append_batch, files)


def follow_flat_feeds(
    lake: Lake, scoring: Scoring, quotes: DataFrame, headlines: DataFrame
) -> DataStreamWriter:
    """Merge quote and headline streams into Silver and refresh the affected Gold partitions."""
    return for_each_batch(
        partial(refresh_gold, lake, scoring=scoring), quotes, headlines
    )


def follow_raw_feeds(
    lake: Lake, scoring: Scoring, responses: DataFrame, pages: DataFrame
) -> DataStreamWriter:
    """Ingest price response and front page streams, processing each batch from Bronze to Gold."""
    return for_each_batch(
        partial(advance_chain, lake, scoring=scoring), responses, pages
    )


def stream_silver_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of raw price files into Silver market, corrections included.

    Replays ``price_snapshots`` through ``follow_price_files`` and returns the table.
    """
    silver = SilverMarket(spark, Lake.scratch(spark).silver_market)
    replay(spark, data_dir, ["price_snapshots"], partial(follow_price_files, silver))
    return silver.current().select("coin_id", "timestamp", *QUOTE_VALUE_COLUMNS)


def stream_silver_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new headlines from a stream of raw files and append them to Silver news.

    Replays ``headline_files`` through ``follow_headline_files`` and returns the table.
    """
    silver = SilverNews(spark, Lake.scratch(spark).silver_news)
    build_writer = partial(follow_headline_files, silver, default_scoring(data_dir))
    replay(spark, data_dir, ["headline_files"], build_writer)
    return silver.current().select("title", "timestamp", "source", "sentiment_score")


def stream_gold_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update Gold from quote and headline streams, even when one stream lags behind the other.

    Replays ``price_quotes`` and ``headlines`` through ``follow_flat_feeds`` and returns Gold.
    """
    lake = Lake.scratch(spark)
    build_writer = partial(follow_flat_feeds, lake, default_scoring(data_dir))
    replay(spark, data_dir, ["price_quotes", "headlines"], build_writer)
    return Gold(spark, lake.gold).current()


def stream_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full medallion pipeline incrementally on price response and front page streams.

    Replays ``price_snapshots`` and ``news_pages`` through ``follow_raw_feeds`` and returns Gold.
    """
    lake = Lake.scratch(spark)
    build_writer = partial(follow_raw_feeds, lake, default_scoring(data_dir))
    replay(spark, data_dir, ["price_snapshots", "news_pages"], build_writer)
    return Gold(spark, lake.gold).current()
