"""Full refresh of Silver from Bronze: typed, deduplicated quotes and scored headlines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from tickertone.operators.headlines import deduplicate_headlines, with_parsed_timestamp
from tickertone.operators.quotes import QUOTE_VALUE_COLUMNS, get_latest_versions
from tickertone.operators.sentiment import Scoring
from tickertone.operators.sizing import broadcast_if_small
from tickertone.operators.snapshots import extract_snapshot_quotes
from tickertone.plans.inputs import default_scoring
from tickertone.sources.bronze import read_headline_records, read_price_responses
from tickertone.sources.lake import Lake, SilverMarket, SilverNews, WithdrawnTitles
from tickertone.sources.tables import table_path

log = logging.getLogger(__name__)


def with_processed_at(df: DataFrame) -> DataFrame:
    """Add a ``processed_at`` column with the current timestamp."""
    return df.withColumn("processed_at", current_timestamp())


def make_scoring_excluding_withdrawn(lake: Lake, scoring: Scoring) -> Scoring:
    """Wrap ``scoring`` for Silver news loads, filtering out the lake's withdrawn titles first."""

    def filter_and_score(df: DataFrame) -> DataFrame:
        denylist = WithdrawnTitles(df.sparkSession, lake.withdrawn_titles)
        if denylist.holds():
            df = df.join(broadcast_if_small(denylist.read()), "title", "left_anti")
        return scoring(df)

    return filter_and_score


def write_silver_quotes(quotes: DataFrame, silver_path: str) -> SilverMarket:
    """Replace Silver market by the last fetched version of each typed quote."""
    silver = SilverMarket(quotes.sparkSession, silver_path)
    silver.replace(with_processed_at(get_latest_versions(quotes)))
    return silver


def write_silver_news(
    records: DataFrame, scoring: Scoring, silver_path: str
) -> SilverNews:
    """Deduplicate and score raw headline records, then overwrite Silver news."""
    silver = SilverNews(records.sparkSession, silver_path)
    silver.replace(
        with_processed_at(
            scoring(deduplicate_headlines(with_parsed_timestamp(records)))
        )
    )
    return silver


def build_silver_market(
    spark: SparkSession, bronze_path: str, silver_path: str
) -> SilverMarket:
    """Rebuild Silver market. Corrupt files give no rows; a missing location is an error."""
    silver = write_silver_quotes(
        extract_snapshot_quotes(read_price_responses(spark, bronze_path)), silver_path
    )
    if not silver.holds():
        log.warning(
            "Bronze at %s holds no quotes, so Silver market is empty", bronze_path
        )
    return silver


def build_silver_news(
    spark: SparkSession, bronze_path: str, scoring: Scoring, silver_path: str
) -> SilverNews:
    """Rebuild Silver news. Corrupt files are skipped; a missing path raises an error."""
    silver = write_silver_news(
        read_headline_records(spark, bronze_path), scoring, silver_path
    )
    if not silver.holds():
        log.warning(
            "Bronze at %s holds no headlines, so Silver news is empty", bronze_path
        )
    return silver


def silver_market_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw price files into Silver market: one typed quote per asset and time.

    Returns the rows stored for ``price_snapshots``.
    """
    bronze_path = table_path(data_dir, "price_snapshots")
    silver = build_silver_market(spark, bronze_path, Lake.scratch(spark).silver_market)
    return silver.read().select(
        "coin_id", *QUOTE_VALUE_COLUMNS, "timestamp", "processed_at"
    )


def silver_news_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw headline files into Silver news: one scored headline per title and timestamp.

    Returns the rows written from ``headline_files``.
    """
    bronze_path = table_path(data_dir, "headline_files")
    scoring = default_scoring(data_dir)
    silver = build_silver_news(
        spark, bronze_path, scoring, Lake.scratch(spark).silver_news
    )
    return silver.read().drop("calc_date")
