"""Run the transformations between layers individually, without writing any output.

Use these to preview a load or to trace an unexpected Gold value to the step that produced it.
"""

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.times import to_local_date, time_bucket_start
from tickertone.operators.daily import (
    build_gold_rows,
    sort_gold,
    aggregate_market_by_day,
    aggregate_news_by_day,
)
from tickertone.operators.headlines import (
    file_records,
    deduplicate_headlines,
    with_parsed_timestamp,
)
from tickertone.operators.quotes import (
    QUOTE_VALUE_COLUMNS,
    get_latest_versions,
    parse_quotes,
)
from tickertone.operators.sentiment import with_sentiment
from tickertone.operators.snapshots import extract_snapshot_quotes
from tickertone.sources.bronze import read_headline_files, read_price_responses
from tickertone.sources.tables import read_table, table_path


def flatten_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten ``price_snapshots`` into quotes with fetch metadata, keeping every version."""
    responses = read_table(spark, data_dir, "price_snapshots")
    return extract_snapshot_quotes(responses).distinct()


def dedup_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently fetched version of each quote in ``price_quotes``."""
    quotes = get_latest_versions(
        parse_quotes(read_table(spark, data_dir, "price_quotes"))
    )
    return quotes.select("coin_id", "timestamp", *QUOTE_VALUE_COLUMNS)


def dedup_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ``headlines`` by timestamp and title, keeping one source for each."""
    return deduplicate_headlines(
        with_parsed_timestamp(read_table(spark, data_dir, "headlines"))
    )


def daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily market aggregates for Gold, before rounding."""
    return aggregate_market_by_day(_with_calc_date(dedup_quotes(spark, data_dir)))


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded daily news aggregates for Gold, including dates without quotes."""
    return aggregate_news_by_day(_read_scored_news(spark, data_dir))


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gold rows directly from the flat feeds."""
    quotes = _with_calc_date(dedup_quotes(spark, data_dir))
    return sort_gold(build_gold_rows(quotes, _read_scored_news(spark, data_dir)))


def _read_scored_news(spark: SparkSession, data_dir: str) -> DataFrame:
    news = dedup_news(spark, data_dir).drop("source")
    return _with_calc_date(with_sentiment(news, read_table(spark, data_dir, "lexicon")))


def _with_calc_date(df: DataFrame) -> DataFrame:
    return df.withColumn("calc_date", to_local_date("timestamp"))


def snapshot_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every quote the Bronze reader parses from the ``price_snapshots`` JSON.

    Fetch times are truncated to the second to match the precision of collector file names.
    """
    responses = read_price_responses(spark, table_path(data_dir, "price_snapshots"))
    fetched_at = time_bucket_start("fetched_at", 1).alias("fetched_at")
    fetches = extract_snapshot_quotes(responses).distinct()
    return fetches.select("coin_id", "timestamp", *QUOTE_VALUE_COLUMNS, fetched_at)


def news_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw record the Bronze reader parses from the ``headline_files`` JSON."""
    files = read_headline_files(spark, table_path(data_dir, "headline_files"))
    records = file_records(files.select("file_id", "body")).distinct()
    return records.select("source", "title", "scraped_at")
