"""Feed delivery checks: duplicates, conflicting versions, outages and latency."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lead,
    lit,
    max_by,
    percentile_approx,
    struct,
    unix_seconds,
)

from tickertone.functions.stats import has_multiple_values
from tickertone.functions.times import SECONDS_PER_DAY, to_local_date
from tickertone.operators.headlines import NEWS_KEY, with_parsed_timestamp
from tickertone.operators.joins import null_safe_semi_join
from tickertone.operators.quotes import (
    QUOTE_KEY,
    QUOTE_VALUE_COLUMNS,
    asset_date_window,
    parse_timestamped_quotes,
    parse_quotes,
)
from tickertone.operators.snapshots import TIME_FIELD
from tickertone.sources.scratch import materialise
from tickertone.sources.tables import read_table, read_tables

# Accuracy for percentile_approx; the relative rank error per asset is about 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def reconcile_row_counts(
    feed: DataFrame, id_column: str, arrival_column: str, key_columns: tuple[str, ...]
) -> DataFrame:
    """Count a feed's redelivered, missing-timestamp, duplicate and new rows per arrival date.

    A key is new on its first arrival date, which takes a single aggregation to find. Duplicates
    are derived by subtraction, which avoids ranking the rows within each key.
    """
    missing_timestamp = col("timestamp").isNull()
    deliveries = (
        feed.groupBy(
            id_column,
            to_local_date(arrival_column).alias("arrival_date"),
            missing_timestamp.alias("untimed"),
        )
        .agg(count("*").alias("copies"))
        .groupBy("arrival_date")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
            count_if("untimed").alias("untimed_rows"),
            count_if(~col("untimed")).alias("timed_rows"),
        )
    )
    first_arrivals = (
        feed.filter(~missing_timestamp)
        .groupBy(*key_columns)
        .agg(to_local_date(F.min(arrival_column)).alias("arrival_date"))
        .groupBy("arrival_date")
        .agg(
            count("*").alias("new_rows"),
            count_if(to_local_date("timestamp") < col("arrival_date")).alias(
                "late_rows"
            ),
        )
    )
    return (
        deliveries.join(first_arrivals, "arrival_date", "left")
        .fillna(0)
        .select(
            "arrival_date",
            "raw_rows",
            "repeated_rows",
            "untimed_rows",
            (col("timed_rows") - col("new_rows")).alias("duplicate_rows"),
            "new_rows",
            "late_rows",
        )
    )


def find_conflicting_versions(quotes: DataFrame) -> DataFrame:
    """Find quotes whose values conflict across fetches, with the price that deduplication keeps.

    A simple aggregation finds the few conflicting keys, so only their fetches are grouped by
    version.
    """
    conflict_conditions = [
        has_multiple_values(column) | count(column).between(1, count("*") - 1)
        for column in QUOTE_VALUE_COLUMNS
    ]
    conflict_flags = quotes.groupBy(*QUOTE_KEY).agg(
        reduce(or_, conflict_conditions).alias("disputed")
    )
    conflicting_quotes = null_safe_semi_join(
        quotes, materialise(conflict_flags.filter("disputed")), QUOTE_KEY
    )
    versions = conflicting_quotes.groupBy(*QUOTE_KEY, *QUOTE_VALUE_COLUMNS).agg(
        count_distinct("fetch_id").alias("fetch_count"),
        F.max(struct("fetched_at", "fetch_id")).alias("last_fetch"),
    )
    return (
        versions.groupBy(*QUOTE_KEY)
        .agg(
            F.sum("fetch_count").alias("fetch_count"),
            count("*").alias("version_count"),
            F.min("price_usd").alias("min_price"),
            F.max("price_usd").alias("max_price"),
            max_by("price_usd", "last_fetch").alias("kept_price"),
        )
        .filter(col("version_count") > 1)
        .select(
            "coin_id",
            "timestamp",
            "fetch_count",
            "version_count",
            "min_price",
            "max_price",
            "kept_price",
        )
    )


def detect_outages(quotes: DataFrame) -> DataFrame:
    """Find gaps of over a day without a new quote, up to the latest timestamp across all assets.

    Such gaps always cross a date boundary, so only each day's first and last timestamps are needed.
    """
    daily_bounds = quotes.groupBy(
        "coin_id", to_local_date("timestamp").alias("calc_date")
    ).agg(F.min("timestamp").alias("first_time"), F.max("timestamp").alias("gap_start"))
    latest_time = quotes.select(F.max("timestamp")).scalar()
    gaps = daily_bounds.withColumn(
        "resumed", lead("first_time").over(asset_date_window())
    ).withColumn("gap_end", coalesce("resumed", latest_time))
    return gaps.select(
        "coin_id",
        "gap_start",
        "gap_end",
        (unix_seconds("gap_end") - unix_seconds("gap_start")).alias("gap_seconds"),
        col("resumed").isNull().alias("still_open"),
    ).filter(col("gap_seconds") > SECONDS_PER_DAY)


def compute_latency_quantiles(raw_quotes: DataFrame) -> DataFrame:
    """Compute approximate quantiles of ingestion latency per asset, in seconds.

    Uses the raw epoch values, so timestamps sent in milliseconds also show up in the result.
    """
    latency = (unix_seconds("fetched_at") - col(TIME_FIELD)).alias("age")
    fetches = (
        raw_quotes.dropna(subset=TIME_FIELD)
        .select("quote_id", "coin_id", latency)
        .distinct()
    )
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "age", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return fetches.groupBy("coin_id").agg(
        count("*").alias("fetch_count"),
        *[estimates[index].alias(f"age_p{p}") for index, p in enumerate(percentiles)],
        F.max("age").alias("max_age"),
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and Silver row counts per feed and arrival date.

    Each raw row is classified as redelivered, missing a timestamp, duplicate or new. Late rows are
    new rows whose event date precedes their arrival date.
    """
    quotes, headlines = read_tables(spark, data_dir, "price_quotes", "headlines")
    market = reconcile_row_counts(
        parse_quotes(quotes), "fetch_id", "fetched_at", QUOTE_KEY
    )
    news = reconcile_row_counts(
        with_parsed_timestamp(headlines), "headline_id", "landed_at", NEWS_KEY
    )
    return market.select(lit("market").alias("feed"), "*").unionByName(
        news.select(lit("news").alias("feed"), "*")
    )


def quote_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quotes that were fetched with different values, and the price that Silver keeps.

    Deduplication would otherwise hide these upstream revisions.
    """
    return find_conflicting_versions(
        parse_timestamped_quotes(read_table(spark, data_dir, "price_quotes"))
    )


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each asset's gaps of more than a day without a new quote, including ongoing gaps.

    Refetching an old quote does not close a gap, so stale feeds are detected as well as outages.
    """
    return detect_outages(
        parse_timestamped_quotes(read_table(spark, data_dir, "price_quotes"))
    )


def approx_quote_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each asset's median and tail latency from quote time to arrival."""
    return compute_latency_quantiles(read_table(spark, data_dir, "price_quotes"))
