"""Deduplicate raw quotes to one per asset and second, and compute daily prices and returns.

Deduplication bounds the size of later steps. Even a heavily skewed asset is left with at most
86,400 quotes a day, so window partitions over one asset's day, or over its daily rows, stay small.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, datediff, desc, lag, unix_date, when

from tickertone.functions.stats import clamped_mean
from tickertone.functions.times import to_local_date, from_epoch, is_valid_epoch
from tickertone.operators.ranking import first_per_key
from tickertone.operators.snapshots import TIME_FIELD, VALUE_FIELDS

# The timestamp comes first because Spark sorts fastest by a selective, fixed-width leading column.
QUOTE_KEY = ("timestamp", "coin_id")
QUOTE_VALUE_COLUMNS = tuple(VALUE_FIELDS)


def parse_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Map ``price_quotes`` rows to the Silver column names."""
    return raw_quotes.select(
        "coin_id",
        from_epoch(TIME_FIELD).alias("timestamp"),
        *[col(field).alias(column) for column, field in VALUE_FIELDS.items()],
        col("usd_24h_change").alias("change_24h"),
        "fetched_at",
        col("quote_id").alias("fetch_id"),
    )


def parse_timestamped_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Parse the ``price_quotes`` rows that have a valid timestamp."""
    return parse_quotes(raw_quotes.filter(is_valid_epoch(TIME_FIELD)))


def latest_fetch_order() -> list[Column]:
    """Return a sort order with the latest fetch first, as it supersedes earlier versions."""
    return [desc("fetched_at"), desc("fetch_id")]


def get_latest_versions(quotes: DataFrame) -> DataFrame:
    """Return the latest fetched version of each quote, treating null timestamps as equal."""
    return first_per_key(quotes, QUOTE_KEY, latest_fetch_order())


def get_valid_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Return the quotes used for analysis: timestamped, deduplicated, then filtered to price > 0."""
    return get_latest_versions(parse_timestamped_quotes(raw_quotes)).filter(
        col("price_usd") > 0
    )


def compute_daily_prices(quotes: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute each asset's mean ``price_usd`` and any extra aggregates per UTC ``calc_date``."""
    return quotes.groupBy("coin_id", to_local_date("timestamp").alias("calc_date")).agg(
        clamped_mean("price_usd").alias("price_usd"), *aggregates
    )


def asset_date_window() -> WindowSpec:
    """Return a per-asset window ordered by date. Range frames are measured in calendar days."""
    return Window.partitionBy("coin_id").orderBy(unix_date("calc_date"))


def trailing_days_window(count: int) -> WindowSpec:
    """Return a per-asset window over the ``count`` calendar days ending on the row's date."""
    return asset_date_window().rangeBetween(1 - count, Window.currentRow)


def previous_day_value(column: str) -> Column:
    """Return the asset's value on the previous calendar day, or null if that day has no row."""
    window = asset_date_window()
    is_consecutive = datediff("calc_date", lag("calc_date").over(window)) == 1
    return when(is_consecutive, lag(column).over(window))


def compute_daily_returns(quotes: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute daily prices and ``daily_return``, the relative change from the previous calendar day."""
    daily_return = col("price_usd") / previous_day_value("price_usd") - 1
    return compute_daily_prices(quotes, *aggregates).withColumn(
        "daily_return", daily_return
    )
