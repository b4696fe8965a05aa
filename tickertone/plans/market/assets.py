"""Asset catalog and summary. The asset list is derived from the data, never from configuration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    sort_array,
    struct,
    unix_date,
    upper,
    when,
)

from tickertone.functions.times import to_local_date
from tickertone.operators.quotes import QUOTE_KEY, parse_quotes
from tickertone.sources.tables import read_table, read_tables


def build_asset_catalog(quotes: DataFrame, assets: DataFrame) -> DataFrame:
    """Return every quoted or watchlisted asset with its tracking status and quote coverage."""
    quote_stats = (
        quotes.select(*QUOTE_KEY)
        .distinct()
        .groupBy("coin_id")
        .agg(
            count("timestamp").alias("quote_count"),
            count_distinct(to_local_date("timestamp")).alias("day_count"),
            F.min("timestamp").alias("first_quoted"),
            F.max("timestamp").alias("last_quoted"),
        )
    )
    status = (
        when(col("quote_count").isNull(), "never_quoted")
        .when(col("watched"), "tracked")
        .otherwise("unlisted")
    )
    return quote_stats.join(
        assets.withColumn("watched", lit(True)), "coin_id", "full"
    ).select(
        "coin_id",
        upper("coin_id").alias("display_id"),
        "name",
        "symbol",
        status.alias("status"),
        coalesce("quote_count", lit(0)).alias("quote_count"),
        coalesce("day_count", lit(0)).alias("day_count"),
        "first_quoted",
        "last_quoted",
    )


def build_asset_summary(quotes: DataFrame) -> DataFrame:
    """Return one row with the asset count and asset ids in order of first appearance in Gold.

    Quotes are aggregated to one row per asset first, so the final task only holds the asset list.
    """
    assets = quotes.groupBy("coin_id").agg(
        unix_date(to_local_date(F.max("timestamp"))).alias("day")
    )
    sort_key = struct(col("day").isNull(), -col("day"), "coin_id")
    asset_list = array_join(sort_array(collect_list(sort_key))["coin_id"], ", ")
    return assets.agg(count("*").alias("asset_count"), asset_list.alias("asset_list"))


def asset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile quoted assets with the watchlist and report each asset's quote coverage."""
    quotes, assets = read_tables(spark, data_dir, "price_quotes", "assets")
    return build_asset_catalog(parse_quotes(quotes), assets)


def asset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all Gold assets as a comma-separated string for logs or report headers."""
    return build_asset_summary(
        parse_quotes(read_table(spark, data_dir, "price_quotes"))
    )
