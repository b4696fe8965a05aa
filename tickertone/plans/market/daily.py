"""Daily metrics per asset: OHLC candles, time-weighted average price and rolling statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lead,
    least,
    max_by,
    min_by,
    sequence,
    stddev_samp,
    unix_seconds,
    when,
)

from tickertone.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, to_local_date
from tickertone.operators.quotes import asset_date_window, trailing_days_window
from tickertone.plans.inputs import read_daily_returns, read_priced_quotes


def compute_daily_candles(quotes: DataFrame) -> DataFrame:
    """Compute open, high, low and close prices per asset and date, using event time."""
    time_with_volume = when(col("volume_24h").isNotNull(), col("timestamp"))
    return quotes.groupBy("coin_id", to_local_date("timestamp").alias("calc_date")).agg(
        min_by("price_usd", "timestamp").alias("open_price"),
        F.max("price_usd").alias("high_price"),
        F.min("price_usd").alias("low_price"),
        max_by("price_usd", "timestamp").alias("close_price"),
        max_by("volume_24h", time_with_volume).alias("close_volume"),
        count("*").alias("quote_count"),
    )


def compute_time_weighted_prices(
    quotes: DataFrame, max_age: int = 6 * SECONDS_PER_HOUR
) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP) per asset.

    Each quote is valid until the next one, for at most ``max_age`` seconds. Quotes are exploded to
    every date they could overlap, so each day can be computed independently.
    """
    quote_time = col("second")
    day_start = col("day") * SECONDS_PER_DAY
    days_spanned = sequence(
        floor(quote_time / SECONDS_PER_DAY),
        floor((quote_time + max_age - 1) / SECONDS_PER_DAY),
    )
    quote_days = quotes.select(
        "coin_id", unix_seconds("timestamp").alias("second"), "price_usd"
    ).withColumn("day", explode(days_spanned))
    next_quote_time = lead(quote_time).over(
        Window.partitionBy("day", "coin_id").orderBy(quote_time)
    )
    duration = least(
        next_quote_time, quote_time + max_age, day_start + SECONDS_PER_DAY
    ) - greatest(quote_time, day_start)
    return (
        quote_days.withColumn("held", duration)
        .filter(col("held") > 0)
        .groupBy("coin_id", "day")
        .agg(
            F.sum("held").alias("covered_seconds"),
            (F.sum(col("price_usd") * col("held")) / F.sum("held")).alias(
                "weighted_price"
            ),
            avg(when(quote_time >= day_start, col("price_usd"))).alias("mean_price"),
        )
        .withColumn("day", date_from_unix_date(col("day").cast("int")))
        .withColumnRenamed("day", "calc_date")
    )


def with_rolling_stats(returns: DataFrame) -> DataFrame:
    """Add the 7-day moving average, 30-day volatility and drawdown from the all-time high."""
    return returns.withColumns(
        {
            "average_7d": avg("price_usd").over(trailing_days_window(7)),
            "volatility_30d": stddev_samp("daily_return").over(
                trailing_days_window(30)
            ),
            "drawdown": col("price_usd") / F.max("price_usd").over(asset_date_window())
            - 1,
        }
    )


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily OHLC candles per asset, showing intraday moves that a mean price hides."""
    return compute_daily_candles(read_priced_quotes(spark, data_dir))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each quote by its duration, so polling bursts cannot bias the daily average price."""
    return compute_time_weighted_prices(read_priced_quotes(spark, data_dir))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each asset's daily price with its return, moving average, volatility and drawdown."""
    return with_rolling_stats(read_daily_returns(spark, data_dir))
