"""Per-asset statistics relating news sentiment to daily returns.

``returns`` has one row per asset and date, ``sentiment`` one per date with news. The sentiment is
broadcast, so the returns stay partitioned by asset from their window through to the last aggregate.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    date_add,
    explode,
    lit,
    product,
    rank,
    sequence,
    try_divide,
    var_pop,
    when,
)

from tickertone.functions.labels import sign_name
from tickertone.functions.stats import safe_corr, has_multiple_values
from tickertone.operators.daily import with_lagged_sentiment
from tickertone.operators.joins import join_by_date
from tickertone.operators.quotes import trailing_days_window, previous_day_value
from tickertone.plans.inputs import read_returns_and_sentiment

# Relative tolerance: a residual variance below this fraction of the original variance is
# floating-point error and is treated as zero.
_EPSILON = 1e-12


def compute_same_day_correlations(
    returns: DataFrame, sentiment: DataFrame, min_days: int = 3
) -> DataFrame:
    """Correlate same-day sentiment with price (Pearson) and return (Pearson and Spearman)."""
    is_paired = col("daily_return").isNotNull() & col("sentiment_index").isNotNull()
    daily = with_lagged_sentiment(returns, sentiment).withColumn("paired", is_paired)
    ranked = daily.withColumns(
        {
            "return_rank": _mid_rank("daily_return"),
            "sentiment_rank": _mid_rank("sentiment_index"),
        }
    )
    return ranked.groupBy("coin_id").agg(
        count("sentiment_index").alias("price_days"),
        safe_corr("price_usd", "sentiment_index", min_days).alias("price_corr"),
        count_if("paired").alias("return_days"),
        safe_corr("daily_return", "sentiment_index", min_days).alias("return_corr"),
        safe_corr("return_rank", "sentiment_rank", min_days).alias("rank_corr"),
    )


def _mid_rank(value_col: str) -> Column:
    window = Window.partitionBy("coin_id", "paired").orderBy(value_col)
    min_rank = rank().over(window)
    max_rank = count("*").over(window)
    return when(col("paired"), (min_rank + max_rank) / 2)


def compute_lagged_correlations(
    returns: DataFrame, sentiment: DataFrame, max_lag: int = 7, min_pairs: int = 10
) -> DataFrame:
    """Correlate returns with the sentiment ``lag_days`` earlier, or later for negative lags."""
    lagged = sentiment.select(
        "calc_date",
        "sentiment_index",
        explode(sequence(lit(-max_lag), lit(max_lag))).alias("lag_days"),
    ).withColumn("calc_date", date_add("calc_date", "lag_days"))
    return (
        join_by_date(returns.dropna(subset="daily_return"), lagged, "inner")
        .groupBy("coin_id", "lag_days")
        .agg(
            count("*").alias("pair_count"),
            safe_corr("daily_return", "sentiment_index", min_pairs).alias(
                "correlation"
            ),
        )
        .filter(col("pair_count") >= min_pairs)
    )


def compute_rolling_correlation(
    returns: DataFrame, sentiment: DataFrame, window_days: int = 30, min_pairs: int = 10
) -> DataFrame:
    """Correlate returns with the previous day's sentiment over the last ``window_days`` days."""
    window = trailing_days_window(window_days)
    return with_lagged_sentiment(returns, sentiment, days_before=1).select(
        "coin_id",
        "calc_date",
        count(col("daily_return") + col("sentiment_index"))
        .over(window)
        .alias("pair_count"),
        safe_corr("daily_return", "sentiment_index", min_pairs, window).alias(
            "correlation"
        ),
    )


def summarise_returns_after_news(returns: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Summarise each asset's returns on the days after positive, negative, neutral and no news."""
    sign = coalesce(sign_name("sentiment_index"), lit("no_news"))
    return (
        with_lagged_sentiment(
            returns.dropna(subset="daily_return"), sentiment, days_before=1
        )
        .groupBy("coin_id", sign.alias("sentiment_sign"))
        .agg(
            count("*").alias("day_count"),
            count_if(col("daily_return") > 0).alias("up_days"),
            avg("daily_return").alias("mean_return"),
            (product(1 + col("daily_return")) - 1).alias("compound_return"),
        )
    )


def compute_granger_statistics(
    returns: DataFrame, sentiment: DataFrame, min_days: int = 20
) -> DataFrame:
    """Test whether sentiment Granger-causes returns at a lag of one day.

    By the Frisch-Waugh theorem, the regression needs only six second moments: partial the lagged
    return out of both the return and the lagged sentiment, then regress the residuals.
    """
    return_col = "daily_return"
    lag_col = "previous_return"
    sentiment_col = "sentiment_index"
    daily = with_lagged_sentiment(
        returns.withColumn(lag_col, previous_day_value(return_col)), sentiment, 1
    )

    def partial_covar(x: str, y: str) -> Column:
        explained_by_lag = try_divide(
            covar_pop(x, lag_col) * covar_pop(y, lag_col), var_pop(lag_col)
        )
        return covar_pop(x, y) - explained_by_lag

    coefficient = try_divide(
        partial_covar(sentiment_col, return_col),
        partial_covar(sentiment_col, sentiment_col),
    )
    explained_var = coefficient * partial_covar(sentiment_col, return_col)
    residual_var = partial_covar(return_col, return_col) - explained_var
    is_testable = (
        has_multiple_values(return_col)
        & has_multiple_values(lag_col)
        & has_multiple_values(sentiment_col)
        & (
            partial_covar(sentiment_col, sentiment_col)
            > _EPSILON * var_pop(sentiment_col)
        )
        & (residual_var > _EPSILON * var_pop(return_col))
    )
    f_stat = try_divide(explained_var * (count("*") - 3), residual_var)
    return (
        daily.dropna(subset=[return_col, lag_col, sentiment_col])
        .groupBy("coin_id")
        .agg(
            count("*").alias("day_count"),
            when(is_testable, coefficient).alias("sentiment_coef"),
            when(is_testable, f_stat).alias("f_stat"),
        )
        .filter(col("day_count") >= min_days)
    )


def price_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each asset's price and return with the same day's news sentiment."""
    return compute_same_day_correlations(*read_returns_and_sentiment(spark, data_dir))


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate returns and sentiment at lags of up to a week to show which one leads."""
    return compute_lagged_correlations(*read_returns_and_sentiment(spark, data_dir))


def rolling_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's 30-day rolling correlation of returns with previous-day sentiment."""
    return compute_rolling_correlation(*read_returns_and_sentiment(spark, data_dir))


def returns_by_sentiment_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asset's returns on the days after positive, negative, neutral and no news."""
    return summarise_returns_after_news(*read_returns_and_sentiment(spark, data_dir))


def sentiment_granger_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test per asset whether sentiment improves a return forecast based on the previous return."""
    return compute_granger_statistics(*read_returns_and_sentiment(spark, data_dir))
