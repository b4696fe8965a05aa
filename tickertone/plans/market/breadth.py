"""Daily market-wide reports: top movers and a market-cap-weighted index."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, min_by, product, struct, when

from tickertone.functions.labels import by_sign
from tickertone.operators.quotes import compute_daily_returns, previous_day_value
from tickertone.operators.ranking import top_n_per_key
from tickertone.plans.inputs import read_daily_returns, read_priced_quotes

INDEX_BASE = 100


def rank_top_movers(returns: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` gainers and top ``count`` losers for each date."""
    movers = returns.filter(col("daily_return") != 0).withColumn(
        "side", by_sign("daily_return", "gainer", "loser")
    )
    order_by = [F.abs("daily_return").desc(), "coin_id"]
    return top_n_per_key(movers, ["calc_date", "side"], order_by, count).select(
        "calc_date", "side", "place", "coin_id", "price_usd", "daily_return"
    )


def compute_cap_weighted_index(quotes: DataFrame) -> DataFrame:
    """Compute a daily index of all assets, weighted by the previous day's market cap."""
    mean_cap = avg(when(col("market_cap") > 0, col("market_cap"))).alias("market_cap")
    constituents = (
        compute_daily_returns(quotes, mean_cap)
        .withColumn("weight", previous_day_value("market_cap"))
        .dropna(subset=["daily_return", "weight"])
    )
    weight = col("weight")
    index_returns = constituents.groupBy("calc_date").agg(
        F.count("*").alias("member_count"),
        (F.sum(weight * col("daily_return")) / F.sum(weight)).alias("index_return"),
        min_by("coin_id", struct(-weight, "coin_id")).alias("top_coin_id"),
        (F.max(weight) / F.sum(weight)).alias("top_share"),
    )
    # An unpartitioned window is safe here because the input has only one row per date.
    growth = product(1 + col("index_return")).over(Window.orderBy("calc_date"))
    return index_returns.select(
        "calc_date",
        "member_count",
        "index_return",
        (INDEX_BASE * growth).alias("index_level"),
        "top_coin_id",
        "top_share",
    )


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five gainers and top five losers for each day."""
    return rank_top_movers(read_daily_returns(spark, data_dir))


def market_cap_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily market index for comparison with the market-wide daily sentiment.

    The index has a base value of 100. Each row also includes the largest constituent's share.
    """
    return compute_cap_weighted_index(read_priced_quotes(spark, data_dir))
