"""Event-level signals that join headlines and quotes by time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    map_from_arrays,
    timestamp_micros,
    timestamp_seconds,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from tickertone.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    is_within_seconds,
)
from tickertone.operators.asof import with_quote_before
from tickertone.operators.daily import NO_NEWS_DEFAULTS, weighted_news_aggregates
from tickertone.operators.headlines import (
    parse_timestamped_headlines,
    count_titles_per_day,
)
from tickertone.operators.joins import join_by_date, null_safe_join
from tickertone.operators.mentions import mentioned_assets
from tickertone.operators.quotes import compute_daily_prices
from tickertone.operators.sentiment import with_sentiment
from tickertone.plans.inputs import read_news, read_priced_quotes, read_scored_news
from tickertone.sources.scratch import materialise
from tickertone.sources.tables import read_tables


def compute_asset_news_metrics(
    quotes: DataFrame, news: DataFrame, lexicon: DataFrame, assets: DataFrame
) -> DataFrame:
    """Join daily prices with the sentiment of news mentioning the asset and of all news."""
    titles = materialise(with_sentiment(count_titles_per_day(news), lexicon))
    mean_score, count = weighted_news_aggregates()
    asset_sentiment = (
        mentioned_assets(titles, assets)
        .groupBy("calc_date", "coin_id")
        .agg(count.alias("mention_count"), mean_score.alias("asset_sentiment"))
    )
    overall_sentiment = titles.groupBy("calc_date").agg(
        mean_score.alias("overall_sentiment")
    )
    daily = compute_daily_prices(quotes).join(
        asset_sentiment, ["calc_date", "coin_id"], "left"
    )
    return join_by_date(daily.fillna({"mention_count": 0}), overall_sentiment)


def compute_price_reactions(
    quotes: DataFrame,
    headlines: DataFrame,
    lexicon: DataFrame,
    assets: DataFrame,
    horizon: int = SECONDS_PER_DAY,
    max_age: int = 6 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Compare each mentioned asset's price when a title first appears to ``horizon`` seconds later.

    Each price is the latest quote as of that time, or null if it is over ``max_age`` seconds old.
    """
    titles = headlines.groupBy("title").agg(F.min("timestamp").alias("first_seen"))
    mentions = materialise(mentioned_assets(with_sentiment(titles, lexicon), assets))
    mentions = mentions.withColumn("second", unix_seconds("first_seen"))
    # Look up both timestamps in a single as-of join so the quotes are sorted only once.
    offsets = {"before": 0, "after": horizon}
    exploded_offsets = explode(
        map_from_arrays(lit(list(offsets)), lit(list(offsets.values())))
    )
    lookup_keys = (
        mentions.select("second", "coin_id")
        .distinct()
        .select("*", exploded_offsets.alias("moment", "delay"))
        .withColumn("timestamp", timestamp_seconds(col("second") + col("delay")))
    )
    pivot_exprs = [
        F.max(when(col("moment") == label, col(value_col))).alias(
            f"{value_col}_{label}"
        )
        for label in offsets
        for value_col in ("quoted_at", "quoted_price")
    ]
    grouped_prices = with_quote_before(lookup_keys, quotes, 0, max_age).groupBy(
        "second", "coin_id"
    )

    def get_fresh_price(label: str) -> Column:
        # The as-of join uses whole seconds, so enforce max_age at microsecond precision here.
        is_fresh = is_within_seconds(
            f"quoted_at_{label}", "first_seen", max_age - offsets[label]
        )
        return when(is_fresh, col(f"quoted_price_{label}")).alias(f"price_{label}")

    return (
        null_safe_join(
            mentions, grouped_prices.agg(*pivot_exprs), ["second", "coin_id"]
        )
        .select(
            "title",
            "coin_id",
            "first_seen",
            "sentiment_score",
            *map(get_fresh_price, offsets),
        )
        .withColumn("reaction", col("price_after") / col("price_before") - 1)
    )


def with_trailing_news(
    quotes: DataFrame,
    scored_news: DataFrame,
    window_seconds: int = 6 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Add news metrics for the ``window_seconds`` up to and including each quote's timestamp.

    News and quotes are reduced to one row per second and bucketed into blocks of one window length.
    A trailing window is then a prefix of the current block plus a suffix of the previous one, so
    it takes only two running sums, regardless of the number of quotes and headlines.
    """
    # Round up to a whole second so a headline is never counted before its timestamp.
    ceil_second = unix_seconds(
        timestamp_micros(unix_micros("timestamp") + MICROS_PER_SECOND - 1)
    )
    news_per_second = scored_news.groupBy(ceil_second.alias("second")).agg(
        F.count("*").alias("count"), F.sum("sentiment_score").alias("total")
    )
    arrivals_and_expiries = news_per_second.withColumn(
        "expiry", explode(lit([False, True]))
    )
    events = arrivals_and_expiries.withColumn(
        "second", col("second") + when(col("expiry"), window_seconds).otherwise(0)
    )
    lookup_keys = quotes.select(unix_seconds("timestamp").alias("second")).distinct()
    timeline = events.unionByName(lookup_keys, allowMissingColumns=True).withColumn(
        "block", floor(col("second") / window_seconds)
    )
    block_window = Window.partitionBy("block")
    prefix_window = block_window.orderBy("second")
    suffix_window = block_window.orderBy(desc("second")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def compute_trailing_sum(value_col: str) -> Column:
        arrived_sum = F.sum(when(~col("expiry"), col(value_col))).over(prefix_window)
        unexpired_sum = F.sum(when(col("expiry"), col(value_col))).over(suffix_window)
        return coalesce(arrived_sum, lit(0)) + coalesce(unexpired_sum, lit(0))

    trailing_metrics = (
        timeline.withColumns(
            {
                "news_count": compute_trailing_sum("count"),
                "score_sum": compute_trailing_sum("total"),
            }
        )
        .filter(col("expiry").isNull())
        .select(
            timestamp_seconds("second").alias("timestamp"),
            "news_count",
            try_divide("score_sum", "news_count").alias("sentiment_index"),
        )
    )
    return null_safe_join(quotes, trailing_metrics, ["timestamp"]).fillna(
        NO_NEWS_DEFAULTS
    )


def asset_news_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute asset-specific daily news sentiment; Gold uses the same value for all assets."""
    return compute_asset_news_metrics(
        read_priced_quotes(spark, data_dir),
        read_news(spark, data_dir),
        *read_tables(spark, data_dir, "lexicon", "assets"),
    )


def headline_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mentioned asset's price change in the 24 hours after a title first appears."""
    headlines, lexicon, assets = read_tables(
        spark, data_dir, "headlines", "lexicon", "assets"
    )
    quotes = read_priced_quotes(spark, data_dir)
    return compute_price_reactions(
        quotes, parse_timestamped_headlines(headlines), lexicon, assets
    )


def quote_trailing_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add trailing six-hour news metrics to each quote, as features without look-ahead bias."""
    quotes = read_priced_quotes(spark, data_dir).select(
        "coin_id", "timestamp", "price_usd"
    )
    return with_trailing_news(quotes, read_scored_news(spark, data_dir))
