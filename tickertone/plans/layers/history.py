"""Gold version history (SCD Type 2) for point-in-time analysis.

Instead of rebuilding Gold for each day, the feeds are aggregated once by the dates their rows took
effect and were superseded, and every version is derived from those partial sums. A Gold row has at
most one partial sum per pair of arrival dates, regardless of its number of quotes.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    try_divide,
)

from tickertone.functions.stats import round_mean
from tickertone.functions.times import to_local_date
from tickertone.operators.daily import GOLD_VALUE_COLUMNS
from tickertone.operators.headlines import NEWS_KEY, parse_timestamped_headlines
from tickertone.operators.joins import null_safe_join
from tickertone.operators.quotes import QUOTE_KEY, latest_fetch_order, parse_quotes
from tickertone.operators.ranking import first_per_key
from tickertone.operators.sentiment import Scoring
from tickertone.plans.inputs import default_scoring
from tickertone.sources.lake import Lake
from tickertone.sources.partitioned import PartitionedTable
from tickertone.sources.tables import read_tables


class GoldVersions(PartitionedTable):
    """Gold row versions, each valid from the end of ``valid_from`` to the end of ``valid_to``."""

    title = "Gold's history"
    schema = (
        "calc_date date, coin_id string, valid_from date, valid_to date, version_no int, "
        "price_usd double, peak_volume double, sentiment_index double, news_count bigint"
    )
    keys = ("calc_date", "coin_id", "valid_from")
    partition = "valid_from"

    def as_of(self, as_of_date: date) -> DataFrame:
        """Return Gold as of the end of the given UTC date. Later partitions are pruned."""
        still_valid = col("valid_to").isNull() | (col("valid_to") > as_of_date)
        snapshot = self.read().filter((col("valid_from") <= as_of_date) & still_valid)
        return snapshot.select("calc_date", "coin_id", *GOLD_VALUE_COLUMNS)


def compute_gold_versions(
    quotes: DataFrame, headlines: DataFrame, scoring: Scoring
) -> DataFrame:
    """Compute a version of each Gold row for every day its flat-feed quotes or news changed."""
    first_date = array_min("prices.since")
    news_dates = F.filter(coalesce("news.since", array()), lambda day: day > first_date)
    change_dates = array_sort(array_union("prices.since", news_dates))
    valid_from = col("valid_from")
    versions = (
        null_safe_join(
            _aggregate_price_sums(quotes),
            _aggregate_news_sums(headlines, scoring),
            ["calc_date"],
        )
        .withColumn("days", change_dates)
        .select("*", posexplode("days").alias("earlier", "valid_from"))
    )
    price_sums = F.filter(
        "prices",
        lambda s: (s.since <= valid_from) & (s.until.isNull() | (s.until > valid_from)),
    )
    news_sums = F.filter("news", lambda s: s.since <= valid_from)
    return versions.select(
        "calc_date",
        "coin_id",
        valid_from,
        get("days", col("earlier") + 1).alias("valid_to"),
        (col("earlier") + 1).alias("version_no"),
        round_mean(_mean_from_sums(price_sums), 2).alias("price_usd"),
        array_max(price_sums["peak"]).alias("peak_volume"),
        coalesce(round_mean(_mean_from_sums(news_sums), 4), lit(0.0)).alias(
            "sentiment_index"
        ),
        coalesce(_array_sum(news_sums["count"]), lit(0))
        .cast("bigint")
        .alias("news_count"),
    )


def _aggregate_price_sums(raw_quotes: DataFrame) -> DataFrame:
    """Aggregate each Gold row's quotes by validity interval (``since``, ``until``)."""
    quotes = parse_quotes(raw_quotes).withColumn("since", to_local_date("fetched_at"))
    arrival_window = Window.partitionBy(*QUOTE_KEY).orderBy("since")
    values = struct("price_usd", "volume_24h")
    return (
        first_per_key(quotes, [*QUOTE_KEY, "since"], latest_fetch_order())
        .withColumn("is_repeat", values.eqNullSafe(lag(values).over(arrival_window)))
        .filter(~col("is_repeat"))
        .withColumn("until", lead("since").over(arrival_window))
        .groupBy(
            to_local_date("timestamp").alias("calc_date"), "coin_id", "since", "until"
        )
        .agg(*_total_and_count("price_usd"), F.max("volume_24h").alias("peak"))
        .groupBy("calc_date", "coin_id")
        .agg(
            collect_list(struct("since", "until", "total", "count", "peak")).alias(
                "prices"
            )
        )
    )


def _aggregate_news_sums(raw_headlines: DataFrame, scoring: Scoring) -> DataFrame:
    """Aggregate each date's headline scores by first arrival date."""
    first_arrival = F.min(to_local_date("landed_at")).alias("since")
    return (
        scoring(
            parse_timestamped_headlines(raw_headlines)
            .groupBy(*NEWS_KEY)
            .agg(first_arrival)
        )
        .groupBy(to_local_date("timestamp").alias("calc_date"), "since")
        .agg(*_total_and_count("sentiment_score"))
        .groupBy("calc_date")
        .agg(collect_list(struct("since", "total", "count")).alias("news"))
    )


def _total_and_count(column: str) -> list[Column]:
    return [F.sum(column).alias("total"), count(column).alias("count")]


def _array_sum(values: Column) -> Column:
    return aggregate(array_compact(values), lit(0.0), lambda acc, x: acc + x)


def _mean_from_sums(sums: Column) -> Column:
    return try_divide(_array_sum(sums["total"]), _array_sum(sums["count"]))


def build_gold_history(
    quotes: DataFrame, headlines: DataFrame, scoring: Scoring, path: str
) -> GoldVersions:
    """Overwrite the history table with versions computed from the flat feeds."""
    history = GoldVersions(quotes.sparkSession, path)
    history.replace(compute_gold_versions(quotes, headlines, scoring))
    return history


def gold_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track Gold row revisions from late-arriving data, for analysis without look-ahead bias."""
    feeds = read_tables(spark, data_dir, "price_quotes", "headlines")
    path = Lake.scratch(spark).gold_history
    return build_gold_history(*feeds, default_scoring(data_dir), path).read()
