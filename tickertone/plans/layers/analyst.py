"""Run ad hoc SQL queries against the Silver tables."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.plans.inputs import default_scoring
from tickertone.plans.layers.gold import (
    register_silver_views,
    write_flat_feeds_to_silver,
)
from tickertone.sources.lake import Lake
from tickertone.sources.tables import read_tables

# The Gold aggregation in Spark SQL, as a template for custom queries. Epoch days keep dates in UTC
# regardless of the session time zone. The inner rounding removes floating-point summation error.
DAILY_METRICS_QUERY = """
WITH market_days AS (
    SELECT floor(unix_seconds(timestamp) / 86400) AS epoch_day, coin_id,
           avg(price_usd) AS mean_price, max(volume_24h) AS peak_volume
    FROM silver_market
    GROUP BY ALL
),
news_days AS (
    SELECT floor(unix_seconds(timestamp) / 86400) AS epoch_day,
           avg(sentiment_score) AS mean_score, count(*) AS headlines
    FROM silver_news
    GROUP BY ALL
)
SELECT /*+ BROADCAST(news_days) */
       date_from_unix_date(int(epoch_day)) AS calc_date, coin_id,
       round(round(mean_price, 9), 2) AS price_usd, peak_volume,
       round(round(ifnull(mean_score, 0), 9), 4) AS sentiment_index,
       ifnull(headlines, 0) AS news_count
FROM market_days LEFT JOIN news_days USING (epoch_day)
ORDER BY calc_date DESC NULLS LAST, coin_id
"""


def query_silver(spark: SparkSession, lake: Lake, query: str) -> DataFrame:
    """Run a query against the ``silver_market`` and ``silver_news`` views.

    Fails before running the query if Silver is missing. DDL and DML statements are also rejected,
    because the SQL is wrapped in parentheses, where only a query is valid.
    """
    register_silver_views(spark, lake)
    return spark.sql(f"({query.rstrip().removesuffix(';')}\n)")


def gold_from_sql(
    spark: SparkSession, data_dir: str, query: str = DAILY_METRICS_QUERY
) -> DataFrame:
    """Load the flat feeds into Silver and run a SQL query, by default the Gold aggregation."""
    lake = Lake.scratch(spark)
    feeds = read_tables(spark, data_dir, "price_quotes", "headlines")
    write_flat_feeds_to_silver(lake, *feeds, default_scoring(data_dir))
    return query_silver(spark, lake, query)
