"""Build chart-ready series for each asset from the Gold CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, row_number

from tickertone.functions.labels import bar_colour, capitalised, price_label
from tickertone.operators.quotes import asset_date_window
from tickertone.plans.layers.gold import build_lake_from_flat_feeds
from tickertone.sources.lake import read_gold_csv
from tickertone.sources.partitioned import AssetShardedTable

# Appended to the asset ID to form the chart's title and file name.
TITLE_SUFFIX = ": Price vs. Sentiment Analysis of News"
FILE_SUFFIX = "_trend_dashboard.png"


class ChartSeries(AssetShardedTable):
    """Table of chart points, sorted so that each asset's rows are stored contiguously."""

    title = "The chart series"
    schema = (
        "coin_id string, calc_date date, point_no int, price_usd double, sentiment_index double, "
        "chart_title string, chart_file string, date_label string, price_label string, "
        "bar_color string, shard int"
    )
    keys = ("coin_id", "calc_date")
    sort_by = keys

    def series(self, coin_id: str) -> DataFrame:
        """Read one asset's points in date order, without a full table scan."""
        return self.read_asset(coin_id).orderBy("calc_date")


def with_chart_labels(gold: DataFrame) -> DataFrame:
    """Add the chart title, date and price labels, and bar colour to Gold rows."""
    return gold.withColumns(
        {
            "chart_title": concat(capitalised("coin_id"), lit(TITLE_SUFFIX)),
            "date_label": col("calc_date").cast("string"),
            "price_label": price_label("price_usd"),
            "bar_color": bar_colour("sentiment_index"),
        }
    )


def build_chart_points(gold: DataFrame) -> DataFrame:
    """Build numbered, labelled chart points for all assets, dropping Gold rows with a null date."""
    return with_chart_labels(gold.dropna(subset="calc_date")).withColumns(
        {
            "point_no": row_number().over(asset_date_window()),
            "chart_file": concat("coin_id", lit(FILE_SUFFIX)),
        }
    )


def build_chart_series(
    spark: SparkSession, gold_csv_path: str, series_path: str
) -> ChartSeries:
    """Overwrite the chart series. Fails before writing if the Gold CSV export is missing."""
    series = ChartSeries(spark, series_path)
    series.replace(build_chart_points(read_gold_csv(spark, gold_csv_path)))
    return series


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each asset's chart points in date order, with their labels and colours.

    Builds Gold from the flat feeds, then builds the series from the Gold CSV export.
    """
    lake = build_lake_from_flat_feeds(spark, data_dir)
    return (
        build_chart_series(spark, lake.gold_csv, lake.chart_series).read().drop("shard")
    )


def asset_series(
    spark: SparkSession, data_dir: str, coin_id: str = "zorvanth"
) -> DataFrame:
    """Look up one asset's daily prices and sentiment in the stored series, reading one shard.

    Writes the series for all assets first. Returns no rows for an unknown ``coin_id``.
    """
    lake = build_lake_from_flat_feeds(spark, data_dir)
    points = build_chart_series(spark, lake.gold_csv, lake.chart_series).series(coin_id)
    return points.drop("chart_title", "chart_file", "date_label")
