"""Render each asset's dashboard as SVG: a price line chart above a sentiment bar chart.

SVG is text, so the charts are built with column expressions in a single aggregation over all
assets. Each chart has one point per date, so its size doesn't depend on the number of quotes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from tickertone.functions.labels import BLUE
from tickertone.functions.markup import escape_xml
from tickertone.functions.stats import clamp_unit
from tickertone.plans.layers.dashboard import with_chart_labels
from tickertone.plans.layers.gold import build_lake_from_flat_feeds
from tickertone.plans.layers.previews import gold_preview
from tickertone.sources.lake import Lake, read_gold_csv
from tickertone.sources.partitioned import AssetShardedTable

# Appended to the asset ID to form the chart's file name.
SVG_FILE_SUFFIX = "_trend_dashboard.svg"

# Dimensions in pixels. The x-axis widens with the date range to leave room for each point's labels.
_LEFT, _MIN_SPAN, _DAY_WIDTH = 120, 1020, 70
# Y coordinates of the price range, then the bar baseline and the bar height for a sentiment of 1.
_LOWEST_PRICE, _HIGHEST_PRICE = 370, 90
_BAR_AXIS, _FULL_BAR = 570, 150

_BAR_SHARE_OF_DAY, _MAX_BAR_WIDTH = 0.4, 40.0

# Cap the chart width at this many days per point, so an outlier date can't stretch it indefinitely.
_DAYS_PER_POINT = 4

# Format arguments: canvas width, panel width, title, polyline points and all other shapes.
_SVG_TEMPLATE = f"""\
<svg xmlns="http://www.w3.org/2000/svg" width="%1$d" height="800" viewBox="0 0 %1$d 800" \
font-family="sans-serif" font-size="12" text-anchor="middle">
<path d="M0 0h%1$dv800H0z" fill="white"/>
<path d="M80 60h%2$dv330H80zM80 420h%2$dv300H80zM80 {_BAR_AXIS}h%2$d" fill="none" stroke="black"/>
<text transform="translate(30 225) rotate(-90)" font-weight="bold">Price (USD)</text>
<text transform="translate(30 {_BAR_AXIS}) rotate(-90)" font-weight="bold">News sentiment</text>
<text x="66" y="424">1</text><text x="66" y="574">0</text><text x="66" y="724">-1</text>
<text x="80" y="36" font-size="20" font-weight="bold" text-anchor="start">%3$s</text>
<polyline points="%4$s" fill="none" stroke="{BLUE}" stroke-width="2"/>
%5$s
</svg>
"""
_VERTEX_TEMPLATE = "%.1f,%.1f"
_DOT_TEMPLATE = f'<circle cx="%.1f" cy="%.1f" r="3" fill="{BLUE}"/>'
_BAR_TEMPLATE = '<rect x="%.1f" y="%.1f" width="%.2f" height="%.1f" fill="%s"/>'
_PRICE_LABEL_TEMPLATE = '<text x="%.1f" y="%.1f" dy="-10">%s</text>'
_DATE_LABEL_TEMPLATE = (
    '<text transform="translate(%.1f 738) rotate(-30)" text-anchor="end">%s</text>'
)


class Dashboards(AssetShardedTable):
    """Table of published SVG charts, one per asset."""

    title = "The dashboards"
    schema = (
        "coin_id string, chart_title string, chart_file string, point_count bigint, "
        "label_count bigint, picture string, shard int"
    )
    keys = ("coin_id",)
    sort_by = keys


def render_svg_charts(gold: DataFrame) -> DataFrame:
    """Render one ``Dashboards`` row per asset in ``gold``, even if all its dates are null."""
    x = col("x")
    y = col("y")
    width = col("bar_width")
    height = clamp_unit(col("sentiment_index")) * _FULL_BAR
    bar_top = _BAR_AXIS - greatest(height, lit(0.0))
    has_date = col("calc_date").isNotNull()
    has_price = has_date & col("price_usd").isNotNull()
    shapes = concat_ws(
        "",
        format_string(
            _BAR_TEMPLATE, x - width / 2, bar_top, width, F.abs(height), "bar_color"
        ),
        when(
            has_price,
            format_string(
                _DOT_TEMPLATE + _PRICE_LABEL_TEMPLATE, x, y, x, y, "price_label"
            ),
        ),
        format_string(_DATE_LABEL_TEMPLATE, x, "date_label"),
    )
    vertex = when(has_price, format_string(_VERTEX_TEMPLATE, x, y))
    point = struct("calc_date", vertex.alias("vertex"), shapes.alias("shapes"))
    sorted_points = sort_array(collect_list(when(has_date, point)))
    svg = format_string(
        _SVG_TEMPLATE,
        F.max("span") + 180,
        F.max("span") + 80,
        escape_xml("chart_title"),
        array_join(sorted_points["vertex"], " "),
        array_join(sorted_points["shapes"], "\n"),
    )
    return (
        _scale_to_canvas(with_chart_labels(gold))
        .groupBy("coin_id", "chart_title")
        .agg(
            concat("coin_id", lit(SVG_FILE_SUFFIX)).alias("chart_file"),
            count_if(has_date).alias("point_count"),
            count_if(has_price).alias("label_count"),
            svg.alias("picture"),
        )
    )


def _scale_to_canvas(points: DataFrame) -> DataFrame:
    """Min-max scale each asset's dates and prices to pixels. A constant series is centred."""
    asset_window = Window.partitionBy("coin_id")

    def value_range(value: Column) -> Column:
        return F.max(value).over(asset_window) - F.min(value).over(asset_window)

    def scale_to_axis(value: Column, start: int, length: Column | int) -> Column:
        fraction = try_divide(
            value - F.min(value).over(asset_window), value_range(value)
        )
        return start + length * coalesce(fraction, lit(0.5))

    day = unix_date("calc_date")
    price = when(day.isNotNull(), col("price_usd"))
    span_days = least(value_range(day), _DAYS_PER_POINT * count(day).over(asset_window))
    span = greatest(_DAY_WIDTH * span_days, lit(_MIN_SPAN))
    bar_width = _BAR_SHARE_OF_DAY * span / (value_range(day) + 1)
    return points.withColumns(
        {
            "span": span,
            "x": scale_to_axis(day, _LEFT, span),
            "y": scale_to_axis(price, _LOWEST_PRICE, _HIGHEST_PRICE - _LOWEST_PRICE),
            "bar_width": least(bar_width, lit(_MAX_BAR_WIDTH)),
        }
    )


def publish_dashboards(spark: SparkSession, lake: Lake) -> Dashboards:
    """Overwrite the lake's dashboards. Fails before writing if the Gold CSV export is missing."""
    dashboards = Dashboards(spark, lake.dashboards)
    dashboards.replace(render_svg_charts(read_gold_csv(spark, lake.gold_csv)))
    return dashboards


def dashboard_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each asset's chart from stored Gold data and write the charts to the lake.

    Builds Gold from the flat feeds and returns the stored charts.
    """
    return (
        publish_dashboards(spark, build_lake_from_flat_feeds(spark, data_dir))
        .read()
        .drop("shard")
    )


def dashboard_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render an SVG chart of price and news sentiment for each asset, without writing to a lake."""
    charts = render_svg_charts(gold_preview(spark, data_dir).dropna(subset="calc_date"))
    return charts.select(
        "coin_id", "chart_title", "point_count", col("picture").alias("svg")
    )
