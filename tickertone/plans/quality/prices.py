"""Validate individual quotes against the asset's price history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    get,
    lag,
    lead,
    shiftright,
    size,
    sort_array,
)

from tickertone.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, to_local_date
from tickertone.operators.asof import with_quote_before
from tickertone.plans.inputs import read_priced_quotes
from tickertone.sources.scratch import Steps


def detect_price_spikes(
    quotes: DataFrame, radius: int = 5, min_neighbours: int = 4, max_ratio: float = 1.25
) -> DataFrame:
    """Find quotes that deviate from their neighbours' median by over a factor of ``max_ratio``.

    Neighbours are the ``radius`` quotes on each side, however distant in time, but no task
    processes an asset's full history. Interior quotes have all their neighbours in the same daily
    partition. Quotes near a day boundary are checked in a second pass over at most ``4 * radius``
    quotes per asset and day.
    """
    daily_window = Window.partitionBy("calc_date", "coin_id").orderBy("timestamp")

    def is_near_boundary(offset: int) -> Column:
        before = lag("price_usd", offset).over(daily_window)
        after = lead("price_usd", offset).over(daily_window)
        return before.isNull() | after.isNull()

    dated_quotes = quotes.select("coin_id", "timestamp", "price_usd").withColumn(
        "calc_date", to_local_date("timestamp")
    )
    flagged = dated_quotes.withColumns(
        {"at_edge": is_near_boundary(radius), "needed": is_near_boundary(2 * radius)}
    )
    interior_quotes = _with_neighbours(flagged, daily_window, radius).filter(
        ~col("at_edge")
    )
    asset_window = Window.partitionBy("coin_id").orderBy("timestamp")
    boundary_quotes = _with_neighbours(
        flagged.filter("needed"), asset_window, radius
    ).filter("at_edge")

    price = col("price_usd")
    neighbours = col("neighbours")
    # The median lies between the min and max, so this prefilter drops most quotes without a sort.
    candidates = interior_quotes.unionByName(boundary_quotes).filter(
        (price / array_min(neighbours) > max_ratio)
        | (price / array_max(neighbours) < 1 / max_ratio)
    )
    count = size(neighbours)
    lower, upper = (get(neighbours, shiftright(n, 1)) for n in (count - 1, count))
    return (
        candidates.withColumn("neighbours", sort_array(array_compact(neighbours)))
        .filter(count >= min_neighbours)
        .select(
            "coin_id",
            "timestamp",
            "price_usd",
            ((lower + upper) / 2).alias("median_price"),
        )
        .withColumn("ratio", price / col("median_price"))
        .filter(~col("ratio").between(1 / max_ratio, max_ratio))
    )


def _with_neighbours(quotes: DataFrame, window: WindowSpec, radius: int) -> DataFrame:
    offsets = [offset for offset in range(-radius, radius + 1) if offset]
    prices = [lead("price_usd", offset).over(window) for offset in offsets]
    return quotes.withColumn("neighbours", array(*prices))


def reconcile_24h_changes(
    quotes: DataFrame, max_staleness: int = 2 * SECONDS_PER_HOUR, tolerance: float = 2.0
) -> DataFrame:
    """Compare each quote's reported 24-hour change with the change computed from stored prices.

    The baseline is the latest quote between a day and a day plus ``max_staleness`` seconds earlier.
    A mismatch is flagged if the changes differ by more than ``tolerance`` percentage points.
    """
    # Materialise the quotes, or both sides of the as-of join would repeat the deduplication.
    steps = Steps()
    quotes = steps.store(
        quotes.select("coin_id", "timestamp", "price_usd", "change_24h")
    )
    computed_change = 100 * (col("price_usd") / col("quoted_price") - 1)
    comparison = with_quote_before(
        quotes, quotes, SECONDS_PER_DAY, SECONDS_PER_DAY + max_staleness
    ).select(
        "coin_id",
        "timestamp",
        col("change_24h").alias("reported_change"),
        col("quoted_at").alias("base_time"),
        computed_change.alias("computed_change"),
        (F.abs(computed_change - col("change_24h")) > tolerance).alias("disagrees"),
    )
    return steps.store(comparison)


def price_spike_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier quotes far from their neighbours' median, since they skew the daily mean."""
    return detect_price_spikes(read_priced_quotes(spark, data_dir))


def reported_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each quote's reported 24-hour change by recomputing it from stored prices."""
    return reconcile_24h_changes(read_priced_quotes(spark, data_dir))
