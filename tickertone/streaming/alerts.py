"""Raise an alert whenever an asset's price change since its last alert reaches a threshold."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import DataStreamWriter

from tickertone.functions.times import to_local_date
from tickertone.operators.joins import null_safe_semi_join
from tickertone.operators.moves import detect_price_moves
from tickertone.sources.partitioned import PartitionedTable, AssetShardedTable
from tickertone.sources.scratch import cached, create_scratch_path
from tickertone.sources.segmented import SegmentedTable
from tickertone.streaming.batches import for_each_batch, replay
from tickertone.streaming.quotes import usable_quotes


class Alerts(PartitionedTable):
    """The full history of price alerts."""

    title = "The alerts"
    schema = (
        "coin_id string, alert_no int, timestamp timestamp, direction string, price_usd double, "
        "anchor_price double, alert_date date"
    )
    keys = ("coin_id", "alert_no")
    partition = "alert_date"

    def partition_value(self) -> Column:
        return to_local_date("timestamp")


class Anchors(AssetShardedTable, SegmentedTable):
    """Alert state per asset: anchor price, last alert number and last accepted quote timestamp."""

    title = "The anchors"
    schema = "coin_id string, alert_no int, timestamp timestamp, anchor_price double, shard int"
    keys = ("coin_id",)


def follow_price_moves(
    alerts: Alerts, anchors: Anchors, quotes: DataFrame, move: float = 0.1
) -> DataStreamWriter:
    """Append an alert for each rise or fall by the fraction ``move``, in quote arrival order.

    Alerts are written before anchors to keep retries idempotent. A retried batch either regenerates
    alerts that are already stored, or skips all of its quotes as stale.
    """

    def process_batch(batch_df: DataFrame) -> None:
        state_df = null_safe_semi_join(
            anchors.current(), batch_df.select("coin_id").distinct(), anchors.keys
        )
        with cached(
            detect_price_moves(usable_quotes(batch_df), state_df, move)
        ) as results_df:
            alerts_df = results_df.filter(col("direction").isNotNull())
            if dates := alerts.partitions_of(alerts_df):
                alerts.append(alerts.missing(alerts_df, dates))
            anchors.upsert(
                results_df.filter(col("direction").isNull()), [desc("timestamp")]
            )

    return for_each_batch(process_batch, quotes)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quotes and raise an alert whenever an asset moves 10% from its last alert price.

    Replays ``price_quotes`` through ``follow_price_moves`` and returns all alerts.
    """
    root = create_scratch_path(spark, "live")
    alerts = Alerts(spark, f"{root}/alerts")
    anchors = Anchors(spark, f"{root}/anchors")
    replay(
        spark, data_dir, ["price_quotes"], partial(follow_price_moves, alerts, anchors)
    )
    return alerts.current().drop("alert_date")
