"""Detect quotes where an asset's price has changed by a given fraction since its previous move.

Each move is measured against the previous one, its anchor, so the moves form a sequential chain.
To avoid processing a high-volume asset in a single task, each day is first scanned independently
for all possible starting anchors at once. Only quotes that are a move for some anchor, about 1% on
a busy day, are passed to the per-asset traversal. The remaining quotes cannot affect the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from tickertone.functions.times import SECONDS_PER_DAY, time_bucket_index

_MOVES_SCHEMA = (
    "coin_id string, alert_no int, second bigint, direction string, price_usd double, "
    "anchor_price double"
)
_MIN_ARRIVAL_SENTINEL = -(2**63)


def detect_price_moves(
    quotes: DataFrame, anchors: DataFrame, share: float
) -> DataFrame:
    """Return each asset's moves, numbered by ``alert_no``, and a new anchor row with null direction.

    Quotes must have a timestamp and a positive price. They are processed in arrival order and
    ignored unless newer than all earlier arrivals. ``anchors`` holds the anchor rows from earlier
    quotes; an asset without one starts from its first price.
    """
    # Treat each anchor as the first quote of its asset.
    combined = quotes.withColumn("alert_no", lit(0)).unionByName(
        anchors.withColumn("price_usd", col("anchor_price")), allowMissingColumns=True
    )
    projected = combined.select(
        "coin_id",
        "alert_no",
        "price_usd",
        time_bucket_index("timestamp", SECONDS_PER_DAY).alias("day"),
        unix_seconds("timestamp").alias("second"),
        coalesce(unix_micros("fetched_at"), lit(_MIN_ARRIVAL_SENTINEL)).alias(
            "arrival"
        ),
        coalesce("fetch_id", lit(0)).alias("fetch_id"),
    )
    by_day = _drop_stale_quotes(projected, "coin_id", "day")
    candidates = by_day.mapInPandas(
        partial(_find_candidate_moves, share=share), projected.schema
    )
    moves = _drop_stale_quotes(candidates, "coin_id").mapInPandas(
        partial(_traverse_move_chains, share=share), _MOVES_SCHEMA
    )
    timestamped = moves.withColumn("second", timestamp_seconds("second"))
    return timestamped.withColumnRenamed("second", "timestamp")


def _drop_stale_quotes(quotes: DataFrame, *keys: str) -> DataFrame:
    """Drop out-of-order and duplicate quotes within each group, and sort the rest by arrival."""
    window = Window.partitionBy(*keys).orderBy("arrival", "fetch_id")
    previous_max = F.max("second").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        quotes.withColumn("counts", coalesce(col("second") > previous_max, lit(True)))
        .where("counts")
        .drop("counts")
        .sortWithinPartitions(*keys, "arrival", "fetch_id")
    )


def _find_candidate_moves(
    batches: Iterator[pd.DataFrame], share: float
) -> Iterator[pd.DataFrame]:
    """Yield the quotes that could be a move for some starting anchor.

    In any run of quotes, the first move is a new high or low and each later move is measured from
    another candidate, so a day can safely be split across batches. The last quote of each run is
    also kept for its timestamp.
    """
    for quotes in batches:
        run_ids, run_ends = _find_key_runs(quotes[["coin_id", "day"]])
        prices = quotes["price_usd"].groupby(run_ids)
        extremes = pd.DataFrame(
            {"n": run_ids, "high": prices.cummax(), "low": prices.cummin()}
        )
        is_candidate = _mark_reachable_quotes(
            quotes["price_usd"].to_numpy(),
            run_ends,
            _differs_from_previous(extremes),
            share,
        )
        is_candidate[run_ends - 1] = True
        yield quotes[is_candidate]


def _traverse_move_chains(
    batches: Iterator[pd.DataFrame], share: float
) -> Iterator[pd.DataFrame]:
    """Traverse each asset's chain of moves, prepending each batch's last anchor to the next batch."""
    pending_anchor = None
    for batch in batches:
        projected = batch[["coin_id", "alert_no", "second", "price_usd"]]
        quotes = pd.concat([pending_anchor, projected], ignore_index=True)
        _, run_ends = _find_key_runs(quotes[["coin_id"]])
        is_first = _differs_from_previous(quotes[["coin_id"]])
        chain = quotes[
            _mark_reachable_quotes(
                quotes["price_usd"].to_numpy(), run_ends, is_first, share
            )
        ]
        assets = chain.groupby("coin_id", sort=False)
        chain = chain.assign(
            alert_no=assets["alert_no"].transform("first") + assets.cumcount()
        )
        moves = chain.assign(anchor_price=assets["price_usd"].shift()).dropna(
            subset="anchor_price"
        )
        has_risen = moves["price_usd"] > moves["anchor_price"]
        yield moves.assign(direction=np.where(has_risen, "up", "down"))

        latest_seconds = quotes["second"].to_numpy()[run_ends[is_first] - 1]
        anchors = chain.drop_duplicates("coin_id", keep="last").assign(
            second=latest_seconds
        )
        yield _to_anchors(anchors[:-1])
        pending_anchor = anchors[-1:]
    if pending_anchor is not None:
        yield _to_anchors(pending_anchor)


def _to_anchors(quotes: pd.DataFrame) -> pd.DataFrame:
    return quotes.assign(
        direction=None, anchor_price=quotes["price_usd"], price_usd=None
    )


def _differs_from_previous(df: pd.DataFrame) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row."""
    return (df != df.shift()).any(axis=1).to_numpy()


def _find_key_runs(keys: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Find runs of consecutive equal keys and return each row's run id and exclusive end index."""
    run_ids = _differs_from_previous(keys).cumsum()
    return run_ids, np.searchsorted(run_ids, run_ids, side="right")


def _mark_reachable_quotes(
    prices: np.ndarray, run_ends: np.ndarray, is_start: np.ndarray, share: float
) -> np.ndarray:
    """Mark the quotes reachable by successive moves from any ``is_start`` quote in the same run.

    Each quote's next move is found by binary lifting over a sparse table of range minima and maxima,
    skipping ranges that stay within the threshold. The links are then followed by pointer jumping.
    """
    count = len(prices)
    widths = [1 << level for level in range(count.bit_length())]
    sparse_table = [(prices, prices)]
    for width in widths[:-1]:
        low, high = sparse_table[-1]
        low = np.minimum(low[:-width], low[width:])
        high = np.maximum(high[:-width], high[width:])
        sparse_table.append((low, high))
    next_move = np.arange(1, count + 1)
    for width, (low, high) in zip(widths[::-1], sparse_table[::-1], strict=False):
        stays_above = low.take(next_move, mode="clip") / prices > 1 - share
        stays_below = high.take(next_move, mode="clip") / prices < 1 + share
        next_move += width * (
            stays_above & stays_below & (next_move + width <= run_ends)
        )

    # Quotes with no next move link to a sentinel index one past the end.
    links = np.append(np.where(next_move < run_ends, next_move, count), count)
    is_reachable = np.append(is_start, False)
    for _ in widths:
        is_reachable[links[is_reachable]] = True
        links = links[links]
    return is_reachable[:-1]
