"""End-to-end pipeline that loads price responses and front pages into Bronze, Silver and Gold.

Bronze appends only new records and the other layers are overwritten, so the pipeline is idempotent.
To recover from a failure in any phase, rerun it.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tickertone.operators.daily import sort_gold
from tickertone.operators.headlines import with_parsed_timestamp
from tickertone.operators.sentiment import Scoring
from tickertone.operators.snapshots import extract_snapshot_quotes
from tickertone.plans.inputs import default_scoring
from tickertone.plans.layers.bronze import (
    land_headlines,
    land_prices,
    read_landed_headlines,
)
from tickertone.plans.layers.gold import build_gold
from tickertone.plans.layers.incremental import DEFAULT_CUTOVER, merge_batch
from tickertone.plans.layers.silver import (
    build_silver_market,
    build_silver_news,
    make_scoring_excluding_withdrawn,
)
from tickertone.sources.lake import (
    BronzeMarket,
    BronzeNews,
    Gold,
    Lake,
    SilverMarket,
    SilverNews,
    read_gold_csv,
)
from tickertone.sources.locations import Location
from tickertone.sources.scratch import cached, create_scratch_path
from tickertone.sources.tables import read_tables

log = logging.getLogger(__name__)


class PhaseFailed(RuntimeError):
    """Raised when a pipeline phase fails. Downstream phases are not started."""

    def __init__(self, phase: str, cause: Exception):
        super().__init__(f"phase '{phase}' failed: {cause}")
        self.phase = phase


def run_chain(
    lake: Lake, responses: DataFrame, pages: DataFrame, scoring: Scoring
) -> Gold:
    """Ingest both feeds and rebuild Silver and Gold. Raises ``PhaseFailed`` on the first error."""
    spark = responses.sparkSession
    _land_feeds(lake, responses, pages)
    with _phase("Silver market"):
        build_silver_market(spark, lake.bronze_market, lake.silver_market)
    with _phase("Silver news"):
        filter_and_score = make_scoring_excluding_withdrawn(lake, scoring)
        build_silver_news(spark, lake.bronze_news, filter_and_score, lake.silver_news)
    with _phase("Gold"):
        return build_gold(spark, lake)


def advance_chain(
    lake: Lake, responses: DataFrame, pages: DataFrame, scoring: Scoring
) -> Gold:
    """Run the pipeline incrementally, updating only the date partitions affected by this batch.

    Produces the same Gold table as ``run_chain`` without reading unaffected partitions.
    """
    _land_feeds(lake, responses, pages)
    with _phase("Silver and Gold"):
        records = read_landed_headlines(
            BronzeNews(pages.sparkSession, lake.bronze_news), pages
        )
        with cached(extract_snapshot_quotes(responses)) as quotes, cached(
            with_parsed_timestamp(records)
        ) as headlines:
            return merge_batch(lake, quotes, headlines, scoring)


def _land_feeds(lake: Lake, responses: DataFrame, pages: DataFrame) -> None:
    # Always create the directory, so Silver can distinguish an empty feed from a mistyped path.
    with _phase("land prices"):
        land_prices(responses, lake.bronze_market)
        Location(responses.sparkSession, lake.bronze_market).make_folder()
    with _phase("land headlines"):
        land_headlines(pages, lake.bronze_news)
        Location(pages.sparkSession, lake.bronze_news).make_folder()


@contextmanager
def _phase(name: str) -> Iterator[None]:
    log.info("Phase '%s' starts", name)
    try:
        yield
    except Exception as error:
        raise PhaseFailed(name, error) from error
    log.info("Phase '%s' is done", name)


def count_lake_rows(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count the stored rows per layer and date."""
    layers = {
        "bronze_market": BronzeMarket(spark, lake.bronze_market)
        .current()
        .select("ingest_date"),
        "bronze_news": BronzeNews(spark, lake.bronze_news)
        .current()
        .select("ingest_date"),
        "silver_market": SilverMarket(spark, lake.silver_market)
        .read()
        .select("calc_date"),
        "silver_news": SilverNews(spark, lake.silver_news).read().select("calc_date"),
        "gold": Gold(spark, lake.gold).read().select("calc_date"),
        "gold_csv": read_gold_csv(spark, lake.gold_csv).select("calc_date"),
    }
    layer_dates = [df.select(lit(layer), "*") for layer, df in layers.items()]
    combined = reduce(DataFrame.union, layer_dates).toDF("layer", "data_date")
    return combined.groupBy("layer", "data_date").agg(count("*").alias("row_count"))


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process price responses and front pages through Bronze, Silver and Gold in one run.

    Starts from an empty lake and returns Gold.
    """
    feeds = read_tables(spark, data_dir, "price_snapshots", "news_pages")
    gold = run_chain(Lake.scratch(spark), *feeds, default_scoring(data_dir))
    return sort_gold(gold.read())


def medallion_restart(
    spark: SparkSession, data_dir: str, cutover: datetime = DEFAULT_CUTOVER
) -> DataFrame:
    """Simulate a mid-run failure, rerun the pipeline and return the lake's row counts.

    The first run loads data fetched before ``cutover``. The second gets all rows but no lexicon,
    so it fails after the Silver market phase and must leave the existing Gold table in place. The
    third is a normal rerun.
    """
    lake = Lake.scratch(spark)
    scoring = default_scoring(data_dir)
    feeds = read_tables(spark, data_dir, "price_snapshots", "news_pages")
    run_chain(
        lake, *[feed.filter(col("fetched_at") < cutover) for feed in feeds], scoring
    )
    try:
        run_chain(lake, *feeds, default_scoring(create_scratch_path(spark, "outage")))
    except PhaseFailed as error:
        if error.phase != "Silver news":
            raise
        log.warning("The drill stopped the chain: %s", error)
    Gold(spark, lake.gold).require()
    run_chain(lake, *feeds, scoring)
    return count_lake_rows(spark, lake)
