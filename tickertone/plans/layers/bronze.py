"""Bronze layer: append-only storage for the raw data fetched by the collectors.

Ingestion is idempotent: it appends only keys missing from the affected date partitions, so a
repeated or interrupted run never modifies or duplicates existing records.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tickertone.functions.times import (
    format_time_of_day,
    to_local_date,
    format_iso_timestamp,
)
from tickertone.operators.headlines import extract_front_page_headlines, is_downloaded
from tickertone.operators.joins import null_safe_semi_join
from tickertone.sources.lake import BronzeMarket, BronzeNews, Lake
from tickertone.sources.partitioned import PartitionedTable
from tickertone.sources.tables import read_table

log = logging.getLogger(__name__)

_EMPTY_PAYLOAD = r"\A\s*+(?:\{\s*+\}|\[\s*+\])?\s*+\z"


def land_prices(responses: DataFrame, bronze_path: str) -> BronzeMarket:
    """Append raw price responses to Bronze, including malformed ones; skip empty payloads."""
    file_name = concat(
        lit("market_data_"), format_time_of_day("fetched_at", ""), lit(".json")
    )
    payloads = responses.filter(~col("body").rlike(_EMPTY_PAYLOAD))
    records = payloads.select(
        "snapshot_id", "fetched_at", file_name.alias("file_name"), "body"
    )
    bronze = BronzeMarket(responses.sparkSession, bronze_path)
    if payloads.isEmpty():
        log.warning("No price response has a payload, so nothing is landed")
    else:
        _append_new(bronze, records, responses)
    return bronze


def land_headlines(pages: DataFrame, bronze_path: str) -> BronzeNews:
    """Extract headlines from downloaded front pages and append them to Bronze."""
    records = extract_front_page_headlines(pages).select(
        "page_id",
        "heading_no",
        "source",
        "title",
        format_iso_timestamp("fetched_at").alias("scraped_at"),
        to_local_date("fetched_at").alias("ingest_date"),
    )
    bronze = BronzeNews(pages.sparkSession, bronze_path)
    if pages.filter(is_downloaded()).isEmpty():
        log.warning("No page was downloaded, so nothing is landed")
    else:
        _append_new(bronze, records, pages)
    return bronze


def read_landed_headlines(bronze: BronzeNews, pages: DataFrame) -> DataFrame:
    """Read the Bronze records for the given pages, to avoid parsing the pages again."""
    page_ids = pages.select("page_id").distinct()
    return null_safe_semi_join(
        bronze.current(_get_ingest_dates(bronze, pages)), page_ids, ["page_id"]
    )


def _append_new(
    bronze: PartitionedTable, records: DataFrame, raw_batch: DataFrame
) -> None:
    if bronze.holds():
        records = bronze.missing(records, _get_ingest_dates(bronze, raw_batch))
    bronze.append(records.dropDuplicates(list(bronze.keys)))


def _get_ingest_dates(bronze: PartitionedTable, raw_batch: DataFrame) -> set[date]:
    return bronze.partitions_of(
        raw_batch.withColumn("ingest_date", to_local_date("fetched_at"))
    )


def bronze_market_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw price responses into Bronze so that Silver can always be rebuilt.

    Returns the rows ingested from ``price_snapshots``.
    """
    responses = read_table(spark, data_dir, "price_snapshots")
    bronze = land_prices(responses, Lake.scratch(spark).bronze_market)
    return bronze.current().select("snapshot_id", "ingest_date", "file_name", "body")


def bronze_news_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract headlines from downloaded front pages and ingest them into Bronze.

    Returns the headlines ingested from ``news_pages``, each with its page ID and position.
    """
    pages = read_table(spark, data_dir, "news_pages")
    return land_headlines(pages, Lake.scratch(spark).bronze_news).current()
