"""Quarantine invalid raw files and records, each with an error reason and its source id.

If the input has a ``file_path`` column, as provided by the Bronze readers, it is kept for lineage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode_outer,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    when,
)

from tickertone.functions.documents import variant_to_number, parse_json_document
from tickertone.functions.text import is_blank, is_headline_length
from tickertone.functions.times import to_local_date, from_iso
from tickertone.operators.headlines import parse_record_array
from tickertone.operators.sizing import repartition_if_small
from tickertone.operators.snapshots import (
    RESERVED_PREFIX,
    TIME_FIELD,
    build_entry_schema,
    parse_response_entries,
)
from tickertone.sources.lake import Lake
from tickertone.sources.scratch import overwrite_table
from tickertone.sources.tables import read_table


def find_price_errors(responses: DataFrame) -> DataFrame:
    """Return one row per invalid response and one per invalid entry in the other responses."""
    parsed = parse_response_entries(build_entry_schema("usd", TIME_FIELD))
    entries = repartition_if_small(responses).withColumn("entries", parsed)
    # Validate the body once per response, before exploding the entries.
    body_error = (
        when(size("entries") > 0, None)
        .when(col("entries").isNotNull() | is_blank("body"), "empty")
        .when(parse_json_document("body").isNull(), "malformed")
        .otherwise("not_object")
    )
    exploded = entries.withColumn("body_fault", body_error).select(
        "*", explode_outer("entries").alias("key", "entry")
    )
    price = variant_to_number(col("entry.usd"))
    time = variant_to_number(col("entry")[TIME_FIELD])
    entry_error = (
        when(col("key").startswith(RESERVED_PREFIX), "reserved_key")
        .when(time.isNull(), when(price.isNull(), "not_a_quote").otherwise("no_time"))
        .when(price > 0, None)
        .when(price.isNull(), "no_price")
        .otherwise("bad_price")
    )
    check_results = exploded.select(
        "snapshot_id",
        col("key").alias("entry_key"),
        coalesce("body_fault", entry_error).alias("reason"),
        to_local_date("fetched_at").alias("ingest_date"),
        *_get_lineage_columns(responses),
    )
    return check_results.filter(col("reason").isNotNull()).distinct()


def find_headline_errors(files: DataFrame) -> DataFrame:
    """Return one row per invalid file (``record_no`` 0) and per invalid record in other files."""
    body_error = (
        when(array_size("records") > 0, None)
        .when(col("records").isNotNull() | is_blank("body"), "empty")
        .otherwise("malformed")
    )
    exploded = (
        repartition_if_small(files)
        .withColumn("records", parse_record_array())
        .withColumn("body_fault", body_error)
        .select("*", posexplode_outer("records").alias("index", "record"))
    )
    # Strip fractional seconds so sub-microsecond precision is not reported as a scraper error.
    truncated_timestamp = regexp_replace("record.scraped_at", r"(?<=:\d\d)\.\d+\z", "")
    record_error = (
        when(col("record.title").isNull(), "no_title")
        .when(~is_headline_length("record.title"), "short_title")
        .when(col("record.scraped_at").isNull(), "no_time")
        .when(from_iso(truncated_timestamp).isNull(), "bad_time")
        .when(col("record.source").isNull(), "no_source")
    )
    check_results = exploded.select(
        "file_id",
        coalesce(col("index") + 1, lit(0)).alias("record_no"),
        coalesce("body_fault", record_error).alias("reason"),
        "record.title",
        "record.scraped_at",
        *_get_lineage_columns(files),
    )
    return check_results.filter(col("reason").isNotNull()).distinct()


def _get_lineage_columns(df: DataFrame) -> list[str]:
    return ["file_path"] if "file_path" in df.columns else []


def quarantine_prices(responses: DataFrame, quarantine_path: str) -> DataFrame:
    """Overwrite the quarantine table for price responses and return its rows."""
    return overwrite_table(find_price_errors(responses), quarantine_path)


def quarantine_headlines(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Overwrite the quarantine table for headline files and return its rows."""
    return overwrite_table(find_headline_errors(files), quarantine_path)


def bronze_market_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid price responses and entries, with reasons to report to the provider."""
    responses = read_table(spark, data_dir, "price_snapshots")
    return quarantine_prices(responses, Lake.scratch(spark).quarantine_market)


def bronze_news_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid headline files and records, with reasons to help debug the scraper."""
    files = read_table(spark, data_dir, "headline_files")
    return quarantine_headlines(files, Lake.scratch(spark).quarantine_news)
