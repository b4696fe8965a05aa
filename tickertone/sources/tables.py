"""Schemas and readers for the raw tables delivered by the collectors.

Delivery is at-least-once: rows with the same ID are exact duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "price_quotes": (
        "quote_id bigint, coin_id string, usd double, usd_market_cap double, usd_24h_vol double, "
        "usd_24h_change double, last_updated_at bigint, fetched_at timestamp"
    ),
    "price_snapshots": (
        "snapshot_id bigint, fetched_at timestamp, requested_ids array<string>, "
        "vs_currencies string, body string"
    ),
    "news_pages": (
        "page_id bigint, source string, url string, fetched_at timestamp, http_status int, "
        "html string"
    ),
    "pages": "page_id bigint, url string, html string",
    "headline_files": "file_id bigint, landed_at timestamp, body string",
    "headlines": (
        "headline_id bigint, source string, title string, scraped_at string, landed_at timestamp"
    ),
    "headline_labels": "label_id bigint, title string, label int, labelled_at timestamp",
    "assets": "coin_id string, name string, symbol string",
    "lexicon": "word string, polarity double, factor double",
    "lexicon_edits": "edit_id bigint, word string, polarity double, edited_at timestamp",
}

# The arrival timestamp column of each feed.
ARRIVAL_COLUMNS = {
    "price_quotes": "fetched_at",
    "price_snapshots": "fetched_at",
    "news_pages": "fetched_at",
    "headline_files": "landed_at",
    "headlines": "landed_at",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a raw table's Parquet file or folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data from ``path`` using the schema of the given raw table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple raw tables from ``data_dir``."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer prune it from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def stream_with_schema(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the schema of the given raw table."""
    return spark.readStream.schema(SCHEMAS[table_name]).parquet(input_dir)
