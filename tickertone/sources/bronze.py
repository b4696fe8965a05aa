"""Read Bronze data in any of the collectors' layouts, which may be mixed in one location.

* ``ingest_date=YYYY-MM-DD/`` partitions of JSON Lines files, appended by the landing jobs;
* ``YYYY-MM-DD/`` folders with one multi-line JSON file per fetch, named ``<prefix>_HHMMSS.json``;
* a Parquet table with the contents of one such file per row.

A missing location raises an error, and an empty location returns no rows.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    input_file_name,
    lit,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    to_json,
    xxhash64,
)

from tickertone.functions.times import from_iso, start_of_day
from tickertone.operators.headlines import file_records
from tickertone.sources.lake import BronzeMarket, BronzeNews
from tickertone.sources.locations import Location
from tickertone.sources.tables import SCHEMAS, create_empty_df

_DATE_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_INGEST_PARTITION_GLOB = "ingest_date=*"
_RECORD_FIELDS = "source", "title", "scraped_at"
_WHOLE_FILE_READ_OPTIONS = {"wholetext": True, "pathGlobFilter": "*.json"}
_PATH_TIMESTAMP_PATTERN = r"^.*/(\d{4}-\d\d-\d\d)/[^/]*_(\d\d)(\d\d)(\d\d)\.json$"


def read_price_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read all raw price responses as snapshot_id, fetched_at, body and file_path."""
    files_df = _read_file_bodies(
        spark, path, "price_snapshots", "snapshot_id", "fetched_at"
    )
    landed_df = (
        BronzeMarket(spark, path).current().withColumn("file_path", input_file_name())
    )
    return files_df.union(landed_df.select(*files_df.columns))


def read_headline_files(spark: SparkSession, path: str) -> DataFrame:
    """Read unparsed headline files as file_id, landed_at, body and file_path.

    Landed records are grouped into one file per page, using the page ID as the file ID.
    """
    sorted_records = sort_array(collect_list(struct("heading_no", *_RECORD_FIELDS)))
    pages_df = (
        BronzeNews(spark, path)
        .current()
        .withColumn("file_path", input_file_name())
        .groupBy("page_id", start_of_day("ingest_date"))
        .agg(to_json(sorted_records), F.min("file_path"))
    )
    return _read_headline_bodies(spark, path).union(pages_df)


def read_headline_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all raw headline records as source, title and scraped_at."""
    file_records_df = file_records(_read_headline_bodies(spark, path)).select(
        *_RECORD_FIELDS
    )
    return file_records_df.union(
        BronzeNews(spark, path).current().select(*_RECORD_FIELDS)
    )


def stream_price_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream price responses from landed records and raw files, which must appear atomically."""
    reader = spark.readStream.schema(
        "snapshot_id bigint, fetched_at timestamp, body string"
    )
    landed_df = reader.options(**BronzeMarket.options).json(
        f"{path}/{_INGEST_PARTITION_GLOB}"
    )
    return _stream_files(spark, path, "snapshot_id", "fetched_at").union(
        landed_df.select("snapshot_id", "fetched_at", "body", "_metadata.file_path")
    )


def stream_headline_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream atomically written headline files, treating each landed record as its own file."""
    lines_df = _with_file_metadata(
        spark.readStream.text(f"{path}/{_INGEST_PARTITION_GLOB}")
    )
    landed_df = lines_df.withColumn("value", concat(lit("["), "value", lit("]")))
    return _stream_files(spark, path, "file_id", "landed_at").union(landed_df)


def _read_headline_bodies(spark: SparkSession, path: str) -> DataFrame:
    return _read_file_bodies(spark, path, "headline_files", "file_id", "landed_at")


def _read_file_bodies(
    spark: SparkSession, path: str, table_name: str, id_col: str, arrival_col: str
) -> DataFrame:
    location = Location(spark, path)
    location.require("Bronze")
    schema = f"{id_col} bigint, {arrival_col} timestamp, body string, file_path string"
    dfs = [create_empty_df(spark, schema)]
    if paths := (
        [path] if path.rstrip("/").endswith(".parquet") else location.find("*.parquet")
    ):
        parquet_df = spark.read.schema(SCHEMAS[table_name]).parquet(*paths)
        dfs.append(
            parquet_df.select(id_col, arrival_col, "body", "_metadata.file_path")
        )
    if folders := location.find(_DATE_FOLDER_GLOB):
        dfs.append(
            _with_file_metadata(spark.read.text(folders, **_WHOLE_FILE_READ_OPTIONS))
        )
    return reduce(DataFrame.union, dfs)


def _stream_files(
    spark: SparkSession, path: str, id_col: str, arrival_col: str
) -> DataFrame:
    files_df = spark.readStream.text(
        f"{path}/{_DATE_FOLDER_GLOB}", **_WHOLE_FILE_READ_OPTIONS
    )
    return _with_file_metadata(files_df).toDF(id_col, arrival_col, "body", "file_path")


def _with_file_metadata(files_df: DataFrame) -> DataFrame:
    """Select each file's ID, arrival time, contents and path.

    The arrival time is parsed from the path, falling back to the file modification time.
    """
    file_path = col("_metadata.file_path")
    path_timestamp = from_iso(
        regexp_replace(file_path, _PATH_TIMESTAMP_PATTERN, "$1T$2:$3:$4")
    )
    return files_df.select(
        xxhash64(substring_index(file_path, "/", -2)),
        coalesce(path_timestamp, "_metadata.file_modification_time"),
        "value",
        file_path,
    )
