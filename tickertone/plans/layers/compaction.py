"""Compact small Bronze news files into a few large files per date partition."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count_if, lit

from tickertone.functions.times import to_local_date
from tickertone.operators.headlines import file_records, parse_record_array
from tickertone.sources.lake import Lake
from tickertone.sources.partitioned import PartitionedTable
from tickertone.sources.scratch import overwrite_table
from tickertone.sources.tables import read_table

log = logging.getLogger(__name__)


class CompactedNews(PartitionedTable):
    """Table of unmodified raw headline records, each with its source file ID and position."""

    title = "Compacted Bronze news"
    schema = (
        "file_id bigint, record_no int, ingest_date date, source string, title string, "
        "scraped_at string"
    )
    keys = ("file_id", "record_no")
    partition = "ingest_date"
    sort_by = keys


def compact_news(files: DataFrame, target_path: str) -> CompactedNews:
    """Write the ``records`` and ``manifest`` tables under ``target_path``.

    Source files are left unchanged. The manifest lists each one with its record count, or null if
    it couldn't be parsed. Raises if the number of records written differs from the manifest total.
    """
    files = files.select(
        "file_id", to_local_date("landed_at").alias("ingest_date"), "body"
    )
    compacted = CompactedNews(files.sparkSession, f"{target_path}/records")
    compacted.replace(file_records(files.dropDuplicates(["file_id"])))

    manifest_path = f"{target_path}/manifest"
    file_stats = files.select(
        "file_id", "ingest_date", array_size(parse_record_array()).alias("records")
    )
    manifest = overwrite_table(file_stats.distinct(), manifest_path)
    records_read, unreadable_count = manifest.agg(
        coalesce(F.sum("records"), lit(0)), count_if(col("records").isNull())
    ).first()
    if unreadable_count:
        log.warning(
            "%d files couldn't be read; %s lists them", unreadable_count, manifest_path
        )
    records_written = compacted.read().count()
    if records_written != records_read:
        raise RuntimeError(
            f"compaction read {records_read} records but wrote {records_written}"
        )
    return compacted


def bronze_news_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small headline files into a few large files per date to reduce scan cost.

    Returns all compacted records from ``headline_files``, each with its source file ID.
    """
    files = read_table(spark, data_dir, "headline_files")
    return compact_news(files, Lake.scratch(spark).compacted_news).read()
