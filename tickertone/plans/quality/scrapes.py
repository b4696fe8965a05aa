"""Scraper health metrics per news source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from tickertone.functions.times import to_local_date
from tickertone.operators.headlines import extract_front_page_headlines, is_downloaded
from tickertone.sources.tables import read_table


def count_download_outcomes(pages: DataFrame) -> DataFrame:
    """Count total, failed and empty downloads, and extracted headlines, per source and day."""
    group_cols = ["source", to_local_date("fetched_at").alias("ingest_date")]
    download_counts = (
        pages.select("page_id", *group_cols, is_downloaded().alias("downloaded"))
        .distinct()
        .groupBy("source", "ingest_date")
        .agg(
            count("*").alias("download_count"),
            count_if("downloaded").alias("downloaded"),
        )
    )
    headline_counts = (
        extract_front_page_headlines(pages)
        .select("page_id", "heading_no", *group_cols)
        .distinct()
        .groupBy("source", "ingest_date")
        .agg(
            count_distinct("page_id").alias("fruitful"),
            count("*").alias("headline_count"),
        )
    )
    return (
        download_counts.join(headline_counts, ["source", "ingest_date"], "left")
        .fillna(0)
        .select(
            "source",
            "ingest_date",
            "download_count",
            (col("download_count") - col("downloaded")).alias("failed_count"),
            (col("downloaded") - col("fruitful")).alias("empty_count"),
            "headline_count",
        )
    )


def scrape_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that block the scraper or whose layout changes break parsing.

    The landing step silently skips these pages, so the only symptom in Gold is a lower news count.
    """
    return count_download_outcomes(read_table(spark, data_dir, "news_pages"))
