"""Extract headlines from web pages and detect boilerplate headings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_distinct, explode, lit

from tickertone.functions.times import to_local_date
from tickertone.operators.headlines import file_records, extract_page_headings
from tickertone.operators.joins import null_safe_join
from tickertone.sources.scratch import materialise
from tickertone.sources.tables import read_table


def find_recurring_headings(
    files: DataFrame, min_share: float = 0.5, min_days: int = 5
) -> DataFrame:
    """Find titles in over ``min_share`` of an outlet's files and on at least ``min_days`` days."""
    occurrences = (
        file_records(files)
        .dropna(subset=["source", "title"])
        # Also emit each record with a null title, so that group gives the outlet's total files.
        .withColumn("title", explode(array("title", lit(None))))
        .select(
            "file_id",
            "source",
            "title",
            to_local_date("landed_at").alias("ingest_date"),
        )
        .distinct()
    )
    recurring = materialise(
        occurrences.groupBy("source", "title")
        .agg(
            count("*").alias("file_count"),
            count_distinct("ingest_date").alias("day_count"),
        )
        .filter(col("day_count") >= min_days)
    )
    is_total = col("title").isNull()
    outlet_totals = recurring.filter(is_total).select(
        "source", col("file_count").alias("outlet_files")
    )
    share = col("file_count") / col("outlet_files")
    return (
        null_safe_join(recurring.filter(~is_total), outlet_totals, ["source"])
        .select("source", "title", "file_count", share.alias("file_share"), "day_count")
        .filter(col("file_share") > min_share)
    )


def heading_text_extract(
    spark: SparkSession, data_dir: str, tag: str = "h1"
) -> DataFrame:
    """Extract the rendered heading text from any site's pages, to evaluate a new outlet.

    ``tag`` is the HTML element that contains the headlines in ``pages``.
    """
    headings = extract_page_headings(read_table(spark, data_dir, "pages"), tag)
    return headings.select("page_id", "heading_no", "url", "title")


def boilerplate_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boilerplate, such as adverts and labels, ingested as news in most scrapes of an outlet.

    Boilerplate is scored like any other headline, so it biases the daily sentiment.
    """
    return find_recurring_headings(read_table(spark, data_dir, "headline_files"))
