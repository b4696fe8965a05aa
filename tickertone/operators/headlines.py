"""Parse front pages and raw headline files into timestamped, deduplicated news."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, forall, get, posexplode

from tickertone.functions import evaluate_once
from tickertone.functions.documents import parse_json_document
from tickertone.functions.markup import elements, joined_text, readable_text
from tickertone.functions.text import is_headline_length
from tickertone.functions.times import to_local_date, from_iso
from tickertone.operators.sizing import repartition_if_small

# The HTML tag that the monitored outlets use for front-page headlines.
HEADLINE_TAG = "h3"

NEWS_KEY = ("timestamp", "title")

_RECORD_ARRAY_SCHEMA = (
    "array<struct<source: string, title: string, scraped_at: string>>"
)


def extract_page_headings(
    pages: DataFrame, tag: str, keep_spaces: bool = True
) -> DataFrame:
    """Explode ``html`` into one row per headline-length heading, with ``heading_no`` and ``title``.

    Headings are numbered before short ones are dropped. If ``keep_spaces`` is false, the text
    fragments between inner tags are trimmed and concatenated, which is the format Bronze stores.
    """
    get_text = readable_text if keep_spaces else joined_text
    indexed_elements = posexplode(elements("html", tag)).alias("_index", "_element")
    exploded = repartition_if_small(pages).select("*", indexed_elements)
    headings = exploded.withColumns(
        {"heading_no": col("_index") + 1, "title": get_text("_element")}
    )
    return headings.drop("html", "_index", "_element").filter(
        is_headline_length("title")
    )


def is_downloaded() -> Column:
    """Return a predicate that matches successfully downloaded pages."""
    return (col("http_status") < 400) & col("html").isNotNull()


def extract_front_page_headlines(pages: DataFrame) -> DataFrame:
    """Extract headlines from successfully downloaded front pages."""
    downloaded = pages.filter(is_downloaded()).select(
        "page_id", "source", "fetched_at", "html"
    )
    return extract_page_headings(downloaded, HEADLINE_TAG, keep_spaces=False)


def parse_record_array() -> Column:
    """Parse a file's ``body`` into records, or null if it isn't a valid JSON array of objects."""
    valid_arrays = F.filter(
        array(parse_json_document("body", _RECORD_ARRAY_SCHEMA)),
        lambda records: forall(records, lambda record: record.isNotNull()),
    )
    return get(valid_arrays, 0)


def file_records(files: DataFrame) -> DataFrame:
    """Explode each parseable ``body`` into one row per record, with its ``record_no`` and fields."""
    other_columns = [column for column in files.columns if column != "body"]
    indexed_records = posexplode(parse_record_array()).alias("_index", "_record")
    exploded = repartition_if_small(files).select(*other_columns, indexed_records)
    return exploded.select(
        *other_columns, (col("_index") + 1).alias("record_no"), "_record.*"
    )


def with_parsed_timestamp(records: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Replace ``scraped_at`` with a ``timestamp`` parsed in ``timezone``, or null if invalid."""
    timestamp = evaluate_once(from_iso("scraped_at", timezone))
    return records.withColumn("timestamp", timestamp).drop("scraped_at")


def parse_timestamped_headlines(records: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Apply ``with_parsed_timestamp`` and drop records whose timestamp can't be parsed."""
    return with_parsed_timestamp(records, timezone).filter(col("timestamp").isNotNull())


def get_distinct_news(records: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Return the distinct ``timestamp`` and ``title`` pairs used for analysis."""
    return parse_timestamped_headlines(records, timezone).select(*NEWS_KEY).distinct()


def get_distinct_news_by_source(records: DataFrame) -> DataFrame:
    """Return the distinct combinations of ``timestamp``, ``title`` and ``source``."""
    return parse_timestamped_headlines(records).select(*NEWS_KEY, "source").distinct()


def deduplicate_headlines(headlines: DataFrame) -> DataFrame:
    """Deduplicate on timestamp and title (null-safe), keeping the alphabetically first source."""
    return headlines.groupBy(*NEWS_KEY).agg(F.min("source").alias("source"))


def count_titles_per_day(news: DataFrame) -> DataFrame:
    """Count each title per ``calc_date`` as ``news_count``, so duplicates are tokenised once."""
    return news.groupBy(to_local_date("timestamp").alias("calc_date"), "title").agg(
        count("*").alias("news_count")
    )
