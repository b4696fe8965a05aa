"""Data lake layout: the paths and table schemas of each layer."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from tickertone.functions.times import to_local_date
from tickertone.sources.locations import Location
from tickertone.sources.partitioned import PartitionedTable
from tickertone.sources.scratch import create_scratch_path
from tickertone.sources.segmented import SegmentedTable


@dataclass(frozen=True)
class Lake:
    """Storage paths for all lake layers and their data quality reports."""

    bronze_market: str
    bronze_news: str
    silver_market: str
    silver_news: str
    withdrawn_titles: str
    retracted_news: str
    gold: str
    gold_csv: str
    gold_history: str
    chart_series: str
    dashboards: str
    compacted_news: str
    quarantine_market: str
    quarantine_news: str
    gold_issues: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        """Return the standard lake layout under a root folder."""
        return cls(
            bronze_market=f"{root}/bronze/market",
            bronze_news=f"{root}/bronze/news",
            silver_market=f"{root}/silver/market",
            silver_news=f"{root}/silver/news",
            withdrawn_titles=f"{root}/silver/withdrawn_titles",
            retracted_news=f"{root}/silver/retracted_news",
            gold=f"{root}/gold/daily_metrics",
            gold_csv=f"{root}/gold/daily_metrics_csv",
            gold_history=f"{root}/gold/history",
            chart_series=f"{root}/gold/chart_series",
            dashboards=f"{root}/gold/dashboards",
            compacted_news=f"{root}/bronze/news_compacted",
            quarantine_market=f"{root}/quality/quarantine_market",
            quarantine_news=f"{root}/quality/quarantine_news",
            gold_issues=f"{root}/quality/gold_issues",
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake that is deleted when the application exits."""
        return cls.under(create_scratch_path(spark, "lake"))


class BronzeMarket(PartitionedTable):
    """Raw, unmodified price responses, stored as JSON Lines."""

    title = "Bronze market"
    schema = "snapshot_id bigint, fetched_at timestamp, file_name string, body string, ingest_date date"
    keys = ("snapshot_id",)
    partition = "ingest_date"
    format = "json"
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

    def partition_value(self) -> Column:
        return to_local_date("fetched_at")


class BronzeNews(PartitionedTable):
    """Raw headlines scraped from front pages, stored as JSON Lines."""

    title = "Bronze news"
    schema = (
        "page_id bigint, heading_no int, source string, title string, scraped_at string, "
        "ingest_date date"
    )
    keys = ("page_id", "heading_no")
    partition = "ingest_date"
    format = "json"


class SilverMarket(SegmentedTable):
    """One typed quote per asset and timestamp, with fetch metadata to rank versions in merges."""

    title = "Silver market"
    schema = (
        "coin_id string, price_usd double, market_cap double, volume_24h double, "
        "timestamp timestamp, processed_at timestamp, fetched_at timestamp, fetch_id bigint, "
        "calc_date date"
    )
    keys = ("timestamp", "coin_id")
    partition = "calc_date"

    def partition_value(self) -> Column:
        return to_local_date("timestamp")


class SilverNews(PartitionedTable):
    """One sentiment-scored headline per title and timestamp."""

    title = "Silver news"
    schema = (
        "source string, title string, timestamp timestamp, sentiment_score float, "
        "processed_at timestamp, calc_date date"
    )
    keys = ("timestamp", "title")
    partition = "calc_date"

    def partition_value(self) -> Column:
        return to_local_date("timestamp")


class WithdrawnTitles(PartitionedTable):
    """Titles excluded from Silver news, with their withdrawal dates."""

    title = "The withdrawn titles"
    schema = "title string, withdrawn_on date"
    keys = ("title",)
    partition = "withdrawn_on"

    def partition_value(self) -> Column:
        return to_local_date(current_timestamp())


class Gold(PartitionedTable):
    """Daily price and volume per asset, joined with daily news sentiment."""

    title = "Gold"
    schema = (
        "calc_date date, coin_id string, price_usd double, peak_volume double, "
        "sentiment_index double, news_count bigint"
    )
    keys = ("calc_date", "coin_id")
    partition = "calc_date"


# Use RFC 4180 quoting without trimming so that any asset ID round-trips unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_gold_csv(gold_df: DataFrame, path: str) -> None:
    """Overwrite the Gold CSV export. Raises ``FileExistsError`` if the path has unrelated files."""
    Location(gold_df.sparkSession, path).require_replaceable(
        "a CSV table", r"part-.*\.csv"
    )
    gold_df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")


def read_gold_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all files of the Gold CSV export, failing on a header mismatch or malformed record."""
    Location(spark, path).require("The CSV copy of Gold")
    reader = spark.read.schema(Gold.schema).options(**_CSV_OPTIONS)
    gold_df = reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
    return gold_df.fillna({"coin_id": ""})
