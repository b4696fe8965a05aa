"""Permanently retract headlines from a lake, such as adverts that were scraped as news.

Bronze retains all raw data. The titles are added to a denylist first, so later loads cannot
reinsert them. Their rows are archived before deletion, so rerunning a failed retraction finds the
same dates to correct.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tickertone.operators.joins import join_by_date
from tickertone.operators.sizing import broadcast_if_small
from tickertone.plans.inputs import default_scoring
from tickertone.plans.layers.incremental import export_gold, revise_gold_news
from tickertone.plans.layers.medallion import run_chain
from tickertone.plans.news.headings import boilerplate_headings
from tickertone.sources.lake import Gold, Lake, SilverNews, WithdrawnTitles
from tickertone.sources.scratch import materialise
from tickertone.sources.tables import read_tables


class RetractedNews(SilverNews):
    """Archive of the rows deleted from Silver news by retractions."""

    title = "The retracted news"


def retract_news(lake: Lake, titles: DataFrame) -> Gold:
    """Delete Silver rows whose ``title`` is in ``titles``, then update Gold and its CSV export.

    Only the affected date partitions are rewritten, and no quotes are read.
    """
    spark = titles.sparkSession
    news = SilverNews(spark, lake.silver_news)
    gold = Gold(spark, lake.gold)
    for table in (news, gold):
        table.recover()
        table.require()
    titles = materialise(titles.select("title").dropna().distinct())
    denylist = WithdrawnTitles(spark, lake.withdrawn_titles)
    denylist.append(denylist.missing(titles))

    titles = broadcast_if_small(titles)
    archive = RetractedNews(spark, lake.retracted_news)
    if dates := news.partitions_of(news.current().join(titles, "title", "left_semi")):
        existing = news.current(dates)
        archive.append(
            archive.missing(existing.join(titles, "title", "left_semi"), dates)
        )
        news.rewrite(dates, existing.join(titles, "title", "left_anti"), may_empty=True)
    if dates := archive.partitions_of(
        archive.current().join(titles, "title", "left_semi")
    ):
        revise_gold_news(gold, news, dates)
        export_gold(spark, lake)
    return gold


def news_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract adverts that were scraped as news and return the corrected Gold rows.

    Runs the full pipeline, retracts the ``boilerplate_headings``, and returns Gold with the count
    of retracted headlines per date.
    """
    lake = Lake.scratch(spark)
    feeds = read_tables(spark, data_dir, "price_snapshots", "news_pages")
    run_chain(lake, *feeds, default_scoring(data_dir))
    gold = retract_news(lake, boilerplate_headings(spark, data_dir))
    retracted = RetractedNews(spark, lake.retracted_news).current()
    counts = retracted.groupBy("calc_date").agg(count("*").alias("retracted_count"))
    return join_by_date(gold.read(), counts).fillna({"retracted_count": 0})
