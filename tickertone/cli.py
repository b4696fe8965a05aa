"""Command-line interface for running the full pipeline or individual jobs on a data lake."""

import argparse
import inspect
import pkgutil
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickertone.catalog import JOBS
from tickertone.commands import add_command, run_command
from tickertone.operators.english import with_english_sentiment
from tickertone.operators.sentiment import (
    Scoring,
    with_custom_sentiment,
    with_modified_sentiment,
)
from tickertone.plans.inputs import lexicon_scoring, read_verdicts
from tickertone.plans.layers import (
    bronze,
    compaction,
    dashboard,
    incremental,
    medallion,
    rescore,
)
from tickertone.plans.layers.analyst import query_silver
from tickertone.plans.layers.charts import Dashboards, publish_dashboards
from tickertone.plans.layers.gold import build_gold
from tickertone.plans.layers.history import GoldVersions, build_gold_history
from tickertone.plans.layers.retraction import retract_news
from tickertone.plans.layers.silver import (
    build_silver_market,
    build_silver_news,
    make_scoring_excluding_withdrawn,
)
from tickertone.plans.models.classifiers import model_scoring, save_tone_model
from tickertone.plans.models.lexicons import learned_lexicon
from tickertone.plans.news.sightings import approx_distinct_headlines
from tickertone.plans.quality.gold import check_gold
from tickertone.plans.quality.quarantine import quarantine_headlines, quarantine_prices
from tickertone.sources.bronze import read_headline_files, read_price_responses
from tickertone.sources.lake import Lake, SilverNews
from tickertone.sources.tables import read_with_schema, stream_with_schema
from tickertone.streaming.batches import catch_up
from tickertone.streaming.layers import follow_flat_feeds


def _parse_scoring(choice: str) -> Scoring:
    match choice.split("=", 1):
        case ["lexicon", path]:
            return lexicon_scoring(path)
        case ["modifiers", path]:
            return lexicon_scoring(path, with_modified_sentiment)
        case ["english"]:
            return with_english_sentiment
        case ["model", path]:
            return model_scoring(path)
        case ["python", function_name]:
            return partial(
                with_custom_sentiment, scorer=pkgutil.resolve_name(function_name)
            )
    raise argparse.ArgumentTypeError(f"unknown scoring method: {choice}")


OPTIONS = {
    "lake": {"type": Lake.under, "help": "root folder of the lake"},
    "responses": {"help": "Parquet data with the schema of price_snapshots"},
    "pages": {"help": "Parquet data with the schema of news_pages"},
    "quotes": {"help": "Parquet data with the schema of price_quotes"},
    "headlines": {"help": "Parquet data with the schema of headlines"},
    "scoring": {
        "type": _parse_scoring,
        "help": "how to score headlines: lexicon=PATH, modifiers=PATH (a lexicon with its "
        "negations and intensifiers), english (built in), model=PATH (a saved tone model) or "
        "python=MODULE:FUNCTION",
    },
    "defer_csv": {
        "action": "store_true",
        "help": "leave the CSV copy, which holds all of Gold's history, to a later 'export'",
    },
    "titles": {"help": "Parquet data with a column named title"},
    "model": {"help": "new folder for the model"},
    "table": {"help": "folder of the Parquet table to replace"},
    "day": {"type": date.fromisoformat, "help": "a UTC date, as YYYY-MM-DD"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "asset": {"help": "an asset's id"},
    "query": {"help": "Spark SQL over the views silver_market and silver_news"},
    "name": {
        "choices": JOBS,
        "metavar": "NAME",
        "help": "the report to run; 'tickertone list' shows them all",
    },
    "data": {"help": "folder of raw tables, each named <table>.parquet"},
    "out": {
        "help": "new folder for the rows as Parquet; without it the first rows are shown"
    },
}


def run(
    spark: SparkSession, lake: Lake, responses: str, pages: str, scoring: Scoring
) -> None:
    """Ingest both feeds, then rebuild Silver and Gold; stop at the first failure."""
    feeds = read_with_schema(spark, responses, "price_snapshots"), read_with_schema(
        spark, pages, "news_pages"
    )
    medallion.run_chain(lake, *feeds, scoring)


def advance(
    spark: SparkSession,
    lake: Lake,
    responses: str,
    pages: str,
    scoring: Scoring,
    defer_csv: bool = False,
) -> None:
    """Ingest a batch from both feeds and update only the affected dates in Silver and Gold."""
    feeds = read_with_schema(spark, responses, "price_snapshots"), read_with_schema(
        spark, pages, "news_pages"
    )
    medallion.advance_chain(lake, *feeds, scoring)
    if not defer_csv:
        export(spark, lake)


def land_prices(spark: SparkSession, lake: Lake, responses: str) -> None:
    """Append price responses to Bronze."""
    bronze.land_prices(
        read_with_schema(spark, responses, "price_snapshots"), lake.bronze_market
    )


def land_headlines(spark: SparkSession, lake: Lake, pages: str) -> None:
    """Extract headlines from front pages and append them to Bronze."""
    bronze.land_headlines(
        read_with_schema(spark, pages, "news_pages"), lake.bronze_news
    )


def silver(spark: SparkSession, lake: Lake, scoring: Scoring) -> None:
    """Rebuild both Silver tables from Bronze."""
    build_silver_market(spark, lake.bronze_market, lake.silver_market)
    build_silver_news(
        spark,
        lake.bronze_news,
        make_scoring_excluding_withdrawn(lake, scoring),
        lake.silver_news,
    )


def gold(spark: SparkSession, lake: Lake) -> None:
    """Rebuild Gold and its CSV export from Silver."""
    build_gold(spark, lake)


def refresh(
    spark: SparkSession,
    lake: Lake,
    quotes: str,
    headlines: str,
    scoring: Scoring,
    defer_csv: bool = False,
) -> None:
    """Merge a batch of quotes and headlines into Silver and refresh the affected dates in Gold."""
    batch = read_with_schema(spark, quotes, "price_quotes"), read_with_schema(
        spark, headlines, "headlines"
    )
    incremental.refresh_gold(lake, *batch, scoring)
    if not defer_csv:
        export(spark, lake)


def follow(
    spark: SparkSession,
    lake: Lake,
    quotes: str,
    headlines: str,
    scoring: Scoring,
    checkpoint: str,
    defer_csv: bool = False,
) -> None:
    """Stream new quote and headline files into Silver and Gold, then stop."""
    streams = stream_with_schema(spark, quotes, "price_quotes"), stream_with_schema(
        spark, headlines, "headlines"
    )
    catch_up(follow_flat_feeds(lake, scoring, *streams), checkpoint)
    if not defer_csv:
        export(spark, lake)


def export(spark: SparkSession, lake: Lake) -> None:
    """Overwrite the CSV export with the current contents of Gold."""
    incremental.export_gold(spark, lake)


def rescore_news(
    spark: SparkSession, lake: Lake, scoring: Scoring, out: str | None = None
) -> None:
    """Rescore all Silver news and report the sentiment change per day; run 'gold' to publish."""
    _write_or_show(
        rescore.rescore_news(SilverNews(spark, lake.silver_news), scoring), out
    )


def retract(spark: SparkSession, lake: Lake, titles: str) -> None:
    """Permanently remove headlines from Silver and update Gold."""
    retract_news(lake, spark.read.parquet(titles))


def history(
    spark: SparkSession, lake: Lake, quotes: str, headlines: str, scoring: Scoring
) -> None:
    """Write the full version history of Gold rows, based on when the flat feeds arrived."""
    feeds = read_with_schema(spark, quotes, "price_quotes"), read_with_schema(
        spark, headlines, "headlines"
    )
    build_gold_history(*feeds, scoring, lake.gold_history)


def as_of(spark: SparkSession, lake: Lake, day: date, out: str | None = None) -> None:
    """Show Gold as of the end of the given day, using the stored version history."""
    _write_or_show(GoldVersions(spark, lake.gold_history).as_of(day), out)


def train_tone(spark: SparkSession, data: str, model: str) -> None:
    """Train the tone model on all of headline_labels and save it for --scoring model=PATH."""
    save_tone_model(read_verdicts(spark, data), model)


def learn_lexicon(spark: SparkSession, data: str, table: str) -> None:
    """Fit word weights to headline_labels and store them."""
    learned_lexicon(spark, data, store_at=table)


def sketch_titles(
    spark: SparkSession, data: str, table: str, out: str | None = None
) -> None:
    """Store mergeable title sketches per source and week, and show approximate distinct counts."""
    _write_or_show(approx_distinct_headlines(spark, data, store_at=table), out)


def compact(spark: SparkSession, lake: Lake) -> None:
    """Write a compacted copy of the small Bronze headline files, as a few large files per date."""
    compaction.compact_news(
        read_headline_files(spark, lake.bronze_news), lake.compacted_news
    )


def quarantine(spark: SparkSession, lake: Lake) -> None:
    """Write Bronze data errors to quarantine tables and show counts by reason."""
    responses_df = read_price_responses(spark, lake.bronze_market)
    _show_counts(quarantine_prices(responses_df, lake.quarantine_market), "reason")
    files_df = read_headline_files(spark, lake.bronze_news)
    _show_counts(quarantine_headlines(files_df, lake.quarantine_news), "reason")


def check(spark: SparkSession, lake: Lake) -> None:
    """Write a data quality report for Gold and show counts by issue."""
    _show_counts(check_gold(spark, lake.gold, lake.gold_issues), "issue")


def charts(spark: SparkSession, lake: Lake) -> None:
    """Rebuild every asset's chart series and dashboard image from the Gold CSV export."""
    dashboard.build_chart_series(spark, lake.gold_csv, lake.chart_series)
    publish_dashboards(spark, lake)


def series(spark: SparkSession, lake: Lake, asset: str, out: str | None = None) -> None:
    """Show one asset's stored chart series in date order."""
    _write_or_show(dashboard.ChartSeries(spark, lake.chart_series).series(asset), out)


def draw(spark: SparkSession, lake: Lake, asset: str) -> None:
    """Print one asset's stored dashboard as SVG."""
    dashboard_row = Dashboards(spark, lake.dashboards).read_asset(asset).first()
    if dashboard_row is None:
        raise FileNotFoundError(f"no picture of {asset!r} at {lake.dashboards}")
    print(dashboard_row.picture, end="")


def sql(spark: SparkSession, lake: Lake, query: str, out: str | None = None) -> None:
    """Run a SQL query over Silver."""
    _write_or_show(query_silver(spark, lake, query), out)


def report(spark: SparkSession, name: str, data: str, out: str | None = None) -> None:
    """Run any job or report on a directory of raw tables."""
    _write_or_show(JOBS[name](spark, data), out)


COMMANDS = (
    run,
    advance,
    land_prices,
    land_headlines,
    silver,
    gold,
    refresh,
    follow,
    export,
    rescore_news,
    retract,
    history,
    as_of,
    train_tone,
    learn_lexicon,
    sketch_titles,
    compact,
    quarantine,
    check,
    charts,
    series,
    draw,
    sql,
    report,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, job in JOBS.items():
            print(f"{name:31} {inspect.getdoc(job).splitlines()[0].replace('``', '')}")
        return 0
    return run_command(command, options, medallion.PhaseFailed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickertone", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the reports.").set_defaults(command=None)
    for command in COMMANDS:
        add_command(subparsers.add_parser, command, OPTIONS)
    return parser


def _show_counts(df: DataFrame, group_col: str) -> None:
    df.groupBy(group_col).count().orderBy(group_col).show()


def _write_or_show(df: DataFrame, out: str | None) -> None:
    if out:
        df.write.parquet(out)
    else:
        df.show(truncate=False)
