import json
import shutil
import subprocess
import sys
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import substring_index

from tests.support import (
    assert_same_rows,
    parse_utc,
    list_data_files,
    make_headline,
    read_records,
    run_sql,
    write_files,
)
from tickertone.catalog import JOBS
from tickertone.cli import main
from tickertone.plans.layers.sql import GOLD_ROWS, SILVER_QUOTES
from tickertone.plans.market.sql import CANDLES
from tickertone.sources.lake import BronzeNews, read_gold_csv
from tickertone.sources.tables import table_path


@pytest.fixture
def tickertone(spark, odd_dir, tmp_path):
    """Return a CLI runner that expands ``{data}`` and ``{tmp}`` to the data and temp directories."""

    def run(command, *extra_args):
        return main(
            [arg.format(data=odd_dir, tmp=tmp_path) for arg in command.split()]
            + [*extra_args]
        )

    return run


def test_list_describes_every_job(tickertone, capsys):
    assert tickertone("list") == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_pipeline_steps_produce_chart_from_raw_feeds(odd_dir, tickertone, capsys):
    for step in [
        "land-prices --responses {data}/price_snapshots.parquet",
        "land-headlines --pages {data}/news_pages.parquet",
        "silver --scoring english",
        "rescore-news --scoring python=builtins:len",
        "gold",
        "check",
        "charts",
    ]:
        assert tickertone(f"{step} --lake {{tmp}}/lake") == 0
    capsys.readouterr()
    assert tickertone("draw --lake {tmp}/lake --asset alpha") == 0
    svg = ElementTree.fromstring(capsys.readouterr().out)
    day_counts_sql = f"""SELECT count(DISTINCT day), count(DISTINCT day) FILTER (price_usd IS NOT NULL)
               FROM (SELECT *, timestamp::DATE AS day FROM ({SILVER_QUOTES}))
               WHERE coin_id = 'alpha'"""
    shape_counts = len(svg.findall("{*}rect")), len(svg.findall("{*}circle"))
    assert_same_rows([shape_counts], run_sql(odd_dir, day_counts_sql))
    assert tickertone("draw --lake {tmp}/lake --asset unknown") == 1

    query = "SELECT every(sentiment_score = length(title)) FROM silver_news"
    assert tickertone("sql --lake {tmp}/lake --query", query) == 0
    assert "|true" in capsys.readouterr().out


def test_failed_pipeline_exits_with_error(tickertone, caplog):
    feed_args = (
        "--responses {data}/price_snapshots.parquet --pages {data}/news_pages.parquet"
    )
    assert (
        tickertone(
            f"run {feed_args} --lake {{tmp}}/lake --scoring modifiers={{tmp}}/missing"
        )
        == 1
    )
    assert "phase 'Silver news' failed" in caplog.text


def test_unknown_scoring_method_raises_usage_error(tickertone):
    with pytest.raises(SystemExit, match="2"):
        tickertone("silver --lake {tmp}/lake --scoring guess")


@pytest.mark.parametrize("command", ["refresh", "follow --checkpoint {tmp}/checkpoint"])
def test_flat_feeds_produce_gold_csv(
    spark, odd_dir, tmp_path, lake, tickertone, command
):
    for feed in ("price_quotes", "headlines"):
        (tmp_path / feed).mkdir()
        shutil.copy(table_path(odd_dir, feed), tmp_path / feed)
    feed_args = "--quotes {tmp}/price_quotes --headlines {tmp}/headlines"
    options = "--lake {tmp}/lake --scoring lexicon={data}/lexicon.parquet"
    assert tickertone(f"{command} {feed_args} {options}") == 0
    assert_same_rows(read_gold_csv(spark, lake.gold_csv), run_sql(odd_dir, GOLD_ROWS))


def test_csv_export_can_be_deferred(spark, odd_dir, lake, tickertone):
    feed_args = (
        "--quotes {data}/price_quotes.parquet --headlines {data}/headlines.parquet"
    )
    options = "--lake {tmp}/lake --scoring lexicon={data}/lexicon.parquet"
    assert tickertone(f"refresh {feed_args} {options} --defer-csv") == 0
    assert not Path(lake.gold_csv).exists()
    assert tickertone("export --lake {tmp}/lake") == 0
    assert_same_rows(read_gold_csv(spark, lake.gold_csv), run_sql(odd_dir, GOLD_ROWS))


def test_advance_on_empty_lake_matches_full_run(spark, tmp_path, tickertone):
    feed_args = (
        "--responses {data}/price_snapshots.parquet --pages {data}/news_pages.parquet"
    )
    exports = []
    for command in ("run", "advance"):
        assert (
            tickertone(
                f"{command} {feed_args} --lake {{tmp}}/{command} --scoring english"
            )
            == 0
        )
        exports.append(
            read_gold_csv(spark, f"{tmp_path}/{command}/gold/daily_metrics_csv")
        )
    assert_same_rows(*exports)


def test_report_is_written_as_parquet(spark, odd_dir, tmp_path, tickertone):
    assert (
        tickertone("report --name daily_candles --data {data} --out {tmp}/candles") == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/candles"), run_sql(odd_dir, CANDLES)
    )


def test_compacts_bronze_files_and_quarantines_invalid_records(spark, lake, tickertone):
    records = [
        make_headline("Long enough for a headline", "2024-01-01T12:00:00"),
        {"title": "Videos"},
    ]
    # The second news file is intentionally truncated.
    news_files = {
        "2024-01-01/a.json": records,
        "2024-01-01/b.json": json.dumps(records)[:-9],
    }
    write_files(lake.bronze_news, news_files)
    write_files(lake.bronze_market, {"2024-01-01/c.json": {"status": 429}})
    assert tickertone("compact --lake {tmp}/lake") == 0
    assert tickertone("quarantine --lake {tmp}/lake") == 0

    assert spark.read.parquet(f"{lake.compacted_news}/records").count() == 2
    quarantined_df = spark.read.parquet(lake.quarantine_market, lake.quarantine_news)
    assert_same_rows(
        quarantined_df.select(substring_index("file_path", "/", -1), "reason"),
        [("a.json", "short_title"), ("b.json", "malformed"), ("c.json", "not_a_quote")],
    )


def test_compacts_and_validates_bronze_from_pipeline_run(spark, lake, tickertone):
    feed_args = (
        "--responses {data}/price_snapshots.parquet --pages {data}/news_pages.parquet"
    )
    assert tickertone(f"run {feed_args} --lake {{tmp}}/lake --scoring english") == 0
    untitled_record = json.dumps({"page_id": -1, "heading_no": 1})
    write_files(
        lake.bronze_news, {"ingest_date=2024-01-01/part-extra.json": untitled_record}
    )
    assert tickertone("compact --lake {tmp}/lake") == 0
    assert tickertone("quarantine --lake {tmp}/lake") == 0

    columns = "ingest_date", "source", "title", "scraped_at"
    compacted_df = spark.read.parquet(f"{lake.compacted_news}/records").select(
        "file_id", *columns
    )
    bronze_df = BronzeNews(spark, lake.bronze_news).read().select("page_id", *columns)
    assert_same_rows(compacted_df, bronze_df)
    quarantined_df = spark.read.parquet(lake.quarantine_news).select(
        "file_id", "reason"
    )
    assert_same_rows(quarantined_df, [(-1, "no_title")])


def test_writes_lexicon_sketches_and_history_to_requested_paths(
    spark, odd_dir, tmp_path, tickertone
):
    feed_args = (
        "--quotes {data}/price_quotes.parquet --headlines {data}/headlines.parquet"
    )
    for step in [
        "learn-lexicon --data {data} --table {tmp}/weights",
        "sketch-titles --data {data} --table {tmp}/sketches",
        f"history {feed_args} --lake {{tmp}}/lake --scoring lexicon={{data}}/lexicon.parquet",
        "as-of --lake {tmp}/lake --day 2024-02-28 --out {tmp}/then",
    ]:
        assert tickertone(step) == 0
    assert list_data_files(tmp_path / "weights") and list_data_files(
        tmp_path / "sketches"
    )
    as_of_tables = {
        feed: [
            row
            for row in read_records(odd_dir, feed)
            if row[arrival_col] < parse_utc("2024-02-29T00:00:00")
        ]
        for feed, arrival_col in (
            ("price_quotes", "fetched_at"),
            ("headlines", "landed_at"),
        )
    }
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/then"),
        run_sql(odd_dir, GOLD_ROWS, **as_of_tables),
    )
