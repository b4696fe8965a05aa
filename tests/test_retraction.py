"""Tests for retracting headlines from a lake, using synthetic titles."""

import json
from collections import defaultdict
from datetime import date
from statistics import fmean

import pytest

from tests.brute_force import extract_page_headlines, load_polarities, score_title
from tests.support import (
    assert_same_rows,
    parse_utc,
    crashing,
    list_data_files,
    make_df,
    make_raw_df,
    collect_rows,
    run_sql,
)
from tickertone.plans.layers import retraction
from tickertone.plans.layers.medallion import advance_chain, run_chain
from tickertone.plans.layers.sql import SILVER_QUOTES
from tickertone.plans.news.sql import RECURRING_HEADINGS
from tickertone.sources.lake import Gold, SilverNews, read_gold_csv

ADVERT = "A great offer for you"
STORY = "A bad day for the market"

# Day 1 has both titles, day 2 only the advert, and day 3 a lowercase variant of the advert.
TITLES_BY_DAY = {1: [ADVERT, STORY], 2: [ADVERT], 3: [ADVERT.lower()]}
CORRECTED_ROWS = [
    (date(2024, 1, day), "alpha", float(day), None, *news_metrics)
    for day, news_metrics in {1: (-0.75, 1), 2: (0.0, 0), 3: (1.0, 1)}.items()
]


@pytest.fixture
def feeds(spark):
    responses, pages = [], []
    for day, titles in TITLES_BY_DAY.items():
        fetched_at = parse_utc(f"2024-01-0{day}T12:00:00")
        body = json.dumps(
            {"alpha": {"usd": day, "last_updated_at": int(fetched_at.timestamp())}}
        )
        responses.append({"snapshot_id": day, "fetched_at": fetched_at, "body": body})
        html = "".join(f"<h3>{title}</h3>" for title in titles)
        pages.append(
            {"page_id": day, "fetched_at": fetched_at, "http_status": 200, "html": html}
        )
    return make_raw_df(spark, "price_snapshots", responses), make_raw_df(
        spark, "news_pages", pages
    )


@pytest.fixture
def retract(spark, lake, feeds, scoring):
    run_chain(lake, *feeds, scoring)
    return lambda *titles: retraction.retract_news(
        lake, make_df(spark, "title string", zip(titles))
    )


def test_retraction_persists_across_reruns_and_preserves_other_data(
    spark, lake, feeds, scoring, retract
):
    def list_files(*paths):
        return [list_data_files(path) for path in paths]

    unaffected_paths = (
        lake.bronze_news,
        lake.silver_market,
        f"{lake.gold}/calc_date=2024-01-03",
    )
    files_before = list_files(lake.silver_news, lake.gold_csv, *unaffected_paths)
    retract()
    assert (
        list_files(lake.silver_news, lake.gold_csv, *unaffected_paths) == files_before
    )
    assert_same_rows(retract(ADVERT, ADVERT, None, "unknown").read(), CORRECTED_ROWS)
    assert_same_rows(read_gold_csv(spark, lake.gold_csv), CORRECTED_ROWS)
    assert list_files(*unaffected_paths) == files_before[2:]
    for run_pipeline in (advance_chain, run_chain):
        assert_same_rows(run_pipeline(lake, *feeds, scoring).read(), CORRECTED_ROWS)


def test_retraction_recovers_from_crash_at_each_step(spark, lake, retract):
    for crash_point in [
        (retraction.RetractedNews, "append"),
        (SilverNews, "replace_partitions"),
        (Gold, "replace_partitions"),
        (retraction, "export_gold"),
    ]:
        with crashing(*crash_point):
            retract(ADVERT)
    assert_same_rows(retract(ADVERT).read(), CORRECTED_ROWS)
    assert_same_rows(read_gold_csv(spark, lake.gold_csv), CORRECTED_ROWS)
    assert retraction.RetractedNews(spark, lake.retracted_news).read().count() == 2


def test_retraction_job_removes_adverts_from_sample_data(spark, sample_dir):
    adverts = set(run_sql(sample_dir, RECURRING_HEADINGS)["title"].to_pylist())
    titles_by_day = defaultdict(list)
    polarities = load_polarities(sample_dir)
    unique_headlines = {
        (page["fetched_at"], title)
        for page, _, title in extract_page_headlines(sample_dir)
    }
    for fetched_at, title in unique_headlines:
        titles_by_day[fetched_at.date()].append(title)
    rows = collect_rows(retraction.news_retraction(spark, sample_dir))
    for day, *_, sentiment, news_count, retracted_count in rows:
        scores = [
            score_title(title, polarities)
            for title in titles_by_day[day]
            if title not in adverts
        ]
        assert (news_count, retracted_count) == (
            len(scores),
            len(titles_by_day[day]) - len(scores),
        )
        assert sentiment == pytest.approx(fmean(scores or [0]), abs=5.1e-5)
    expected_keys = run_sql(
        sample_dir, f"SELECT DISTINCT timestamp::DATE, coin_id FROM ({SILVER_QUOTES})"
    )
    assert_same_rows([row[:2] for row in rows], expected_keys)
    assert any(retracted_count for *_, retracted_count in rows)
