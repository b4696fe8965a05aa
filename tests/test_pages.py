"""Test the HTML page jobs against Python's built-in HTML parser."""

import random
from collections import Counter, defaultdict

from tests.brute_force import (
    extract_long_headings,
    extract_page_headlines,
    read_deduplicated_records,
    was_downloaded,
)
from tests.odd_tables import EDGE_CASE_HEADINGS
from tests.support import (
    assert_same_rows,
    assert_same_table,
    make_df,
    read_records,
    parametrize_jobs,
    run_sql,
)
from tickertone.operators.headlines import extract_page_headings
from tickertone.plans.layers.bronze import bronze_news_landing
from tickertone.plans.layers.medallion import medallion_end_to_end
from tickertone.plans.layers.sql import GOLD_ROWS, SILVER_QUOTES
from tickertone.plans.news.headings import heading_text_extract
from tickertone.plans.quality.scrapes import scrape_health
from tickertone.streaming.layers import stream_medallion


def format_iso(timestamp):
    return timestamp.replace(tzinfo=None).isoformat()


@parametrize_jobs(bronze_news_landing)
def test_bronze_headline_ingestion(result, data_dir):
    expected = [
        (
            page["page_id"],
            position,
            page["source"],
            title,
            format_iso(fetched_at),
            fetched_at.date(),
        )
        for page, position, title in extract_page_headlines(data_dir)
        for fetched_at in [page["fetched_at"]]
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(heading_text_extract)
def test_heading_text_extraction(result, data_dir):
    expected = [
        (page["page_id"], position, page["url"], title)
        for page in read_records(data_dir, "pages")
        for position, title in extract_long_headings(
            "h1", page["html"], keep_spaces=True
        )
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(scrape_health)
def test_scrape_health(result, data_dir):
    counts_by_page = Counter(
        page["page_id"] for page, _, _ in extract_page_headlines(data_dir)
    )
    counts_by_source_day = defaultdict(list)
    for page in read_deduplicated_records(data_dir, "news_pages"):
        headline_count = (
            counts_by_page[page["page_id"]] if was_downloaded(page) else None
        )
        counts_by_source_day[page["source"], page["fetched_at"].date()].append(
            headline_count
        )
    expected = [
        (
            *key,
            len(counts),
            counts.count(None),
            counts.count(0),
            sum(filter(None, counts)),
        )
        for key, counts in counts_by_source_day.items()
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(medallion_end_to_end, stream_medallion)
def test_pipeline_builds_gold_from_raw_responses_and_pages(result, data_dir):
    headlines = [
        {"title": title, "scraped_at": format_iso(page["fetched_at"])}
        for page, _, title in extract_page_headlines(data_dir)
    ]
    quotes = [
        {
            "coin_id": quote["coin_id"],
            "usd": quote["price_usd"],
            "usd_24h_vol": quote["volume_24h"],
            "last_updated_at": quote["seconds"],
        }
        for quote in run_sql(
            data_dir,
            f"SELECT *, epoch(timestamp)::BIGINT AS seconds FROM ({SILVER_QUOTES})",
        ).to_pylist()
    ]
    expected = run_sql(data_dir, GOLD_ROWS, price_quotes=quotes, headlines=headlines)
    assert_same_table(result, expected)


def test_extracts_headings_from_random_markup_in_both_whitespace_modes(spark):
    # Build synthetic pages by concatenating the fragments most likely to be parsed incorrectly.
    rng = random.Random(3)
    fragments = [
        "Shares ",
        " fall",
        "\xa0",
        "<b>",
        "</b>",
        "<br/>",
        "<!-- x -->",
        "&amp;lt;",
        "&#32;",
    ]
    fragments += [
        "<i title='>'>",
        "<style>p{}</style>",
        "1 < 2",
        "\n",
        "&euro;",
        "AT&T ",
    ]

    def make_heading():
        return f"<h3>{''.join(rng.choices(fragments, k=9))}</h3>"

    pages = [
        (page_id, make_heading() + rng.choice(EDGE_CASE_HEADINGS) + make_heading())
        for page_id in range(300)
    ]
    for keep_spaces in (True, False):
        headings_df = extract_page_headings(
            make_df(spark, "id int, html string", pages), "h3", keep_spaces
        )
        expected = [
            (page_id, *heading)
            for page_id, html in pages
            for heading in extract_long_headings("h3", html, keep_spaces)
        ]
        assert_same_rows(headings_df, expected)


def test_parses_multi_megabyte_page_without_truncation(spark):
    long_heading = "<b>word</b> " * 50_000
    html = f"<h3>{long_heading}</h3>{'<p class=a>text</p>' * 100_000}<h3>The very last heading"
    headings_df = extract_page_headings(make_df(spark, "html string", [(html,)]), "h3")
    assert_same_rows(
        headings_df, [(1, " ".join(["word"] * 50_000)), (2, "The very last heading")]
    )
