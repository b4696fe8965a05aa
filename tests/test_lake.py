"""Tests for the lake jobs: outputs, idempotency and failure handling."""

import csv
import json
from datetime import date
from functools import partial
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.errors import ParseException
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_same_rows,
    parse_utc,
    crashing,
    list_data_files,
    make_df,
    make_headline,
    make_quote,
    make_raw_df,
    collect_rows,
    run_sql,
    write_files,
)
from tickertone.operators.daily import sort_gold
from tickertone.operators.sentiment import with_custom_sentiment
from tickertone.operators.snapshots import extract_snapshot_quotes, unpivot_assets
from tickertone.plans.inputs import lexicon_scoring
from tickertone.plans.layers import compaction, medallion
from tickertone.plans.layers.analyst import DAILY_METRICS_QUERY, query_silver
from tickertone.plans.layers.bronze import land_headlines, land_prices
from tickertone.plans.layers.charts import dashboard_charts, publish_dashboards
from tickertone.plans.layers.dashboard import asset_series, build_chart_series
from tickertone.plans.layers.gold import (
    build_gold,
    build_lake_from_flat_feeds,
    load_flat_feeds,
)
from tickertone.plans.layers.silver import (
    build_silver_market,
    build_silver_news,
    write_silver_news,
)
from tickertone.plans.layers.sql import (
    CHART_POINTS,
    GOLD_ROWS,
    SINGLE_ASSET_CHART_POINTS,
)
from tickertone.plans.quality.gold import check_gold
from tickertone.plans.quality.quarantine import find_headline_errors
from tickertone.sources.bronze import read_price_responses
from tickertone.sources.lake import (
    Gold,
    Lake,
    SilverMarket,
    read_gold_csv,
    write_gold_csv,
)
from tickertone.sources.tables import read_table, read_tables

NOON = parse_utc("2024-01-01T12:00:00")


@pytest.fixture(scope="module")
def full_lake(spark, odd_dir):
    return build_lake_from_flat_feeds(spark, odd_dir)


@pytest.fixture
def feeds(spark, odd_dir):
    return read_tables(spark, odd_dir, "price_snapshots", "news_pages")


@pytest.mark.parametrize(
    ("land", "feed"), [(land_prices, "price_snapshots"), (land_headlines, "news_pages")]
)
def test_bronze_ingestion_is_incremental_and_idempotent(
    spark, odd_dir, tmp_path, land, feed
):
    feed_df = read_table(spark, odd_dir, feed)
    path = str(tmp_path / "bronze")
    land(feed_df.filter(feed_df[0] % 2 == 0), path)
    initial_files = list_data_files(path)
    bronze = land(feed_df, path)
    all_files = list_data_files(path)
    land(feed_df, path)

    assert initial_files.items() < all_files.items() == list_data_files(path).items()
    assert all(
        name.startswith("ingest_date=") and name.endswith(".json") for name in all_files
    )
    assert_same_rows(bronze.read(), land(feed_df, str(tmp_path / "at-once")).read())


def test_bronze_ingestion_writes_no_files_for_empty_payloads(spark, tmp_path):
    empty_snapshots = [
        {"snapshot_id": 1, "fetched_at": NOON, "body": body}
        for body in (None, " ", "{ }")
    ]
    pages = [
        {
            "page_id": 1,
            "fetched_at": NOON,
            "http_status": 200,
            "html": "<h3>Videos</h3>",
        }
    ]
    land_prices(
        make_raw_df(spark, "price_snapshots", empty_snapshots), str(tmp_path / "market")
    )
    land_headlines(make_raw_df(spark, "news_pages", pages), str(tmp_path / "news"))
    assert not any(path.is_file() for path in tmp_path.rglob("*"))


def test_silver_market_reads_raw_json_files_and_ingested_responses(spark, lake):
    def make_response(usd, coin_id="alpha"):
        return {coin_id: {"usd": usd, "last_updated_at": int(NOON.timestamp())}}

    files = {
        "2024-01-01/market_data_235959.json": make_response(1),
        "2024-01-02/market_data_000001.json": make_response(2),
        # Intentionally truncated JSON.
        "2024-01-02/market_data_090000.json": '{"alpha": {"usd": 3',
    }
    write_files(lake.bronze_market, files)
    snapshots = [
        {
            "snapshot_id": 1,
            "fetched_at": NOON,
            "body": json.dumps(make_response(4, "a.b")),
        }
    ]
    land_prices(make_raw_df(spark, "price_snapshots", snapshots), lake.bronze_market)

    silver_df = build_silver_market(
        spark, lake.bronze_market, lake.silver_market
    ).read()
    assert_same_rows(
        silver_df.dropna(subset="processed_at").select(
            "coin_id", "price_usd", "timestamp"
        ),
        [("alpha", 2.0, NOON), ("a.b", 4.0, NOON)],
    )


def test_silver_news_reads_json_array_files(spark, lake, scoring):
    records = [
        make_headline("Süß and good", "2024-01-01T12:00:00"),
        {"scraped_at": "n/a", "rank": 2},
    ]
    files = {
        f"2024-01-01/headlines_12000{n}.json": body
        for n, body in enumerate([records, "[{"])
    }
    write_files(lake.bronze_news, {**files, "2024-01-02/renamed.json": records})
    silver_df = build_silver_news(
        spark, lake.bronze_news, scoring, lake.silver_news
    ).read()
    assert_same_rows(
        silver_df.select("title", "timestamp", "sentiment_score"),
        [("Süß and good", NOON, 0.5), (None, None, 0.0)],
    )


def test_unpivot_assets_matches_quotes_parsed_from_raw_json(spark, tmp_path):
    first = {
        "a.b": {"usd": 1, "last_updated_at": 60},
        "c`d": {"usd": 2.5},
        "_meta": {"usd": 9},
    }
    second = {
        "a.b": {"usd": "n/a", "last_updated_at": 120},
        "status": {"code": 1},
        "note": "x",
    }
    write_files(
        tmp_path,
        {"2024-01-01/a_000000.json": first, "2024-01-01/a_000001.json": second},
    )
    wide_df = spark.read.json(f"{tmp_path}/*/*.json", multiLine=True)
    quotes_df = unpivot_assets(wide_df)
    parsed_df = extract_snapshot_quotes(read_price_responses(spark, str(tmp_path)))
    assert_same_rows(quotes_df, parsed_df.select(*quotes_df.columns))
    assert (quotes_df.count(), unpivot_assets(wide_df, keep_absent=True).count()) == (
        3,
        6,
    )


def test_empty_bronze_warns_and_missing_bronze_fails(
    spark, lake, scoring, tmp_path, caplog
):
    builders = [
        partial(build_silver_market, spark, silver_path=lake.silver_market),
        partial(
            build_silver_news, spark, scoring=scoring, silver_path=lake.silver_news
        ),
    ]
    for build in builders:
        with pytest.raises(FileNotFoundError, match="Bronze not found"):
            build(str(tmp_path / "missing"))
        assert build(str(tmp_path)).read().isEmpty()
    assert "holds no quotes" in caplog.text and "holds no headlines" in caplog.text


def test_silver_news_supports_custom_python_scorer(spark, lake):
    headlines_df = make_raw_df(
        spark, "headlines", [make_headline("four", None), make_headline(None, None)]
    )
    scoring = partial(with_custom_sentiment, scorer=lambda title: 1 / len(title))
    silver_df = write_silver_news(headlines_df, scoring, lake.silver_news).read()
    assert_same_rows(
        silver_df.select("title", "sentiment_score"), [("four", 0.25), (None, 0.0)]
    )


def test_gold_csv_export_has_header_and_sorted_rows(spark, odd_dir, full_lake):
    expected = run_sql(odd_dir, GOLD_ROWS)
    assert_same_rows(read_gold_csv(spark, full_lake.gold_csv), expected)
    keys = []
    for name in sorted(list_data_files(full_lake.gold_csv)):
        with open(f"{full_lake.gold_csv}/{name}", newline="") as part_file:
            keys += [
                (row["calc_date"], row["coin_id"]) for row in csv.DictReader(part_file)
            ]
    assert keys == [
        (str(day or ""), coin_id) for day, coin_id, *_ in collect_rows(expected)
    ]


def test_daily_metrics_query_matches_sorted_gold(spark, full_lake):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    gold_df = sort_gold(build_gold(spark, full_lake).read())
    query_df = query_silver(spark, full_lake, f"{DAILY_METRICS_QUERY};")
    assert query_df.dtypes == gold_df.dtypes and collect_rows(query_df) == collect_rows(
        gold_df
    )


def test_query_silver_rejects_writes_and_missing_tables(spark, full_lake, lake):
    with pytest.raises(ParseException):
        query_silver(
            spark, full_lake, "INSERT INTO silver_news SELECT * FROM silver_news"
        )
    with pytest.raises(FileNotFoundError, match="Silver market"):
        query_silver(spark, lake, "SELECT 1")


def test_gold_builds_from_unpartitioned_silver(spark, odd_dir, full_lake, lake):
    for layer in ("silver_market", "silver_news"):
        silver_df = spark.read.parquet(getattr(full_lake, layer))
        silver_df.drop("calc_date", "fetched_at", "fetch_id").write.parquet(
            getattr(lake, layer)
        )
    assert_same_rows(build_gold(spark, lake).read(), run_sql(odd_dir, GOLD_ROWS))


def test_missing_silver_fails_without_modifying_gold(spark, full_lake, tmp_path):
    files_before = list_data_files(full_lake.gold), list_data_files(full_lake.gold_csv)
    with pytest.raises(FileNotFoundError, match="Silver news"):
        build_gold(spark, Lake(**vars(full_lake) | {"silver_news": str(tmp_path)}))
    assert (
        all(files_before)
        and (list_data_files(full_lake.gold), list_data_files(full_lake.gold_csv))
        == files_before
    )


def test_check_gold_rejects_schema_mismatch(spark, full_lake, lake, tmp_path):
    gold_df = Gold(spark, full_lake.gold).read()
    Gold(spark, lake.gold).replace(gold_df.withColumn("news_count", lit("many")))
    with pytest.raises(ValueError, match="news_count"):
        check_gold(spark, lake.gold, str(tmp_path / "report"))
    assert not (tmp_path / "report").exists()


def test_check_gold_handles_all_null_dates(spark, lake, scoring, tmp_path):
    quotes_df = make_raw_df(
        spark, "price_quotes", [make_quote(1, None, 1.0, "2024-01-01T12:00:00")]
    )
    load_flat_feeds(lake, quotes_df, make_raw_df(spark, "headlines", []), scoring)
    issues_df = check_gold(spark, lake.gold, str(tmp_path / "report"))
    assert_same_rows(
        issues_df, [(None, "alpha", "no_date"), (None, "alpha", "no_volume")]
    )


def test_asset_series_reads_single_shard_in_date_order(spark, odd_dir, full_lake, lake):
    series_table = build_chart_series(spark, full_lake.gold_csv, lake.chart_series)
    assert series_table.series("ALPH%").isEmpty()
    shard_prefix = (
        f"shard={series_table.read().filter("coin_id = 'ALPHA'").first().shard}/"
    )
    other_shard_files = [
        name
        for name in list_data_files(series_table.path)
        if not name.startswith(shard_prefix)
    ]
    for name in other_shard_files:
        Path(series_table.path, name).write_text(
            "Spoilt on purpose, so that reading it would fail."
        )
    expected = run_sql(
        odd_dir, f"FROM ({CHART_POINTS}) WHERE coin_id = 'ALPHA' ORDER BY calc_date"
    )
    assert other_shard_files and collect_rows(
        series_table.series("ALPHA")
    ) == collect_rows(expected)


def test_asset_series_matches_reference_sql_on_sample_data(spark, sample_dir):
    series_df = asset_series(spark, sample_dir)
    expected = run_sql(sample_dir, SINGLE_ASSET_CHART_POINTS)
    assert (
        series_df.columns == expected.column_names
        and collect_rows(series_df) == collect_rows(expected) != []
    )


def test_chart_series_and_dashboards_require_gold_csv(spark, lake):
    with pytest.raises(FileNotFoundError, match="CSV copy"):
        build_chart_series(spark, lake.gold_csv, lake.chart_series)
    with pytest.raises(FileNotFoundError, match="CSV copy"):
        publish_dashboards(spark, lake)
    assert not Path(lake.chart_series).exists() and not Path(lake.dashboards).exists()


def test_republishing_keeps_one_chart_per_asset_with_all_price_labels(
    spark, odd_dir, full_lake
):
    publish_dashboards(spark, full_lake)
    charts = collect_rows(publish_dashboards(spark, full_lake).read())
    assets = {coin_id for _, coin_id, *_ in collect_rows(run_sql(odd_dir, GOLD_ROWS))}
    assert sorted(row[0] for row in charts) == sorted(assets)
    points = run_sql(odd_dir, f"FROM ({CHART_POINTS}) ORDER BY calc_date").to_pylist()
    for coin_id, _, filename, point_count, label_count, svg, _ in charts:
        asset_points = [point for point in points if point["coin_id"] == coin_id]
        texts = [
            element.text for element in ElementTree.fromstring(svg).findall("{*}text")
        ]
        labels = [
            point["price_label"]
            for point in asset_points
            if point["price_usd"] is not None
        ]
        assert [text for text in texts if text.startswith("$")] == labels
        assert {"Price (USD)", *(point["date_label"] for point in asset_points)} <= set(
            texts
        )
        assert (point_count, label_count) == (len(asset_points), len(labels))
        assert filename == f"{coin_id}_trend_dashboard.svg"
    assert min(row[3] for row in charts) == 0 and max(row[4] for row in charts) > 16


def test_charts_render_all_points_to_scale(spark, odd_dir):
    points = run_sql(odd_dir, f"FROM ({CHART_POINTS}) ORDER BY calc_date").to_pylist()
    charts = collect_rows(dashboard_charts(spark, odd_dir))
    assert sorted(row[0] for row in charts) == sorted(
        {point["coin_id"] for point in points}
    )
    for coin_id, title, point_count, svg in charts:
        asset_points = [point for point in points if point["coin_id"] == coin_id]
        svg_root = ElementTree.fromstring(svg)
        bars, markers = svg_root.findall("{*}rect"), svg_root.findall("{*}circle")
        assert title.replace("\n", " ") in svg_root.itertext() and point_count == len(
            asset_points
        )
        assert [bar.get("fill") for bar in bars] == [
            point["bar_color"] for point in asset_points
        ]
        assert [float(bar.get("height")) / 150 for bar in bars] == pytest.approx(
            [abs(point["sentiment_index"]) for point in asset_points], abs=1e-3
        )
        prices = [
            point["price_usd"]
            for point in asset_points
            if point["price_usd"] is not None
        ]
        heights = [-float(marker.get("cy")) for marker in markers]
        heights_by_price = [
            height for _, height in sorted(zip(prices, heights, strict=True))
        ]
        assert heights_by_price == sorted(heights)
        line_points = svg_root.find("{*}polyline").get("points").split()
        assert line_points == [
            f"{marker.get('cx')},{marker.get('cy')}" for marker in markers
        ]


def test_compaction_reports_malformed_files_and_detects_record_loss(
    spark, tmp_path, monkeypatch
):
    # The last body is intentionally truncated.
    bodies = ['[{"title": "a"}, {}]', "[]", '[{"title": "b"}]', '[{"title"']
    rows = [
        {"file_id": n, "landed_at": NOON, "body": body} for n, body in enumerate(bodies)
    ]
    files_df = make_raw_df(spark, "headline_files", rows)
    compacted = compaction.compact_news(files_df, str(tmp_path))
    assert len(list_data_files(compacted.path)) == 1
    manifest_df = spark.read.parquet(str(tmp_path / "manifest")).select(
        "file_id", "records"
    )
    assert_same_rows(manifest_df, [(0, 2), (1, 0), (2, 1), (3, None)])

    original_file_records = compaction.file_records
    monkeypatch.setattr(
        compaction, "file_records", lambda df: original_file_records(df).limit(2)
    )
    with pytest.raises(RuntimeError, match="read 3 records but wrote 2"):
        compaction.compact_news(files_df, str(tmp_path))


def test_pipeline_stops_and_reports_failed_phase(spark, lake, feeds, scoring, tmp_path):
    initial_feeds = [
        feed_df.filter(col("fetched_at") < parse_utc("2024-03-01T00:00:00"))
        for feed_df in feeds
    ]
    initial_gold_rows = collect_rows(
        medallion.run_chain(lake, *initial_feeds, scoring).read()
    )
    downstream_files = list_data_files(lake.silver_news), list_data_files(lake.gold_csv)

    with pytest.raises(
        medallion.PhaseFailed, match="'Silver news' failed: The lexicon not found"
    ):
        medallion.run_chain(lake, *feeds, lexicon_scoring(str(tmp_path / "missing")))
    assert SilverMarket(spark, lake.silver_market).holds({date(2024, 3, 2)})
    assert (
        list_data_files(lake.silver_news),
        list_data_files(lake.gold_csv),
    ) == downstream_files
    assert_same_rows(Gold(spark, lake.gold).read(), initial_gold_rows)


def test_first_phase_failure_skips_remaining_phases(lake, feeds, scoring):
    with crashing(medallion, "land_prices"):
        medallion.run_chain(lake, *feeds, scoring)
    assert not Path(lake.bronze_news).exists()


def test_restarted_pipeline_matches_uninterrupted_row_counts(
    spark, odd_dir, lake, feeds, scoring
):
    medallion.run_chain(lake, *feeds, scoring)
    expected_counts = collect_rows(medallion.count_lake_rows(spark, lake))
    assert len({layer for layer, *_ in expected_counts}) == 6
    assert_same_rows(medallion.medallion_restart(spark, odd_dir), expected_counts)


def test_bronze_ingestion_handles_overlong_character_references(spark, lake):
    # The numeric character references are intentionally overlong.
    html = f"<h3>Long enough to land &#{'9' * 5_000}; &#{'0' * 5_000}65;</h3>"
    page = {"page_id": 1, "fetched_at": NOON, "http_status": 200, "html": html}
    bronze = land_headlines(make_raw_df(spark, "news_pages", [page]), lake.bronze_news)
    assert_same_rows(bronze.read().select("title"), [("Long enough to land \ufffd A",)])


def test_timestamp_validation_accepts_any_fractional_second_precision(spark):
    timestamps = [
        f"2024-01-01T12:00:00{suffix}"
        for suffix in (".123456789", ".5", "", ".", ".1.2")
    ]
    body = json.dumps(
        [
            make_headline("Long enough for a headline", timestamp)
            for timestamp in timestamps
        ]
    )
    errors_df = find_headline_errors(
        make_raw_df(spark, "headline_files", [{"file_id": 1, "body": body}])
    )
    assert_same_rows(
        errors_df.select("record_no", "reason"), [(4, "bad_time"), (5, "bad_time")]
    )


def test_overwrite_refuses_to_delete_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    empty_df = make_df(spark, Gold.schema, [])
    notes_path.write_text("keep me")
    with pytest.raises(FileExistsError):
        Gold(spark, str(tmp_path)).replace(empty_df)
    with pytest.raises(FileExistsError):
        write_gold_csv(empty_df, str(tmp_path))
    assert notes_path.read_text() == "keep me"
