"""Tests for streaming jobs with out-of-order rows, crashes and replayed batches."""

import random

import pyarrow.parquet as pq
import pytest

from tests.brute_force import compute_price_alerts
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tickertone.plans.layers.medallion import medallion_end_to_end, run_chain
from tickertone.plans.layers.sql import (
    GOLD_ROWS,
    LANDED_RESPONSES,
    SILVER_HEADLINES,
    SILVER_QUOTES,
)
from tickertone.plans.sql import FETCHES_CTE, RECORDS_CTE, parse_timestamp_sql
from tickertone.sources.tables import read_table
from tickertone.streaming import alerts, layers


@pytest.fixture
def new(spark, tmp_path):
    return lambda table_cls: table_cls(spark, str(tmp_path / table_cls.__name__))


def assert_table_matches(table, expected):
    assert_same_rows(table.read().select(*expected.column_names), expected)


def expected_alerts(data_dir):
    fetches_sql = f"""WITH {FETCHES_CTE} SELECT coin_id, timestamp, price_usd FROM fetches
                  WHERE timestamp IS NOT NULL AND price_usd > 0 ORDER BY fetched_at, fetch_id"""
    price_alerts = compute_price_alerts(collect_rows(run_sql(data_dir, fetches_sql)))
    assert price_alerts
    return price_alerts


def test_replayed_alerts_match_reference(spark, sample_dir):
    assert_same_rows(
        alerts.stream_price_alerts(spark, sample_dir), expected_alerts(sample_dir)
    )


def test_replayed_news_retains_source_from_matching_input_record(spark, sample_dir):
    news_df = layers.stream_silver_news(spark, sample_dir)
    assert_same_rows(
        news_df.drop("source"), run_sql(sample_dir, SILVER_HEADLINES).drop("source")
    )
    records_sql = f"WITH {RECORDS_CTE} SELECT title, {parse_timestamp_sql('scraped_at')}, source FROM records"
    assert set(collect_rows(news_df.drop("sentiment_score"))) <= set(
        collect_rows(run_sql(sample_dir, records_sql))
    )
