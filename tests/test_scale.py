"""Tests for the query plan properties that keep jobs performant on a cluster."""

import re
from contextlib import ExitStack, suppress
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    spark_partition_id,
    sqrt,
    timestamp_seconds,
    when,
)

from tests.support import (
    assert_same_table,
    list_data_files,
    to_epoch_seconds,
    run_sql,
    session_with_cache_dir,
)
from tickertone.operators import sizing
from tickertone.operators.joins import null_safe_join
from tickertone.operators.moves import detect_price_moves
from tickertone.operators.quotes import parse_quotes
from tickertone.plans.layers import previews
from tickertone.plans.layers.silver import write_silver_quotes
from tickertone.plans.market.daily import daily_candles
from tickertone.plans.models.lexicons import propagate_polarities
from tickertone.plans.news import headings, mentions, scores
from tickertone.plans.news.sql import MENTIONS, MODIFIED_SCORES
from tickertone.plans.quality.prices import reconcile_24h_changes
from tickertone.session import default_settings
from tickertone.sources.scratch import (
    Steps,
    materialise,
    create_scratch_path,
    overwrite_table,
    temporary_steps,
)
from tickertone.sources.tables import create_empty_df, read_tables
from tickertone.streaming.alerts import Anchors

# Lower Spark's partition split thresholds so that small inputs behave like large ones.
SCALED_DOWN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_quotes(spark):
    """Generate a month of skewed quotes: a third for one asset and another third on one day."""
    row_id = col("id")
    offset_seconds = when(row_id % 3 == 1, row_id % 86_400).otherwise(row_id * 10)
    return spark.range(0, 270_000, numPartitions=16).select(
        row_id.alias("quote_id"),
        when(row_id % 3 == 0, "hot")
        .otherwise((row_id % 997).cast("string"))
        .alias("coin_id"),
        *[
            sqrt(row_id + 1).alias(f"usd{suffix}")
            for suffix in ("", "_market_cap", "_24h_vol")
        ],
        lit(0.0).alias("usd_24h_change"),
        (to_epoch_seconds("2024-01-01T00:00:00") + offset_seconds).alias(
            "last_updated_at"
        ),
        timestamp_seconds(row_id).alias("fetched_at"),
    )


def count_operators(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}", plan, re.MULTILINE))


def max_partition_share(df):
    sizes = (
        df.groupBy(spark_partition_id()).agg(F.count("*"), F.max(F.hash("*"))).collect()
    )
    return max(size for _, size, _ in sizes) / sum(size for _, size, _ in sizes)


def test_scans_prune_columns_and_push_down_filters(spark, odd_dir, plan_of):
    plan = plan_of(daily_candles(spark, odd_dir))
    assert "usd_market_cap" not in plan and "usd_24h_change" not in plan
    assert "PushedFilters: [IsNotNull(last_updated_at)" in plan


def test_quotes_are_deduplicated_before_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(previews.dedup_quotes(spark, odd_dir))
    assert re.search(r"row_number\(\), 1, Partial\s+\(\d+\) Exchange", plan)


def test_flattening_assets_scans_and_parses_once(spark, odd_dir, plan_of):
    plan = plan_of(previews.flatten_map(spark, odd_dir))
    assert count_operators(plan, "Scan") == plan.count("parseJson") == 1


def test_scoring_adds_no_shuffle_or_python_udf(spark, odd_dir, plan_of):
    for job in (scores.sentiment_with_modifiers, scores.sentiment_full_analyser):
        plan = plan_of(job(spark, odd_dir))
        assert count_operators(plan, "Exchange") == 1 and "EvalPython" not in plan


def test_heading_udf_runs_once_without_page_html(spark, odd_dir, plan_of):
    plan = plan_of(headings.heading_text_extract(spark, odd_dir))
    (udf_node,) = re.findall(r"^\(\d+\) ArrowEvalPython\nInput .*", plan, re.MULTILINE)
    assert "html" not in udf_node


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (scores.sentiment_with_modifiers, MODIFIED_SCORES),
        (mentions.asset_mentions, MENTIONS),
    ],
    ids=["lexicon", "assets"],
)
def test_lookup_over_broadcast_limit_uses_shuffle_join(
    spark, odd_dir, plan_of, monkeypatch, report, sql
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    with default_settings(spark, SCALED_DOWN_CONF):
        result_df = report(spark, odd_dir)
        assert "Broadcast" not in plan_of(result_df)
        assert_same_table(result_df, run_sql(odd_dir, sql))


def test_skewed_asset_lookups_are_spread_across_partitions(spark, hot_quotes):
    with default_settings(spark, SCALED_DOWN_CONF):
        assert (
            max_partition_share(reconcile_24h_changes(parse_quotes(hot_quotes))) < 0.2
        )


def test_join_with_own_aggregate_splits_skewed_key(spark, hot_quotes):
    with default_settings(spark, SCALED_DOWN_CONF):
        joined_df = null_safe_join(
            hot_quotes, hot_quotes.groupBy("coin_id").count(), ["coin_id"]
        )
        assert max_partition_share(joined_df) < 0.2


def test_file_count_scales_with_date_partition_size(spark, hot_quotes, lake):
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    ):
        silver = write_silver_quotes(parse_quotes(hot_quotes), lake.silver_market)
    assert len(list_data_files(f"{silver.path}/calc_date={date(2024, 1, 1)}")) > 2
    assert len(list_data_files(f"{silver.path}/calc_date={date(2024, 2, 1)}")) <= 2


def test_intermediate_results_are_written_to_shared_directory(spark, tmp_path):
    files = materialise(session_with_cache_dir(spark, tmp_path).range(3)).inputFiles()
    assert files and all(file.startswith(tmp_path.as_uri()) for file in files)


def test_iterative_job_retains_only_final_step(spark, odd_dir, tmp_path):
    headlines, lexicon = read_tables(
        session_with_cache_dir(spark, tmp_path), odd_dir, "headlines", "lexicon"
    )
    assert not propagate_polarities(headlines, lexicon, passes=4).isEmpty()
    assert len(list(tmp_path.iterdir())) == 1


def test_overwrite_table_replaces_tables_but_not_other_files(spark, tmp_path):
    for count in (3, 2):
        assert overwrite_table(spark.range(count), str(tmp_path)).count() == count
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            overwrite_table(spark.range(1), str(path))
    assert notes_path.read_text() == "keep"


@pytest.mark.parametrize("fails", [False, True])
def test_temporary_steps_cleans_up_only_its_own_scope(spark, tmp_path, fails):
    existing_df = materialise(session_with_cache_dir(spark, tmp_path).range(3))
    result_steps = Steps()
    with suppress(InterruptedError), temporary_steps():
        with temporary_steps():
            result_df = result_steps.store(materialise(existing_df))
        materialise(result_df)
        if fails:
            raise InterruptedError
    assert len(list(tmp_path.iterdir())) == 2
    assert existing_df.count() == result_df.count() == 3


def test_default_settings_apply_until_last_overlapping_context_exits(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with ExitStack() as stack:
        with default_settings(spark, {key: "1m"}):
            stack.enter_context(default_settings(spark, {key: "1m"}))
        assert spark.conf.get(key, None) == "1m"
    assert spark.conf.get(key, None) is None


def test_alerts_shuffle_all_quotes_only_once(spark, hot_quotes, plan_of):
    plan = plan_of(
        detect_price_moves(
            parse_quotes(hot_quotes), create_empty_df(spark, Anchors.schema), 0.1
        )
    )
    operators = re.findall(r"^\(\d+\) (Exchange|MapInPandas)", plan, re.MULTILINE)
    assert operators == ["Exchange", "MapInPandas"] * 2


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")
