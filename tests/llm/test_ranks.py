"""Tests for bin assignment when the data is heavily skewed towards one ID."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.llm.corpus import uses_python_worker
from tests.support import assert_same_rows, collect_rows
from tickertone.llm import ranks
from tickertone.llm.packing import pack_chunks
from tickertone.llm.sharding import assign_shards
from tickertone.session import default_settings

NUM_ROWS = 6_000


@pytest.fixture(params=[7, None])
def crowd(request, spark, monkeypatch):
    """Return numbered, equal-length chunks where two thirds share a hot or null ``doc_id``."""
    monkeypatch.setattr(ranks, "_ROWS_PER_SLICE", 50)
    doc_id = when(col("id") % 3 == 0, col("id")).otherwise(lit(request.param))
    return spark.range(NUM_ROWS).withColumns(
        {"doc_id": doc_id, "piece": lit(0), "length": lit(5)}
    )


def max_partition_size(df):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with default_settings(df.sparkSession, no_coalesce_conf):
        partition_ids = [
            pid for *_, pid in collect_rows(df.withColumn("task", spark_partition_id()))
        ]
    return max(map(partition_ids.count, set(partition_ids)))


def test_packing_spreads_hot_key_across_partitions_without_gaps(crowd):
    packed_df = pack_chunks(crowd, 10)
    expected_slots = [
        (sequence, offset) for sequence in range(NUM_ROWS // 2) for offset in (0, 5)
    ]
    assert_same_rows(packed_df.select("sequence_id", "offset"), expected_slots)
    assert_same_rows(packed_df.select(crowd.columns), crowd)
    assert max_partition_size(packed_df) < NUM_ROWS / 3


def test_sharding_spreads_hot_key_across_partitions_without_gaps(crowd):
    sharded_df = assign_shards(crowd, 8)
    expected_slots = [
        (shard, slot) for shard in range(8) for slot in range(NUM_ROWS // 8)
    ]
    assert_same_rows(sharded_df.select("shard", "slot"), expected_slots)
    assert_same_rows(sharded_df.select(crowd.columns), crowd)
    assert max_partition_size(sharded_df) < NUM_ROWS / 3
    assert not uses_python_worker(sharded_df)


def test_bin_assignment_for_duplicate_ids_ignores_input_order(spark):
    columns = ["0 AS group", "1 AS identity", "id AS payload", "id AS serial"]
    plan = [
        ranks.BinAssignment(
            group=0, first_rank=0, rows=100, first_bin=0, per_bin=1, load=0
        )
    ]
    ascending_df, descending_df = (
        ranks.assign_bins(df.selectExpr(*columns), plan)
        for df in (spark.range(100), spark.range(99, -1, -1))
    )
    assert_same_rows(descending_df, ascending_df)
