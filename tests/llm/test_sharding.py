import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, when, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    uses_python_worker,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows
from tickertone.llm.jobs import ring_sharding
from tickertone.llm.sharding import (
    assign_shards,
    build_ring,
    compute_shard_capacities,
    write_shards,
)


def ids(spark, count):
    return spark.range(count).toDF("doc_id")


def get_shard_sizes(sharded_df):
    sizes = Counter()
    for shard, slot in sorted(collect_rows(sharded_df.select("shard", "slot"))):
        assert slot == sizes[shard]
        sizes[shard] += 1
    return sorted(sizes.values())


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_shard_assignment_matches_sequential_insertion(spark, slack):
    keys_df = ids(spark, 1_003)
    ring = build_ring(5, 3)
    hashed_df = keys_df.select(
        "doc_id",
        shiftrightunsigned(xxhash64("doc_id"), 2),
        xxhash64(lit("rank"), "doc_id"),
    )
    insertion_order = sorted(
        (ring[node].replica, ring[node].shard, rank_hash, doc_id, node)
        for doc_id, position, rank_hash in collect_rows(hashed_df)
        for node in [bisect_left(ring, (position,)) % len(ring)]
    )
    capacities = compute_shard_capacities(1_003, 5, slack)
    loads = Counter()
    expected = []
    for *_, doc_id, node in insertion_order:
        shard = next(
            n.shard for n in ring[node:] + ring if loads[n.shard] < capacities[n.shard]
        )
        expected.append((doc_id, shard, loads[shard]))
        loads[shard] += 1
    sharded_df = assign_shards(keys_df, 5, replicas=3, slack=slack)
    assert_same_rows(sharded_df, expected)
    assert not uses_python_worker(sharded_df)


def test_adding_shards_or_rows_reassigns_few_rows(spark):
    baseline, more_shards, more_rows = (
        dict(collect_rows(assign_shards(ids(spark, num_rows), num_shards).drop("slot")))
        for num_rows, num_shards in ((20_000, 8), (20_000, 9), (21_000, 8))
    )
    # Adding a ninth shard must move 1/9 of the rows. Modulo hashing would move 8/9.
    assert sum(
        more_shards[key] != shard for key, shard in baseline.items()
    ) < 0.17 * len(baseline)
    assert sum(more_rows[key] != shard for key, shard in baseline.items()) < 0.02 * len(
        baseline
    )


def test_hot_and_null_keys_overflow_to_keep_shards_balanced(spark):
    source = when(col("doc_id") % 3 == 0, -1).when(
        col("doc_id") % 3 == 1, col("doc_id")
    )
    sharded_df = assign_shards(
        ids(spark, 1_001).withColumn("source", source), 8, key="source"
    )
    assert get_shard_sizes(sharded_df) == [125] * 7 + [126]


def test_preserves_edge_case_rows_with_more_shards_than_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))
    sharded_df = assign_shards(docs_df, 30)
    assert get_shard_sizes(sharded_df) == [1] * len(EDGE_CASE_DOCUMENTS)
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df.drop("shard", "slot"))


def test_output_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(ids(spark, 500), 2), str(tmp_path / "shards"), rows_per_file=100
    )
    file_slots = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("*/*=1/*.parquet")
    ]
    assert sorted(file_slots) == [
        list(range(start, min(start + 100, 250))) for start in (0, 100, 200)
    ]


def test_sharding_job_measures_text_size_in_bytes(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=[(1, None), (2, ""), (3, "é😀")])
    crc32 = zlib.crc32("é😀".encode())
    assert_same_rows(
        ring_sharding(spark, corpus_dir).drop("shard"),
        [
            (1, 1, 0, "rows", 0, None),
            (2, 1, 0, "rows", 0, None),
            (3, 7, crc32, "rows", 0, None),
        ],
    )
