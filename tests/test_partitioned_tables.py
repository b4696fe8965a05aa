"""Tests for partitioned table guarantees, especially recovery after a writer crash."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import desc, raise_error

from tests.support import (
    assert_same_rows,
    crashing,
    list_data_files,
    make_df,
    count_rows_written,
)
from tickertone.sources.locations import Location
from tickertone.sources.segmented import SegmentedTable

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
STORED = [("a", 1, MONDAY), ("b", 1, MONDAY), ("c", 1, TUESDAY), (None, 1, None)]


class VersionedTable(SegmentedTable):
    title = "The versions"
    schema = "name string, version int, day date"
    keys = ("name",)
    partition = "day"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, VersionedTable.schema, values)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path / "100% of versions"))
    table.replace(rows(*STORED))
    return table


def test_missing_table_raises_on_read_but_current_is_empty(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "missing"))
    assert table.current().isEmpty()
    with pytest.raises(FileNotFoundError, match="The versions not found"):
        table.read()


def test_failed_replace_is_not_treated_as_empty_table(table, rows):
    table.options = {"compression": "lzo"}
    with pytest.raises(Exception, match="LzoCodec"):
        table.replace(rows(*STORED))
    assert not table.exists()
    table.options = {}
    table.replace(rows())
    assert table.read().isEmpty()


def test_current_reads_only_requested_partitions(table):
    pruned_df = table.current({TUESDAY, None, date(2030, 1, 1)})
    assert_same_rows(pruned_df, STORED[2:])
    assert len(pruned_df.inputFiles()) == 2
    assert table.current(set()).isEmpty()


def test_upsert_keeps_latest_version_and_preserves_other_partitions(table, rows):
    unaffected_files = list_data_files(f"{table.path}/day={TUESDAY}")
    updates_df = rows(("a", 2, MONDAY), ("b", 0, MONDAY), (None, 3, None))
    assert table.upsert(updates_df, [desc("version")]) == {MONDAY, None}
    assert_same_rows(table.read(), [("a", 2, MONDAY), *STORED[1:3], (None, 3, None)])
    assert list_data_files(f"{table.path}/day={TUESDAY}") == unaffected_files
    assert not list_data_files(f"{table.path}/_rewrites")


def test_swap_moves_rows_and_clears_source_partitions(table, rows):
    moved_rows = [("c", 2, MONDAY), (None, 2, MONDAY)]
    table.swap(table.located({TUESDAY, None}), rows(*moved_rows))
    assert_same_rows(table.read(), STORED[:2] + moved_rows)


def test_interrupted_swap_completes_on_retry(table, rows):
    replacement_rows = [STORED[0], ("b", 2, MONDAY)]
    with crashing(Location, "marked"):
        table.swap(table.located({MONDAY}), rows(*replacement_rows))
    table.swap(table.located({MONDAY}), rows(*replacement_rows))
    assert_same_rows(table.read(), replacement_rows + STORED[2:])


def test_repeated_upsert_of_hot_key_does_not_rewrite_unchanged_rows(table, rows):
    table.upsert(rows(("a", 2, MONDAY)), [desc("version")])
    files_before = list_data_files(table.path)
    table.upsert(rows(("a", 3, MONDAY), ("b", 1, MONDAY)), [desc("version")])
    assert count_rows_written(table.path, files_before) == 1
    assert_same_rows(table.read(), [("a", 3, MONDAY), *STORED[1:]])


def test_unsegmented_table_is_readable_but_rejects_upsert(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path / "plain"))
    rows(*STORED).write.parquet(table.path, partitionBy="day")
    assert_same_rows(table.read(), STORED)
    with pytest.raises(ValueError, match="rebuild it first"):
        table.upsert(rows(("a", 2, MONDAY)), [desc("version")])


def test_partition_lost_during_rewrite_is_recovered_exactly_once(table, rows):
    with crashing(VersionedTable, "replace_partitions"):
        table.upsert(rows(("a", 2, MONDAY)), [desc("version")])
    # Simulate the worst-case crash: the old partition is deleted but the new one isn't committed.
    shutil.rmtree(f"{table.path}/day={MONDAY}")

    table.upsert(rows(("d", 1, MONDAY)), [desc("version")])
    assert_same_rows(table.current(), [("a", 2, MONDAY), *STORED[1:], ("d", 1, MONDAY)])


def test_rewrite_failure_during_staging_leaves_table_unchanged(table):
    files_before = list_data_files(table.path)
    failing_df = table.read().withColumn(
        "version", raise_error("simulated crash").cast("int")
    )
    with pytest.raises(Exception, match="simulated crash"):
        table.rewrite(None, failing_df)
    assert_same_rows(table.current(), STORED)
    assert files_before.items() <= list_data_files(table.path).items()


def test_append_ignores_uncommitted_files_from_crashed_writer(table, rows):
    uncommitted_dir = Path(table.path, "_temporary/0/task_202401010000_0001_m_000000")
    shutil.copytree(f"{table.path}/day={MONDAY}", uncommitted_dir / f"day={TUESDAY}")
    table.append(rows(("d", 1, TUESDAY)))
    assert_same_rows(table.read(), [*STORED, ("d", 1, TUESDAY)])
