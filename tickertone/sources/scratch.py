"""Scratch storage and caching for intermediate results that must survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickertone.session import default_settings
from tickertone.sources.locations import Location, OwnFolder

# Let AQE coalesce the shuffle partitions of a small cached result to about one per core.
_CACHE_PARTITIONING_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}

# The ``Steps`` instances created in this thread's innermost ``temporary_steps`` context.
_temporary_chains: ContextVar[list["Steps"]] = ContextVar("temporary_chains")


def create_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _create_scratch_folder(spark, purpose).path


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame by writing it to a scratch table and reading it back.

    This truncates the lineage and gives the planner accurate size statistics for choosing between
    broadcast and shuffle joins downstream.
    """
    return Steps().store(rows)


class Steps:
    """A chain of checkpoints, such as the states of an iteration, that retains only the latest."""

    def __init__(self):
        self._folder = None
        _temporary_chains.get([]).append(self)

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` and delete the previous checkpoint, which must no longer be read."""
        folder = _create_scratch_folder(rows.sparkSession, "step")
        checkpoint_df = _write_and_read_back(
            rows, f"{folder.path}/rows", "errorifexists"
        )
        self.free()
        self._folder = folder
        return checkpoint_df

    def free(self) -> None:
        """Delete the latest checkpoint, which must no longer be read."""
        if self._folder:
            self._folder.remove()
        self._folder = None


@contextmanager
def temporary_steps() -> Iterator[None]:
    """Delete this context's checkpoints on exit. Results must be written out before then.

    A ``Steps`` instance created before entering the context keeps its latest checkpoint.
    """
    chains = []
    token = _temporary_chains.set(chains)
    try:
        yield
    finally:
        _temporary_chains.reset(token)
        for chain in chains:
            chain.free()


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back.

    Raises ``FileExistsError`` without modifying the path if it contains unrelated files.
    """
    Location(rows.sparkSession, path).require_replaceable(
        "a Parquet table", r"part-.*\.parquet"
    )
    return _write_and_read_back(rows, path, "overwrite")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost blocks are recomputed from lineage."""
    with default_settings(rows.sparkSession, _CACHE_PARTITIONING_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(rows: DataFrame, path: str, mode: str) -> DataFrame:
    rows.write.parquet(path, mode=mode)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _create_scratch_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    return Location(spark, _get_shared_root(spark)).session_folder(
        f"tickertone-{purpose}"
    )


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )
