"""Partitioned tables with overwrite, append and rewrite operations for retry-safe jobs."""

import random
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, ifnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tickertone.operators.joins import null_safe_anti_join
from tickertone.session import default_settings
from tickertone.sources.locations import Location
from tickertone.sources.scratch import overwrite_table
from tickertone.sources.tables import create_empty_df

# Marker files: Spark's success marker, plus two that track the progress of a rewrite.
_SUCCESS = "_SUCCESS"
_STAGED = "_STAGED"
_PUBLISHED = "_PUBLISHED"

# Staging folder for rewrites, inside the table. Readers skip it due to the leading underscore.
_REWRITES_DIR = "_rewrites"

# The placeholder that Spark uses for null values in partition folder names.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Small writes are dominated by opening one file per partition, so spread them across all cores.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}


class PartitionedTable:
    """A file-based table partitioned by one column. Supports only one writer at a time.

    Subclasses declare the layout. The partition column must have low cardinality, such as a date,
    because affected partition values are collected to the driver for partition pruning.
    """

    title: str
    schema: str
    keys: tuple[str, ...]
    partition: str
    sort_by: tuple[str, ...] = ()
    format = "parquet"
    options: dict[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._location = Location(spark, path)
        self._fields = self._stored_fields = StructType.fromDDL(self.schema)

    def partition_value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return col(self.partition)

    def exists(self) -> bool:
        """Return whether the table exists, ignoring an empty folder left by a failed write."""
        return self.holds() or (self._location / _SUCCESS).exists()

    def require(self) -> None:
        """Raise ``FileNotFoundError`` if the table does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{self.title} not found at {self.path}")

    def holds(self, partitions: Collection | None = None) -> bool:
        """Return whether any partition exists, optionally checking only ``partitions``."""
        return self._location.holds(self._folders(partitions))

    def size_of(self, partition: object) -> int:
        """Return the size of a partition in bytes."""
        return (self._location / self._folder(partition)).size()

    def partitions_of(self, df: DataFrame) -> set:
        """Collect the distinct partition values of ``df``."""
        return {
            value for (value,) in df.select(self.partition_value()).distinct().collect()
        }

    def in_partitions(self, partitions: Collection) -> Column:
        """Build a null-safe predicate that prunes a read to the given partitions."""
        column = col(self.partition)
        is_listed = column.isin(
            sorted(value for value in partitions if value is not None)
        )
        return (
            is_listed | column.isNull()
            if None in partitions
            else is_listed & column.isNotNull()
        )

    def read(self) -> DataFrame:
        """Read the full table. Raises ``FileNotFoundError`` if it does not exist.

        Also supports unpartitioned tables written by other tools.
        """
        self.require()
        df = self._load([self.path]).select(*self._fields.names)
        return df if self.holds() else self._conformed(df)

    def current(self, partitions: Collection | None = None) -> DataFrame:
        """Recover any interrupted rewrite and return the existing rows, if any, for a writer.

        Only the folders of ``partitions`` are listed, which avoids a full table listing per batch.
        """
        self.recover()
        folders = self._location.find(self._folders(partitions))
        return self._load(folders).select(*self._fields.names)

    def missing(self, df: DataFrame, partitions: Collection | None = None) -> DataFrame:
        """Return the rows of ``df`` with new keys. All rows must fall within ``partitions``."""
        return null_safe_anti_join(df, self.current(partitions), self.keys)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. Raises ``FileExistsError`` if its path has unrelated files."""
        entry_pattern = rf"{self.partition}=.*|part-.*|{_REWRITES_DIR}"
        self._location.require_replaceable("this table", entry_pattern)
        self._save(df, "overwrite", {"partitionOverwriteMode": "static"})

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must be derived from other tables."""
        self._save(df, "overwrite", {"partitionOverwriteMode": "dynamic"})

    def append(self, df: DataFrame) -> None:
        """Append rows as new files without modifying existing files."""
        # With the default attempt ID, the commit would also publish any files that a failed
        # append left in ``_temporary``, duplicating those rows.
        committer_options = {
            "mapreduce.job.application.attempt.id": random.SystemRandom().randrange(
                1, 2**31
            ),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        }
        self._save(df, "append", committer_options)

    def rewrite(
        self, partitions: Collection | None, df: DataFrame, may_empty: bool = False
    ) -> None:
        """Overwrite the given partitions (all if ``None``) with rows derived from this table.

        Spark deletes each old partition before moving the new one in, so a crash in between would
        lose data. The rows are therefore staged inside the table first, where the next writer can
        recover them. With ``may_empty``, existing partitions that receive no rows are truncated.
        """
        if not self.holds(partitions):
            self.replace_partitions(df)
            return
        folders = (
            map(basename, self._location.find(self._folders(partitions)))
            if may_empty
            else ()
        )
        with self._staging(self._conformed(df), replacing=set(folders)):
            pass

    def recover(self) -> None:
        """Publish the staged rows of any interrupted rewrite."""
        for staging in (self._location / _REWRITES_DIR).children():
            if (staging / _STAGED).exists() and not (staging / _PUBLISHED).exists():
                self._publish(staging)
                (staging / _PUBLISHED).touch()

    @property
    def _levels(self) -> list[str]:
        """The partition columns, from outermost to innermost."""
        return [self.partition]

    @contextmanager
    def _staging(self, df: DataFrame, replacing: set[str]) -> Iterator[None]:
        """Stage ``df`` on entry and publish it on success, overwriting folders in ``replacing``."""
        with (self._location / _REWRITES_DIR).working_folder("rewrite") as staging:
            staged_df = overwrite_table(df, (staging / "rows").path)
            for folder in replacing and replacing - self._folders_of(staged_df):
                (staging / "emptied" / folder).touch()
            yield
            with staging.marked(_STAGED):
                self._publish(staging)

    def _publish(self, staging: Location) -> None:
        staged_df = self.spark.read.schema(self._stored_fields).parquet(
            (staging / "rows").path
        )
        self.replace_partitions(staged_df)
        depth = len(self._levels)
        for marker in staging.find("emptied" + "/*" * depth):
            folder = "/".join([self.path, *marker.split("/")[-depth:]])
            staged_df.drop(*self._levels).limit(0).write.save(
                folder, self.format, "overwrite"
            )

    def _folders_of(self, df: DataFrame) -> set[str]:
        """Collect the leaf partition folders for ``df``, relative to the table root."""
        template = "/".join(f"{name}=%s" for name in self._levels)
        values = [
            ifnull(col(name).cast("string"), lit(_NULL_PARTITION_VALUE))
            for name in self._levels
        ]
        folders_df = (
            df.select(*self._levels).distinct().select(format_string(template, *values))
        )
        return {folder for (folder,) in folders_df.collect()}

    def _conformed(self, df: DataFrame) -> DataFrame:
        with_partition_df = df.withColumn(self.partition, self.partition_value())
        return with_partition_df.select(*self._fields.names)

    def _folder(self, value: object) -> str:
        return f"{self.partition}={_NULL_PARTITION_VALUE if value is None else value}"

    def _folders(self, partitions: Collection | None) -> str:
        """Build a glob matching the folders of the given partitions (all if ``None``)."""
        if partitions is None:
            return self._folder("*")
        return "{" + ",".join(map(self._folder, partitions)) + "}"

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self._stored_fields)
        reader = self.spark.read.options(basePath=self.path, **self.options)
        num_cores = self.spark.sparkContext.defaultParallelism
        discovery_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores
        }
        with default_settings(self.spark, discovery_settings):
            return reader.load(folders, self.format, self._stored_fields)

    def _save(self, df: DataFrame, mode: str, options: dict[str, object]) -> None:
        writer = self._arranged(df).write.options(**self.options, **options)
        with default_settings(df.sparkSession, _WRITE_SETTINGS):
            writer.save(self.path, self.format, mode, self._levels)

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Rebalancing coalesces small partitions into one task and splits large ones across tasks,
        # so the file count scales with the data size.
        df = self._conformed(df).hint("rebalance", self.partition)
        return (
            df.sortWithinPartitions(self.partition, *self.sort_by)
            if self.sort_by
            else df
        )


class AssetShardedTable(PartitionedTable):
    """A table hash-partitioned into a fixed number of ``shard`` folders for lookups by asset.

    One folder per asset would grow without bound, and IDs that differ only in case could collide.
    """

    partition = "shard"
    shard_count = 16

    def partition_value(self) -> Column:
        return self._shard_of(col("coin_id"))

    def read_asset(self, coin_id: str) -> DataFrame:
        """Read one asset's rows, scanning only its shard."""
        in_shard = col("shard") == self._shard_of(lit(coin_id))
        return self.read().filter(in_shard & (col("coin_id") == coin_id)).drop("shard")

    def _shard_of(self, coin_id: Column) -> Column:
        return pmod(xxhash64(coin_id), lit(self.shard_count)).cast("int")
