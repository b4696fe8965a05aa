"""Partitioned tables that support row-level updates without rewriting entire partitions."""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    lit,
    replace,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tickertone.operators.joins import null_safe_semi_join, null_safe_anti_join
from tickertone.operators.ranking import first_per_key
from tickertone.operators.sizing import broadcast_if_small
from tickertone.sources.partitioned import PartitionedTable
from tickertone.sources.scratch import cached

# Suffix for the segment that stores the updated rows of another segment.
_REVISED_SUFFIX = "-revised"


class SegmentedTable(PartitionedTable):
    """A table that stores each data file in its own ``segment`` subpartition.

    Spark can overwrite each segment independently, so new keys are appended and only files with
    changed rows are rewritten. The result is still a plain Parquet table with one row per key.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._stored_fields = StructType(list(self._fields)).add("segment", "string")

    def located(self, partitions: Collection) -> DataFrame:
        """Return the ``current`` rows of the given partitions, including the ``segment`` column."""
        self.recover()
        return self._load(self._location.find(self._folders(partitions)))

    def upsert(self, df: DataFrame, order_by: Sequence[Column]) -> set:
        """Upsert ``df``, keeping the existing or incoming row per key that ``order_by`` puts first.

        The key must determine the partition. Returns the partition values of ``df``.
        """
        df = self._conformed(df)
        partitions = self.partitions_of(df)
        if self._location.holds(f"{self._folders(partitions)}/part-*"):
            raise ValueError(
                f"{self.title} at {self.path} has no segments; rebuild it first"
            )
        target_df = self.located(partitions)
        source_df = first_per_key(df, self.keys, order_by)
        if not self.holds(partitions):
            if partitions:
                self.append(source_df)
            return partitions
        matched_df = null_safe_semi_join(
            target_df, broadcast_if_small(df.select(*self.keys)), self.keys
        )
        candidates_df = matched_df.unionByName(
            source_df, allowMissingColumns=True
        ).withColumn("home", F.max("segment").over(Window.partitionBy(*self.keys)))
        deduped_df = first_per_key(
            candidates_df, self.keys, [*order_by, asc_nulls_last("segment")]
        )
        upserts_df = deduped_df.filter(col("segment").isNull()).withColumn(
            "segment", col("home")
        )
        with cached(upserts_df.drop("home")) as changes_df:
            updates_df = changes_df.dropna(subset="segment")
            # Move updated rows to a small sibling segment. If a stale feed resends the same key
            # in every batch, only that segment is rewritten.
            new_segment = concat(
                replace("segment", lit(_REVISED_SUFFIX)), lit(_REVISED_SUFFIX)
            )
            self._revise(
                changes_df, moved=updates_df.withColumn("segment", new_segment)
            )
        return partitions

    def swap(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace ``old_df``, read via ``located``, with ``new_df``. Rows in both stay in place.

        New rows are appended first, so a crash may leave both versions until the swap is retried.
        """
        combined_df = old_df.unionByName(
            self._conformed(new_df), allowMissingColumns=True
        )
        diff_df = (
            combined_df.groupBy(*self._fields.names)
            .agg(F.max("segment").alias("segment"), (count("*") == 1).alias("differs"))
            .filter("differs")
        )
        with cached(diff_df.drop("differs")) as changes_df:
            self._revise(changes_df, moved=changes_df.limit(0))

    def _revise(self, changes_df: DataFrame, moved: DataFrame) -> None:
        """Insert changes with no segment, delete the rest from their segments and add ``moved``."""
        inserts_df = changes_df.filter(col("segment").isNull()).drop("segment")
        deletes_df = changes_df.dropna(subset="segment")
        if not (folders := self._folders_of(deletes_df.unionByName(moved))):
            self.append(inserts_df)
            return
        target_df = self._load(self._location.find("{" + ",".join(folders) + "}"))
        retained_df = null_safe_anti_join(
            target_df, broadcast_if_small(deletes_df), [*self.keys, "segment"]
        )
        with self._staging(retained_df.unionByName(moved), replacing=folders):
            self.append(inserts_df)

    @property
    def _levels(self) -> list[str]:
        return [self.partition, "segment"]

    def _arranged(self, df: DataFrame) -> DataFrame:
        if "segment" in df.columns:
            return df.hint("rebalance", *self._levels)
        partition_id = spark_partition_id().cast("string")
        segment = concat(lit(f"w{uuid.uuid4().hex[:12]}-"), partition_id)
        return super()._arranged(df).withColumn("segment", segment)
