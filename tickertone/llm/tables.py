"""Corpus table readers and helpers for joining per-document results back to the corpus."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, from_json, inline, lit, xxhash64
from pyspark.sql.types import ArrayType, StructType

from tickertone.llm.batches import SMALL_BATCH_CONF
from tickertone.operators import sizing
from tickertone.session import default_settings
from tickertone.sources.scratch import materialise
from tickertone.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Estimated size of a join hash table row: up to three numbers, a null-safe key and pointers.
_LOOKUP_ROW_BYTES = 128


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it across all cores if it has only a few small files."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    has_few_files = len(df.inputFiles()) < spark.sparkContext.defaultParallelism
    return sizing.repartition_if_small(df) if has_few_files else df


def create_constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a plan or model table from a JVM literal, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    single_row = spark.range(1, numPartitions=1)
    return single_row.select(inline(from_json(lit(rows_json), ArrayType(struct_type))))


def select_hashed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` (with nulls as empty strings) and its ``text_hash``.

    Results carry the hash so they join to the right row even when an id is null or duplicated.
    """
    return docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty(docs)).alias("text_hash"),
        text_or_empty(docs).alias("text"),
    )


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(docs["text"], lit(""))


def document_join_condition(docs: DataFrame, results: DataFrame) -> Column:
    """Build the condition that joins documents to results on ``doc_id`` and ``text_hash``."""
    hash_matches = xxhash64(text_or_empty(docs)) == results["text_hash"]
    return docs["doc_id"].eqNullSafe(results["doc_id"]) & hash_matches


def materialise_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialise a text-processing result, sending the texts to Python in small batches."""
    with default_settings(df.sparkSession, SMALL_BATCH_CONF):
        return materialise(df)


def materialise_lookup(lookup: DataFrame, array_bytes: Column | int = 0) -> DataFrame:
    """Materialise a lookup table and broadcast it if small enough, to avoid shuffling text.

    Each row holds a few numbers and at most one array of ``array_bytes``. The in-memory size is
    estimated because ids and positions compress too well for file size to be an upper bound.
    """
    lookup = materialise_in_small_batches(lookup)
    (size_bytes,) = lookup.agg(F.sum(lit(_LOOKUP_ROW_BYTES) + array_bytes)).first()
    return (
        broadcast(lookup) if (size_bytes or 0) <= sizing.MAX_BROADCAST_BYTES else lookup
    )


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` and ``text_hash`` appear in ``exclusions``."""
    exclusions = materialise_lookup(exclusions.select("doc_id", "text_hash"))
    return docs.join(exclusions, document_join_condition(docs, exclusions), "left_anti")


def sample_training_texts(docs: DataFrame, max_documents: int) -> DataFrame:
    """Deterministically sample up to ``max_documents`` texts, regardless of partitioning.

    Only the keys are ranked, so the single task that selects the sample never receives any text.
    """
    texts = select_hashed_texts(docs).withColumn(
        "draw", xxhash64("doc_id", "text_hash")
    )
    sampled_keys = texts.select("draw").orderBy("draw").limit(max_documents)
    return (
        texts.join(broadcast(sampled_keys), "draw", "left_semi")
        .select("text")
        .distinct()
    )
