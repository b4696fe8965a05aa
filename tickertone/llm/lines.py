"""Deduplicate lines that recur across documents, such as menus, footers and cookie notices.

Only line hashes and positions are shuffled to find duplicates. They are then removed by position.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tickertone.llm.columns import ASCII_WHITESPACE, let
from tickertone.llm.tables import (
    materialise_lookup,
    document_join_condition,
    text_or_empty,
    select_hashed_texts,
)
from tickertone.operators.joins import null_safe_join
from tickertone.sources.scratch import materialise


def dedup_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_lines``, ``n_dropped`` and deduplicated ``text``.

    Text is split on line feeds. Comparison ignores ASCII case and surrounding ASCII whitespace.
    A line of at least ``min_length`` code points that appears in at least ``min_documents`` documents
    is kept only in the one with the lowest id, which retains all its occurrences.

    Null or empty text counts as one empty line. Rows that share an id count as one document, but
    each gets an output row. Rows with a null id count as one document that sorts last.
    """
    docs = docs.select("doc_id", "text")
    joined, dropped_positions = _with_dropped_positions(docs, min_documents, min_length)
    return joined.select(
        docs["doc_id"],
        size(_split_lines(text_or_empty(docs))).cast("bigint").alias("n_lines"),
        coalesce(array_size(dropped_positions), lit(0))
        .cast("bigint")
        .alias("n_dropped"),
        _reassemble_text(text_or_empty(docs), dropped_positions).alias("text"),
    )


def remove_duplicate_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines``, keeping all rows and columns. Null text stays null."""
    joined, dropped_positions = _with_dropped_positions(docs, min_documents, min_length)
    cleaned = struct(docs["*"]).withField(
        "text", _reassemble_text(docs["text"], dropped_positions)
    )
    return joined.select(cleaned.alias("cleaned")).select("cleaned.*")


def _with_dropped_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> tuple[DataFrame, Column]:
    """Return ``docs`` joined to the line positions to drop, and the positions column (null if none)."""
    line_hashes = materialise(_hash_lines(docs, min_length))
    doc_count = count_distinct(struct("doc_id"))
    duplicates = (
        line_hashes.groupBy("high", "low")
        .agg(doc_count.alias("documents"), F.min("doc_id").alias("owner"))
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )
    positions = (
        null_safe_join(
            line_hashes, materialise_lookup(duplicates), ["high", "low"], "inner"
        )
        .filter(~col("doc_id").eqNullSafe(col("owner")))
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("position").alias("positions"))
    )
    lookup = materialise_lookup(positions, array_bytes=4 * size("positions"))
    return (
        docs.join(lookup, document_join_condition(docs, lookup), "left"),
        lookup["positions"],
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return each line's position and 128-bit hash; 64 bits would collide over trillions of lines."""
    normalised_line = translate("line", string.ascii_uppercase, string.ascii_lowercase)
    exploded_lines = posexplode(_split_lines(col("text")))
    return (
        select_hashed_texts(docs)
        .select("doc_id", "text_hash", exploded_lines.alias("position", "line"))
        .withColumn("line", btrim("line", lit(ASCII_WHITESPACE)))
        .filter(length("line") >= min_length)
        .withColumn("key", normalised_line)
        .withColumns({"high": xxhash64("key"), "low": xxhash64(lit("low"), "key")})
        .drop("line", "key")
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _reassemble_text(text: Column, dropped_positions: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_positions = array_except(
            sequence(lit(0), size(lines) - 1), dropped_positions
        )
        return array_join(
            transform(retained_positions, lambda position: lines[position]), "\n"
        )

    return when(dropped_positions.isNull(), text).otherwise(
        let(_split_lines(text), join_retained_lines)
    )
