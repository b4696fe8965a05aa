"""Jobs that run each operator with its production parameters on a directory of corpus tables.

Results contain counts and hashes instead of text and token ids, so two runs or two corpora can be
compared cheaply. Call the operators directly to get the full content.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tickertone.llm.decontamination import find_benchmark_matches
from tickertone.llm.html_text import extract_text
from tickertone.llm.licences import detect_document_licences, fit_licence_model
from tickertone.llm.lines import dedup_lines
from tickertone.llm.packing import pack_chunks, tokenize_and_chunk
from tickertone.llm.quality import score_quality
from tickertone.llm.secrets import (
    find_secrets,
    fit_randomness_model,
    build_seed_samples,
)
from tickertone.llm.sharding import assign_shards
from tickertone.llm.simhash import find_near_duplicate_groups
from tickertone.llm.tables import read_corpus_table, select_hashed_texts
from tickertone.llm.tokens import get_default_tokenizer_path

SEQUENCE_LENGTH = 1024
EOD_TOKEN_ID = 2
NUM_SHARDS = 8


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack documents into training sequences, splitting only those longer than a sequence."""
    return build_packing_manifest(_read_documents(spark, data_dir))


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document chunk's sequence and offset, with the CRC-32 of its token ids."""
    tokenizer_path = tokenizer_path or get_default_tokenizer_path()
    chunks = tokenize_and_chunk(docs, tokenizer_path, SEQUENCE_LENGTH, EOD_TOKEN_ID)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families each document declares, to determine training eligibility."""
    docs = _read_documents(spark, data_dir)
    doc_licences = detect_document_licences(docs, fit_licence_model(docs))
    return doc_licences.withColumn("licences", array_join("licences", ","))


def ring_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards whose row counts differ by at most one.

    ``law`` identifies this balance guarantee. ``grown_shard`` is null because a row's shard on a
    larger ring depends on the other rows as well as on its own key.
    """
    text_bytes = col("text").cast("binary")
    doc_sizes = select_hashed_texts(_read_documents(spark, data_dir)).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(doc_sizes, NUM_SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, which would inflate evaluation scores."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_matches(_read_documents(spark, data_dir), benchmark).select(
        "doc_id", "item_id", "whole_item", "passage_words", "edits", "end_word"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance 2."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document, to prevent a model from memorising them.

    The counts and ``base_sha256`` cover only fixed-pattern matches, so retraining doesn't affect them.
    """

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    docs = _read_documents(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span["kind"] != "random")
    return find_secrets(docs, fit_randomness_model(build_seed_samples(docs))).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text, preserving paragraph, list and table structure."""
    texts = extract_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be usable prose, and flag whether to keep it."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return score_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "objections"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each only in the document with the lowest id."""
    return dedup_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
