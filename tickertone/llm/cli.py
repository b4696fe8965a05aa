"""CLI for the corpus operators. Each command reads stored input and writes a new Parquet table."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickertone.commands import add_command, run_command
from tickertone.llm import html_text, licences, packing, secrets, sharding, token_counts
from tickertone.llm.batches import SMALL_BATCH_CONF
from tickertone.llm.decontamination import remove_contaminated
from tickertone.llm.jobs import EOD_TOKEN_ID, SEQUENCE_LENGTH
from tickertone.llm.licence_catalogue import Catalogue
from tickertone.llm.lines import remove_duplicate_lines
from tickertone.llm.quality import remove_low_quality
from tickertone.llm.simhash import remove_near_duplicates
from tickertone.llm.tokens import get_default_tokenizer_path
from tickertone.session import default_settings

OPTIONS = {
    "docs": {"help": "Parquet data with an integer doc_id and a text"},
    "pages": {"help": "Parquet data with a column named html"},
    "benchmark": {"help": "Parquet data with an item_id and a text"},
    "samples": {
        "help": "Parquet data with a token and its label is_random, to train on"
    },
    "wordings": {
        "help": "local TOML file with the names and sentences of further licences"
    },
    "files": {"help": "folder of flat token files"},
    "out": {"help": "new folder for the result as Parquet"},
    "min_probability": {
        "type": float,
        "help": "least quality to keep (default: %(default)s)",
    },
    "min_documents": {
        "type": int,
        "help": "fewest holders of a line (default: %(default)s)",
    },
    "max_distance": {
        "type": int,
        "help": "most differing bits of a link (default: %(default)s)",
    },
    "edit_rate": {
        "type": float,
        "help": "most edits per word of an item (default: %(default)s)",
    },
    "tokenizer": {
        "help": "a tokenizers file (default: byte_bpe_50k.json in TOKENIZER_DIR)"
    },
    "capacity": {
        "type": int,
        "help": "most tokens in a sequence (default: %(default)s)",
    },
    "end_id": {"type": int, "help": "the token id that ends a document"},
    "id_type": {"help": "NumPy type of a stored token id (default: %(default)s)"},
    "shards": {"type": int, "help": "number of shards"},
    "slack": {
        "type": float,
        "help": "share by which a shard may exceed the mean (default: none)",
    },
}


def extract_text(spark: SparkSession, pages: str, out: str) -> None:
    """Replace each page's HTML with its visible text."""
    with default_settings(spark, SMALL_BATCH_CONF):
        html_text.extract_text(spark.read.parquet(pages)).write.parquet(out)


def filter_quality(
    spark: SparkSession, docs: str, out: str, min_probability: float = 0.5
) -> None:
    """Keep documents classified as prose by the accuracy-weighted quality rules."""
    filtered_df = remove_low_quality(
        spark.read.parquet(docs), min_probability=min_probability
    )
    filtered_df.write.parquet(out)


def dedup_lines(
    spark: SparkSession, docs: str, out: str, min_documents: int = 2
) -> None:
    """Deduplicate lines across documents, keeping each only in the first document that has it."""
    remove_duplicate_lines(spark.read.parquet(docs), min_documents).write.parquet(out)


def dedup_documents(
    spark: SparkSession, docs: str, out: str, max_distance: int = 2
) -> None:
    """Keep one document from each cluster of near-duplicates."""
    remove_near_duplicates(
        spark.read.parquet(docs), max_distance=max_distance
    ).write.parquet(out)


def decontaminate(
    spark: SparkSession, docs: str, benchmark: str, out: str, edit_rate: float = 0.15
) -> None:
    """Remove documents that contain a benchmark item."""
    input_dfs = spark.read.parquet(docs), spark.read.parquet(benchmark)
    remove_contaminated(*input_dfs, edit_rate=edit_rate).write.parquet(out)


def scan_licences(
    spark: SparkSession, docs: str, out: str, wordings: str | None = None
) -> None:
    """List every licence notice with its document, paragraph and licence family."""
    corpus_df = spark.read.parquet(docs)
    catalogue = Catalogue.read(wordings) if wordings else Catalogue()
    model = licences.fit_licence_model(corpus_df, catalogue=catalogue)
    licences.find_licence_notices(corpus_df, model).write.parquet(out)


def scan_secrets(
    spark: SparkSession, docs: str, out: str, samples: str | None = None
) -> None:
    """List the location of each credential. The credentials themselves aren't written."""
    corpus_df = spark.read.parquet(docs)
    labelled_df = (
        spark.read.parquet(samples)
        if samples
        else secrets.build_seed_samples(corpus_df)
    )
    findings_df = secrets.find_secrets(
        corpus_df, secrets.fit_randomness_model(labelled_df)
    )
    # A plain inline would filter on the spans first, scanning each text twice.
    findings_df.selectExpr("doc_id", "inline_outer(spans)").dropna(
        subset="kind"
    ).write.parquet(out)


def pack(
    spark: SparkSession,
    docs: str,
    out: str,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = EOD_TOKEN_ID,
) -> None:
    """Tokenise the documents and pack the token ids into training sequences."""
    corpus_df = spark.read.parquet(docs)
    chunks_df = packing.tokenize_and_chunk(
        corpus_df, tokenizer or get_default_tokenizer_path(), capacity, end_id
    )
    packing.assemble_sequences(packing.pack_chunks(chunks_df, capacity)).write.parquet(
        out
    )


def shard(
    spark: SparkSession, docs: str, shards: int, out: str, slack: float = 0.0
) -> None:
    """Partition the documents into balanced shards, with one directory per shard."""
    sharded_df = sharding.assign_shards(spark.read.parquet(docs), shards, slack=slack)
    sharding.write_shards(sharded_df, out)


def count_tokens(
    spark: SparkSession, files: str, end_id: int, out: str, id_type: str = "<u2"
) -> None:
    """Compute each document's offset and token count in flat token files."""
    file_listing = token_counts.list_token_files(spark, files)
    token_counts.compute_document_lengths(file_listing, end_id, id_type).write.parquet(
        out
    )


COMMANDS = (
    extract_text,
    filter_quality,
    dedup_lines,
    dedup_documents,
    decontaminate,
    scan_licences,
    scan_secrets,
    pack,
    shard,
    count_tokens,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="python -m tickertone.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        add_command(subparsers.add_parser, command, OPTIONS)
    options = vars(parser.parse_args(argv))
    return run_command(options.pop("command"), options, ValueError)
