"""Count the tokens per document in flat, unindexed token files.

Each file is a single array of token ids, with an end-of-document (EOD) token after each document.
Files are read in blocks, in parallel, and each block gets a vectorised search for that token. A
prefix scan over one summary row per block then gives each block the number of preceding documents
and the start offset of its first document.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_max,
    array_prepend,
    arrays_zip,
    call_function,
    coalesce,
    col,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from tickertone.sources.scratch import materialise

_BLOCKS_PER_TASK = 16


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the URI (``file``) and size (``bytes``) of each file at a path without reading it."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .toDF("file", "bytes")
    )


def compute_document_lengths(
    files: DataFrame, eod_id: int, dtype: str = "<u2", tokens_per_block: int = 2**23
) -> DataFrame:
    """Return one row per document in the files listed by ``list_token_files``.

    The columns are ``file``, ``document_no`` (zero-based), ``start`` (token offset in the file),
    ``n_tokens`` (excluding the EOD token) and ``terminated`` (whether it ends with an EOD token;
    only a file's last document can lack one). ``dtype`` is the NumPy dtype of a token id.

    Two consecutive EOD tokens delimit an empty document. A document may span any number of blocks
    but never two files. Trailing bytes that don't form a whole id are ignored. Empty files and
    rows containing a null are skipped, and repeated files are deduplicated.

    Blocks are read as byte ranges through Arrow, so the files must be on storage that Arrow can
    access from the executors: a shared directory, HDFS, S3, Google Cloud Storage or Azure.
    """
    dtype = np.dtype(dtype)
    if not np.iinfo(dtype).min <= eod_id <= np.iinfo(dtype).max:
        raise ValueError(f"{dtype} can't hold the end id {eod_id}")

    def find_eod_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                filesystem, path = _resolve_filesystem(block["file"])
                start = block["first"]
                size = block["stop"] - block["first"]
                with filesystem.open_input_file(path) as file:
                    content = file.read_at(
                        size * dtype.itemsize, start * dtype.itemsize
                    )
                ends = start + np.flatnonzero(
                    np.frombuffer(content, dtype, size) == eod_id
                )
                yield batch.slice(row_index, 1).append_column("ends", pa.array([ends]))

    blocks = _split_into_blocks(files, dtype.itemsize, tokens_per_block)
    schema = f"{blocks.schema.toDDL()}, ends array<bigint>"
    scanned_blocks = materialise(blocks.mapInArrow(find_eod_offsets, schema))
    # If the last document has no EOD token, it ends at the end of the file.
    lacks_eod = col("is_last") & ~array_contains("ends", col("stop") - 1)
    ends = when(lacks_eod, array_append("ends", col("stop"))).otherwise(col("ends"))
    previous_ends = array_prepend("ends", col("previous_end"))
    bounds = F.slice(
        arrays_zip(previous_ends.alias("after"), ends.alias("end")), 1, F.size(ends)
    )
    return (
        scanned_blocks.join(_compute_block_prefixes(scanned_blocks), ["file", "first"])
        .select(
            "file",
            "stop",
            "documents_before",
            posexplode(bounds).alias("place", "bounds"),
        )
        .select(
            "file",
            (col("documents_before") + col("place")).alias("document_no"),
            (col("bounds.after") + 1).alias("start"),
            (col("bounds.end") - col("bounds.after") - 1).alias("n_tokens"),
            (col("bounds.end") < col("stop")).alias("terminated"),
        )
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark file URI to an Arrow filesystem and path, as Spark reads only whole files."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _split_into_blocks(
    files: DataFrame, bytes_per_token: int, tokens_per_block: int
) -> DataFrame:
    """Split each file into token ranges ``[first, stop)`` and repartition them across tasks."""
    token_count = col("tokens")
    start = col("first")
    stop = least(start + tokens_per_block, token_count)
    blocks = (
        files.groupBy("file")
        .agg(call_function("div", F.max("bytes"), lit(bytes_per_token)).alias("tokens"))
        .filter(col("file").isNotNull() & (token_count > 0))
        .withColumn(
            "first", explode(sequence(lit(0), token_count - 1, lit(tokens_per_block)))
        )
        .select(
            "file", start, stop.alias("stop"), (stop == token_count).alias("is_last")
        )
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return blocks.repartition(
        max(parallelism, blocks.count() // _BLOCKS_PER_TASK), "file", "first"
    )


def _compute_block_prefixes(scanned_blocks: DataFrame) -> DataFrame:
    """Compute the count and last offset of the EOD tokens that precede each block in its file."""
    window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = scanned_blocks.select(
        "file", "first", F.size("ends").alias("count"), array_max("ends").alias("last")
    )
    return summaries.select(
        "file",
        "first",
        coalesce(F.sum("count").over(window), lit(0)).alias("documents_before"),
        coalesce(F.max("last").over(window), lit(-1)).alias("previous_end"),
    )
