"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its
output is materialised before the next stage starts, so executor loss never reruns a finished stage.

The filters evaluate only ``doc_id`` and ``text`` and pass other columns through, regardless of
their names or null values. Null text is treated as empty, long text is never truncated, null ids
sort last, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickertone.llm.decontamination import remove_contaminated
from tickertone.llm.jobs import build_packing_manifest
from tickertone.llm.lines import remove_duplicate_lines
from tickertone.llm.quality import remove_low_quality
from tickertone.llm.simhash import remove_near_duplicates
from tickertone.llm.tables import read_corpus_table
from tickertone.sources.locations import Location, OwnFolder
from tickertone.sources.scratch import Steps, temporary_steps


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty and low-quality documents. Duplicate rows are kept or dropped together."""
    return remove_low_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicated line only in the document with the lowest id, and update ``n_chars``.

    Rows are retained even if all their lines are removed. Duplicate rows count as one document.
    """
    return remove_duplicate_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the lowest id, per near-duplicate group. Texts with no words form one group."""
    return remove_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, including duplicates."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence.

    Every row is packed, including duplicates. An empty text contributes only its EOS token.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    df = read_corpus_table(spark, sf_dir, "documents")
    steps = Steps()
    for _, stage in STAGES:
        with temporary_steps():
            df = steps.store(stage(spark, df, sf_dir))
    return df


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Like ``run_pipeline``, but checkpoint each stage to a new ``output_dir/<stage>/attempt-*``.

    A stage with a successful attempt is loaded instead of recomputed, so a later application can
    resume a failed run. Different input therefore needs a different ``output_dir``. Existing
    output is never overwritten or deleted.
    """
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = Location(spark, output_dir) / name
        checkpoint = next(
            (path for path in stage_dir.children() if (path / "_SUCCESS").exists()),
            None,
        )
        if checkpoint is None:
            checkpoint = OwnFolder(stage_dir, "attempt")
            with temporary_steps():
                stage(spark, df, sf_dir).write.parquet(checkpoint.path, mode="append")
        df = spark.read.parquet(checkpoint.path)
    return df
