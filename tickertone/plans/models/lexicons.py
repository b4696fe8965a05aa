"""Expand the sentiment lexicon using reader labels or word co-occurrence.

Word scores are stored in tables and joined, never collected to the driver, so the vocabulary can
be arbitrarily large.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    try_divide,
    when,
)

from tickertone.functions.text import tokenize
from tickertone.operators.memberships import (
    cache_group_members,
    solve_symmetric,
    with_group_sum,
)
from tickertone.operators.sizing import broadcast_if_small
from tickertone.plans.inputs import read_verdicts
from tickertone.sources.scratch import Steps, create_scratch_path, overwrite_table
from tickertone.sources.tables import read_tables


def fit_ridge_weights(
    labels: DataFrame,
    min_rows: int = 5,
    reg_param: float = 0.001,
    tolerance: float = 0.005,
) -> DataFrame:
    """Fit ridge regression weights whose sum over a title's distinct words predicts its label.

    Minimises the mean squared error plus ``reg_param`` times the sum of squared weights, to within
    a relative ``tolerance`` of the optimal loss.
    """
    row_count, sum_squared_labels = labels.agg(
        count("*"), F.sum(col("label") ** 2)
    ).first()
    l2_penalty = reg_param * row_count
    titles = labels.select(
        col("label_id").alias("group_id"),
        "label",
        array_distinct(tokenize("title")).alias("members"),
    )
    # The L2 penalty makes the loss strongly convex, so the residual bounds the optimality gap.
    loss = (sum_squared_labels or 0) - F.sum(
        col("solution") * (col("target") + col("residual"))
    )
    gap_bound = try_divide(F.sum(col("residual") ** 2), lit(l2_penalty))
    with cache_group_members(titles) as title_words:
        equations = (
            title_words.dropna(subset="member")
            .groupBy("member")
            .agg(
                count("*").alias("row_count"),
                F.sum("label").cast("double").alias("target"),
            )
            .filter(col("row_count") >= min_rows)
            .withColumns(
                {
                    "own_weight": lit(l2_penalty),
                    "diagonal": col("row_count") + l2_penalty,
                }
            )
        )
        weights = solve_symmetric(
            title_words.withColumn("weight", lit(1.0)),
            equations,
            is_solved=gap_bound <= tolerance * (loss - gap_bound),
        )
    return weights.select("member", "row_count", "solution").toDF(
        "word", "row_count", "weight"
    )


def propagate_polarities(
    headlines: DataFrame, lexicon: DataFrame, passes: int = 10, min_titles: int = 5
) -> DataFrame:
    """Estimate polarities for unknown words by label propagation through shared titles.

    Each pass scores a title as the mean of its words, then each unknown word as the mean of its
    titles. Known polarities are fixed, so they are pre-aggregated into one sum per title.
    """
    known_polarities = lexicon.dropna(subset="polarity").select("word", "polarity")
    titles = (
        headlines.groupBy("title")
        .agg(F.min("headline_id").alias("group_id"))
        .select("group_id", explode(array_distinct(tokenize("title"))).alias("word"))
        .join(broadcast_if_small(known_polarities), "word", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("word_count"),
            coalesce(F.sum("polarity"), lit(0.0)).alias("known_sum"),
            collect_list(when(col("polarity").isNull(), col("word"))).alias("members"),
        )
        .filter(size("members") > 0)
    )
    title_score = (col("known_sum") + col("group_sum")) / col("word_count")
    steps = Steps()

    def compute_word_scores(title_sums: DataFrame) -> DataFrame:
        aggregations = count("*").alias("titles"), avg(title_score).alias("value")
        return steps.store(title_sums.groupBy("member").agg(*aggregations))

    with cache_group_members(titles) as title_words:
        word_scores = compute_word_scores(title_words.withColumn("group_sum", lit(0.0)))
        for _ in range(passes - 1):
            word_scores = compute_word_scores(with_group_sum(title_words, word_scores))
    return word_scores.filter(col("titles") >= min_titles).toDF(
        "word", "title_count", "suggested_polarity"
    )


def learned_lexicon(
    spark: SparkSession, data_dir: str, store_at: str | None = None
) -> DataFrame:
    """Fit word weights to reader labels and save them as a draft lexicon.

    Overwrites the table at ``store_at``. If omitted, writes to a scratch table that exists for the
    lifetime of the Spark application.
    """
    weights = fit_ridge_weights(read_verdicts(spark, data_dir))
    return overwrite_table(
        weights, store_at or create_scratch_path(spark, "learned-lexicon")
    )


def lexicon_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest polarities for frequent words missing from the lexicon, based on co-occurrence."""
    return propagate_polarities(*read_tables(spark, data_dir, "headlines", "lexicon"))
