"""Score title sentiment with a lexicon or a custom Python function.

The lexicon operators explode titles into words, join them to the lexicon and aggregate back to one
row per input row. Input rows must be distinct. Freshly deduplicated rows are already partitioned
for that aggregation, so scoring adds no shuffle if the lexicon is small enough to broadcast.
"""

import math
from collections.abc import Callable
from numbers import Number

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    get,
    lit,
    pandas_udf,
    posexplode_outer,
    when,
)

from tickertone.functions import ColumnOrName
from tickertone.functions.stats import clamp_unit
from tickertone.functions.text import tokenize
from tickertone.operators.joins import null_safe_join
from tickertone.operators.ranking import first_per_key
from tickertone.operators.sizing import broadcast_if_small

# A plain Python function that maps a title to its score.
Scorer = Callable[[str | None], float]

# A transform that adds ``sentiment_score`` to distinct rows with a ``title``. The jobs that write
# Silver news accept one, so any of the scoring operators below can be plugged in.
Scoring = Callable[[DataFrame], DataFrame]

_FLOAT_MAX = float(np.finfo(np.float32).max)


def explode_lexicon_matches(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Explode ``title`` into one row per occurrence of a word that has a polarity.

    Adds ``words`` (all tokens in the title), ``position`` (0-based), ``word`` and ``polarity``. To
    preserve every input row, a title's first word is always kept, as are titles with no words.
    """
    polarities = lexicon.where(col("polarity").isNotNull()).select("word", "polarity")
    return (
        rows.withColumn("words", tokenize("title"))
        .select("*", posexplode_outer("words").alias("position", "word"))
        .join(broadcast_if_small(polarities), "word", "left")
        .where(col("polarity").isNotNull() | (coalesce("position", lit(0)) == 0))
    )


def mean_score(word_score: ColumnOrName) -> Column:
    """Average word scores into a title score, defaulting to 0 (neutral) if there are none."""
    return coalesce(avg(word_score), lit(0.0)).cast("float")


def with_sentiment(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``sentiment_score``, the mean polarity of the title's words, to distinct rows."""
    return (
        explode_lexicon_matches(rows, lexicon)
        .groupBy(*rows.columns)
        .agg(mean_score("polarity").alias("sentiment_score"))
    )


def with_modified_sentiment(rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score distinct rows, accounting for negations and intensifiers.

    Up to two modifiers directly before a word multiply its polarity, as in "not very good". Adds
    ``polar_words``, ``sentiment_score`` and the unmodified ``plain_score``.
    """
    is_modifier = col("polarity").isNull() & col("factor").isNotNull()
    modifiers = broadcast_if_small(lexicon.where(is_modifier).select("word", "factor"))
    matches = explode_lexicon_matches(rows, lexicon)
    for offset, factor_col in ((1, "inner_factor"), (2, "outer_factor")):
        matches = (
            matches.withColumn("modifier", get("words", col("position") - offset))
            .join(modifiers.toDF("modifier", factor_col), "modifier", "left")
            .drop("modifier")
        )
    adjusted = (
        col("polarity") * col("inner_factor") * coalesce("outer_factor", lit(1.0))
    )
    return matches.groupBy(*rows.columns).agg(
        count("polarity").cast("int").alias("polar_words"),
        mean_score(clamp_unit(coalesce(adjusted, "polarity"))).alias("sentiment_score"),
        mean_score("polarity").alias("plain_score"),
    )


def with_custom_sentiment(rows: DataFrame, scorer: Scorer) -> DataFrame:
    """Add ``sentiment_score`` and ``scorer_failed`` by running a Python function in a pandas UDF.

    The scorer is called once per distinct title, with ``None`` for a null title. If it raises or
    doesn't return a finite number, only that title is marked as failed and scored 0.
    """

    def score_or_nan(title: str | None) -> float:
        try:
            result = scorer(title)
            is_valid = isinstance(result, Number) and abs(float(result)) <= _FLOAT_MAX
        except Exception:
            is_valid = False
        return float(result) if is_valid else math.nan

    @pandas_udf("sentiment_score float, scorer_failed boolean")
    def score_udf(titles: pd.Series) -> pd.DataFrame:
        results = pd.Series([score_or_nan(title) for title in titles], dtype="float32")
        return pd.DataFrame(
            {"sentiment_score": results.fillna(0), "scorer_failed": results.isna()}
        )

    scores = (
        rows.select("title")
        .distinct()
        .select("title", score_udf("title").alias("result"))
    )
    return null_safe_join(rows, scores.select("title", "result.*"), ["title"])


def apply_lexicon_edits(lexicon: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge each word's latest edit into the lexicon to update, insert or clear its polarity."""
    latest_edits = first_per_key(edits, ["word"], [desc("edited_at"), desc("edit_id")])
    merged = lexicon.join(
        latest_edits.select("word", "edit_id", col("polarity").alias("edited")),
        "word",
        "full",
    )
    polarity = when(col("edit_id").isNull(), col("polarity")).otherwise(col("edited"))
    return merged.select("word", polarity.alias("polarity"), "factor")
