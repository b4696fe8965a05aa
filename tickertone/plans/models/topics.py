"""Discover news topics without supervision, and track each topic's volume and sentiment.

Headlines are too short to fit a topic mixture model, so words are clustered agglomeratively
instead. Every word starts as a singleton cluster. In each iteration, every cluster merges with the
one whose co-occurrence count most exceeds chance, until no significant pairs remain. The number of
topics is therefore data-driven, and a few dozen titles form a topic regardless of their share.

Only co-occurrences seen in both word orders count. This separates topical words from names and
fixed phrases, whose order never varies. Words, co-occurrences and clusters all stay in DataFrames
and are never collected to the driver.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    explode_outer,
    first,
    get,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from tickertone.functions.text import tokenize
from tickertone.operators.components import connected_components
from tickertone.operators.daily import weighted_news_aggregates
from tickertone.operators.headlines import count_titles_per_day
from tickertone.operators.joins import null_safe_join
from tickertone.operators.ranking import first_per_key, top_n_per_key
from tickertone.operators.sentiment import with_sentiment
from tickertone.operators.sizing import broadcast_if_small
from tickertone.plans.inputs import read_news
from tickertone.sources.scratch import Steps, cached, materialise
from tickertone.sources.tables import read_table

WORDS_PER_LABEL = 6

# Maximum distance between co-occurring words. Bounding it keeps the cost linear in title length.
_CONTEXT_WINDOW = 2

# Minimum lift (observed / expected co-occurrences) to merge clusters; margin in standard errors.
_MIN_LIFT, _MARGIN = 2.0, 1.5

# A cluster is dropped as noise if it is the best fit for less than this share of its titles.
_MIN_PREVALENCE = 0.25


def cluster_words(titles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Cluster the titles' ``terms``, returning each clustered ``word`` with its ``theme`` id.

    ``inside`` is the word's within-cluster co-occurrence count, and ``loading`` is that count as a
    share of its total. Lexicon words are excluded because they carry sentiment rather than topic.
    """
    membership_steps = Steps()
    component_steps = Steps()
    with cached(_count_cooccurrences(titles, lexicon)) as cooccurrences:
        pair_count = col("before") + col("after")
        members = membership_steps.store(
            cooccurrences.groupBy("word")
            .agg(F.sum(pair_count).alias("degree"))
            .withColumn("theme", xxhash64("word"))
        )
        (total_degree,) = members.agg(F.sum("degree")).first()
        while True:
            merges = connected_components(
                _find_best_merge_candidates(cooccurrences, members, total_degree),
                component_steps,
            )
            if merges.isEmpty():
                break
            joined = members.join(merges.toDF("theme", "root"), "theme", "left")
            theme = coalesce("root", "theme").alias("theme")
            members = membership_steps.store(joined.select("word", "degree", theme))
        return membership_steps.store(
            _with_themes(cooccurrences, members)
            .filter(col("theme") == col("other_theme"))
            .groupBy("word", "theme")
            .agg(F.sum(pair_count).alias("inside"), first("degree").alias("degree"))
            .select(
                "word",
                "theme",
                "inside",
                (col("inside") / col("degree")).alias("loading"),
            )
        )


def _count_cooccurrences(titles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count titles where ``word`` occurs ``before`` or ``after`` ``other`` within the window."""
    offsets = [
        offset for offset in range(-_CONTEXT_WINDOW, _CONTEXT_WINDOW + 1) if offset
    ]
    offset = col("step")
    lexicon_words = broadcast_if_small(lexicon.select("word"))
    return (
        titles.select("terms")
        .distinct()
        .select("terms", posexplode("terms").alias("place", "word"))
        .withColumn("step", explode(lit(offsets)))
        .select("word", "step", get("terms", col("place") + offset).alias("other"))
        .dropna(subset="other")
        .groupBy("word", "other")
        .agg(count_if(offset > 0).alias("before"), count_if(offset < 0).alias("after"))
        .join(lexicon_words, "word", "left_anti")
        .join(lexicon_words.toDF("other"), "other", "left_anti")
    )


def _with_themes(cooccurrences: DataFrame, members: DataFrame) -> DataFrame:
    other_members = members.select(
        col("word").alias("other"), col("theme").alias("other_theme")
    )
    with_theme = cooccurrences.join(broadcast_if_small(members), "word")
    return with_theme.join(broadcast_if_small(other_members), "other")


def _find_best_merge_candidates(
    cooccurrences: DataFrame, members: DataFrame, total_degree: int | None
) -> DataFrame:
    """Return the highest-gain merge candidate for each cluster that has a significant one."""
    volumes = members.groupBy("theme").agg(
        F.sum("degree").cast("double").alias("volume")
    )
    cluster_pairs = (
        _with_themes(cooccurrences, members)
        .filter(col("theme") != col("other_theme"))
        .groupBy("theme", "other_theme")
        .agg((2 * least(F.sum("before"), F.sum("after"))).alias("mutual"))
        .withColumn("assured", col("mutual") - _MARGIN * sqrt("mutual"))
        .filter(col("assured") > 0)
    )
    cluster_pairs = null_safe_join(cluster_pairs, volumes, ["theme"])
    cluster_pairs = null_safe_join(
        cluster_pairs, volumes.toDF("other_theme", "other_volume"), ["other_theme"]
    )
    expected_count = col("volume") * col("other_volume") / total_degree
    gains = cluster_pairs.withColumn(
        "gain", col("assured") - _MIN_LIFT * expected_count
    )
    best_candidates = first_per_key(
        gains.filter(col("gain") > 0), ["theme"], [desc("gain"), "other_theme"]
    )
    return best_candidates.select("theme", "other_theme")


def compute_theme_metrics(news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the news count and mean sentiment score per topic and date.

    Each title is assigned to the cluster with the highest total loading over its words. A cluster
    qualifies as a topic if it has enough words for a label (``topic_words``) and meets the minimum
    prevalence. ``topic_id`` is a hash of its top word, so it is stable across runs. All other
    titles go to the unlabelled topic 0, so each date's counts sum to its total news count.
    """
    steps = Steps()
    scored = with_sentiment(count_titles_per_day(news), lexicon)
    titles = steps.store(scored.withColumn("terms", _extract_terms()))
    word_clusters = cluster_words(titles, lexicon)
    top_words = sort_array(collect_list(struct("place", "word")))["word"]
    labels = (
        top_n_per_key(
            word_clusters, ["theme"], [desc("inside"), "word"], WORDS_PER_LABEL
        )
        .groupBy("theme")
        .agg(top_words.alias("leading"))
        .filter(size("leading") == WORDS_PER_LABEL)
    )
    loadings = materialise(word_clusters.join(labels, "theme", "left_semi"))

    title_columns = ["calc_date", "title", "news_count", "sentiment_score"]
    best_theme = F.max(struct("fit", "theme"))["theme"]
    assignments = steps.store(
        titles.repartition("calc_date", "title")
        .withColumn("word", explode_outer("terms"))
        .join(broadcast_if_small(loadings), "word", "left")
        .groupBy(*title_columns, "theme")
        .agg(F.round(F.sum("loading"), 9).alias("fit"))
        .groupBy(*title_columns)
        .agg(best_theme.alias("theme"), collect_list("theme").alias("rivals"))
        .drop("title")
    )
    topics = (
        assignments.select(
            col("theme").alias("winner"), explode("rivals").alias("theme")
        )
        .groupBy("theme")
        .agg(avg((col("winner") == col("theme")).cast("int")).alias("prevalence"))
        .filter(col("prevalence") >= _MIN_PREVALENCE)
        .join(labels, "theme")
        .select(
            "theme",
            shiftrightunsigned(xxhash64(col("leading")[0]), 1).alias("topic_id"),
            array_join("leading", ", ").alias("topic_words"),
        )
    )
    sentiment_index, news_count = weighted_news_aggregates()
    return (
        null_safe_join(assignments, topics, ["theme"])
        .groupBy(
            coalesce("topic_id", lit(0)).alias("topic_id"), "topic_words", "calc_date"
        )
        .agg(news_count, sentiment_index)
    )


def _extract_terms() -> Column:
    """Return a title's distinct tokens in order, with stop words removed."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    tokens = array_distinct(tokenize(coalesce("title", lit(""))))
    return F.filter(tokens, lambda word: ~word.isin(stop_words))


def headline_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover headline topics and break down the daily news count and sentiment by topic."""
    return compute_theme_metrics(
        read_news(spark, data_dir), read_table(spark, data_dir, "lexicon")
    )
