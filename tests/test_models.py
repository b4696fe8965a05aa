"""Test iterative, trained and approximate models against dense linear algebra and held-out rows."""

import logging
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import permutations, product
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest

from tests.brute_force import (
    load_polarities,
    parse_timestamp_or_none,
    read_deduplicated_records,
    tokenize,
)
from tests.support import (
    assert_same_rows,
    parse_utc,
    make_df,
    make_raw_df,
    read_records,
    parametrize_jobs,
    collect_rows,
    run_sql,
)
from tickertone.operators.neighbours import find_nearest_neighbours
from tickertone.plans.models.assets import approx_asset_peers, asset_behaviour_clusters
from tickertone.plans.models.lexicons import learned_lexicon, lexicon_propagation
from tickertone.plans.models.topics import headline_topics, compute_theme_metrics
from tickertone.plans.news.mentions import asset_comention_rank
from tickertone.plans.quality.delivery import approx_quote_age_quantiles
from tickertone.plans.sql import NEWS_CTE, RETURNS_CTE


def load_title_word_sets(data_dir):
    titles = {row["title"] for row in read_records(data_dir, "headlines")}
    return [set(tokenize(title)) for title in titles if tokenize(title)]


def load_valid_labels(data_dir):
    labelled_rows = read_deduplicated_records(data_dir, "headline_labels")
    return [
        row
        for row in labelled_rows
        if row["title"] is not None and row["label"] in (-1, 0, 1)
    ]


def query_daily_rows(data_dir, query):
    return collect_rows(run_sql(data_dir, f"WITH {RETURNS_CTE}, {NEWS_CTE} {query}"))


@parametrize_jobs(asset_comention_rank)
def test_centrality_matches_pagerank_stationary_distribution(result, data_dir):
    assets = read_records(data_dir, "assets")
    aliases = [
        {(asset[field] or "").lower() for field in ("name", "symbol")}
        for asset in assets
    ]
    weights = np.zeros((len(assets), len(assets)))
    for words in load_title_word_sets(data_dir):
        for pair in permutations(
            [i for i, names in enumerate(aliases) if names & words], 2
        ):
            weights[pair] += 1
    weighted_degree = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        weighted_degree > 0, 0.85 * weights / weighted_degree.clip(1), 0
    )
    transitions += (1 - transitions.sum(axis=1, keepdims=True)) / len(assets)
    ranks = np.linalg.matrix_power(transitions, 1024)[0]
    expected = [
        (asset["coin_id"], int(np.count_nonzero(edge_weights)), float(rank))
        for asset, edge_weights, rank in zip(assets, weights, ranks, strict=True)
    ]
    assert_same_rows(result, expected, tolerance=1e-4)


@parametrize_jobs(lexicon_propagation)
def test_propagated_polarities(result, data_dir):
    word_sets = load_title_word_sets(data_dir)
    seed_polarities = load_polarities(data_dir)
    polarities = defaultdict(float, seed_polarities)
    for _ in range(10):
        scores_by_word = defaultdict(list)
        for words in word_sets:
            title_score = fmean(polarities[word] for word in words)
            for word in words - seed_polarities.keys():
                scores_by_word[word].append(title_score)
        polarities.update(
            {word: fmean(scores) for word, scores in scores_by_word.items()}
        )
    expected = [
        (word, len(scores), polarities[word])
        for word, scores in scores_by_word.items()
        if len(scores) >= 5
    ]
    assert_same_rows(result, expected)


@parametrize_jobs(learned_lexicon)
def test_learned_lexicon_loss_is_within_one_percent_of_optimum(result, data_dir):
    labelled_rows = load_valid_labels(data_dir)
    word_sets = [set(tokenize(row["title"])) for row in labelled_rows]
    doc_freqs = Counter(word for words in word_sets for word in words)
    lexicon_rows = collect_rows(result)
    assert sorted(row[:2] for row in lexicon_rows) == sorted(
        item for item in doc_freqs.items() if item[1] >= 5
    )

    features = np.array(
        [[word in words for word, *_ in lexicon_rows] for words in word_sets], float
    )
    labels = np.array([row["label"] for row in labelled_rows])
    ridge_penalty = 0.001 * len(labels) * np.eye(len(lexicon_rows))
    optimal_weights = np.linalg.solve(
        features.T @ features + ridge_penalty, features.T @ labels
    )

    def compute_loss(weights):
        return np.mean((labels - features @ weights) ** 2) + 0.001 * weights @ weights

    assert compute_loss(
        np.array([weight for *_, weight in lexicon_rows])
    ) <= 1.01 * compute_loss(optimal_weights)


@parametrize_jobs(asset_behaviour_clusters)
def test_clusters_explain_most_of_the_variance(result, data_dir):
    rows = collect_rows(result)
    expected = query_daily_rows(
        data_dir,
        """SELECT coin_id, stddev_samp(daily_return), regr_slope(daily_return, sentiment_index)
           FROM returns r JOIN sentiment s ON s.calc_date = r.calc_date - 1
           GROUP BY coin_id HAVING count(daily_return) >= 20""",
    )
    assert_same_rows([row[:3] for row in rows], expected)
    features, labels = np.array([row[1:3] for row in rows]), np.array(
        [r[3] for r in rows]
    )
    features /= features.std(axis=0)
    within_cluster_var = sum(
        features[labels == c].var(axis=0).sum() * np.mean(labels == c)
        for c in {*labels}
    )
    assert {*labels} <= {0, 1, 2, 3} and within_cluster_var <= 0.4 * features.var(
        axis=0
    ).sum()


def assert_near_optimal_neighbours(neighbours, ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine_matrix = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosine_matrix, -np.inf)
    k = min(5, len(ids) - 1)
    index = {name: i for i, name in enumerate(ids)}
    neighbours = sorted(collect_rows(neighbours))
    assert [row[:2] for row in neighbours] == list(
        product(sorted(ids), range(1, k + 1))
    )
    assert len({(name, peer) for name, _, peer, _ in neighbours}) == len(neighbours)
    similarities = np.array([similarity for *_, similarity in neighbours])
    assert np.allclose(
        similarities,
        [cosine_matrix[index[name], index[peer]] for name, _, peer, _ in neighbours],
    )
    assert (np.diff(similarities.reshape(-1, k)) <= 0).all()
    assert similarities.mean() >= np.sort(cosine_matrix)[:, -k:].mean() - 0.03


@parametrize_jobs(approx_asset_peers)
def test_asset_peers(result, data_dir):
    assert_near_optimal_neighbours(result, *load_return_series(data_dir))


def test_asset_peers_with_two_hundred_assets(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    assert_near_optimal_neighbours(
        approx_asset_peers(spark, data_dir), *load_return_series(data_dir)
    )


def load_return_series(data_dir):
    return_rows = query_daily_rows(
        data_dir,
        """SELECT coin_id, calc_date, daily_return FROM returns WHERE daily_return <> 0
           QUALIFY count(*) OVER (PARTITION BY coin_id) >= 20""",
    )
    returns = {(coin_id, day): value for coin_id, day, value in return_rows}
    ids, days = (sorted(set(key_values)) for key_values in zip(*returns, strict=True))
    return ids, np.array(
        [[returns.get((coin_id, day), 0) for day in days] for coin_id in ids]
    )


def test_nearest_neighbours_across_blocks_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(1_500, 60))
    vectors[:500] = vectors[0]
    ids = [f"asset-{i}" for i in range(len(vectors))]
    rows = [
        (name, range(60), vector)
        for name, vector in zip(ids, vectors.tolist(), strict=True)
    ]
    vectors_df = make_df(
        spark, "id string, dimensions array<int>, values array<double>", rows
    )
    assert_near_optimal_neighbours(
        find_nearest_neighbours(vectors_df, 5, block_size=100), ids, vectors
    )


@parametrize_jobs(approx_quote_age_quantiles)
def test_quote_age_quantiles(result, data_dir):
    ages = defaultdict(list)
    for row in read_deduplicated_records(data_dir, "price_quotes"):
        if row["last_updated_at"] is not None:
            ages[row["coin_id"]].append(
                int(row["fetched_at"].timestamp()) - row["last_updated_at"]
            )
    for coin_id, count, *estimates, max_age in collect_rows(result):
        asset_ages = np.array(ages.pop(coin_id))
        assert (count, max_age) == (len(asset_ages), asset_ages.max())
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in asset_ages
            assert (
                np.mean(asset_ages < estimate) - 0.005
                <= quantile
                <= np.mean(asset_ages <= estimate) + 0.005
            )
    assert not ages


@parametrize_jobs(headline_topics)
def test_topic_metrics_roll_up_to_daily_counts_and_sentiment(result, data_dir):
    counts, sentiment_sums = Counter(), Counter()
    for _, _, day, count, sentiment in collect_rows(result):
        counts[day] += count
        sentiment_sums[day] += count * sentiment
    daily_metrics = [
        (day, sentiment_sums[day] / count, count) for day, count in counts.items()
    ]
    assert_same_rows(daily_metrics, query_daily_rows(data_dir, "FROM sentiment"))


def test_recovers_synthetic_topics(spark):
    # Synthetic vocabulary: each day's titles use one topic's words plus a few shared by all topics.
    rng = random.Random(4)
    topics = [
        [stem + "".join(suffix) for suffix in product("abcdef", repeat=2)]
        for stem in "vwxyz"
    ]
    news = [
        (
            parse_utc(f"2024-01-0{day}T12:00:00"),
            " ".join([*rng.sample(topic_words, 4), "news", noise_word]),
        )
        for day, topic_words in enumerate(topics, start=1)
        for noise_word in rng.choices(sum(topics, []), k=300)
    ]
    news_df = make_df(spark, "timestamp timestamp, title string", set(news))
    metrics = collect_rows(
        compute_theme_metrics(news_df, make_raw_df(spark, "lexicon", []))
    )
    dominant_topics = {
        day.day: label.split(", ") for _, label, day, count, _ in metrics if count > 290
    }
    assert (
        len(dominant_topics)
        == len(topics)
        == len({topic_id for topic_id, *_ in metrics})
    )
    assert all(
        set(label) <= set(topics[day - 1]) for day, label in dominant_topics.items()
    )


def test_recovers_common_and_rare_topics_from_large_vocabulary(spark):
    # Synthetic vocabulary: the last topic accounts for about one in 600 titles.
    rng = random.Random(4)
    stems = ["".join(letters) for letters in product("qvwxzkj", repeat=2)][:41]
    topics = [
        [stem + "".join(suffix) for suffix in product("abcdefgh", repeat=2)]
        for stem in stems
    ]
    noise_words, topics[-1] = sum(topics[:-1], []), topics[-1][:10]
    noon = parse_utc("2024-01-01T12:00:00")
    news = [
        (
            noon + timedelta(day),
            " ".join([*rng.sample(topic_words, 4), "news", noise_word]),
        )
        for day, topic_words in enumerate(topics)
        for noise_word in rng.choices(noise_words, k=600 if day < 40 else 40)
    ]
    news_df = make_df(spark, "timestamp timestamp, title string", set(news))
    metrics = sorted(
        collect_rows(compute_theme_metrics(news_df, make_raw_df(spark, "lexicon", []))),
        key=lambda row: row[3],
    )
    assert len(noise_words) > 2_048 and len(
        {topic_id for topic_id, *_ in metrics} - {0}
    ) == len(topics)
    dominant_topics = {day: (label, count) for _, label, day, count, _ in metrics}
    for (_, (label, count)), topic_words in zip(
        sorted(dominant_topics.items()), topics, strict=True
    ):
        assert set(label.split(", ")) <= set(topic_words) and count > (
            570 if len(topic_words) > 10 else 35
        )


def test_sample_data_has_eight_topics_and_few_unassigned_headlines(spark, sample_dir):
    counts = Counter()
    for topic_id, _, _, count, _ in collect_rows(headline_topics(spark, sample_dir)):
        counts[topic_id] += count
    assert len(counts.keys() - {0}) == 8 and counts[0] < 0.06 * counts.total()
