import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    lit,
    shiftleft,
    when,
    xxhash64,
)

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_prose,
    uses_python_worker,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, read_records, collect_rows
from tickertone.llm.jobs import quality_rules
from tickertone.llm.quality import (
    default_rules,
    fit_label_model,
    score_quality,
    compute_text_signals,
    remove_low_quality,
)

CLEAN_DOCS = [(i, generate_prose(i, 50 + 3 * i)) for i in range(150)]

# Deliberately corrupted prose: menu-style, symbol-heavy and all-caps text.
LOW_QUALITY_DOCS = [
    (1_000 + 10 * variant + i, corrupt(generate_prose(f"{variant} {i}", 120)))
    for variant, corrupt in enumerate(
        [
            lambda text: " | ".join(word for word in text.split() if len(word) > 4),
            lambda text: text.replace(" ", "### "),
            lambda text: text.upper().replace(" ", "!! "),
        ]
    )
    for i in range(10)
]


def expected_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_base_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "ab", "A", "<é>", " ", " ", " ", "\n", "\r", "\t"]
    unique_words = [f"w{i}" for i in range(50)]
    rows = [
        *[
            (n, "".join(rng.choices(fragments, k=rng.randint(0, 200))))
            for n in range(200)
        ],
        *[(300 + size, " ".join(unique_words[:size])) for size in (49, 50)],
        *[(400 + size, " ".join(unique_words + ["x"] * size)) for size in (50, 51)],
        (500, "again " * 200_000),
        *EDGE_CASE_DOCUMENTS,
    ]
    scored_df = score_quality(with_conflicting_columns(documents(spark, rows)))
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert_same_rows(
        scored_df.select("doc_id", *columns),
        [(n, *expected_base_counts(t)) for n, t in rows],
    )
    assert scored_df.filter("(base_failed AND kept) OR kept IS NULL").isEmpty()


def test_removes_low_quality_docs_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_DOCUMENTS)
    )
    expected = CLEAN_DOCS + [
        row for row in EDGE_CASE_DOCUMENTS if len(split_words(row[1])) >= 50
    ]
    assert_same_rows(
        remove_low_quality(docs_df),
        with_conflicting_columns(documents(spark, expected)),
    )


def test_keeps_all_docs_in_clean_corpus(spark):
    assert score_quality(documents(spark, CLEAN_DOCS)).filter("NOT kept").isEmpty()


def test_noisy_rule_is_outvoted(spark):
    rules = default_rules() | {"coin": when(col("text_hash") % 3 == 0, -1).otherwise(1)}
    scored_df = score_quality(documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS), rules)
    retained_rows = collect_rows(
        scored_df.filter("kept").select("doc_id", "objections")
    )
    assert sorted(doc_id for doc_id, _ in retained_rows) == [
        doc_id for doc_id, _ in CLEAN_DOCS
    ]
    assert sum(objections == "coin" for _, objections in retained_rows) > 30


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(3)
    sensitivity = np.array([0.99, 0.9, 0.8, 0.7, 0.95])
    specificity = np.array([0.6, 0.9, 0.7, 0.8, 0.3])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((200_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((200_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.right_on_good == pytest.approx(sensitivity, abs=0.01)
    assert model.right_on_bad == pytest.approx(specificity, abs=0.015)


def test_predictions_match_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_records(sample_dir, "labels")
    }
    scored_df = quality_rules(spark, sample_dir)
    predictions = collect_rows(
        scored_df.filter("NOT base_failed").select("doc_id", "kept")
    )
    assert (
        np.mean(
            [labels[doc_id] == kept for doc_id, kept in predictions if doc_id in labels]
        )
        > 0.98
    )


def test_text_signals_do_not_use_python_worker(spark):
    assert not uses_python_worker(compute_text_signals(documents(spark, CLEAN_DOCS)))


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    word = concat(lit("w"), col("id"))
    digest = shiftleft(xxhash64(lit("a"), lit("b"), word), 31)
    buckets_df = (
        spark.range(500_000).groupBy(digest).agg(collect_list(word).alias("words"))
    )
    word_a, word_b = buckets_df.filter(F.size("words") == 2).first()["words"]
    texts = [
        (1, f"a b {word_a} a b {word_b}"),
        (2, f"a b {word_a} x a b {word_b} y a b {word_a}"),
    ]
    signals_df = compute_text_signals(documents(spark, texts))
    assert_same_rows(signals_df.select("doc_id", "n_repeat_words"), [(1, 0), (2, 6)])


def test_counts_letterless_words_at_any_position(spark):
    signals_df = compute_text_signals(
        documents(spark, enumerate(["12 a", "a 12", "1\n2 3a --", "", None]))
    )
    expected = [(0, 1), (1, 1), (2, 3), (3, 0), (4, 0)]
    assert_same_rows(signals_df.select("doc_id", "n_letterless_words"), expected)
