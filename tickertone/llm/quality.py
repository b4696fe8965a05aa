"""Quality filtering by weak supervision.

Each rule votes for a document, votes against it, or abstains. Each rule's accuracy on good and on
bad documents is estimated without labels, using expectation-maximisation (Dawid and Skene, 1979)
over the whole corpus. The votes are then combined into a probability, so one unreliable rule can't
reject a document that the others accept.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    btrim,
    coalesce,
    concat,
    concat_ws,
    exp,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickertone.llm.columns import WHITESPACE_CLASS, ASCII_WHITESPACE, let, split_words
from tickertone.llm.tables import select_hashed_texts, exclude_documents
from tickertone.sources.scratch import materialise

# The most common function words in English, German, French and Spanish.
_STOP_WORDS = """
    the of and to a in is that it for with as was on be by at this are from or have
    der die das und ist zu den dem des mit nicht von für als auf ein eine
    le la les de du et un une en que pour dans sur est
    el los las y del con para por se no una
""".split()

# Priors for rule accuracy and class balance, and their weight as a pseudo-count of documents.
_PRIOR_RIGHT_ON_GOOD = 0.98
_PRIOR_RIGHT_ON_BAD = 0.4
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_DOCUMENTS = 10

# The model is fitted on vote pattern counts; there are at most 3**_MAX_RULES patterns.
_MAX_RULES = 12
_MAX_STEPS, _TOLERANCE = 500, 1e-9

# Number of bits needed to hold any array index.
_POSITION_BITS = 31


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's accuracy on good and on bad documents."""

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of being good and the positive and negative vote weights."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.right_on_good / (1 - self.right_on_bad)),
            np.log((1 - self.right_on_good) / self.right_on_bad),
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior, pos_weights, neg_weights = self.log_odds()
        evidence = sum(
            when(votes[i] > 0, pos_weight).when(votes[i] < 0, neg_weight).otherwise(0.0)
            for i, (pos_weight, neg_weight) in enumerate(
                np.stack([pos_weights, neg_weights], 1).tolist()
            )
        )
        return 1 / (1 + exp(-prior - evidence))


def default_rules() -> dict[str, Column]:
    """Return named rules that vote 1, -1 or 0 (abstain) on the ``compute_text_signals`` columns."""

    def per_word(count_col: str) -> Column:
        return try_divide(count_col, "n_words")

    def vote(is_good: Column, is_bad: Column) -> Column:
        return when(is_bad, -1).when(is_good, 1).otherwise(0)

    def vote_on_ratio(ratio: Column, good_below: float, bad_above: float) -> Column:
        return vote(ratio < good_below, ratio > bad_above)

    mean_word_length = per_word("word_chars")
    stop_word_ratio = per_word("n_stop_words")
    # Vocabulary size grows roughly as the square root of text length.
    lexical_diversity = try_divide("n_distinct_words", sqrt("n_words"))
    return {
        "word_length": vote(
            mean_word_length.between(4, 7), ~mean_word_length.between(3, 10)
        ),
        "stop_words": vote(stop_word_ratio > 0.1, stop_word_ratio < 0.04),
        "variety": vote(lexical_diversity > 5, lexical_diversity < 3),
        "symbols": vote_on_ratio(per_word("n_symbols"), 0.02, 0.1),
        "letterless_words": vote_on_ratio(per_word("n_letterless_words"), 0.05, 0.25),
        "punctuation": vote_on_ratio(per_word("n_punctuation"), 0.35, 0.5),
        "capitals": vote_on_ratio(try_divide("n_capitals", "word_chars"), 0.1, 0.3),
        "repeated_words": vote_on_ratio(per_word("n_repeat_words"), 0.1, 0.4),
        "repeated_lines": vote_on_ratio(
            try_divide("n_dup_lines", "n_lines"), 0.05, 0.3
        ),
    }


def score_quality(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return the ``compute_text_signals`` columns with a quality score and filter result per row.

    ``quality`` is the probability that the document is good and ``objections`` lists the rules
    that voted against it. ``base_failed`` flags texts rejected as too short or too repetitive
    regardless of votes, including null and empty ones. The rest are ``kept`` if their quality is
    at least ``min_probability``. All rows are scored and counted, even duplicates and null ids.
    """
    rules = rules or default_rules()
    if len(rules) > _MAX_RULES:
        raise ValueError(f"at most {_MAX_RULES} rules can vote")
    votes = array(*[coalesce(vote, lit(0)) for vote in rules.values()])
    votes_df = materialise(compute_text_signals(docs).withColumn("votes", votes))
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    patterns = np.array([row["votes"] for row in pattern_counts]).reshape(
        -1, len(rules)
    )
    model = fit_label_model(
        patterns, np.array([row["count"] for row in pattern_counts])
    )

    failed_rules = [when(F.col("votes")[i] < 0, name) for i, name in enumerate(rules)]
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return (
        votes_df.withColumn("quality", model.probability(F.col("votes")))
        .withColumn("objections", concat_ws(",", *failed_rules))
        .withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
        )
        .drop("votes")
    )


def remove_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Drop the documents rejected by ``score_quality``, which receives ``options``."""
    return exclude_documents(
        docs, score_quality(docs, **options).filter(~F.col("kept"))
    )


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Estimate rule accuracies from the document count of each vote pattern.

    Two constraints make the classes identifiable: no rule is worse than chance, and a document
    with no votes is at least as likely to be good as bad.
    """
    pos_votes = (patterns > 0).astype(float)
    neg_votes = (patterns < 0).astype(float)
    ones = np.ones(patterns.shape[1])
    model = LabelModel(
        _PRIOR_GOOD_SHARE, _PRIOR_RIGHT_ON_GOOD * ones, _PRIOR_RIGHT_ON_BAD * ones
    )

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + prior * _PRIOR_DOCUMENTS) / (trials + _PRIOR_DOCUMENTS)

    posterior = np.zeros(len(counts))
    for _ in range(_MAX_STEPS):
        prior, pos_weights, neg_weights = model.log_odds()
        previous = posterior
        posterior = 1 / (
            1 + np.exp(-prior - pos_votes @ pos_weights - neg_votes @ neg_weights)
        )
        if np.allclose(previous, posterior, rtol=0, atol=_TOLERANCE):
            break
        n_good = counts * posterior
        n_bad = counts * (1 - posterior)
        sensitivity = estimate_rate(
            n_good @ pos_votes, n_good @ (pos_votes + neg_votes), _PRIOR_RIGHT_ON_GOOD
        )
        specificity = estimate_rate(
            n_bad @ neg_votes, n_bad @ (pos_votes + neg_votes), _PRIOR_RIGHT_ON_BAD
        )
        good_share = estimate_rate(n_good.sum(), counts.sum(), _PRIOR_GOOD_SHARE)
        model = LabelModel(
            max(good_share, 0.5), sensitivity, np.maximum(specificity, 1 - sensitivity)
        )
    return model


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Compute count statistics over the full text of each document, without a shuffle.

    Words are delimited by ASCII whitespace. ``n_lines`` counts non-blank lines and ``n_dup_lines``
    counts those that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any
    trigram that occurs more than once in the text.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def count_matches(pattern: str) -> Column:
        # Prepend a space so the first word has a leading delimiter like every other word.
        return regexp_count(concat(lit(" "), text), lit(pattern))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _find_repeated_words(words, F.col("windows")),
        "n_distinct_words": size(array_distinct(words)),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(_STOP_WORDS))),
        "n_letterless_words": count_matches(
            rf"[{WHITESPACE_CLASS}][^\p{{L}}{WHITESPACE_CLASS}]++(?!\p{{L}})"
        ),
        "n_punctuation": count_matches(r"\p{Punct}"),
        "n_capitals": count_matches(r"\p{Lu}"),
    }
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(ASCII_WHITESPACE)) != ""
    )
    return (
        select_hashed_texts(docs)
        .withColumns({"words": split_words(text), "lines": non_blank_lines})
        .withColumn("windows", _sorted_trigram_keys(words))
        .select(
            "doc_id",
            "text_hash",
            *[col.cast("bigint").alias(name) for name, col in counts.items()],
        )
    )


def _sorted_trigram_keys(words: Column) -> Column:
    """Return sorted trigram keys, each packing a hash (high bits) and position for fast sorting."""

    def encode_trigram(pos: Column) -> Column:
        digest = xxhash64(words[pos], words[pos + 1], words[pos + 2])
        return shiftleft(digest, _POSITION_BITS).bitwiseOR(pos)

    positions = sequence(lit(0), size(words) - 3)
    return when(size(words) > 3, sort_array(transform(positions, encode_trigram)))


def _find_repeated_words(words: Column, trigram_keys: Column) -> Column:
    """Count words in repeated trigrams, decoding and comparing only those with duplicate hashes."""

    def decode_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        phrase = concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return struct(phrase.alias("phrase"), pos.alias("at"))

    candidates = _find_duplicates_by_key(
        trigram_keys, lambda key: shiftright(key, _POSITION_BITS)
    )
    duplicates = _find_duplicates_by_key(
        sort_array(transform(candidates, decode_trigram)), lambda x: x["phrase"]
    )
    word_positions = transform(
        duplicates["at"], lambda pos: array(pos, pos + 1, pos + 2)
    )
    return coalesce(array_size(array_distinct(flatten(word_positions))), lit(0))


def _find_duplicates_by_key(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array with duplicate keys; null if its size is under two."""

    def collect_duplicates(items: Column) -> Column:
        def matches_previous(i: Column) -> Column:
            return key(items[i]) == key(get(items, i - 1))

        def include_first_occurrence(i: Column) -> Column:
            current_only = array(items[i])
            with_previous = array(items[i - 1], items[i])
            return when(matches_previous(i - 1), current_only).otherwise(with_previous)

        duplicate_indices = F.filter(
            sequence(lit(1), size(items) - 1), matches_previous
        )
        return when(
            size(items) > 1,
            flatten(transform(duplicate_indices, include_first_occurrence)),
        )

    return let(sorted_items, collect_duplicates)
