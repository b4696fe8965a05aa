import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, read_records, collect_rows
from tickertone.llm.cgk import Walks
from tickertone.llm.decontamination import (
    find_benchmark_matches,
    substring_edit_distance,
    remove_contaminated,
)
from tickertone.llm.jobs import benchmark_decontamination


def items(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


def normalize_words(text):
    return re.findall(r"[^\W_]+", text.lower())


def reference_substring_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (symbol != text_symbol),
                )
            )
    return min(row), row.index(min(row))


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        new_word = f"new{rng.randrange(1_000)}"
        words[i : i + 1] = rng.choice([[new_word], [new_word, words[i]], []])
    return " ".join(words)


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=120))
def test_bit_parallel_distance_matches_dp_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_substring_distance(
        pattern, text
    )


def test_meets_recall_target_at_max_edit_distance(spark):
    rng = random.Random(9)
    sizes = [7, 14, 20, 27, 34, 40, 47, 48, 49, 60, 100, 220]
    benchmark = [
        (i, generate_prose(f"item {i}", size)) for i, size in enumerate(sizes * 2)
    ]
    rows, expected = [], set()
    for doc_id, (item_id, text) in enumerate(benchmark * 25):
        size = len(text.split())
        max_edits = size * 15 // 100
        edited_text = apply_random_edits(text, max_edits + (doc_id % 5 == 0) * 2, rng)
        padding = [
            generate_prose(f"{doc_id} {side}", rng.choice([0, 30])) for side in "ab"
        ]
        rows.append((doc_id, f" {edited_text} ".join(padding)))
        edits, end = substring_edit_distance(
            normalize_words(text), normalize_words(rows[-1][1])
        )
        if edits <= max_edits:
            expected.add((doc_id, item_id, size, edits, end))
    matches = find_benchmark_matches(documents(spark, rows), items(spark, benchmark))
    actual = set(
        collect_rows(
            matches.select("doc_id", "item_id", "passage_words", "edits", "end_word")
        )
    )
    assert 480 <= len(expected) < len(rows)
    assert actual <= expected and len(actual) >= 0.95 * len(expected)


def test_multiple_blocks_give_same_matches_in_single_corpus_scan(spark):
    rng = random.Random(13)
    benchmark = [(i, generate_prose(f"item {i}", 10 + 3 * i)) for i in range(30)]
    contaminated = [
        (n, f"{generate_prose(n, 20)} {apply_random_edits(text, n // 3, rng)}")
        for n, text in benchmark
    ]
    docs = documents(
        spark, contaminated + [(i, generate_prose(i, 200)) for i in range(100, 300)]
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    single_block_matches = collect_rows(
        find_benchmark_matches(docs, items(spark, benchmark))
    )
    instrumented_df = docs.mapInArrow(count_rows, docs.schema)
    multi_block_matches = find_benchmark_matches(
        instrumented_df, items(spark, benchmark), block_bytes=2_000
    )
    assert len(single_block_matches) >= 28
    assert_same_rows(multi_block_matches, single_block_matches)
    assert rows_read.value == docs.count()


def test_higher_recall_requires_more_walks():
    low_recall, high_recall = (
        Walks.for_recall(0.15, recall, seed=0) for recall in (0.6, 0.99)
    )
    assert len(low_recall.places) < len(high_recall.places)


QUESTION = generate_prose("question", 14)
ANSWER = generate_prose("answer", 30)
BENCHMARK = [
    *[(1, f"{QUESTION}\nShort line.\n{ANSWER}")] * 2,
    (2, "Wie groß ist Ärger – „wirklich“?"),
    (3, "Wie groß ist Ärger – „wirklich“?"),
    (None, "日本の首都はどこですか"),
    (4, None),
    (5, ""),
    (6, "?!"),
]
CONTAMINATED = [
    *[(1, f"Before: {QUESTION.upper()} short, line\n\n{ANSWER} Again: {QUESTION}")] * 2,
    (2, f"{generate_prose('filler', 20_000)} {QUESTION}"),
    (None, "WIE\xa0groß ist ärger, wirklich"),
    (3, "質問：「日本の首都はどこですか」と聞かれた"),
]
# The first two rows would together match the question if windows crossed document boundaries.
CLEAN = [
    (10, " ".join(QUESTION.split()[:7])),
    (11, " ".join(QUESTION.split()[7:])),
    (12, " ".join(reversed(ANSWER.split()))),
    (1, "Short line."),
    *EDGE_CASE_DOCUMENTS,
]


@pytest.mark.parametrize("block_bytes", [2**21, 250])
def test_handles_edge_case_items_and_documents(spark, block_bytes):
    docs = with_conflicting_columns(documents(spark, CLEAN + CONTAMINATED)).coalesce(1)
    benchmark = with_conflicting_columns(items(spark, BENCHMARK))
    matches = find_benchmark_matches(docs, benchmark, block_bytes=block_bytes)
    assert_same_rows(
        matches.select(
            "doc_id", "item_id", "whole_item", "passage_words", "edits", "end_word"
        ),
        [
            (1, 1, True, 46, 0, 47),
            (2, 1, False, 14, 0, 20_014),
            (None, 2, True, 5, 0, 5),
            (None, 3, True, 5, 0, 5),
            (3, None, True, 11, 0, 13),
        ],
    )


def test_preserves_clean_documents_and_their_columns(spark):
    docs = with_conflicting_columns(documents(spark, CLEAN + CONTAMINATED))
    clean_df = remove_contaminated(docs, items(spark, BENCHMARK))
    assert_same_rows(clean_df, with_conflicting_columns(documents(spark, CLEAN)))


@pytest.mark.parametrize("benchmark", [[], [(1, "?!")]])
def test_benchmark_without_words_matches_nothing(spark, benchmark):
    assert find_benchmark_matches(
        documents(spark, CLEAN), items(spark, benchmark)
    ).isEmpty()


def test_job_finds_all_exact_matches_in_sample(spark, sample_dir):
    def read_normalized_texts(table, id_column):
        rows = read_records(sample_dir, table)
        return [
            (row[id_column], f" {' '.join(normalize_words(row['text']))} ")
            for row in rows
        ]

    benchmark = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_normalized_texts("documents", "doc_id")
        for item_id, item in benchmark
        if item in text
    ]
    actual = benchmark_decontamination(spark, sample_dir).filter(
        "whole_item AND edits = 0"
    )
    assert expected
    assert_same_rows(actual.select("doc_id", "item_id"), expected)
