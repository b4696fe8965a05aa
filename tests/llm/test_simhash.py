import random
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.brute_force import find_connected_components
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    ascii_lower,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, read_records, collect_rows
from tickertone.llm import pigeonhole
from tickertone.llm.jobs import simhash_near_dedup
from tickertone.llm.simhash import (
    compute_fingerprints,
    find_near_duplicate_groups,
    remove_near_duplicates,
)


def reference_simhash(text, size=3):
    words = split_words(ascii_lower(text or ""))
    shingles = [
        words[i : i + size] for i in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_hamming_pairs(fingerprints, max_distance):
    fingerprints = np.unique(fingerprints)
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    left_idx, right_idx = np.nonzero(np.triu(distances <= max_distance, 1))
    return set(
        zip(
            fingerprints[left_idx].tolist(),
            fingerprints[right_idx].tolist(),
            strict=True,
        )
    )


def expected_groups(rows):
    """Return each row's ID, its unsigned fingerprint and the minimum ID in its group."""
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    values = np.array([value for _, value in fingerprints], np.uint64)
    roots = find_connected_components(
        values.tolist(), brute_force_hamming_pairs(values, 2)
    )
    min_ids = {
        roots[value]: n
        for n, value in sorted(p for p in fingerprints if p[0] is not None)[::-1]
    }
    return [
        (doc_id, value, min_ids.get(roots[value])) for doc_id, value in fingerprints
    ]


def make_near_duplicate_chain(count):
    """Yield texts changed one word at a time, so the first and last match only transitively."""
    words = generate_prose("drift", 1_500).split()
    rng = random.Random(5)
    for i in range(count):
        words[rng.randrange(len(words))] = f"edit{i}"
        yield " ".join(words)


ROWS = [
    *zip(
        random.Random(6).sample(range(60), 60),
        make_near_duplicate_chain(60),
        strict=True,
    ),
    *[(100 + i, generate_prose("copied", 60)) for i in range(200)],
    (None, generate_prose("copied", 60).upper().replace("Ü", "ü").replace(" ", "\t\n")),
    *EDGE_CASE_DOCUMENTS,
]


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_python_reference(spark, size):
    actual = collect_rows(
        compute_fingerprints(documents(spark, EDGE_CASE_DOCUMENTS), size)
    )
    expected = [
        (doc_id, reference_simhash(text, size)) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows([(doc_id, value % 2**64) for doc_id, _, value in actual], expected)


@pytest.mark.parametrize(
    ("max_distance", "candidates_per_probe"), [(0, 30), (2, 30), (2, 0.05), (5, 30)]
)
def test_finds_all_hamming_pairs_in_skewed_fingerprints(
    spark, monkeypatch, max_distance, candidates_per_probe
):
    # A high candidate cost makes fingerprints in hot buckets probe their full Hamming neighbourhood.
    monkeypatch.setattr(pigeonhole, "_CANDIDATES_PER_PROBE", candidates_per_probe)
    rng = np.random.default_rng(7)
    uniform = rng.integers(-(2**63), 2**63, 800)

    def flip_random_bits(values, max_flips):
        for _ in range(max_flips):
            masks = rng.integers(0, 2, len(values)) << rng.integers(0, 64, len(values))
            values = values ^ masks
        return values

    clustered = flip_random_bits(uniform[:1].repeat(1_500), 6)
    shared_prefix = uniform & (2**34 - 1)
    samples = [
        uniform,
        flip_random_bits(uniform, 4),
        clustered,
        shared_prefix,
        flip_random_bits(shared_prefix, 4),
    ]
    values = np.unique(np.concatenate(samples))
    pairs_df = pigeonhole.find_hamming_pairs(
        make_df(spark, "fingerprint bigint", zip(values)), max_distance
    )
    assert set(collect_rows(pairs_df)) == brute_force_hamming_pairs(
        values, max_distance
    )


def test_allocates_minimum_cost_valid_thresholds():
    costs = np.random.default_rng(8).random((50, 3, 5)).cumsum(axis=2)
    thresholds, total_costs = pigeonhole.allocate_thresholds(costs)
    allocations = [alloc for alloc in product(range(5), repeat=3) if sum(alloc) == 4]
    for row_costs, chosen, cost in zip(costs, thresholds, total_costs, strict=True):
        assert tuple(chosen + 1) == min(
            allocations, key=lambda alloc: row_costs[range(3), alloc].sum()
        )
        assert cost == pytest.approx(row_costs[range(3), chosen + 1].sum())


def test_correlated_bits_share_a_partition():
    bit_groups = np.arange(64) % 4
    partitions = pigeonhole.partition_bits(
        -0.8 * (bit_groups[:, None] == bit_groups), 4
    )
    assert sorted(partitions) == [list(range(start, 64, 4)) for start in range(4)]


def test_bit_partition_count_decreases_as_corpus_grows():
    assert [
        pigeonhole.choose_partition_count(total, 2) for total in (10**5, 10**10, 10**14)
    ] == [3, 2, 1]


def test_near_duplicate_groups_match_brute_force(spark):
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, ROWS))
    )
    actual = collect_rows(groups_df.select("doc_id", "fingerprint", "component_id"))
    assert_same_rows(
        [(n, value % 2**64, root) for n, value, root in actual], expected_groups(ROWS)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    expected = {
        row
        for row, (n, _, root) in zip(ROWS, expected_groups(ROWS), strict=True)
        if n == root
    }
    deduplicated_df = remove_near_duplicates(
        with_conflicting_columns(documents(spark, ROWS))
    )
    assert_same_rows(
        deduplicated_df, with_conflicting_columns(documents(spark, expected))
    )


def test_simhash_job_matches_reference_on_sample_documents(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", root) for doc_id, value, root in expected_groups(rows)
    ]
    assert_same_rows(simhash_near_dedup(spark, sample_dir), expected)
