import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, read_records, collect_rows
from tickertone.llm.jobs import best_fit_packing
from tickertone.llm.packing import (
    assemble_sequences,
    pack_chunks,
    plan_best_fit,
    tokenize_and_chunk,
)
from tickertone.llm.tokens import Encoder, get_default_tokenizer_path


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(get_default_tokenizer_path()).read_text())


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def reference_best_fit_sizes(lengths, capacity):
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        candidates = [size for size in bin_sizes if size + length <= capacity]
        if candidates:
            bin_sizes[bin_sizes.index(max(candidates))] += length
        else:
            bin_sizes.append(length)
    return sorted(bin_sizes)


def get_contiguous_sequence_lengths(placements):
    """Return sorted sequence lengths from ``(sequence, offset, length)``, asserting contiguity."""
    sequence_lengths = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    return sorted(sequence_lengths.values())


fragment_strategy = st.sampled_from(
    [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "the",
        "Über",
        "'s",
        "'",
        "42",
        "!?",
        "\xa0",
        "\u3000",
        "\x85",
    ]
    + ["<|endoftext|>", "<|", "\x1c", "×", "😀", "日本"]
)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(fragment_strategy | st.text(max_size=3)).map("".join), min_size=1)
)
def test_token_ids_match_reference_tokenizer(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


def test_special_tokens_can_be_encoded_as_plain_text():
    plain_encoder = Encoder(
        Path(get_default_tokenizer_path()).read_text(), plain_specials=True
    )
    assert 50256 not in encode_texts(plain_encoder, ["a <|endoftext|> b"])[0]


def test_encoder_supports_other_tokenizer_types():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:9]
    tokenizer = Tokenizer.from_file(str(path))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_texts(Encoder(path.read_text()), texts) == expected


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_histogram_plan_matches_per_chunk_best_fit(histogram):
    placements = [
        (
            run.first_bin + i // run.per_bin,
            run.load + i % run.per_bin * run.group,
            run.group,
        )
        for run in plan_best_fit(histogram, 30)
        for i in range(run.rows)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert get_contiguous_sequence_lengths(placements) == reference_best_fit_sizes(
        Counter(histogram).elements(), 30
    )


def test_plan_stays_small_for_trillions_of_chunks():
    rng = random.Random(2)
    histogram = {length: rng.randrange(1, 10**10) for length in range(1, 1025)}
    assert len(plan_best_fit(histogram, 1024)) < 5_000


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    rows = [(n, " a" * n) for n in (62, 63, 64, 127)] + [
        (n, generate_prose(n, n)) for n in range(40)
    ]
    rows += EDGE_CASE_DOCUMENTS
    chunks = tokenize_and_chunk(
        with_conflicting_columns(documents(spark, rows)),
        get_default_tokenizer_path(),
        64,
        2,
    )
    expected = []
    for doc_id, text in rows:
        ids = [*ids_of(text), 2]
        expected += [
            (doc_id, ids[max(stop - 64, 0) : stop]) for stop in range(len(ids), 0, -64)
        ]

    actual = []
    for _, ids, doc_ids, lengths in collect_rows(
        assemble_sequences(pack_chunks(chunks, 64))
    ):
        assert sum(lengths) <= 64
        parts = np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths)[:-1])
        actual += zip(doc_ids, map(np.ndarray.tolist, parts), strict=True)
    assert_same_rows(actual, expected)


def test_packing_ignores_partitioning_and_overwrites_conflicting_columns(spark):
    length = when(col("id") % 3 == 0, 50).otherwise(col("id") % 47 + 1).alias("length")
    chunks = spark.range(900).select(
        col("id").alias("doc_id"), lit(0).alias("piece"), length
    )
    packed = pack_chunks(chunks, 50)
    repacked = pack_chunks(with_conflicting_columns(chunks.repartition(5)), 50)
    assert_same_rows(
        repacked.filter("payload = 'payload'").select(*packed.columns), packed
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_chunks(
            make_df(spark, "doc_id bigint, piece int, length bigint", [(1, 0, length)]),
            10,
        )


def test_job_accounts_for_every_token(spark, sample_dir, ids_of):
    ids = {
        row["doc_id"]: [*ids_of(row["text"]), 2]
        for row in read_records(sample_dir, "documents")
    }
    packed = sorted(collect_rows(best_fit_packing(spark, sample_dir)))
    lengths = defaultdict(list)
    for doc_id, chunk_index, start, length, crc32, _, _ in packed:
        assert (chunk_index, start) == (len(lengths[doc_id]), sum(lengths[doc_id]))
        assert chunk_index == 0 or length == 1024
        assert crc32 == zlib.crc32(np.array(ids[doc_id][start : start + length], "<u4"))
        lengths[doc_id].append(length)
    assert {n: sum(sizes) for n, sizes in lengths.items()} == {
        n: len(tokens) for n, tokens in ids.items()
    }
    sequence_lengths = get_contiguous_sequence_lengths(
        (row[5], row[6], row[3]) for row in packed
    )
    assert sequence_lengths == reference_best_fit_sizes(
        [row[3] for row in packed], 1024
    )
