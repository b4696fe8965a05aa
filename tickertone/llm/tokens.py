"""Encode whole texts as token ids using a ``tokenizers`` file.

A byte-level BPE never merges across the space that starts a word. Each batch is therefore split at
those spaces, each distinct chunk is encoded once, and the chunk ids are reassembled for each text.
"""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickertone.llm.batches import to_binary_array, flatten_to_bytes, slice_text_batches

_MAX_FILE_BYTES = 64 * 2**20

# Larger slices contain more repeated words, but use about 20 times their size in memory.
_CHUNK_BYTES = 3 * 2**20

# The regex that a byte-level BPE uses to split text before applying merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches short Latin-script words, which split identically under every Unicode version.
_PLAIN_CHUNK_PATTERN = r"^ [!-~\x{c0}-\x{24f}][\n -~\x{c0}-\x{24f}]{0,63}$"

# Mask of the bytes that never start a whitespace character in UTF-8.
_IS_WORD_START_BYTE = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def get_default_tokenizer_path() -> str:
    """Return the path of the 50,257-token byte-level BPE file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a local tokenizer file to the executors."""
    if Path(path).stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """A faster equivalent of ``Tokenizer.encode`` with ``add_special_tokens=False``.

    If ``plain_specials`` is set, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, plain_specials: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        spec = json.loads(tokenizer_json)
        self._added = [token["content"] for token in spec["added_tokens"]]
        self._merger = None
        if ranks := _get_merge_ranks(spec):
            self._merger = tiktoken.Encoding(
                "chunks",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def documents(
        self, batches: Iterable[pa.RecordBatch], eod_id: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each batch slice with its concatenated token ids and per-text token counts.

        The end-of-document token ``eod_id`` is appended to every text and included in its count.
        """
        for batch in slice_text_batches(batches, _CHUNK_BYTES):
            ids, offsets = self.encode(batch["text"])
            yield batch, np.insert(ids, offsets[1:], eod_id), np.diff(offsets) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset, plus a final end offset."""
        if self._merger is None:
            encoded = self._one_by_one(texts)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        data, offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[spaces] = _IS_WORD_START_BYTE[data[1:][spaces]]
        # A trailing space in a text does not start a word.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._distinct(chunks.dictionary.view(pa.large_string())).take(
            chunks.indices
        )
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _distinct(self, chunks: pa.Array) -> pa.LargeListArray:
        is_plain = pc.match_substring_regex(chunks, _PLAIN_CHUNK_PATTERN)
        for token in self._added:
            is_plain = pc.and_not(is_plain, pc.match_substring(chunks, token))
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        plain = chunks.filter(is_plain)
        fallback = chunks.filter(~is_plain)
        indices = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays(
            [self._in_bulk(plain), self._one_by_one(fallback)]
        ).take(indices)

    def _in_bulk(self, chunks: pa.Array) -> pa.LargeListArray:
        """Encode chunks as one string and split the ids by byte offset. Each must start a word."""
        data, byte_offsets = flatten_to_bytes(chunks)
        ids = self._merger.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        token_offsets = np.searchsorted(
            self._token_bytes[ids].cumsum(), byte_offsets, side="right"
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _one_by_one(self, texts: pa.Array) -> pa.LargeListArray:
        encode = self._tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return pa.array(ids, pa.large_list(pa.uint32()))


def _get_merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, else return None."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        model.get("type", "BPE") != "BPE"
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or spec["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            t["lstrip"] or t["rstrip"] or " " in t["content"]
            for t in spec["added_tokens"]
        )
    ):
        return None
    vocabulary = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if (np.diff([vocabulary[token] for token in merged_tokens]) <= 0).any():
        return None
    # The file stores printable bytes as is and maps the rest, in order, to code points from U+0100.
    non_printable_bytes = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    to_latin1 = {0x100 + index: byte for index, byte in enumerate(non_printable_bytes)}
    tokens = [token for token in vocabulary if len(token) == 1] + merged_tokens
    return {
        token.translate(to_latin1).encode("latin-1"): vocabulary[token]
        for token in tokens
    }
