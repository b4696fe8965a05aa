"""Detect credentials in text using regex patterns and a randomness score.

One character-level Markov chain is trained on random strings and another on ordinary identifiers.
Long tokens that are far more likely under the first are reported, which catches key formats that
no pattern covers. Texts are scanned without a shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    initcap,
    instr,
    left,
    length,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tickertone.llm.columns import constant_array, let, prefix_scan
from tickertone.llm.tables import select_hashed_texts, sample_training_texts

SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
_ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
_HEX = "[0-9a-f]{16,}"

# Token alphabet. Markov state 0 represents the start of a token and any out-of-alphabet character.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_NUM_STATES = len(_ALPHABET) + 1

# Tokens are processed in chunks because an entire embedded file can be a single token.
_TRANSITIONS_PER_CHUNK = 1024

# Each transition gets a pseudo-count of 0.5, and a fraction of its count is spread over its
# character class. This keeps bigrams missing from the samples from being scored as random.
_SMOOTHING, _BACK_OFF = 0.5, 0.15
_CHARACTER_CLASSES = np.array(
    [0] + [1 + c.islower() + 2 * c.isupper() + 3 * c.isdigit() for c in _ALPHABET]
)

# Words commonly found in code identifiers and URLs.
_CODE_WORDS = """
    abstract access account add address api application array async auth backup base buffer build
    button cache call check class client column config connection content context controller count
    create current data default delete document download element error event exception factory
    field file filter find form format function get global group handler header helper http id
    image index info input instance item java json key label layout length library line link list
    load local lock log main manager map max message method min model module name network next node
    number object option output page parse path policy pool process project property provider proxy
    query queue read record remove request resource response result row run search server service
    session set size source start state static status stream string style system table task test
    text thread time token type update url user util value version view widget window write zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio of each state transition in random versus ordinary strings."""

    log_ratios: np.ndarray

    def scores(self, tokens: Column) -> Column:
        """Return the log-likelihood ratio of each token in an array; positive suggests random."""

        def score_token(token: Column, ratios: Column) -> Column:
            def add_chunk_score(score: Column, chunk: Column) -> Column:
                return aggregate(
                    _encode_transitions(chunk), score, lambda acc, i: acc + ratios[i]
                )

            return aggregate(_pieces(token), lit(0.0), add_chunk_score)

        return let(
            constant_array(self.log_ratios.ravel()),
            lambda ratios: transform(tokens, lambda token: score_token(token, ratios)),
        )


def fit_randomness_model(samples_df: DataFrame) -> RandomnessModel:
    """Train both Markov chains on all rows with a non-null ``token`` and ``is_random`` label."""
    transitions_df = (
        samples_df.dropna(subset=["token", "is_random"])
        .select(
            col("is_random").cast("int"), explode(_pieces(col("token"))).alias("piece")
        )
        .select("is_random", explode(_encode_transitions(col("piece"))).alias("step"))
    )
    counts = np.full((2, _NUM_STATES * _NUM_STATES), _SMOOTHING)
    for label, transition, count in (
        transitions_df.groupBy("is_random", "step").count().collect()
    ):
        counts[label, transition] += count
    counts = counts.reshape(2, _NUM_STATES, _NUM_STATES)
    same_class = _CHARACTER_CLASSES[:, None] == _CHARACTER_CLASSES
    counts += _BACK_OFF * counts @ (same_class / same_class.sum(axis=1))
    ordinary_log_probs, random_log_probs = np.log(
        counts / counts.sum(axis=2, keepdims=True)
    )
    return RandomnessModel(random_log_probs - ordinary_log_probs)


def build_seed_samples(
    docs: DataFrame, max_documents: int = 300, num_synthetic: int = 8_000
) -> DataFrame:
    """Build labelled training tokens for a corpus that has no labels yet.

    Negative samples are words from at most ``max_documents`` documents, some upper-cased, plus
    ``num_synthetic`` code-style identifiers. Positive samples are ``num_synthetic`` digests
    encoded in the alphabets commonly used for keys.
    """
    word_pattern = r"(?<![\p{L}\p{N}])[A-Za-z][a-z]{3,}+(?![A-Z\p{N}])"
    words_df = sample_training_texts(docs, max_documents).select(
        explode(regexp_extract_all("text", lit(word_pattern), 0)).alias("token")
    )
    seed = col("id")
    seeds_df = docs.sparkSession.range(num_synthetic)
    cased_token = when(xxhash64("token") % 4 == 0, upper("token")).otherwise(
        col("token")
    )
    ordinary_df = (
        words_df.distinct()
        .select(cased_token)
        .union(seeds_df.select(_generate_identifier(seed)))
    )
    random_df = seeds_df.select(_generate_random_key(seed), lit(True))
    return (
        ordinary_df.withColumn("is_random", lit(False))
        .union(random_df)
        .toDF("token", "is_random")
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_score: float = 10.0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and secret ``spans`` (``start``, ``end``, ``kind``).

    Offsets are zero-based code point positions, and the end is exclusive. The kinds are:

    * ``assign``: a name such as password or token, with a value of 12 characters or more;
    * ``access``: an access key id that begins with AKIA, of 18 characters or more;
    * ``hex``: 16 or more lower-case hex digits;
    * ``random``: a token of ``min_length`` characters or more whose log-likelihood ratio is at
      least ``min_score``, unless a span of another kind covers it.

    Spans are ordered by start, then by kind as listed, and spans of different kinds may overlap.
    Null and empty texts have no spans. All rows are returned, including duplicates and null ids.
    """

    def filter_random_tokens(tokens: Column) -> Column:
        return let(
            model.scores(tokens["content"]),
            lambda scores: F.filter(tokens, lambda _, i: scores[i] >= min_score),
        )

    text = col("text")
    token_pattern = f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_length},}}"
    # Match short assignments too and filter them out afterwards, so no match starts inside one.
    long_value_pattern = f"^{_ASSIGNMENT}{_VALUE}{{12}}"
    matches = concat(
        F.filter(
            _find_match_spans(text, f"{_ASSIGNMENT}{_VALUE}+", "assign"),
            lambda span: span["content"].rlike(long_value_pattern),
        ),
        _find_match_spans(text, _ACCESS_KEY, "access"),
        _find_match_spans(text, _HEX, "hex"),
        let(_find_match_spans(text, token_pattern, "random"), filter_random_tokens),
    )
    spans = transform(
        let(sort_array(matches), _drop_covered_random_spans),
        lambda span: struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            lit(list(SECRET_KINDS))[span["kind"]].alias("kind"),
        ),
    )
    return select_hashed_texts(docs).select("doc_id", "text", spans.alias("spans"))


def _find_match_spans(text: Column, pattern: str, kind: str) -> Column:
    """Return a pattern's matches with their offsets, derived from the match and gap lengths."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, content: length(gap) + length(content)
        )
        return zip_with(
            matches,
            when(size(matches) > 0, prefix_scan(strides, lambda a, b: a + b)).otherwise(
                array()
            ),
            lambda content, end: struct(
                (end - length(content)).alias("start"),
                lit(SECRET_KINDS.index(kind)).alias("kind"),
                end.alias("end"),
                content.alias("content"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def _drop_covered_random_spans(spans: Column) -> Column:
    def should_keep(max_ends: Column, span: Column, i: Column) -> Column:
        is_random = span["kind"] == SECRET_KINDS.index("random")
        return ~is_random | (coalesce(get(max_ends, i - 1), lit(0)) < span["end"])

    return let(
        prefix_scan(spans["end"], greatest),
        lambda max_ends: F.filter(
            spans, lambda span, i: should_keep(max_ends, span, i)
        ),
    )


def _pieces(token: Column) -> Column:
    """Split a token into chunks that overlap by one character. A leading space marks the start."""
    chunk_pattern = (
        f"(?s)(?=(.{{2,{_TRANSITIONS_PER_CHUNK + 1}}})).{{1,{_TRANSITIONS_PER_CHUNK}}}"
    )
    return regexp_extract_all(concat(lit(" "), token), lit(chunk_pattern), 1)


def _encode_transitions(chunk: Column) -> Column:
    """Return the state transition index for each pair of adjacent characters."""
    characters = regexp_extract_all(chunk, lit("(?s)."), 0)
    return let(
        transform(characters, lambda character: instr(lit(_ALPHABET), character)),
        lambda states: transform(
            F.slice(states, 2, _TRANSITIONS_PER_CHUNK),
            lambda state, prev_idx: states[prev_idx] * _NUM_STATES + state,
        ),
    )


def _generate_identifier(seed: Column) -> Column:
    vocabulary = split(lit(" ".join(_CODE_WORDS)), " ")
    word_indices = [
        pmod(xxhash64(seed, lit(n)), lit(len(_CODE_WORDS))) for n in range(4)
    ]
    words = [vocabulary[i] for i in word_indices]
    digits = pmod(xxhash64(seed), lit(10**16)).cast("string")
    styles = [
        concat(words[0], *map(initcap, words[1:])),
        concat(*map(initcap, words)),
        concat_ws("_", *words),
        upper(concat_ws("_", *words)),
        concat_ws("-", *words, right(digits, lit(4))),
        concat_ws("/", words[0], concat(words[1], right(digits, lit(1))), *words[2:]),
        regexp_replace(digits, r"(\d{4})(?=\d)", "$1-"),
        digits,
    ]
    return array(*styles)[seed % len(styles)]


def _generate_random_key(seed: Column) -> Column:
    digest = sha2(seed.cast("string"), 384)
    base64 = F.base64(unhex(digest))
    encodings = [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        *[
            regexp_replace(base64, excluded, "")
            for excluded in ("[+/]", "[a-z+/]", "[A-Z+/]")
        ],
    ]
    return left(array(*encodings)[seed % len(encodings)], lit(32))
