"""Tokenization and normalization of headline text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    zip_with,
)

from tickertone.functions import ColumnOrName, as_column

# Headings up to this many code points are section labels and buttons rather than news.
MAX_LABEL_LENGTH = 15


def tokenize(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens of Unicode letters, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def to_bigrams(tokens: ColumnOrName) -> Column:
    """Build space-separated bigrams from an array of tokens."""
    bigram_count = greatest(array_size(tokens) - 1, lit(0))
    return zip_with(
        F.slice(tokens, 1, bigram_count),
        F.slice(tokens, 2, bigram_count),
        lambda first, second: concat_ws(" ", first, second),
    )


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase and trim text, collapsing consecutive Unicode whitespace to a single space."""
    return trim(regexp_replace(lower(text), r"\p{IsWhite_Space}+", " "))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is null, empty or only Unicode whitespace."""
    text = as_column(text)
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def is_headline_length(text: ColumnOrName) -> Column:
    """Check whether text is long enough to be a headline."""
    return length(text) > MAX_LABEL_LENGTH
