"""Column expression helpers for text and array columns."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    when,
)

# ASCII whitespace, as literal characters and as the body of a regex character class.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WHITESPACE_CLASS = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return regexp_extract_all(text, lit(f"[^{WHITESPACE_CLASS}]+"), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative function.

    Each pass doubles the range that an element covers (Hillis-Steele). Appending running totals
    one at a time would copy the array on every append, which takes quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), length(F.bin(size(values))) - 1)
        strides = transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
        return aggregate(strides, values, scan_step)

    return let(values, scan)


def constant_array(values: Iterable[float]) -> Column:
    """Build a constant array of model weights, sent to the JVM in one call, not one per element."""
    serialised = ",".join(f"{value:.5g}" for value in values)
    return split(lit(serialised), ",").cast("array<double>")
