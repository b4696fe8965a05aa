"""Strict JSON parsing for raw files whose keys aren't known in advance.

Documents are parsed as VARIANT. Unlike ``from_json``, this preserves keys that differ only in case,
distinguishes numbers from numeric strings, and keeps one bad value from affecting other fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    rlike,
    startswith,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from tickertone.functions import ColumnOrName

_END_SENTINEL = "tickertone:end-of-document"

# Integers that overflow 64 bits are parsed as decimals with a precision of 19 or more.
_INTEGER_TYPE_PATTERN = r"^(BIGINT|DECIMAL\((19|[23]\d),0\))"


def parse_json_document(text: ColumnOrName, data_type: str = "variant") -> Column:
    """Parse text as exactly one JSON document of ``data_type``, returning null otherwise."""
    # Spark stops parsing after the first value. Parse ``[text, sentinel]`` and check that the
    # sentinel is the second element to reject trailing content.
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    validated = F.filter(
        array(wrapped),
        lambda pair: try_variant_get(pair, "$[1]", "string") == _END_SENTINEL,
    )
    return try_variant_get(get(validated, 0), "$[0]", data_type)


def variant_to_number(value: ColumnOrName, data_type: str = "double") -> Column:
    """Cast a numeric variant to ``data_type``; other values, even numeric strings, become null."""
    # A direct variant cast would also accept "12" and true; casting the JSON text rejects them.
    return to_json(value).try_cast("double").try_cast(data_type)


def infer_json_type(variant_type: ColumnOrName) -> Column:
    """Map a ``schema_of_variant`` result to the type that JSON schema inference would assign.

    Returns bigint, double, string, boolean, array or struct, or null for JSON null.
    """
    return (
        when(startswith(variant_type, lit("STRING")), "string")
        .when(startswith(variant_type, lit("BOOLEAN")), "boolean")
        .when(startswith(variant_type, lit("ARRAY")), "array")
        .when(startswith(variant_type, lit("OBJECT")), "struct")
        .when(rlike(variant_type, lit(_INTEGER_TYPE_PATTERN)), "bigint")
        .when(~startswith(variant_type, lit("VOID")), "double")
    )
