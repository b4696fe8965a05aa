"""Flatten wide JSON price responses, keyed by asset, in a single parsing pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct
from pyspark.sql.types import NumericType, StructField, StructType

from tickertone.functions import evaluate_once
from tickertone.functions.documents import variant_to_number, parse_json_document
from tickertone.functions.times import from_epoch
from tickertone.operators.sizing import repartition_if_small

# Top-level keys with this prefix hold metadata, not assets.
RESERVED_PREFIX = "_"

# Source fields in the price API for each quote value column and for the quote timestamp.
VALUE_FIELDS = {
    "price_usd": "usd",
    "market_cap": "usd_market_cap",
    "volume_24h": "usd_24h_vol",
}
TIME_FIELD = "last_updated_at"

ALL_FIELDS_SCHEMA = "map<string, variant>"


def build_entry_schema(*field_names: str) -> str:
    """Build a schema for only the given fields, which parses faster than ``ALL_FIELDS_SCHEMA``."""
    return "struct<{}>".format(", ".join(f"{name}: variant" for name in field_names))


def parse_response_entries(entry_schema: str) -> Column:
    """Parse ``body`` into a map from top-level key to entry.

    Returns null if the body isn't a valid JSON object. Values that aren't objects become null.
    """
    return parse_json_document("body", f"map<string, {entry_schema}>")


def explode_asset_entries(responses: DataFrame, entry_schema: str) -> DataFrame:
    """Explode responses to one row per asset, replacing ``body`` with ``coin_id`` and ``entry``."""
    exploded = explode(parse_response_entries(entry_schema)).alias("coin_id", "entry")
    entries = repartition_if_small(responses).select("*", exploded)
    is_asset = col("entry").isNotNull() & ~col("coin_id").startswith(RESERVED_PREFIX)
    return entries.filter(is_asset).drop("body")


def extract_snapshot_quotes(responses: DataFrame) -> DataFrame:
    """Extract all USD quotes from raw responses, with the same types as ``quotes.parse_quotes``."""
    entry = col("entry")
    quote = struct(
        variant_to_number(entry[TIME_FIELD], "bigint").alias("timestamp"),
        *[
            variant_to_number(entry[field]).alias(column)
            for column, field in VALUE_FIELDS.items()
        ],
    )
    return (
        explode_asset_entries(
            responses, build_entry_schema(TIME_FIELD, *VALUE_FIELDS.values())
        )
        .withColumn("quote", evaluate_once(quote))
        .select(
            "coin_id", "quote.*", "fetched_at", col("snapshot_id").alias("fetch_id")
        )
        .withColumn("timestamp", from_epoch("timestamp"))
        .filter(_is_quote())
    )


def unpivot_assets(wide_df: DataFrame, keep_absent: bool = False) -> DataFrame:
    """Unpivot per-asset struct columns, as inferred by ``spark.read.json``, into quote rows.

    Intended for short watch lists; ``extract_snapshot_quotes`` doesn't need a column per asset.
    With ``keep_absent``, an asset missing from a row produces a quote with null values.
    """
    asset_fields = [
        field
        for field in wide_df.schema
        if isinstance(field.dataType, StructType)
        and not field.name.startswith(RESERVED_PREFIX)
    ]
    values_ddl = ", ".join(f"{column}: double" for column in VALUE_FIELDS)
    quote_array = array(*map(_build_quote_struct, asset_fields)).cast(
        f"array<struct<coin_id: string, timestamp: timestamp, {values_ddl}>>"
    )
    quotes = wide_df.select(inline(quote_array))
    return quotes if keep_absent else quotes.filter(_is_quote())


def _build_quote_struct(asset: StructField) -> Column:
    entry = col("`{}`".format(asset.name.replace("`", "``")))

    def extract_double(name: str) -> Column:
        # A string in any one file makes Spark infer a string field; its numbers are still valid.
        dtype = asset.dataType[name].dataType if name in asset.dataType.names else None
        can_cast = isinstance(dtype, NumericType) or (
            dtype is not None and dtype.typeName() == "string"
        )
        return (entry[name] if can_cast else lit(None)).try_cast("double")

    timestamp = from_epoch(extract_double(TIME_FIELD))
    return struct(
        lit(asset.name), timestamp, *map(extract_double, VALUE_FIELDS.values())
    )


def _is_quote() -> Column:
    return col("price_usd").isNotNull() | col("timestamp").isNotNull()
