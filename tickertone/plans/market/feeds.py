"""Quote histories from the wide price feed, alone or merged with the flat feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    lit,
    split,
    struct,
    try_element_at,
    when,
)

from tickertone.functions.documents import variant_to_number
from tickertone.functions.times import from_epoch
from tickertone.operators.quotes import (
    QUOTE_KEY,
    QUOTE_VALUE_COLUMNS,
    parse_timestamped_quotes,
)
from tickertone.operators.snapshots import (
    ALL_FIELDS_SCHEMA,
    TIME_FIELD,
    explode_asset_entries,
    extract_snapshot_quotes,
)
from tickertone.sources.tables import read_table, read_tables

# Maps each output column to the field suffix that the price API appends to the currency code.
FIELD_SUFFIXES = {
    "price": "",
    "market_cap": "_market_cap",
    "volume_24h": "_24h_vol",
    "change_24h": "_24h_change",
}


def extract_currency_quotes(responses: DataFrame) -> DataFrame:
    """Return one row per response, asset and requested currency, dropping null prices."""

    def get_field(name: Column) -> Column:
        return try_element_at("entry", name)

    entries = explode_asset_entries(
        responses.dropDuplicates(["snapshot_id"]), ALL_FIELDS_SCHEMA
    )
    per_currency = entries.withColumn(
        "timestamp", from_epoch(variant_to_number(get_field(lit(TIME_FIELD)), "bigint"))
    ).withColumn("currency", explode(array_distinct(split("vs_currencies", ","))))
    value_columns = [
        variant_to_number(get_field(concat("currency", lit(suffix)))).alias(column)
        for column, suffix in FIELD_SUFFIXES.items()
    ]
    quotes = per_currency.select(
        "snapshot_id", "coin_id", "currency", *value_columns, "timestamp"
    )
    return quotes.filter(col("price").isNotNull())


def combine_quote_feeds(flat: DataFrame, wide: DataFrame) -> DataFrame:
    """Merge two typed feeds, keeping the latest fetch per asset and timestamp.

    ``flat`` takes precedence when fetch times are equal.
    """
    combined = flat.withColumn("is_flat", lit(True)).unionByName(
        wide.withColumn("is_flat", lit(False)), allowMissingColumns=True
    )
    latest_quotes = combined.groupBy(*QUOTE_KEY).agg(
        F.max(struct("fetched_at", "is_flat", "fetch_id", *QUOTE_VALUE_COLUMNS)).alias(
            "winner"
        ),
        (F.min("is_flat") != F.max("is_flat")).alias("in_both"),
    )
    return latest_quotes.select(
        "coin_id",
        "timestamp",
        *[f"winner.{column}" for column in QUOTE_VALUE_COLUMNS],
        when(col("winner.is_flat"), "quotes").otherwise("snapshots").alias("feed"),
        "in_both",
    )


def snapshot_flatten_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten price responses for every requested currency; Silver keeps only USD."""
    return extract_currency_quotes(read_table(spark, data_dir, "price_snapshots"))


def quote_feeds_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both price feeds into one history, recording which feeds contained each quote."""
    quotes, responses = read_tables(spark, data_dir, "price_quotes", "price_snapshots")
    wide = extract_snapshot_quotes(responses).filter(col("timestamp").isNotNull())
    return combine_quote_feeds(parse_timestamped_quotes(quotes), wide)
