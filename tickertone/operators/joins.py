"""Join helpers that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct, when


def join_by_date(df: DataFrame, date_lookup: DataFrame, how: str = "left") -> DataFrame:
    """Join on ``calc_date`` to a table with a fixed number of rows per date.

    The table's size is bounded by the date range regardless of data volume, so it is always broadcast.
    """
    return df.join(broadcast(date_lookup), "calc_date", how)


def null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``df``.

    Use this to join a DataFrame back to its own aggregate. A plain equi-join would reuse the
    aggregate's partitioning, but adaptive query execution (AQE) only splits skewed partitions when
    both sides come directly from a shuffle, as they do with null-safe join keys.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def null_safe_semi_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys have a null-safe match in ``lookup``."""
    return null_safe_join(df, lookup.select(*keys), keys, "left_semi")


def null_safe_anti_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys have no null-safe match in ``lookup``."""
    return null_safe_join(df, lookup.select(*keys), keys, "left_anti")


def with_change_type(
    after: DataFrame,
    before: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Add a column that marks each row of ``after`` as inserted, updated or unchanged."""
    previous = before.select(*keys, struct(*value_columns).alias("_before"))
    change_type = (
        when(col("_before").isNull(), "inserted")
        .when(col("_before") == struct(*value_columns), "unchanged")
        .otherwise("updated")
    )
    return (
        null_safe_join(after, previous, keys)
        .withColumn(output_column, change_type)
        .drop("_before")
    )
