"""Top-N selection and deduplication by key.

Spark applies a filter on ``row_number`` in every map task before the shuffle, so each task
shuffles at most ``count`` rows per key, regardless of skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickertone.functions import ColumnOrName


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """Return the top ``count`` rows per key, with their 1-based rank in a new ``place`` column."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in sort order. Null keys compare as equal."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")
