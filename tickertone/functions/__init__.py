"""Column expression helpers. Each returns a Column without triggering a Spark job."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column from either a Column or a column name, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator; alias the result in a projection.

    Catalyst inlines a plain expression into every filter that uses it, but never a generator.
    """
    return explode(array(expr))
