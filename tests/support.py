"""Test helpers for building small tables, comparing results and injecting job failures."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.sources.tables import SCHEMAS, table_path


def parse_utc(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_epoch_seconds(text):
    return int(parse_utc(text).timestamp())


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts using a raw table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_raw_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def evaluate_expression(spark, expression, data_type, values):
    """Evaluate an expression for each input, supplied in a column named ``value``."""
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(input_df.select(expression))]


def write_tables(data_dir, **tables):
    """Write all raw tables to a directory. Tables that are not provided are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def write_files(root, documents):
    """Write files relative to ``root``: strings verbatim, other values as multi-line JSON."""
    for relative_path, document in documents.items():
        path = Path(root, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            document if isinstance(document, str) else json.dumps(document, indent=4)
        )


def read_records(data_dir, name):
    """Read a raw table as a list of dicts."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir, sql, **overrides):
    """Run a DuckDB query over the raw tables, optionally overriding the rows of named tables."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if name in overrides:
            connection.register(name, make_arrow_table(name, overrides[name]))
        else:
            connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection.sql(sql).to_arrow_table()


def to_arrow(result):
    """Convert a DataFrame or Arrow table to an Arrow table with all timestamp columns in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def collect_rows(result):
    """Collect the rows of a DataFrame, Arrow table or other iterable into a list of tuples."""
    if not isinstance(result, DataFrame | pa.Table):
        return list(result)
    return list(
        zip(*[column.to_pylist() for column in to_arrow(result).columns], strict=True)
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, comparing floats with a relative tolerance."""

    def sort_key(row):
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-11)
        return left == right

    actual = sorted(collect_rows(actual), key=sort_key)
    expected = sorted(collect_rows(expected), key=sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_same_table(actual, expected):
    """Assert that schemas and rows match, ignoring row order."""
    actual = to_arrow(actual)
    expected = to_arrow(expected)
    assert actual.schema == expected.schema, (actual.schema, expected.schema)
    assert_same_rows(actual, expected)


def parametrize_jobs(*jobs):
    """Parametrize a test to run against the ``result`` fixture of each given job."""
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@contextmanager
def crashing(owner, method):
    """Patch a method to simulate an application crash and assert that the block fails with it."""
    with (
        patch.object(owner, method, side_effect=OSError("simulated crash")),
        pytest.raises(Exception, match="simulated crash"),
    ):
        yield


def session_with_cache_dir(spark, cache_dir):
    """Create a session with its own checkpoint directory for intermediate results."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(cache_dir))
    return session


def list_data_files(root):
    """Map the relative path of each data file under ``root`` to its modification time."""
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in Path(root).rglob("part-*")
    }


def count_rows_written(root, previous_files):
    """Count rows in Parquet files added or modified since a ``list_data_files`` snapshot."""
    changed_files = list_data_files(root).items() - previous_files.items()
    return sum(pq.read_metadata(Path(root, name)).num_rows for name, _ in changed_files)


def make_quote(quote_id, updated_at, usd, fetched_at=None, coin_id="alpha"):
    """Build a ``price_quotes`` row. ``fetched_at`` defaults to ``updated_at``."""
    return {
        "quote_id": quote_id,
        "coin_id": coin_id,
        "usd": usd,
        "last_updated_at": updated_at and to_epoch_seconds(updated_at),
        "fetched_at": parse_utc(fetched_at or updated_at),
    }


def make_headline(title, scraped_at):
    """Build a ``headlines`` row."""
    return {"source": "wire", "title": title, "scraped_at": scraped_at}
