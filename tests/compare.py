"""Compare Spark results with reference SQL statements run on DuckDB."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stintwise.sources.schemas import FEED_SCHEMAS
from stintwise.sql_specs import load_specs, resolve_dependencies


class ExpectedResults:
    """Reference SQL results for one feed directory, each materialized once in DuckDB."""

    def __init__(self, feed_dir: str, specs: Mapping[str, str] | None = None):
        self.feed_dir = feed_dir
        self._specs = specs or load_specs()
        self._connection = duckdb.connect(config={"temp_directory": ""})
        for feed in FEED_SCHEMAS:
            self._connection.read_parquet(f"{feed_dir}/{feed}.parquet").create_view(
                feed
            )

    def __getitem__(self, name: str) -> pa.Table:
        return self.sql(f"SELECT * FROM {name}")

    def register(self, name: str, table: pa.Table) -> None:
        """Register an Arrow table as a view that SQL statements can query."""
        self._connection.register(name, table)

    def sql(self, statement: str) -> pa.Table:
        """Run a SQL statement, which may reference feeds and SQL specs by name."""
        for dependency in resolve_dependencies(
            "statement", {**self._specs, "statement": statement}
        ):
            self._connection.execute(
                f"CREATE TABLE IF NOT EXISTS {dependency} AS\n{self._specs[dependency]}"
            )
        return self._connection.sql(statement).to_arrow_table()


def run_queries_concurrently(
    spark: SparkSession, queries: Mapping[str, Callable], feed_dir: str
) -> dict[str, Future]:
    """Run queries concurrently, which is much faster on small data.

    Each query returns its own future, so one failure does not affect the others.
    """

    def run_query(query: Callable) -> pa.Table:
        return query(spark, feed_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, query) for name, query in queries.items()}


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point noise."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _get_column_types(table) == _get_column_types(expected)
    assert table.num_rows == expected.num_rows
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    table = table.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in table.column_names:
        if table[name].equals(expected[name].cast(table[name].type)):
            continue
        pairs = zip(table[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for row_index, (actual_value, expected_value) in enumerate(pairs):
            assert _values_match(actual_value, expected_value), (
                f"{name} differs:\n{table.slice(row_index, 1).to_pylist()}\n"
                f"{expected.slice(row_index, 1).to_pylist()}"
            )


def collect_sorted_rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only the given columns."""
    df = df.select(list(columns)) if columns else df
    rows = (
        df.collect() if isinstance(df, DataFrame) else map(dict.values, df.to_pylist())
    )
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-10)
    return actual == expected
