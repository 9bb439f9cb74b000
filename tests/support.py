"""Helpers for building small test tables and comparing actual and expected results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from parcelweave.plans.sql import load_statement
from parcelweave.schemas import INPUT_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in INPUT_TABLES[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def read_rows(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def add_file(data_dir: str | Path, name: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(
    data_dir: Path, base_dir: str | Path | None = None, /, **tables: Iterable[Mapping]
) -> str:
    """Write all input tables, appending the given rows to those from ``base_dir`` if provided."""
    for name in INPUT_TABLES:
        add_file(
            data_dir,
            name,
            [*(read_rows(base_dir, name) if base_dir else ()), *tables.get(name, ())],
        )
    return str(data_dir)


def replace_tables(data_dir: Path, base_dir: str, **tables: Iterable[Mapping]) -> str:
    """Copy the input tables from ``base_dir`` to ``data_dir``, replacing the given tables' rows."""
    unchanged_tables = {
        name: read_rows(base_dir, name) for name in INPUT_TABLES if name not in tables
    }
    return write_tables(data_dir, **unchanged_tables, **tables)


def connect(data_dir: str | Path, **views: str) -> duckdb.DuckDBPyConnection:
    """Open DuckDB with the input tables registered. ``views`` override tables with query results."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
    overrides = {
        name: to_arrow_table(name, select(connection, query))
        for name, query in views.items()
    }
    for name, table in overrides.items():
        connection.register(name, table)
    return connection


def select(connection: duckdb.DuckDBPyConnection, query: str) -> list[dict]:
    result = connection.sql(query)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_reference_query(connection: duckdb.DuckDBPyConnection, name: str) -> list[dict]:
    """Run the named SQL statement and return its rows."""
    return select(connection, load_statement(name))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Count the shuffle records written by the executed plan of an already collected DataFrame."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    return sum_shuffle_records(collected_df._jdf.queryExecution().executedPlan())


def pick(rows: Iterable[Mapping], *columns: str) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]


def assert_same_rows(
    actual: DataFrame | Sequence[Mapping], expected: Sequence[Mapping]
) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats with a tolerance."""
    if isinstance(actual, DataFrame):
        actual = collect_rows(actual)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[column], expected_row[column])
            for column in expected_row
        ), f"{actual_row} is not {expected_row}"


def _row_sort_key(row: Mapping) -> tuple:
    values = [row[column] for column in sorted(row)]
    non_float_key = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.9g}" for value in values if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-8)
    return actual == expected and type(actual) is type(expected)
