"""Compare Spark results with DuckDB results, or with each other, regardless of row order."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.sources.dataset import table_path
from skyledger.sources.warehouse import TableSnapshot
from skyledger.statements import LIBRARY_FOLDER, StatementRegistry

STATEMENTS = StatementRegistry(LIBRARY_FOLDER)
TABLES = (
    "flight_reports",
    "flight_updates",
    "flight_extracts",
    "airports",
    "airport_documents",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def run_statement(name: str, data_dir: str) -> pa.Table:
    """Run one of the library's named SQL statements in DuckDB."""
    return run_sql(STATEMENTS.sql(name), data_dir)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same schema and rows, within floating-point tolerance."""
    left = actual.toArrow() if isinstance(actual, DataFrame) else actual
    right = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _layout(left) == _layout(right)
    left, right = _sorted(left), _sorted(right)
    if left.equals(right):
        return
    for got, wanted in zip(left.to_pylist(), right.to_pylist()):
        if got != wanted and not all(map(_close, got.values(), wanted.values())):
            raise AssertionError(f"\n   got {got}\nwanted {wanted}")
    assert left.num_rows == right.num_rows


def rewritten_partitions(
    before: TableSnapshot, after: TableSnapshot
) -> set[str | None]:
    """Return the partitions whose files differ between two snapshots of a table."""
    old, new = before.partitions, after.partitions
    return {key for key in old | new if old.get(key) != new.get(key)}


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sorted(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding errors rarely affect row order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by([(field.name, "ascending") for field in fields])
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in sorted_table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
