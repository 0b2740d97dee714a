"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from jobloom.queries.definitions import load_sql
from jobloom.schemas import MONEY_TYPE, TableSpec

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY_TYPE: pa.decimal128(15, 2),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(table: TableSpec, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of `table`. Columns missing from a row are null."""

    def coerce_value(value, dtype):
        return (
            Decimal(str(value)) if dtype == MONEY_TYPE and value is not None else value
        )

    return pa.table(
        {
            name: pa.array(
                [coerce_value(row.get(name), dtype) for row in rows],
                _ARROW_TYPES[dtype],
            )
            for name, dtype in table.types.items()
        }
    )


def make_df(spark, table: TableSpec, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def append_rows(folder, table: TableSpec, rows: list[dict]) -> None:
    """Append the rows to the table in `folder` as a new Parquet part file."""
    table_dir = Path(folder) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def read_stored_rows(folder, table: TableSpec) -> list[dict]:
    return pq.read_table(f"{folder}/{table.name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in row order, as tuples or, for a single column, as scalars."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns))]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_reference_sql(name: str, folder) -> list[dict]:
    """Run the named reference query in DuckDB against the tables in `folder`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(load_sql(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row: dict) -> tuple:
    normalized = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row.values()
    ]
    return (
        [
            repr(key)
            for key, value in zip(normalized, row.values())
            if not isinstance(value, float)
        ],
        [value for value in row.values() if isinstance(value, float)],
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns match in order and rows match in any order, within floating-point tolerance."""
    actual, expected = (
        collect_dicts(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    for got, want in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(got) == list(want)
        mismatches = {
            name: (got[name], want[name])
            for name in got
            if not _values_equal(got[name], want[name])
        }
        assert not mismatches, f"{mismatches} in {str(got)[:400]}"
    assert len(actual) == len(expected)


def write_file_rows(files: list[dict], folder) -> str:
    """Write each `file_name, body` row as a file in `folder`."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for file in files:
        Path(folder, file["file_name"]).write_bytes(file["body"].encode())
    return str(folder)


@contextmanager
def settings(spark, changed: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
