"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbsight.schemas import TABLES
from curbsight.session import spark_settings

DEGREE_COLUMNS = {
    f"{prefix}{axis}"
    for prefix in ("", "min_", "max_", "back_", "start_", "end_")
    for axis in "xy"
}

# Test geometries use a grid step that is exactly representable as a float: about 1.05 feet east and 1.39 feet north.
GRID_STEP_DEGREES = 2.0**-18


def grid_point(east: float, north: float) -> tuple[float, float]:
    """Return the longitude and latitude of a position on the test grid."""
    return -81.75 + east * GRID_STEP_DEGREES, 41.375 + north * GRID_STEP_DEGREES


def path(*positions: tuple[float, float]) -> list[tuple[float, float]]:
    """Return a linestring through the given grid positions."""
    return [grid_point(*position) for position in positions]


def grid_ring(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    """Return a clockwise rectangular ring on the test grid."""
    return path(
        (west, south), (west, north), (east, north), (east, south), (west, south)
    )


def grid_box(west: float, south: float, east: float, north: float) -> list:
    """Return a multipolygon containing a single rectangle."""
    return [[grid_ring(west, south, east, north)]]


def make_arrow_table(schema: str, records: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a known table name or a DDL string; omitted trailing columns are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLES[schema].ddl if schema in TABLES else schema)
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    """Build a Spark DataFrame using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, records))


def write_tables(data_dir: Path, **tables: Iterable[tuple] | pa.Table) -> str:
    """Write every known table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        data = tables.get(name, [])
        pq.write_table(
            data if isinstance(data, pa.Table) else make_arrow_table(name, data),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection


def query_duckdb(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return the result."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. Tolerance is 1e-11 for degrees and 1e-6 for other doubles."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = (
        table.sort_by(sort_keys).to_pylist() for table in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if left != right and not _rows_approx_equal(left, right)
    ]
    assert not mismatches, mismatches[:3]
    assert len(actual) == len(expected)


def rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last."""
    df = df.select(list(columns)) if columns else df
    records = (
        [tuple(row) for row in df.collect()]
        if isinstance(df, DataFrame)
        else zip(*df.to_pydict().values())
    )
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def values(df: DataFrame | pa.Table, column: str = "gid") -> list:
    """Collect the sorted values of a single column."""
    return [value for (value,) in rows(df, column)]


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written to Parquet inside the ``with`` block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "4000"}):
            yield plans


def _normalize_type(data_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _rows_approx_equal(actual: dict, expected: dict) -> bool:
    return all(
        (
            math.isclose(
                value,
                expected[name],
                rel_tol=0,
                abs_tol=1e-11 if name in DEGREE_COLUMNS else 1e-6,
            )
            if isinstance(value, float) and expected[name] is not None
            else value == expected[name]
        )
        for name, value in actual.items()
    )
