"""Schemas, primary keys and foreign keys for a city's tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

POINT_TYPE = "struct<x:double,y:double>"
LINES_TYPE = f"array<array<{POINT_TYPE}>>"
POLYGONS_TYPE = f"array<{LINES_TYPE}>"
# Array nesting depth of each geometry type.
POINT_DEPTH, LINE_DEPTH, POLYGON_DEPTH = 0, 2, 3
# Bounding box columns stored with each geometry in a spatially clustered layer.
BOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")

SCORE_TYPE = "decimal(7,4)"
SCORE_COLUMNS = ("patch_distress", "veg_distress", "board_prob", "tarp_prob")
PAIRS_TABLE = "addr_req_point_join"


class SchemaError(ValueError):
    """Raised when a column is missing or has the wrong type."""


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key with ON DELETE CASCADE semantics if ``cascades`` is true, and ON DELETE SET NULL otherwise."""

    table: str
    column: str
    parent: str
    cascades: bool


@dataclass(frozen=True)
class TableSchema:
    """A table's column types, primary key, and not-null and unique constraints."""

    columns: Mapping[str, str]
    key: tuple[str, ...] = ("gid",)
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


CITY_TABLES = {
    "addresses": TableSchema(
        {"gid": "bigint", "address": "string", "geom": POINT_TYPE},
        required=("address", "geom"),
    ),
    "streets": TableSchema(
        {"gid": "bigint", "street_name": "string", "geom": LINES_TYPE},
        required=("street_name", "geom"),
    ),
    "neighborhoods": TableSchema(
        {
            "gid": "bigint",
            "hood_name": "string",
            "geom": POLYGONS_TYPE,
            "finished": "boolean",
        },
        required=("hood_name",),
        unique=("hood_name",),
    ),
    "buildings": TableSchema(
        {"gid": "bigint", "geom": POLYGONS_TYPE}, required=("geom",)
    ),
    "pano_metadata": TableSchema(
        {
            "pano_id": "string",
            "capture_date": "string",
            "geom": POINT_TYPE,
            "heading": SCORE_TYPE,
            "downloaded": "boolean",
        },
        key=("pano_id",),
        required=("geom",),
    ),
    "request_points": TableSchema(
        {
            "gid": "bigint",
            "street_gid": "bigint",
            "pano_id": "string",
            "geom": POINT_TYPE,
            "status": "string",
        },
        required=("street_gid", "geom"),
    ),
    PAIRS_TABLE: TableSchema(
        {"req_gid": "bigint", "addr_gid": "bigint"}, key=("req_gid", "addr_gid")
    ),
    "screenshots": TableSchema(
        {
            "id": "bigint",
            "addr_gid": "bigint",
            "pano_id": "string",
            "distress_class": "string",
        }
        | dict.fromkeys(SCORE_COLUMNS, SCORE_TYPE),
        key=("id",),
    ),
}

FOREIGN_KEYS = (
    ForeignKey("request_points", "street_gid", "streets", cascades=True),
    ForeignKey("request_points", "pano_id", "pano_metadata", cascades=False),
    ForeignKey(PAIRS_TABLE, "req_gid", "request_points", cascades=True),
    ForeignKey(PAIRS_TABLE, "addr_gid", "addresses", cascades=True),
    ForeignKey("screenshots", "addr_gid", "addresses", cascades=False),
    ForeignKey("screenshots", "pano_id", "pano_metadata", cascades=False),
)

# Surrogate key columns by table, each mapped to the table that owns the key.
KEY_COLUMNS = {
    "addresses": {"gid": "addresses"},
    "streets": {"gid": "streets"},
    "request_points": {"gid": "request_points", "street_gid": "streets"},
    "candidate_points": {"gid": "request_points"},
    "point_places": {"gid": "request_points"},
    "closest_points": {"req_gid": "request_points", "req_gid_on_st": "request_points"},
    PAIRS_TABLE: {"req_gid": "request_points", "addr_gid": "addresses"},
    "screenshots": {"addr_gid": "addresses"},
    "crawl_results": {"req_gid": "request_points"},
}

RAW_TABLES = {
    "addresses_raw": TableSchema(
        {
            "gid": "bigint",
            "addr_num": "bigint",
            "str_name": "string",
            "str_suffix": "string",
            "geom": POINT_TYPE,
            "edited_at": "timestamp",
        }
    ),
    "landuse_raw": TableSchema(
        {"gid": "bigint", "use_class": "string", "geom": POLYGONS_TYPE}
    ),
    "layer_files": TableSchema(
        {
            "file_path": "string",
            "dataset": "string",
            "layer": "string",
            "srid": "int",
            "file_bytes": "binary",
        },
        key=("file_path",),
    ),
    "crawl_results": TableSchema(
        {
            "result_id": "bigint",
            "req_gid": "bigint",
            "status": "string",
            "pano_id": "string",
            "fetched_at": "timestamp",
            "received_at": "timestamp",
        },
        key=("result_id",),
    ),
}

TABLES = CITY_TABLES | RAW_TABLES


def require_columns(df: DataFrame, table: str, columns: Iterable[str]) -> DataFrame:
    """Validate that ``df`` has all ``columns`` and return it. Types are not checked."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"{table} lacks the columns {missing}; it has {df.columns}")
    return df


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the column names and types of ``table`` and return it. Extra columns are allowed."""
    expected = TABLES[table].columns
    actual = dict(df.dtypes)
    require_columns(df, table, expected)
    mismatches = [
        f"{name} is {actual[name]}, not {dtype}"
        for name, dtype in expected.items()
        if actual[name] != dtype
    ]
    if mismatches:
        raise SchemaError(f"in {table}, {'; '.join(mismatches)}")
    return df


def conform_to_schema(
    df: DataFrame,
    table: str,
    mapping: Mapping[str, Column | str] | None = None,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Select and cast the columns of ``table``, followed by those in ``keep``.

    Each column is taken from ``mapping``, falling back to the input column of the same name and then to null.
    Primary key and required columns must have a source.
    """
    spec = TABLES[table]
    mapped = {
        name: F.col(source) if isinstance(source, str) else source
        for name, source in (mapping or {}).items()
    }
    df = require_columns(
        df.withColumns(mapped) if mapped else df, table, spec.key + spec.required
    )
    sources = {name: name if name in df.columns else "NULL" for name in spec.columns}
    return df.selectExpr(
        *(
            f"CAST({sources[name]} AS {dtype}) AS {name}"
            for name, dtype in spec.columns.items()
        ),
        *keep,
    )


def geometry_depth(df: DataFrame, column: str = "geom") -> int:
    """Return the array nesting depth of a geometry column: 0 for points, 2 for lines, 3 for polygons."""
    dtype, depth = df.schema[column].dataType, 0
    while isinstance(dtype, ArrayType):
        dtype, depth = dtype.elementType, depth + 1
    return depth
