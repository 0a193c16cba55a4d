"""Read line-delimited GeoJSON, producing one row per non-blank line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.functions.formula import point
from curbsight.functions.projection import is_known_srid
from curbsight.operators.frames import lookup, with_pinned

EXTENSION = "geojsonl"

# Maps each supported GeoJSON geometry type to its ``kind``.
_KIND_BY_GEOMETRY_TYPE = {
    "Point": "point",
    "LineString": "lines",
    "MultiLineString": "lines",
    "Polygon": "polygons",
    "MultiPolygon": "polygons",
}
# Extra array levels needed to nest each type's coordinates to MultiPolygon depth.
_MISSING_DEPTH = {
    "Point": 3,
    "LineString": 2,
    "MultiLineString": 1,
    "Polygon": 1,
    "MultiPolygon": 0,
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PADDING_CHARS = " \t\r\N{ZERO WIDTH NO-BREAK SPACE}"


def split_into_lines(files: DataFrame) -> DataFrame:
    """Explode .geojsonl files into one ``text`` row per line, with the line number as ``record_no``.

    Lines are rebalanced across partitions before parsing, so one large file does not cause a straggler task.
    """
    explode_sql = (
        r"posexplode(split(make_valid_utf8(string(file_bytes)), '\n')) AS (index, text)"
    )
    return (
        files.where(F.col("file_path").endswith(f".{EXTENSION}"))
        .selectExpr("dataset", "layer", "file_path", "srid", explode_sql)
        .selectExpr("* EXCEPT (index)", "bigint(index + 1) AS record_no")
        .hint("rebalance")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line, adding the ``outcome``, ``attributes``, ``kind`` and ``parts`` columns."""
    lines = lines.withColumn("text", F.btrim("text", F.lit(_PADDING_CHARS))).where(
        "text != ''"
    )
    # Spark's JSON parser ignores anything after the first value, so also validate the line as one array element.
    is_single_object = F.expr(
        "text LIKE '{%}' AND json_array_length(concat('[', text, ',0]')) = 2"
    )
    feature = F.from_json(
        "text",
        "properties string, geometry string, _corrupt_record string",
        _STRICT_JSON_OPTIONS,
    )
    parsed = with_pinned(lines, feature=F.when(is_single_object, feature))
    parsed = with_pinned(
        parsed,
        geometry=F.from_json(
            "feature.geometry", "type string, coordinates string", _STRICT_JSON_OPTIONS
        ),
    )
    outcome = f"""CASE
        WHEN NOT {is_known_srid("srid")} THEN 'bad_srid'
        WHEN feature IS NULL OR feature._corrupt_record IS NOT NULL THEN 'bad_json'
        WHEN feature.geometry IS NULL THEN 'no_geometry'
        ELSE 'loaded' END"""
    vertex = point("get(position, 0)", "get(position, 1)")
    return with_pinned(
        parsed.withColumn("positions", _parse_coordinates()),
        outcome=F.expr(outcome),
        attributes=F.from_json("feature.properties", "map<string,string>"),
        kind=lookup(_KIND_BY_GEOMETRY_TYPE, F.col("geometry.type")),
        parts=F.expr(
            f"transform(positions, paths -> transform(paths, path -> transform(path, position -> {vertex})))"
        ),
    ).drop("feature", "geometry", "positions")


def _parse_coordinates() -> Column:
    """Parse the coordinates of any supported type into a common schema, or null if their nesting is invalid."""
    extra_depth = lookup(_MISSING_DEPTH, F.col("geometry.type"))
    nested_json = F.concat(
        F.repeat(F.lit("["), extra_depth),
        "geometry.coordinates",
        F.repeat(F.lit("]"), extra_depth),
    )
    return F.from_json(
        nested_json, "array<array<array<array<double>>>>", _STRICT_JSON_OPTIONS
    )
