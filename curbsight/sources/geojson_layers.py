"""Write and read layers as line-delimited GeoJSON (RFC 7946)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.functions.geometry import edges
from curbsight.functions.projection import WGS84_SRID
from curbsight.schemas import POLYGON_DEPTH, geometry_depth
from curbsight.sources import filesystem, geojson

# GeoJSON geometry types, indexed by array nesting depth.
_GEOMETRY_TYPES = ("Point", "LineString", "MultiLineString", "MultiPolygon")


@dataclass(frozen=True)
class GeoJsonLayer:
    """A layer with one feature per row, using ``geom`` as the geometry and all other columns as properties."""

    rows: DataFrame

    def save(self, path: str) -> None:
        """Write .geojsonl files to a new folder. Strings, nulls and coordinates round-trip exactly."""
        depth = geometry_depth(self.rows)
        coordinates = _coordinates_sql(
            _orient_rings_sql("geom") if depth == POLYGON_DEPTH else "geom", depth
        )
        geometry = f"nvl2(geom, named_struct('type', '{_GEOMETRY_TYPES[depth]}', 'coordinates', {coordinates}), NULL)"
        feature = f"named_struct('type', 'Feature', 'properties', struct(* EXCEPT (geom)), 'geometry', {geometry})"
        self.rows.select(
            F.to_json(F.expr(feature), {"ignoreNullFields": "false"})
        ).write.text(path, compression="none")
        filesystem.rename_part_files(self.rows.sparkSession, path, geojson.EXTENSION)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Read the features in a folder, each with its raw ``text``, its ``attributes`` and its vertices in ``parts``."""
    source_cols = (
        "'' AS dataset",
        "'' AS layer",
        "_metadata.file_path AS file_path",
        "bigint(NULL) AS record_no",
    )
    return geojson.parse_lines(
        spark.read.text(path).selectExpr(
            *source_cols, f"{WGS84_SRID} AS srid", "value AS text"
        )
    )


def _coordinates_sql(geom: str, depth: int) -> str:
    if depth == 0:
        return f"array({geom}.x, {geom}.y)"
    return f"transform({geom}, part{depth} -> {_coordinates_sql(f'part{depth}', depth - 1)})"


def _orient_rings_sql(polygons: str) -> str:
    """Build SQL that orients exterior rings counterclockwise and holes clockwise. Zero-area rings are unchanged."""
    cross_product = "(edge.x1 - ring[0].x) * (edge.y2 - ring[0].y) - (edge.x2 - ring[0].x) * (edge.y1 - ring[0].y)"
    signed_area = (
        f"aggregate({edges('ring')}, 0D, (total, edge) -> total + ({cross_product}))"
    )
    oriented_ring = f"IF({signed_area} * IF(place = 0, 1, -1) < 0, reverse(ring), ring)"
    return f"transform({polygons}, rings -> transform(rings, (ring, place) -> {oriented_ring}))"
