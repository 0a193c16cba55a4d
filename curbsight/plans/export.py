"""Jobs that export a city's tables for desktop GIS tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.functions.geometry import XY, make_line
from curbsight.operators.frames import union_all
from curbsight.operators.pairing import deduplicate_pairs
from curbsight.schemas import PAIRS_TABLE
from curbsight.sources.geojson_layers import GeoJsonLayer, read_layer
from curbsight.sources.tables import TableFolder, read_tables

# Maps each exported table to its human-readable label column.
_LABEL_COLUMNS = {
    "addresses": "address",
    "streets": "street_name",
    "buildings": "use_class",
    "neighborhoods": "hood_name",
    "request_points": "status",
}


def export_map_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the map layers and the sightlines of the stored pairs as line-delimited GeoJSON.

    Each layer is published as a ``<layer>_geojson`` directory, which ``list_tables`` locates and a later export
    overwrites. Returns one row per feature as read back from the files, with its key, label, geometry
    type, vertex count and first vertex.
    """
    pairs, *tables = read_tables(spark, data_dir, PAIRS_TABLE, *_LABEL_COLUMNS)
    layers = dict(zip(_LABEL_COLUMNS, tables))
    homes = layers["addresses"].selectExpr("gid AS addr_gid", "geom AS home")
    points = layers["request_points"].selectExpr("gid AS req_gid", "geom AS viewpoint")
    endpoints = deduplicate_pairs(pairs).join(homes, "addr_gid").join(points, "req_gid")
    sightlines = endpoints.select(
        "addr_gid", "req_gid", make_line("home", "viewpoint")[0].alias("geom")
    )

    layers["sightlines"] = sightlines
    published = TableFolder(spark, out_dir).publish(
        {f"{name}_geojson": GeoJsonLayer(df) for name, df in layers.items()}
    )

    def read_exported_layer(name: str) -> DataFrame:
        features = read_layer(spark, f"{published.path}/{name}_geojson")
        properties = F.col("attributes")
        return features.withColumn("path", F.flatten(F.flatten("parts"))).select(
            F.lit(name).alias("layer"),
            properties["gid" if name in _LABEL_COLUMNS else "addr_gid"]
            .cast("bigint")
            .alias("gid"),
            (F.lit(None) if name in _LABEL_COLUMNS else properties["req_gid"])
            .cast("bigint")
            .alias("req_gid"),
            (
                properties[_LABEL_COLUMNS[name]]
                if name in _LABEL_COLUMNS
                else F.lit(None).cast("string")
            ).alias("label"),
            F.get_json_object("text", "$.geometry.type").alias("geometry_type"),
            F.array_size("path").cast("bigint").alias("vertices"),
            *map(F.expr, XY.of("path[0]").alias(XY("x", "y"))),
        )

    return union_all(map(read_exported_layer, layers))
