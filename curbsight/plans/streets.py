"""Jobs on the street layer: loading, repairing, measuring, and generating request points.

A street's geometry is a list of *pieces*. They form a single line if they connect at exactly equal
endpoints, in either direction, with at most two endpoints meeting at any point. When a job runs in place,
deleting or splitting a street cascades to its request points, and replacing a point deletes its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbsight.functions.geometry import XY
from curbsight.functions.lines import line_type, merge_pieces, piece_ends
from curbsight.functions.names import NormalizationRules
from curbsight.operators.components import link_by_shared_key, with_component
from curbsight.operators.frames import (
    aggregate,
    join_summary,
    with_group_totals,
    with_pinned,
)
from curbsight.operators.layers import (
    explode_parts,
    deduplicate_geometries,
    deduplicate_points,
)
from curbsight.operators.measures import interpolate_along_paths, line_lengths
from curbsight.operators.polygon_grid import FOOTPRINT_CELL_SIZE, PolygonGrid
from curbsight.operators.spatial_join import spatial_join
from curbsight.operators.streets import (
    place_request_points,
    split_disjoint,
    unmeasurable,
)
from curbsight.operators.zones import build_neighborhood_grid, with_first_neighborhood
from curbsight.schemas import PAIRS_TABLE, conform_to_schema
from curbsight.session import run_concurrently
from curbsight.settings import LOCAL_CRS, SPACING, CitySettings
from curbsight.sources.linked import publish_linked
from curbsight.sources.scratch import materialize
from curbsight.sources.tables import TableFolder, read_table, read_tables

# Approximate limit: street directory entries with more vertices are split across multiple rows.
MAX_VERTICES_PER_ROW = 100_000


def load_streets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load named streets that intersect a neighborhood, unclipped, and quarantine those with a null name or geometry.

    Returns every input row with its ``outcome``: null_geom, null_name, outside or loaded.
    """
    streets, neighborhoods = read_tables(spark, data_dir, "streets", "neighborhoods")
    outcome_expr = """CASE WHEN geom IS NULL THEN 'null_geom' WHEN street_name IS NULL THEN 'null_name'
                      WHEN hood_gid IS NULL THEN 'outside' ELSE 'loaded' END AS outcome"""
    streets_with_neighborhood = with_first_neighborhood(
        conform_to_schema(streets, "streets"), build_neighborhood_grid(neighborhoods)
    )
    validated = materialize(
        streets_with_neighborhood.selectExpr("* EXCEPT (hood_gid)", outcome_expr)
    )
    tables = {
        "streets": validated.where("outcome = 'loaded'").drop("outcome"),
        "streets_quarantine": validated.where("outcome IN ('null_geom', 'null_name')"),
    }
    publish_linked(TableFolder(spark, out_dir), tables)
    return validated.select("gid", "street_name", "outcome")


def split_disjoint_streets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split each street that has gaps or branches into one row per piece, so that every street can be sampled.

    Publishes the repaired streets. Returns them with their ``source_gid``, ``piece_no`` (0 for
    an unchanged street), and piece and vertex counts.
    """
    streets = read_table(spark, data_dir, "streets")
    output_store = TableFolder(spark, out_dir)
    repaired_streets = split_disjoint(
        streets, above=output_store.highest_key("streets")
    )
    publish_linked(output_store, {"streets": repaired_streets.select(*streets.columns)})
    count_exprs = (
        "bigint(array_size(geom)) AS pieces",
        "bigint(array_size(flatten(geom))) AS vertices",
    )
    return repaired_streets.selectExpr(
        "source_gid", "piece_no", "gid", "street_name", *count_exprs
    )


def create_request_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    crs: int = LOCAL_CRS,
    spacing: float = SPACING,
) -> DataFrame:
    """Generate request points at ``spacing`` intervals along each street and at its endpoints, deduplicated by location.

    A street that is not a single line is sampled per piece. Publishes a new ``request_points`` table with
    previously unused gids, their ``point_places``, and the ``unmeasurable_streets``, which get no points.
    Returns the points with their street, ``piece_no`` and sequence number ``n``.
    """
    settings = CitySettings(crs, spacing)
    output_store = TableFolder(spark, out_dir)
    streets = read_table(spark, data_dir, "streets")
    max_point_gid = output_store.highest_key("request_points")
    points = place_request_points(
        split_disjoint(streets), settings.crs, settings.spacing, above=max_point_gid
    )
    # The streets table is not rewritten, so points must reference the original street gid.
    points = points.withColumn("street_gid", F.col("source_gid"))
    tables = {
        "request_points": conform_to_schema(points, "request_points"),
        "point_places": points,
        "unmeasurable_streets": unmeasurable(streets),
    }
    publish_linked(output_store, tables, renumbered=["request_points"])
    return points.select("street_gid", "piece_no", "n", "gid", "geom.x", "geom.y")


def dedupe_request_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate stored request points by location, keeping the highest gid and deleting the duplicates' pairs.

    Publishes both tables. Returns the remaining points with the counts of points and pairs removed at each location.
    """
    points, pairs = read_tables(spark, data_dir, "request_points", PAIRS_TABLE)
    deduplicated = materialize(deduplicate_points(points))
    coincident_points = points.selectExpr("gid AS req_gid", "geom").join(
        deduplicated.where("merged > 1").select("gid", "geom"), "geom"
    )
    duplicates = materialize(coincident_points.where("req_gid != gid").drop("geom"))
    TableFolder(spark, out_dir).publish(
        {
            "request_points": deduplicated.drop("merged"),
            PAIRS_TABLE: pairs.join(duplicates, "req_gid", "anti"),
        }
    )
    pairs_per_point = aggregate(pairs, ["req_gid"], pairs="count(*)")
    deleted_pair_counts = aggregate(
        pairs_per_point.join(duplicates, "req_gid"), ["gid"], pairs="sum(pairs)"
    )
    return deduplicated.join(deleted_pair_counts, "gid", "left").selectExpr(
        "gid",
        "street_gid",
        "geom.x",
        "geom.y",
        "merged - 1 AS points_removed",
        "coalesce(pairs, 0) AS pairs_removed",
    )


def merge_street_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each street's pieces into the longest possible lines to reveal gaps and branches.

    Publishes ``merged_lines``. Returns each line with its lowest-numbered piece (which sets its direction), its
    piece count, its endpoints, and whether its street is a LineString or a MultiLineString.
    """
    lines = (
        with_pinned(read_table(spark, data_dir, "streets"), lines=merge_pieces("geom"))
        .select("gid", line_type("lines").alias("geometry_type"), F.inline("lines"))
        .selectExpr("* EXCEPT (path)", "array(path) AS geom")
    )
    start = XY.of("geom[0][0]").alias(XY.named("start"))
    end = XY.of("element_at(geom[0], -1)").alias(XY.named("end"))
    merged_lines = TableFolder(spark, out_dir).replace("merged_lines", lines)
    return merged_lines.selectExpr(
        "gid", "first_piece", "pieces", *start, *end, "geometry_type"
    )


def street_piece_measures(
    spark: SparkSession, data_dir: str, crs: int = LOCAL_CRS
) -> DataFrame:
    """Compute each street piece's length, its street's total length and its midpoint in the local CRS."""
    pieces = explode_parts(read_table(spark, data_dir, "streets")).selectExpr(
        "gid", "piece_no", "geom[0] AS path"
    )
    return (
        interpolate_along_paths(pieces, crs, 0.5, ["gid", "piece_no"])
        .withColumn("street_length_ft", F.sum("length").over(Window.partitionBy("gid")))
        .selectExpr(
            "gid",
            "piece_no",
            "length AS length_ft",
            "street_length_ft",
            "x AS mid_x",
            "y AS mid_y",
        )
    )


def collect_streets_by_name(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    crs: int = LOCAL_CRS,
    vertices_per_row: int = MAX_VERTICES_PER_ROW,
) -> DataFrame:
    """Publish a ``street_directory`` with one MultiLineString per neighborhood and street name.

    Streets are included, unclipped, in every neighborhood they intersect. Oversized entries are split across
    rows identified by ``part_no``. Returns each entry's street and piece counts, total length and minimum gid.
    """
    streets, neighborhoods = read_tables(spark, data_dir, "streets", "neighborhoods")
    streets_with_neighborhood = materialize(
        spatial_join(conform_to_schema(streets, "streets").dropna(), neighborhoods)
        .withColumnRenamed("other_gid", "hood_gid")
        .join(line_lengths(streets, crs), "gid")
        .selectExpr("*", "size(geom) AS pieces", "size(flatten(geom)) AS vertices")
    )
    group_keys = ["hood_gid", "street_name"]
    totals = aggregate(
        streets_with_neighborhood,
        group_keys,
        street_count="count(*)",
        pieces="sum(pieces)",
        length_ft="sum(length)",
        first_gid="min(gid)",
        parts=f"ceil(sum(vertices) / {int(vertices_per_row)})",
    )
    streets_with_part_count = join_summary(
        streets_with_neighborhood, totals.select(*group_keys, "parts"), group_keys
    )
    directory = aggregate(
        streets_with_part_count.selectExpr(
            "*", "pmod(xxhash64(gid), parts) + 1 AS part_no"
        ),
        [*group_keys, "part_no"],
        geom="flatten(sort_array(collect_list(struct(gid, geom))).geom)",
    )
    TableFolder(spark, out_dir).publish({"street_directory": directory})
    return totals.drop("parts")


def connected_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group streets that share an endpoint into connected components (networks) to reveal isolated fragments.

    Returns every street with its network's minimum gid and size.
    """
    streets = read_table(spark, data_dir, "streets")
    endpoints = streets.select("gid", F.inline(piece_ends("geom")))
    networks = with_component(
        streets.select("gid"), link_by_shared_key(endpoints, ["x", "y"]), "network_gid"
    )
    return with_group_totals(networks, ["network_gid"], network_size="count(*)")


def stitch_named_streets(
    spark: SparkSession,
    data_dir: str,
    crs: int = LOCAL_CRS,
    names: NormalizationRules = NormalizationRules(),
) -> DataFrame:
    """Group segments that share a name and an endpoint into roads, keeping disconnected same-name roads separate.

    Directional prefixes are ignored. Returns each road with its minimum gid, name, street count and length.
    """
    streets = conform_to_schema(
        read_table(spark, data_dir, "streets"), "streets"
    ).dropna()
    streets = streets.withColumn("road_name", names.strip_compass("street_name"))
    endpoints = streets.select("gid", "road_name", F.inline(piece_ends("geom")))
    segments = line_lengths(streets, crs, ["gid", "road_name"])
    roads = with_component(
        segments, link_by_shared_key(endpoints, ["x", "y", "road_name"]), "road_gid"
    )
    return aggregate(
        roads,
        ["road_gid", "road_name"],
        street_count="count(*)",
        length_ft="sum(length)",
    )


def streets_crossing_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each intersecting street and building footprint, a sign that the two layers are misaligned."""
    streets, buildings = read_tables(spark, data_dir, "streets", "buildings")
    distinct_lines, footprint_grid = run_concurrently(
        spark,
        lambda: materialize(deduplicate_geometries(streets, "line_gid")),
        lambda: PolygonGrid(
            buildings.selectExpr("gid AS building_gid", "geom"), FOOTPRINT_CELL_SIZE
        ),
    )
    intersections = join_summary(
        streets.join(distinct_lines, "geom"),
        footprint_grid.join(distinct_lines, ["line_gid"]),
        ["line_gid"],
    )
    return intersections.selectExpr("gid AS street_gid", "building_gid", "street_name")
