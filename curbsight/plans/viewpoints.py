"""Jobs that pair each address with the street points from which it is visible.

An address's *anchors* are its nearest request point overall and its nearest one on a street with a matching name.
A sightline is *unobstructed* if the straight line to the point intersects at most one building. Distances are in feet
in the local coordinate system ``crs``. Spatial indexes built by ``index_city`` are used where available.
"""

from __future__ import annotations

import hashlib
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.functions.projection import projection
from curbsight.operators.cover import PAIRS_PER_TASK, greedy_cover
from curbsight.operators.frames import aggregate, with_group_totals
from curbsight.operators.pairing import (
    Anchors,
    find_closest_points_in_district,
    deduplicate_pairs,
    filter_paired_points,
    enrich_pairs,
    with_street_name,
)
from curbsight.operators.polygon_grid import PolygonGrid, Segments
from curbsight.operators.replanning import Plan, compare_plans, update_plan
from curbsight.operators.sightlines import (
    IS_CLEAR,
    PAIR_KEY,
    VIEWPOINT,
    footprint_grid,
    check_visibility,
    materialize_sightlines,
    with_hits,
)
from curbsight.operators.streets import place_request_points, split_disjoint
from curbsight.schemas import PAIRS_TABLE
from curbsight.session import run_concurrently
from curbsight.settings import (
    LOCAL_CRS,
    MAX_DISTANCE,
    RADIUS,
    SPACING,
    TRIAL_NEIGHBORHOOD,
    CitySettings,
    validate_length,
)
from curbsight.sources.clustered import z_order
from curbsight.sources.indexes import FOOTPRINT_INDEX, VIEWPOINT_INDEX
from curbsight.sources.linked import publish_linked
from curbsight.sources.scratch import materialize
from curbsight.sources.tables import TableFolder, read_tables

_POINTS_TABLE = "request_points"
# Stage name for store versions that contain both a plan and its input layers.
_PLAN = "plan"
_PAIRING_INPUTS = ("addresses", "request_points", "streets", "buildings")
_PAIR_AND_ENDPOINT_TABLES = (PAIRS_TABLE, "addresses", "request_points")


def plan_viewpoints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    crs: int = LOCAL_CRS,
    spacing: float = SPACING,
    radius: float = RADIUS,
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Compute the viewpoints for each address from the street, address and building layers.

    Points are placed every ``spacing`` along the repaired streets. An address is paired with each point
    that lies within ``radius`` of one of its unobstructed anchors, is at most ``max_distance`` away, and has
    an unobstructed sightline itself.

    Publishes the repaired streets, the closest-point table, the pairs, the points they reference, and the
    ``unmeasurable_streets``. New streets and points get previously unused gids. An in-place run also persists
    the intermediate tables that :func:`update_pairs_after_edits` needs. Returns one row per pair, with the point's
    position along its source street.
    """
    settings = CitySettings(crs, spacing, radius, max_distance)
    store = TableFolder(spark, out_dir)
    streets, addresses, buildings = _read_indexed_layers(
        spark, data_dir, "streets", "addresses", "buildings"
    )

    def prepare_streets() -> tuple[DataFrame, DataFrame]:
        lines = split_disjoint(streets, above=store.highest_key("streets"))
        max_gid = store.highest_key(_POINTS_TABLE)
        return lines, place_request_points(
            lines, settings.crs, settings.spacing, above=max_gid
        )

    (repaired, points), footprints = run_concurrently(
        spark, prepare_streets, lambda: footprint_grid(buildings).for_reuse()
    )
    anchors = Anchors(addresses, points, repaired, footprints, settings.crs)
    plan = Plan(
        addresses,
        repaired,
        points,
        anchors.winners,
        anchors.judged_pairs(radius, max_distance).drop("dist"),
    )
    if store.is_at(data_dir):
        store.publish(plan.tables() | plan.workings(), _PLAN, _hash_settings(settings))
    else:
        store.publish(plan.tables())
    joined = plan.pairs.join(points.withColumnRenamed("gid", "req_gid"), "req_gid")
    return joined.selectExpr(
        "addr_gid",
        "source_gid AS street_gid",
        "piece_no",
        "n",
        "req_gid",
        "geom.x",
        "geom.y",
    )


def update_pairs_after_edits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: CitySettings = CitySettings(),
) -> DataFrame:
    """Incrementally update the plan in ``out_dir`` from ``data_dir``, recomputing only addresses that edits can affect.

    The plan must have been built in place by :func:`plan_viewpoints` with the same ``settings``. ``data_dir`` holds a
    newer version of the addresses, streets and buildings with the same gids, or is the plan's own directory after
    in-place edits, which is the default. The resulting pairs match those of a full recompute.

    A point that has not moved and is still paired keeps its gid and crawl result. Other paired points get
    previously unused gids. Publishes the layers and the plan in one commit. Returns the pairs of both plans
    with their ``change``: kept, added or removed.
    """
    store = TableFolder(spark, out_dir or data_dir)
    last_run = store.last_run(_PLAN)
    if not last_run or last_run.token != _hash_settings(settings):
        raise ValueError(
            f"{store.path} holds no plan with these settings; run plan_viewpoints there in place first"
        )
    snapshot = store.as_of(last_run)
    old_plan = Plan.from_tables(snapshot.read)
    addresses, streets, buildings = read_tables(
        spark, data_dir, "addresses", "streets", "buildings"
    )
    stored_points = store.read(_POINTS_TABLE)
    max_keys = store.highest_keys("streets", _POINTS_TABLE)
    in_place = store.is_at(data_dir)
    index = TableFolder(spark, data_dir).open_index(FOOTPRINT_INDEX)
    new_plan, recomputed_addresses = update_plan(
        old_plan,
        snapshot.read("buildings"),
        addresses,
        streets,
        buildings,
        stored_points,
        max_keys,
        settings,
        in_place,
        index,
    )
    layers = {
        "addresses": addresses,
        "buildings": buildings,
        "homes_paired_again": recomputed_addresses,
    }
    publish_linked(
        store,
        layers | new_plan.tables(stored_points) | new_plan.workings(),
        stage=_PLAN,
        token=last_run.token,
    )
    return compare_plans(old_plan, new_plan)


def closest_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, crs: int = LOCAL_CRS
) -> DataFrame:
    """Find each address's nearest request point overall and on its own street, keeping those that are unobstructed.

    The search has no distance limit. If the nearest point is obstructed, there is no fallback to the next nearest.

    Publishes and returns the closest-point table: one row per address, with ``req_gid`` and ``dist``
    for the first point, ``req_gid_on_st`` and ``dist_on_st`` for the second, and nulls for a point
    that is missing or obstructed.
    """
    anchors = Anchors(
        *_read_indexed_layers(spark, data_dir, *_PAIRING_INPUTS, crs=crs), crs
    )
    return TableFolder(spark, out_dir).replace(
        "closest_points", anchors.closest_points()
    )


def closest_points_in_neighborhood(
    spark: SparkSession,
    data_dir: str,
    name: str = TRIAL_NEIGHBORHOOD,
    crs: int = LOCAL_CRS,
) -> DataFrame:
    """Compute the closest-point table for one neighborhood, as a trial before a full run.

    Points and buildings outside the neighborhood are still considered, so the rows match those of
    :func:`closest_points`. An unknown ``name`` returns no rows. After ``index_city``, scans are pruned to
    the parts of each layer that the neighborhood needs.
    """
    districts, *layers = _read_indexed_layers(
        spark, data_dir, "neighborhoods", *_PAIRING_INPUTS, crs=crs, with_boxes=True
    )
    closest = find_closest_points_in_district(
        districts.where(F.col("hood_name") == name), *layers, crs
    )
    return closest.withColumnRenamed("gid", "addr_gid")


def anchor_points(
    spark: SparkSession, data_dir: str, crs: int = LOCAL_CRS
) -> DataFrame:
    """Return each address with its one or two unobstructed anchors, the minimal set of pairs for an initial crawl."""
    return Anchors(
        *_read_indexed_layers(spark, data_dir, *_PAIRING_INPUTS, crs=crs), crs
    ).seeds()


def pair_within_radius(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    crs: int = LOCAL_CRS,
    radius: float = RADIUS,
) -> DataFrame:
    """Pair each address with all points within ``radius`` of its unobstructed anchors, to cover several viewing angles.

    The new pairs are not filtered by distance or visibility; :func:`drop_distant_pairs` and
    :func:`drop_blocked_pairs` do that. Publishes the closest-point table and the pairs, and returns the pairs.
    """
    validate_length("radius", radius)
    anchors = Anchors(
        *_read_indexed_layers(spark, data_dir, *_PAIRING_INPUTS, crs=crs), crs
    )
    tables = {
        "closest_points": anchors.closest_points(),
        PAIRS_TABLE: anchors.pairs_within(radius),
    }
    return TableFolder(spark, out_dir).publish(tables).read(PAIRS_TABLE)


def pair_stored_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    crs: int = LOCAL_CRS,
    radius: float = RADIUS,
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Find every address's viewpoints among the stored request points, leaving the points unchanged.

    Overwrites the closest-point table and the pairs. Returns each address with its
    anchors as in :func:`closest_points`, and its number of ``viewpoints``.
    """
    settings = CitySettings(crs, radius=radius, max_distance=max_distance)
    *layers, buildings = _read_indexed_layers(
        spark, data_dir, *_PAIRING_INPUTS, crs=crs
    )
    anchors = Anchors(*layers, footprint_grid(buildings).for_reuse(), settings.crs)
    pairs = anchors.visible_pairs(radius, max_distance).drop("dist")
    published = TableFolder(spark, out_dir).publish(
        {"closest_points": anchors.closest_points(), PAIRS_TABLE: pairs}
    )
    closest = (
        published.read("closest_points")
        .withColumnRenamed("gid", "addr_gid")
        .drop("address")
    )
    viewpoint_counts = aggregate(
        published.read(PAIRS_TABLE), ["addr_gid"], viewpoints="count(*)"
    )
    return closest.join(viewpoint_counts, "addr_gid", "left").fillna(0, "viewpoints")


def pair_new_addresses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    crs: int = LOCAL_CRS,
    radius: float = RADIUS,
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Find viewpoints among the stored points for addresses that are not yet paired.

    Existing pairs are preserved. Publishes the extended pair table, and returns it with the new
    pairs flagged as ``added``.
    """
    settings = CitySettings(crs, radius=radius, max_distance=max_distance)
    stored_pairs, addresses, *other_layers = read_tables(
        spark, data_dir, PAIRS_TABLE, *_PAIRING_INPUTS
    )
    unpaired_addresses = addresses.join(
        stored_pairs.selectExpr("addr_gid AS gid").distinct(), "gid", "anti"
    )
    # If an anchor is beyond this limit, no point within its radius can be within max_distance of the address.
    anchors = Anchors(
        unpaired_addresses,
        *other_layers,
        settings.crs,
        limit=max_distance + radius + 1e-3,
    )
    new_pairs = anchors.visible_pairs(radius, max_distance).selectExpr(
        "req_gid", "addr_gid", "true AS added"
    )
    pairs = (
        deduplicate_pairs(stored_pairs)
        .withColumn("added", F.lit(False))
        .unionByName(new_pairs)
    )
    TableFolder(spark, out_dir).publish({PAIRS_TABLE: pairs.drop("added")})
    return pairs


def drop_distant_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    crs: int = LOCAL_CRS,
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Delete pairs that are more than ``max_distance`` apart, which is too far for useful imagery.

    Pairs with a missing endpoint have no distance and are kept. Publishes the remaining pairs, deduplicated,
    and returns them with their ``dist``.
    """
    validate_length("max_distance", max_distance)
    pairs_with_distance = enrich_pairs(
        *read_tables(spark, data_dir, *_PAIR_AND_ENDPOINT_TABLES), crs, "left"
    )
    in_range = pairs_with_distance.where(
        F.isnull("dist") | (F.col("dist") <= max_distance)
    )
    retained_pairs = materialize(in_range.select("req_gid", "addr_gid", "dist"))
    TableFolder(spark, out_dir).publish({PAIRS_TABLE: retained_pairs.drop("dist")})
    return retained_pairs


def sightline_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buildings that intersect each stored pair's sightline, as a measure of obstruction.

    Returns each distinct pair with its ``hits``, which is null if an endpoint is missing.
    """
    return with_hits(*_load_stored_sightlines(spark, data_dir)).select(
        "req_gid", "addr_gid", "hits"
    )


def drop_blocked_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete pairs whose sightline intersects more than one building, since the image would show another house.

    Pairs with a missing endpoint are kept. Publishes the remaining pairs, deduplicated, and returns them with ``hits``.
    """
    pairs_with_hits = check_visibility(*_load_stored_sightlines(spark, data_dir))
    retained_pairs = pairs_with_hits.where(f"hits IS NULL OR {IS_CLEAR}").select(
        "req_gid", "addr_gid", "hits"
    )
    TableFolder(spark, out_dir).publish({PAIRS_TABLE: retained_pairs.drop("hits")})
    return retained_pairs


def drop_unpaired_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep only the request points referenced by a pair, to avoid unnecessary imagery requests.

    Publishes and returns the remaining points.
    """
    paired_points = filter_paired_points(
        *read_tables(spark, data_dir, "request_points", PAIRS_TABLE)
    )
    published = TableFolder(spark, out_dir).replace("request_points", paired_points)
    return published.select(
        "gid", "street_gid", "pano_id", "status", "geom.x", "geom.y"
    )


def describe_pairs(
    spark: SparkSession, data_dir: str, crs: int = LOCAL_CRS
) -> DataFrame:
    """Return the stored pairs with the address, the point's street name and the distance, for spot checks.

    Pairs with a missing endpoint are excluded. ``street_name`` is null if the point's street is missing.
    """
    pairs, addresses, points, streets = read_tables(
        spark, data_dir, *_PAIR_AND_ENDPOINT_TABLES, "streets"
    )
    enriched = enrich_pairs(
        pairs,
        addresses,
        with_street_name(points, streets),
        crs,
        carry=["address", "street_name"],
    )
    return enriched.select("req_gid", "addr_gid", "address", "street_name", "dist")


def viewpoint_cover(
    spark: SparkSession,
    data_dir: str,
    exact: bool = True,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Select a small set of points that covers every paired address, to reduce the number of requests.

    The result matches sequential greedy set cover at any input size. If ``exact`` is false, spatial partitions of
    ``pairs_per_task`` pairs may finish independently, which saves passes but adds a few points at their boundaries.

    Returns each paired address with its selected point, its number of ``choices``, and the number of
    addresses ``served`` by that point.
    """
    pairs = enrich_pairs(*read_tables(spark, data_dir, *_PAIR_AND_ENDPOINT_TABLES))
    pairs = materialize(pairs.select(*PAIR_KEY, z_order(*VIEWPOINT).alias("locality")))
    selected_pairs = with_group_totals(
        greedy_cover(pairs, pairs_per_task, exact), ["req_gid"], served="count(*)"
    )
    candidate_counts = aggregate(pairs, ["addr_gid"], choices="count(*)")
    return selected_pairs.join(candidate_counts, "addr_gid").select(
        *PAIR_KEY, "choices", "served"
    )


def _read_indexed_layers(
    spark: SparkSession,
    data_dir: str,
    *names: str,
    crs: int | None = None,
    with_boxes: bool = False,
) -> list[Any]:
    """Read tables, substituting up-to-date indexes for the buildings and, given a ``crs``, the request points."""
    store = TableFolder(spark, data_dir)
    layers = {
        "buildings": store.open_index(FOOTPRINT_INDEX),
        _POINTS_TABLE: store.open_index(VIEWPOINT_INDEX, crs=crs),
    }
    unindexed_names = [name for name in names if not layers.get(name)]
    layers |= zip(
        unindexed_names,
        read_tables(spark, data_dir, *unindexed_names, with_boxes=with_boxes),
    )
    return [layers[name] for name in names]


def _hash_settings(settings: CitySettings) -> str:
    """Return a hash of the settings that affect a plan."""
    lengths = map(float, (settings.spacing, settings.radius, settings.max_distance))
    return hashlib.sha256(
        repr((projection(settings.crs), *lengths)).encode()
    ).hexdigest()[:16]


def _load_stored_sightlines(
    spark: SparkSession, data_dir: str
) -> list[Segments | PolygonGrid]:
    """Load the sightlines of all stored pairs and the building footprints to test them against."""
    *pairs_and_endpoints, buildings = _read_indexed_layers(
        spark, data_dir, *_PAIR_AND_ENDPOINT_TABLES, "buildings"
    )
    sightlines = enrich_pairs(*pairs_and_endpoints, how="left")
    return run_concurrently(
        spark,
        lambda: materialize_sightlines(sightlines),
        lambda: footprint_grid(buildings),
    )
