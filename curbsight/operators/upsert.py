"""Upsert of a new address delivery into the existing addresses, with no shared key to join on."""

from __future__ import annotations

from pyspark.sql import DataFrame

from curbsight.functions.projection import Projection
from curbsight.operators.frames import aggregate, join_summary
from curbsight.operators.keys import assign_ids
from curbsight.operators.layers import deduplicate_points, with_projected_feet
from curbsight.operators.nearest import PROBE, TARGET
from curbsight.operators.radius import max_within_radius
from curbsight.session import run_concurrently
from curbsight.settings import validate_length
from curbsight.sources.scratch import materialize, materialize_with_metrics


def upsert_addresses(
    existing: DataFrame,
    incoming: DataFrame,
    crs: int | Projection,
    match_distance: float,
    max_reserved_gid: int = 0,
) -> DataFrame:
    """Return all addresses after the upsert, with their ``action``: updated, kept or inserted.

    An incoming record matches existing addresses with the same text within ``match_distance``.
    Matched addresses take the location of their latest match. Unmatched records are inserted with
    gids greater than all existing gids and ``max_reserved_gid``.
    """
    validate_length("match_distance", match_distance)
    spark = existing.sparkSession
    site_key = ["address", "geom"]
    incoming = incoming.selectExpr("gid AS raw_gid", "edited_at", *site_key)
    latest_records = with_projected_feet(
        deduplicate_points(incoming, ["edited_at", "raw_gid"], ["address"]), crs, PROBE
    )
    sites = with_projected_feet(
        aggregate(existing, site_key, gid="max(gid)"), crs, PROBE
    )
    latest_records, (sites, metrics) = run_concurrently(
        spark,
        lambda: materialize(latest_records),
        lambda: materialize_with_metrics(sites, highest="greatest(max(gid), 0)"),
    )

    def find_best_match(
        probes: DataFrame, key: list[str], targets: DataFrame, rank_expr: str
    ) -> DataFrame:
        candidates = targets.selectExpr(
            "address", f"{rank_expr} AS match", *PROBE.alias(TARGET)
        )
        return max_within_radius(
            probes.select(*key, *PROBE),
            candidates,
            match_distance,
            "match",
            ["address"],
        )

    updates, matched_records = run_concurrently(
        spark,
        lambda: find_best_match(
            sites, site_key, latest_records, "struct(edited_at, raw_gid, geom)"
        ),
        lambda: find_best_match(latest_records, ["raw_gid", "address"], sites, "gid"),
    )
    updated_or_kept = join_summary(existing, updates, site_key, "left").selectExpr(
        "IF(match IS NULL, 'kept', 'updated') AS action",
        "gid AS source_gid",
        "gid",
        "match.raw_gid",
        "address",
        "coalesce(match.geom, geom) AS geom",
    )
    inserted = latest_records.join(matched_records, "raw_gid", "anti").selectExpr(
        "'inserted' AS action", "raw_gid AS source_gid", "raw_gid", *site_key
    )
    return updated_or_kept.unionByName(
        assign_ids(
            inserted, ["raw_gid"], start=max(metrics["highest"], max_reserved_gid) + 1
        )
    )
