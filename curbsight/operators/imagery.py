"""Aggregate the panoramas found at request points into per-address imagery summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from curbsight.operators.frames import aggregate, join_summary
from curbsight.sources.scratch import materialize


def summarize_imagery_by_address(pairs: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return each address's earliest sighting and its count of distinct ``panoramas`` across all its points.

    ``pairs`` must be distinct. ``sightings`` has one row per ``req_gid`` and ``pano_id``, with the timestamp
    and ID of the earliest result in ``first``. Each address's point with the most panoramas (``richest``)
    contributes a pre-aggregated count, which avoids a join explosion on points with many addresses and
    many panoramas.
    """
    point_stats = aggregate(
        sightings,
        ["req_gid"],
        first="min(struct(first.*, pano_id))",
        panoramas="count(*)",
    )
    address_stats = materialize(
        aggregate(
            join_summary(pairs, point_stats, ["req_gid"]),
            ["addr_gid"],
            first="min(first)",
            richest="max(struct(panoramas, req_gid))",
        )
    )
    additional_sightings = (
        pairs.join(
            address_stats.selectExpr("addr_gid", "richest.req_gid AS richest"),
            "addr_gid",
        )
        .where("req_gid != richest")
        .transform(join_summary, sightings, ["req_gid"])
        .transform(
            join_summary,
            sightings.selectExpr("req_gid AS richest", "pano_id"),
            ["richest", "pano_id"],
            "anti",
        )
    )
    additional_counts = aggregate(
        additional_sightings, ["addr_gid"], further="count(DISTINCT pano_id)"
    )
    return address_stats.join(additional_counts, "addr_gid", "left").selectExpr(
        "addr_gid",
        "first.fetched_at AS first_seen_at",
        "first.pano_id AS first_pano_id",
        "richest.panoramas + coalesce(further, 0) AS panoramas",
    )
