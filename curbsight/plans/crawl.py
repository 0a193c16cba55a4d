"""Imagery crawl jobs: build worklists, apply crawl results and report progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.functions.geometry import distance
from curbsight.operators.frames import aggregate, join_summary
from curbsight.operators.layers import with_projected_feet
from curbsight.operators.nearest import PROBE, TARGET
from curbsight.operators.pairing import to_homes, deduplicate_pairs, with_street_name
from curbsight.operators.zones import (
    find_first_neighborhoods,
    find_neighborhood_memberships,
)
from curbsight.schemas import PAIRS_TABLE
from curbsight.settings import LOCAL_CRS
from curbsight.sources.changes import TableChange
from curbsight.sources.scratch import materialize
from curbsight.sources.tables import TableFolder, read_tables

# A request point is pending, and still needs crawling, until it has one of the two terminal statuses.
IS_PENDING = "(status IS NULL OR status NOT IN ('ok', 'no_imagery'))"


def apply_crawl_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each request point's status and panorama from its latest crawl result.

    The stored panorama is kept if that result has none. Results without a status or a known point are
    quarantined. Publishes the points, and returns them with an ``attempts`` count and a ``changed`` flag.
    """
    points, results = read_tables(spark, data_dir, "request_points", "crawl_results")
    latest_results = aggregate(
        results.where("status IS NOT NULL").withColumnRenamed("req_gid", "gid"),
        ["gid"],
        newest="max(struct(fetched_at, result_id, status, pano_id))",
        attempts="count(DISTINCT result_id)",
    )
    status = F.coalesce("newest.status", "status")
    pano_id = F.coalesce("newest.pano_id", "pano_id")
    column_updates = {
        "status": status,
        "pano_id": pano_id,
        "attempts": F.coalesce("attempts", F.lit(0)),
        "changed": ~(
            status.eqNullSafe(F.col("status")) & pano_id.eqNullSafe(F.col("pano_id"))
        ),
    }
    updated = materialize(
        points.join(latest_results, "gid", "left")
        .withColumns(column_updates)
        .drop("newest")
    )

    reason_expr = """CASE WHEN status IS NULL THEN 'no_status' WHEN req_gid IS NULL THEN 'no_point'
                     WHEN known IS NULL THEN 'unknown_point' END AS reason"""
    quarantined = (
        results.join(
            points.selectExpr("gid AS req_gid", "true AS known"), "req_gid", "left"
        )
        .selectExpr(*results.columns, reason_expr)
        .where("reason IS NOT NULL")
    )
    TableFolder(spark, out_dir).publish(
        {
            "request_points": updated.select(*points.columns),
            "crawl_results_quarantine": quarantined.distinct(),
        }
    )
    return updated.select("gid", *column_updates)


def mark_finished_neighborhoods(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag a neighborhood as finished if its addresses have paired request points and none is pending.

    Publishes the neighborhoods, and returns them with the old and new flag and the total and pending point counts.
    """
    neighborhoods, addresses, pairs, points = read_tables(
        spark, data_dir, "neighborhoods", "addresses", PAIRS_TABLE, "request_points"
    )
    paired_points = (
        join_summary(
            deduplicate_pairs(pairs),
            find_neighborhood_memberships(addresses, neighborhoods),
            ["addr_gid"],
        )
        .selectExpr("hood_gid AS gid", "req_gid")
        .distinct()
        .join(points.selectExpr("gid AS req_gid", f"{IS_PENDING} AS open"), "req_gid")
    )
    updated = materialize(
        neighborhoods.withColumnRenamed("finished", "was_finished")
        .join(
            aggregate(
                paired_points,
                ["gid"],
                point_count="count(*)",
                open_count="count_if(open)",
            ),
            "gid",
            "left",
        )
        .fillna(0, ["point_count", "open_count"])
        .selectExpr("*", "point_count > 0 AND open_count = 0 AS finished")
    )
    TableFolder(spark, out_dir).publish(
        {"neighborhoods": updated.select(*neighborhoods.columns)}
    )
    return updated.select(
        "gid", "hood_name", "was_finished", "point_count", "open_count", "finished"
    )


def crawl_worklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the pending request points paired with addresses in unfinished neighborhoods.

    Each point appears once, with the lowest gid among those neighborhoods and the count of those addresses.
    The published worklist is partitioned by neighborhood, so each can be read independently.
    """
    neighborhoods, addresses, pairs, points, streets = read_tables(
        spark,
        data_dir,
        "neighborhoods",
        "addresses",
        PAIRS_TABLE,
        "request_points",
        "streets",
    )
    memberships = find_first_neighborhoods(
        addresses, neighborhoods.where("finished IS NOT TRUE"), "addr_gid"
    )
    paired_points = aggregate(
        join_summary(deduplicate_pairs(pairs), memberships, ["addr_gid"]),
        ["req_gid"],
        hood_gid="min(hood_gid)",
        address_count="count(*)",
    )
    pending_points = points.where(IS_PENDING).withColumnRenamed("gid", "req_gid")
    worklist = with_street_name(paired_points.join(pending_points, "req_gid"), streets)
    worklist = materialize(
        worklist.select(
            "req_gid", "hood_gid", "street_name", "address_count", "geom.x", "geom.y"
        )
    )
    TableFolder(spark, out_dir).publish(
        {"crawl_worklist": TableChange(worklist, partition_by=["hood_gid"])}
    )
    return worklist


def screenshot_worklist(
    spark: SparkSession, data_dir: str, crs: int = LOCAL_CRS
) -> DataFrame:
    """List the screenshots still to be cropped from downloaded panoramas, with the direction to each address.

    ``bearing`` is the direction from the camera to the address, in degrees clockwise from grid north
    in the local CRS. ``turn`` is its offset from the camera's heading, in the range [-180, 180).
    """
    pairs, addresses, points, panoramas, screenshots = read_tables(
        spark,
        data_dir,
        PAIRS_TABLE,
        "addresses",
        "request_points",
        "pano_metadata",
        "screenshots",
    )
    key_columns = ["addr_gid", "pano_id"]
    pairs_with_pano = deduplicate_pairs(pairs).join(
        points.selectExpr("gid AS req_gid", "pano_id").dropna(), "req_gid"
    )
    return (
        pairs_with_pano.select(*key_columns)
        .distinct()
        .join(screenshots.select(*key_columns).distinct(), key_columns, "anti")
        .join(
            with_projected_feet(panoramas.where("downloaded"), crs, TARGET), "pano_id"
        )
        .join(to_homes(addresses, crs), "addr_gid")
        .withColumn("dist", distance(PROBE, TARGET))
        .selectExpr(
            "*",
            "IF(dist > 0, pmod(degrees(atan2(px - tx, py - ty)), 360D), NULL) AS bearing",
        )
        .selectExpr(
            *key_columns,
            "dist",
            "bearing",
            "pmod(bearing - double(heading) + 180, 360D) - 180 AS turn",
        )
    )


def neighborhood_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the addresses in each neighborhood that have a viewpoint, imagery and a screenshot, respectively.

    An address counts in every neighborhood it intersects. ``coverage`` is the fraction with a viewpoint.
    """
    neighborhoods, addresses, pairs, points, panoramas, screenshots = read_tables(
        spark,
        data_dir,
        "neighborhoods",
        "addresses",
        PAIRS_TABLE,
        "request_points",
        "pano_metadata",
        "screenshots",
    )
    imagery_flags = panoramas.selectExpr("pano_id", "true AS imaged")
    viewpoints = points.join(imagery_flags, "pano_id", "left").selectExpr(
        "gid AS req_gid", "imaged"
    )
    paired = aggregate(
        deduplicate_pairs(pairs).join(viewpoints, "req_gid"),
        ["addr_gid"],
        imaged="count(imaged) > 0",
    )
    screenshot_flags = (
        screenshots.select("addr_gid").distinct().withColumn("pictured", F.lit(True))
    )
    counts = aggregate(
        find_neighborhood_memberships(addresses, neighborhoods)
        .join(paired, "addr_gid", "left")
        .join(screenshot_flags, "addr_gid", "left"),
        ["hood_gid"],
        address_count="count(*)",
        paired="count(imaged)",
        with_imagery="count_if(imaged)",
        with_screenshot="count(pictured)",
    )
    report = (
        neighborhoods.selectExpr("gid AS hood_gid", "hood_name")
        .join(counts, "hood_gid", "left")
        .fillna(0)
    )
    return report.selectExpr("*", "try_divide(paired, address_count) AS coverage")
