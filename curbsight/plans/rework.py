"""Jobs that reprocess a city that has already been paired, and possibly partly crawled and photographed.

Each job publishes all modified tables in one step and never lets an existing foreign key resolve to a different row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.functions.geometry import distance
from curbsight.functions.projection import PerRowProjection, known_srids
from curbsight.operators.cleaning import (
    ResidentialAddressFilter,
    deduplicate_by_centroid,
)
from curbsight.operators.frames import aggregate, join_summary, union_all
from curbsight.operators.layers import with_projected_feet
from curbsight.operators.loading import CITY_KEY
from curbsight.operators.nearest import PROBE, TARGET, PointGrid
from curbsight.operators.pairing import (
    Anchors,
    to_homes,
    to_viewpoints,
    filter_paired_points,
    enrich_pairs,
)
from curbsight.operators.streets import (
    place_request_points,
    split_disjoint,
    unmeasurable,
)
from curbsight.plans.crawl import IS_PENDING
from curbsight.schemas import PAIRS_TABLE, conform_to_schema
from curbsight.session import run_concurrently
from curbsight.settings import RESIDENTIAL_CLASSES, CitySettings, validate_length
from curbsight.sources.scratch import materialize, materialize_all
from curbsight.sources.subfolders import coalesce_small_file_reads
from curbsight.sources.tables import TableFolder, city_partition_path, read_tables


def clean_stored_city(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    allowed: Sequence[str] = RESIDENTIAL_CLASSES,
) -> DataFrame:
    """Clean the stored addresses and repair the streets, cascading deletes to dependent tables.

    Addresses are deleted if they are ``unnumbered``, ``non_residential``, have ``no_building``, or are a ``duplicate``
    after snapping to building centroids. A ``split`` street is replaced by its pieces. Dependent points and
    pairs are deleted, and screenshots are unlinked. Existing dangling references are left unchanged.

    Returns each deleted or unlinked row with its root ``cause``. If both a pair's address and its point are
    deleted, the address's cause takes precedence.
    """
    addresses, landuse, buildings, streets, points, pairs, screenshots = read_tables(
        spark,
        data_dir,
        "addresses",
        "landuse_raw",
        "buildings",
        "streets",
        "request_points",
        PAIRS_TABLE,
        "screenshots",
    )
    output_store = TableFolder(spark, out_dir)

    def clean_addresses() -> tuple[DataFrame, DataFrame]:
        validated = materialize(
            ResidentialAddressFilter(None, landuse, buildings, allowed).judge(addresses)
        )
        deduplicated = materialize(
            deduplicate_by_centroid(
                validated.where("refusal IS NULL"), buildings
            ).select(*addresses.columns)
        )
        deleted = validated.join(deduplicated, "gid", "anti")
        return deduplicated, materialize(
            deleted.selectExpr(
                "gid AS addr_gid", "coalesce(refusal, 'duplicate') AS cause"
            )
        )

    def repair_streets() -> tuple[DataFrame, DataFrame, DataFrame]:
        repaired = split_disjoint(
            streets,
            above=max(
                _get_max_id(points, "street_gid"), output_store.highest_key("streets")
            ),
        )
        split_streets = repaired.where("piece_no = 1").selectExpr(
            "source_gid AS street_gid", "'split' AS cause"
        )
        return (
            repaired,
            split_streets,
            materialize(join_summary(points, split_streets, ["street_gid"], "left")),
        )

    (cleaned_addresses, deleted_addresses), (
        repaired_streets,
        deleted_streets,
        flagged_points,
    ) = run_concurrently(spark, clean_addresses, repair_streets)
    deleted_points = flagged_points.dropna(subset="cause").selectExpr(
        "gid AS req_gid", "cause AS point_cause"
    )
    pairs_with_causes = join_summary(
        join_summary(pairs, deleted_addresses, ["addr_gid"], "left"),
        deleted_points,
        ["req_gid"],
        "left",
    )
    flagged_pairs, flagged_screenshots = materialize_all(
        pairs_with_causes.withColumn("cause", F.coalesce("cause", "point_cause")),
        join_summary(screenshots, deleted_addresses, ["addr_gid"], "left"),
    )
    updated_screenshots = flagged_screenshots.withColumn(
        "addr_gid", F.expr("IF(cause IS NULL, addr_gid, NULL)")
    )
    output_store.publish(
        {
            "addresses": cleaned_addresses,
            "streets": repaired_streets.select(*streets.columns),
            "request_points": flagged_points.where("cause IS NULL").select(
                *points.columns
            ),
            PAIRS_TABLE: flagged_pairs.where("cause IS NULL").select(*pairs.columns),
            "screenshots": updated_screenshots.select(*screenshots.columns),
        }
    )
    audit_by_table = {
        "addresses": deleted_addresses.selectExpr(
            "addr_gid AS row_id", "bigint(NULL) AS addr_gid", "cause"
        ),
        "streets": deleted_streets.selectExpr("street_gid AS row_id", "cause"),
        "request_points": flagged_points.selectExpr("gid AS row_id", "cause"),
        PAIRS_TABLE: flagged_pairs.selectExpr(
            "req_gid AS row_id", "addr_gid", "cause"
        ).distinct(),
        "screenshots": flagged_screenshots.selectExpr(
            "id AS row_id", "addr_gid", "cause"
        ),
    }
    audit_rows = union_all(
        df.selectExpr(f"'{name}' AS table_name", "*")
        for name, df in audit_by_table.items()
    )
    return audit_rows.dropna(subset="cause")


def replan_crawled_city(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: CitySettings = CitySettings(),
) -> DataFrame:
    """Regenerate viewpoints from the current streets, reusing crawl results to avoid duplicate requests.

    Each new point inherits the status and panorama of the nearest crawled point within half the spacing.
    New gids are greater than all existing ones, so an in-flight result cannot be applied to the wrong point.

    Publishes the repaired streets, the new points and their pairs. Returns each new point with its position
    on its source street, its number of paired addresses, and the ``old_gid`` whose result it inherited.
    """
    streets, addresses, buildings, existing_points = read_tables(
        spark, data_dir, "streets", "addresses", "buildings", "request_points"
    )
    output_store = TableFolder(spark, out_dir)
    repaired_streets = split_disjoint(
        streets, above=output_store.highest_key("streets")
    )
    max_point_gid = max(
        _get_max_id(existing_points, "gid"), output_store.highest_key("request_points")
    )
    points = place_request_points(
        repaired_streets, settings.crs, settings.spacing, above=max_point_gid
    )
    # Beyond this distance, no point within the anchor's radius can be within max_distance of the address.
    max_anchor_distance = settings.max_distance + settings.radius + 1e-3
    anchors = Anchors(
        addresses,
        points,
        repaired_streets,
        buildings,
        settings.crs,
        limit=max_anchor_distance,
    )
    pairs = anchors.visible_pairs(settings.radius, settings.max_distance).drop("dist")

    paired_points = points.join(
        aggregate(
            pairs.selectExpr("req_gid AS gid"), ["gid"], address_count="count(*)"
        ),
        "gid",
    )
    crawled_points = with_projected_feet(
        existing_points.where(f"NOT {IS_PENDING}"), settings.crs, TARGET
    )
    crawl_results = crawled_points.selectExpr(
        "gid AS old_gid", "status", "pano_id", *TARGET
    )
    points_with_results = PointGrid(
        crawl_results, "old_gid", limit=settings.spacing / 2
    ).nearest(
        with_projected_feet(paired_points, settings.crs, PROBE),
        ["gid"],
        keep_unmatched=True,
        keep_positions=False,
    )
    output_store.publish(
        {
            "streets": repaired_streets.select(*streets.columns),
            "request_points": conform_to_schema(points_with_results, "request_points"),
            PAIRS_TABLE: pairs,
            "unmeasurable_streets": unmeasurable(streets),
        }
    )
    position_exprs = "source_gid AS street_gid", "piece_no", "n"
    return points_with_results.selectExpr(
        *position_exprs,
        "gid",
        "geom.x",
        "geom.y",
        "address_count",
        "old_gid",
        "status",
        "pano_id",
    )


def rework_one_city(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    max_distance: float = 75.0,
) -> DataFrame:
    """Delete one city's pairs longer than ``max_distance``, and any points left unpaired, in place.

    ``data_dir`` is the multi-city output of ``prepare_cities_from_files``. ``city`` defaults to the one with the
    most pairs, and distances are measured in its local CRS. Other cities' partitions are left untouched.

    Returns every city with a ``chosen`` flag, its updated counts, its deleted row counts, and its maximum pair distance.
    """
    validate_length("max_distance", max_distance)
    store = TableFolder(spark, data_dir)
    with coalesce_small_file_reads(spark):
        pair_counts = aggregate(
            store.read(PAIRS_TABLE), CITY_KEY, pair_count="count(*)"
        )
        cities_before = materialize(
            store.read("cities")
            .join(pair_counts, CITY_KEY, "left")
            .fillna(0, "pair_count")
        )
    candidates = (
        cities_before if city is None else cities_before.where(F.col("dataset") == city)
    )
    selected_city = candidates.orderBy(F.desc("pair_count"), "dataset").first()
    point_count_before = 0
    if selected_city:
        partition_path = city_partition_path(store.path, selected_city.dataset)
        pairs, addresses, points = read_tables(
            spark, partition_path, PAIRS_TABLE, "addresses", "request_points"
        )
        point_count_before = points.count()
        enriched_pairs = enrich_pairs(
            pairs, addresses, points, selected_city.local_srid, "left"
        )
        retained_pairs = materialize(
            conform_to_schema(
                enriched_pairs.where(
                    F.isnull("dist") | (F.col("dist") <= max_distance)
                ),
                PAIRS_TABLE,
            )
        )
        TableFolder(spark, partition_path).publish(
            {
                PAIRS_TABLE: retained_pairs,
                "request_points": filter_paired_points(points, retained_pairs),
            }
        )
    elif city is not None:
        raise ValueError(f"{data_dir} holds no city named {city!r}")

    pair_counts_before = cities_before.selectExpr(
        *CITY_KEY, "pair_count AS pairs_before"
    )
    city_totals = _compute_city_totals(store).join(pair_counts_before, CITY_KEY)
    return city_totals.withColumn(
        "chosen", F.col("dataset").eqNullSafe(selected_city and selected_city.dataset)
    ).selectExpr(
        *CITY_KEY,
        "chosen",
        "address_count",
        "paired_addresses",
        "pair_count",
        "point_count",
        "pairs_before - pair_count AS pairs_removed",
        f"IF(chosen, {point_count_before} - point_count, 0) AS points_removed",
        "longest_ft",
    )


def _compute_city_totals(store: TableFolder) -> DataFrame:
    """Return each city's address, pair and point counts, and its maximum pair distance in its local CRS."""
    cities, addresses, points, pairs = map(
        store.read, ("cities", "addresses", "request_points", PAIRS_TABLE)
    )
    # Opening one small file per city costs more than processing its rows, so scan each table only once.
    with coalesce_small_file_reads(store.spark):
        addresses, points, pairs = materialize_all(
            addresses.select(*CITY_KEY, "gid", "geom"),
            points.select(*CITY_KEY, "gid", "geom"),
            pairs,
        )
    crs = PerRowProjection("local_srid", known_srids())
    homes = to_homes(
        join_summary(addresses, cities, CITY_KEY), crs, *CITY_KEY, "local_srid"
    ).drop("local_srid")
    viewpoints = to_viewpoints(
        join_summary(points, cities, CITY_KEY), crs, *CITY_KEY, "local_srid"
    )
    pairs_with_coords = pairs.join(homes, [*CITY_KEY, "addr_gid"], "left").join(
        viewpoints, [*CITY_KEY, "req_gid"], "left"
    )
    pair_stats = aggregate(
        pairs_with_coords.withColumn("dist", distance(PROBE, TARGET)),
        CITY_KEY,
        paired_addresses="count(DISTINCT addr_gid)",
        pair_count="count(*)",
        longest_ft="max(dist)",
    )
    return (
        cities.join(
            aggregate(addresses, CITY_KEY, address_count="count(*)"), CITY_KEY, "left"
        )
        .join(aggregate(points, CITY_KEY, point_count="count(*)"), CITY_KEY, "left")
        .join(pair_stats, CITY_KEY, "left")
        .fillna(0, ["address_count", "paired_addresses", "pair_count", "point_count"])
    )


def _get_max_id(df: DataFrame, column: str) -> int:
    return df.selectExpr(f"greatest(max({column}), 0)").first()[0]
