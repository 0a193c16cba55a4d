"""Read-only reports on housing distress, based on screenshot scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.operators.clusters import density_clusters
from curbsight.operators.frames import aggregate
from curbsight.operators.layers import with_projected_feet
from curbsight.operators.nearest import PROBE
from curbsight.operators.zones import find_neighborhood_memberships
from curbsight.schemas import SCORE_COLUMNS
from curbsight.settings import LOCAL_CRS
from curbsight.sources.tables import read_tables

# Capture dates are formatted as 2021-07, 2021-07-15 or 07/2021.
_CAPTURE_MONTH = r"""CASE
    WHEN capture_date RLIKE r'^[0-9]{4}-(0[1-9]|1[0-2])(-[0-9]{2})?\z'
        THEN left(capture_date, 7)
    WHEN capture_date RLIKE r'^(0[1-9]|1[0-2])/[0-9]{4}\z'
        THEN concat(right(capture_date, 4), '-', left(capture_date, 2))
    END"""


def neighborhood_distress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average screenshot scores per address and then per neighborhood, so each address has equal weight.

    Also counts the addresses with screenshots, and as ``distressed_count`` those with one labelled major or severe.
    """
    screenshots, addresses, neighborhoods = read_tables(
        spark, data_dir, "screenshots", "addresses", "neighborhoods"
    )
    mean_exprs = {score: f"avg(double({score}))" for score in SCORE_COLUMNS}
    count_exprs = {
        "address_count": "count(*)",
        "distressed_count": "count_if(distressed)",
    }
    address_scores = aggregate(
        screenshots,
        ["addr_gid"],
        distressed="bool_or(distress_class IN ('major', 'severe'))",
        **mean_exprs,
    )
    summary = aggregate(
        find_neighborhood_memberships(addresses, neighborhoods).join(
            address_scores, "addr_gid"
        ),
        ["hood_gid"],
        **count_exprs,
        **mean_exprs,
    )
    return (
        neighborhoods.selectExpr("gid AS hood_gid")
        .join(summary, "hood_gid", "left")
        .fillna(0, list(count_exprs))
    )


def address_distress_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each address's mean patch score between its earliest and latest month of imagery.

    Excludes panoramas without a parseable capture date and addresses with only one month of imagery.
    """
    screenshots, panoramas = read_tables(
        spark, data_dir, "screenshots", "pano_metadata"
    )
    capture_months = panoramas.selectExpr(
        "pano_id", f"{_CAPTURE_MONTH} AS month"
    ).dropna()
    scores = (
        screenshots.select("addr_gid", "pano_id", "patch_distress")
        .dropna()
        .join(capture_months, "pano_id")
    )
    return aggregate(
        aggregate(scores, ["addr_gid", "month"], score="avg(double(patch_distress))"),
        ["addr_gid"],
        months="count(*)",
        first_month="min(month)",
        last_month="max(month)",
        first_score="min_by(score, month)",
        last_score="max_by(score, month)",
    ).where("months > 1")


def distress_clusters(
    spark: SparkSession,
    data_dir: str,
    min_score: float = 0.5,
    radius: float = 150.0,
    min_neighbors: int = 3,
    crs: int = LOCAL_CRS,
) -> DataFrame:
    """Cluster homes that appear boarded up or covered by a tarp, using DBSCAN.

    Returns each home with a board or tarp score of at least ``min_score``, with its ``role`` and cluster.
    A core point has at least ``min_neighbors`` other such homes within ``radius``, a border point is within
    ``radius`` of a core point, and the rest are noise.
    """
    screenshots, addresses = read_tables(spark, data_dir, "screenshots", "addresses")
    flagged = screenshots.where(
        F.greatest("board_prob", "tarp_prob") >= min_score
    ).selectExpr("addr_gid AS gid")
    homes = with_projected_feet(
        addresses.join(flagged.distinct(), "gid", "semi"), crs, PROBE
    ).select("gid", *PROBE)
    return density_clusters(homes, radius, min_neighbors).withColumnRenamed(
        "gid", "addr_gid"
    )
