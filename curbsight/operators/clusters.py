"""Grid-based density clustering (DBSCAN), following Gan and Tao, SIGMOD 2015.

Grid cells (*blocks*) are small enough that all points in one are neighbours. A dense block therefore
contains only core points and belongs to one cluster, so point pairs in dense areas are never enumerated.
Coincident points are aggregated into a single weighted *site*.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from curbsight.functions.formula import double
from curbsight.operators import grid
from curbsight.operators.components import with_component
from curbsight.operators.frames import (
    aggregate,
    join_summary,
    union_all,
    with_group_totals,
)
from curbsight.operators.nearest import PROBE, TARGET, PointGrid
from curbsight.operators.radius import radius_join
from curbsight.settings import validate_length
from curbsight.sources.scratch import materialize


def density_clusters(points: DataFrame, radius: float, min_neighbors: int) -> DataFrame:
    """Assign each point (``gid``, ``px``, ``py``) a ``role`` and a ``cluster_gid``.

    A core point has at least ``min_neighbors`` other points within ``radius``. Core points within ``radius``
    of each other form a cluster, identified by its lowest core gid. A border point joins the cluster with the
    lowest id among the core points within ``radius`` of it. All other points are noise.
    """
    validate_length("radius", radius, allow_zero=False)
    block_size = double(radius / math.sqrt(2) * (1 - 1e-6))
    is_dense_sql = f"sum(weight) > {min_neighbors}"
    sites = materialize(
        aggregate(points, PROBE, site="min(gid)", weight="count(*)")
        .selectExpr("*", f"{grid.cell_key_sql(PROBE, block_size)} AS block")
        .transform(with_group_totals, ["block"], in_full_block=is_dense_sql)
    )

    # Sparse blocks contain few sites, so each site is paired with a bounded number of them.
    sparse_sites = sites.where("NOT in_full_block").select("site", *PROBE)
    candidates = sites.selectExpr("site AS other", "weight", *PROBE.alias(TARGET))
    neighbors = materialize(
        radius_join(sparse_sites, candidates, radius).select("site", "other", "weight")
    )
    cores = materialize(
        sites.join(
            aggregate(neighbors, ["site"], has_enough=is_dense_sql), "site", "left"
        )
        .where("in_full_block OR has_enough")
        .select("site", "block", *PROBE)
        .transform(with_group_totals, ["block"], leader="min(site)")
    )

    cores = with_component(
        cores,
        _link_adjacent_blocks(cores, radius, block_size),
        "cluster_gid",
        node="leader",
    )
    reachable_clusters = neighbors.join(
        cores.selectExpr("site AS other", "cluster_gid"), "other"
    ).select("site", "cluster_gid")
    assignments = aggregate(
        union_all(
            [
                cores.selectExpr("site", "cluster_gid", "true AS core"),
                reachable_clusters,
                sites.select("site", *PROBE),
            ]
        ),
        ["site"],
        px="max(px)",
        py="max(py)",
        role="CASE WHEN bool_or(core) THEN 'core' WHEN count(cluster_gid) > 0 THEN 'border' ELSE 'noise' END",
        cluster_gid="min(cluster_gid)",
    )
    return join_summary(points, assignments, PROBE).select("gid", "role", "cluster_gid")


def _link_adjacent_blocks(
    cores: DataFrame, radius: float, block_size: str
) -> DataFrame:
    """Return edges between the ``leader`` sites of blocks that have core points within ``radius`` of each other."""
    nearby_cells = grid.explode_nearby_cells(
        cores, PROBE, double(radius * (1 + 1e-6)), block_size
    ).where("cell > block")
    probes = nearby_cells.selectExpr("site", "leader AS a", "cell AS block", *PROBE)
    targets = cores.selectExpr(
        "site AS other", "leader AS b", "block", *PROBE.alias(TARGET)
    )
    matches = PointGrid(
        targets, "other", ["block"], limit=radius, reach=radius
    ).nearest(probes, ["site"])
    return matches.select("a", "b").distinct()
