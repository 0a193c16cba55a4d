"""Split rings and lines into short *chains* of edges, the rows used in polygon grid joins.

A chain stores its coordinates in two arrays and its bounding box in four columns. Each shuffled
row therefore holds only a few edges, regardless of the size of the geometry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.functions.formula import double
from curbsight.functions.geometry import XY, extent
from curbsight.operators.frames import with_pinned
from curbsight.schemas import LINE_DEPTH, geometry_depth

EDGES_PER_CHAIN = 16
# A ring wider than this many cells moves to a grid level that is 8, 64, ... times coarser.
MAX_CELLS_ACROSS = 64

CHAIN = XY("_xs", "_ys")
CHAIN_BOX = XY("_west", "_south"), XY("_east", "_north")
# An eastward ray can start anywhere inside a ring, so the box extends to the ring's western bound.
RAY_BOX = XY("_ring_west", "_south"), XY("_east", "_north")

# The probe's own chain, the edge being tested, and the span whose grid cells are searched.
PROBE_CHAIN = XY("_own_xs", "_own_ys")
START, END = XY.named("_start"), XY.named("_end")
FROM, TO = XY.named("_from"), XY.named("_to")


def ring_chains(polygons: DataFrame, cell: str) -> DataFrame:
    """Split all rings into chains, each with its ring's grid ``_level`` (log2 of the cell size)."""
    rings = (
        polygons.selectExpr(
            "* EXCEPT (geom)", "posexplode(geom) AS (_polygon_no, _rings)"
        )
        .selectExpr("* EXCEPT (_rings)", "posexplode(_rings) AS (_ring_no, _path)")
        .transform(_measure_paths)
    )
    level_offset = (
        f"3 * ceil(log(8, greatest(1D, _extent / ({MAX_CELLS_ACROSS} * {cell}))))"
    )
    return _split_into_chains(
        rings.selectExpr("*", f"int(rint(log2({cell})) + {level_offset}) AS _level"),
        EDGES_PER_CHAIN,
    )


def build_chain_probes(layer: DataFrame, key: Sequence[str], cell: float) -> DataFrame:
    """Build probes for a layer's line parts or rings. The first vertex of each casts a numbered ``_ray``.

    Small paths are probed by the bounding boxes of whole chains, and large paths edge by edge.
    """
    paths_sql = "geom" if geometry_depth(layer) == LINE_DEPTH else "flatten(geom)"
    paths = _measure_paths(
        layer.selectExpr(*key, f"posexplode({paths_sql}) AS (_path_no, _path)")
    )
    return _build_path_probes(paths, key, cell)


def chains_to_probes(
    chains: DataFrame, key: Sequence[str], cell: float, ray_condition: str
) -> DataFrame:
    """Build probes like :func:`build_chain_probes`, for rings that are already split into chains.

    A ring gets a ``_ray`` only where ``ray_condition`` is true.
    """
    paths = chains.selectExpr(
        *key,
        *CHAIN,
        f"IF(_first = 1 AND {ray_condition}, shiftleft(bigint(_polygon_no), 32) + _ring_no, NULL) AS _path_no",
        "greatest(_east - _west, _north - _south) AS _extent",
    )
    return _build_path_probes(paths, key, cell)


def with_chain_box(chains: DataFrame) -> DataFrame:
    """Add the bounding box of each chain."""
    xs, ys = CHAIN
    bbox = {
        "_west": F.array_min(xs),
        "_east": F.array_max(xs),
        "_south": F.array_min(ys),
        "_north": F.array_max(ys),
    }
    return chains.withColumns(bbox)


def _build_path_probes(paths: DataFrame, key: Sequence[str], cell: float) -> DataFrame:
    chains = _split_into_chains(
        paths, f"IF(_extent <= {double(2 * cell)}, {EDGES_PER_CHAIN}, 1)"
    )
    probe_exprs = {
        "_ray": "IF(_first = 1, _path_no, NULL)",
        PROBE_CHAIN.x: "_xs",
        PROBE_CHAIN.y: "_ys",
        START.x: "_xs[0]",
        START.y: "_ys[0]",
        FROM.x: "IF(size(_xs) = 2, _xs[0], _west)",
        FROM.y: "IF(size(_xs) = 2, _ys[0], _south)",
        TO.x: "IF(size(_xs) = 2, _xs[1], _east)",
        TO.y: "IF(size(_xs) = 2, _ys[1], _north)",
    }
    return with_pinned(
        chains, **{name: F.expr(sql) for name, sql in probe_exprs.items()}
    ).select(*key, *probe_exprs)


def _measure_paths(paths: DataFrame) -> DataFrame:
    """Replace each ``_path`` with its coordinate arrays, its western bound and its ``_extent``."""
    xs, ys = F.col("_path.x"), F.col("_path.y")
    return with_pinned(
        paths,
        _xs=xs,
        _ys=ys,
        _ring_west=F.array_min(xs),
        _extent=F.expr(extent("_path")),
    ).drop("_path")


def _split_into_chains(paths: DataFrame, edges_per_chain: int | str) -> DataFrame:
    """Split measured paths into chains that start at vertex ``_first``, and add their bounding boxes."""
    chain_starts = paths.selectExpr(
        "*", f"explode(sequence(1, size(_xs) - 1, {edges_per_chain})) AS _first"
    )
    xs, ys = (
        F.expr(f"slice({coord_col}, _first, {edges_per_chain} + 1)")
        for coord_col in CHAIN
    )
    return with_chain_box(chain_starts.withColumns({"_xs": xs, "_ys": ys}))
