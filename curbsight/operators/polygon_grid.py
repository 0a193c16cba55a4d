"""Spatial join of points, lines and polygons against a polygon layer, using an equi-join on grid cells.

Shapes intersect if they share a point, boundary included. The interior of a hole is outside the polygon.

Rings are split into short *chains* of edges. Each chain is indexed under the cells from which a geometry or an
eastward ray can hit it. A *probe* is joined to the chains in its cells, and intersects a polygon if it intersects
an edge or if its eastward ray crosses an odd number of edges. All predicates are robust to floating-point rounding.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.functions import geometry
from curbsight.functions.formula import double, point
from curbsight.functions.geometry import GEOM, XY
from curbsight.functions.orientation import (
    Position,
    OrientationFn,
    compensated_orientation,
    with_exact_orientation,
    sure_side,
)
from curbsight.functions.projection import Projection
from curbsight.operators import grid, tiles
from curbsight.operators.chains import (
    CHAIN,
    CHAIN_BOX,
    END,
    FROM,
    MAX_CELLS_ACROSS,
    PROBE_CHAIN,
    RAY_BOX,
    START,
    TO,
    chains_to_probes,
    build_chain_probes,
    ring_chains,
    with_chain_box,
)
from curbsight.operators.frames import (
    aggregate,
    join_where,
    bloom_prefilter,
    get_shuffle_partitions,
    spread,
    repartition_if_large,
    estimate_partitions,
    union_all,
    with_maybe_among,
    with_pinned,
)
from curbsight.operators.layers import each_edge, with_extent, with_projected_feet
from curbsight.operators.tiles import (
    TILE_COLUMN,
    Tiling,
    allow_copartitioned_joins,
    split_skewed_probes,
)
from curbsight.schemas import LINE_DEPTH, POINT_DEPTH, geometry_depth
from curbsight.sources.bucketed import BucketSpec
from curbsight.sources.clustered import (
    FINE_GRAINED_STATS_OPTIONS,
    materialize_spatially_sorted,
    prune_by_batch_bounds,
)
from curbsight.sources.layouts import TableLayout
from curbsight.sources.scratch import (
    NO_DICTIONARY_OPTIONS,
    materialize,
    materialize_with_metrics,
    compute_metrics,
    observe_metrics,
    new_scratch_path,
)

# Cell sizes in degrees: about 150 feet for footprints, and about 1,200 feet for zones and districts.
FOOTPRINT_CELL_SIZE = 2.0**-11
ZONE_CELL_SIZE = 2.0**-8

# A join side is broadcast only if its measured size, after replication to cells, is within these limits.
BROADCAST_EDGES = 100_000
MAX_BROADCAST_PROBES = 400_000
# Segments with a total length of at most this many cells are not worth prefiltering.
FEW_CELLS = 1_000_000
# Minimum edge count at which bucketing pays off for a grid that is probed more than once.
MANY_EDGES = 5_000_000
# Each tile also includes the shapes up to this many cells outside its bounds.
MARGIN_CELLS = 3

# An edge test result is a bitmask: 1 if the probe's ray crosses the edge, plus this flag if the probe intersects it.
_MEETS = 2
# The endpoints of a single edge in a chain.
_EDGE_ENDPOINTS = XY.named("_tail"), XY.named("_head")
_MAX_TASKS = 2**31 - 1
# A join against a full layer yields about one intersecting probe-shape pair per this many indexed edges.
_EDGES_PER_CONTACT = 5
# Above this ratio of indexed edges to segments, most chains have no segment nearby.
_SPARSE_PROBES = 50


class Segments:
    """A DataFrame of segments from ``start`` to ``end``, with the statistics used to choose a join strategy.

    ``total`` and ``longest`` are lengths along the longer axis. With ``store``, the rows are materialized and the
    statistics collected in one pass. Otherwise the rows should already be materialized, as they are scanned again.
    """

    def __init__(self, rows: DataFrame, start: XY, end: XY, store: bool = False):
        length = geometry.segment_extent(start, end)
        metric_exprs = {
            agg: f"coalesce({agg}({length}), 0)" for agg in ("count", "sum", "max")
        }
        if store:
            rows, metrics = materialize_with_metrics(rows, **metric_exprs)
        else:
            metrics = compute_metrics(rows, **metric_exprs)
        self.rows, self.start, self.end = rows, start, end
        self.count, self.total, self.longest = (metrics[agg] for agg in metric_exprs)

    def where(self, condition: str) -> Segments:
        """Filter the segments, keeping the original statistics as upper bounds."""
        return self.with_rows(self.rows.where(condition))

    def with_rows(self, rows: DataFrame) -> Segments:
        """Like :meth:`where`, but for rows that are already filtered."""
        subset = copy.copy(self)
        subset.rows = rows
        return subset


class PolygonGrid:
    """A grid index over a polygon layer. Build it once and reuse it across spatial joins.

    The columns of ``polygons`` other than ``geom`` and ``scope`` identify a shape and are included in
    the results, so their names must differ from the probe keys. The ``scope`` columns, such as a city,
    are additional equi-join keys. ``cell`` is a cell size, or a SQL expression that gives one per row;
    it only affects performance. So does ``is_dense``, which indicates that few rows produce many pairs and
    keeps the join at full parallelism despite its small input. With ``for_batches`` the grid is stored
    spatially sorted, and each join with materialized points or segments reads only the area around them.
    A grid from :meth:`load` is bucketed by cell, so joins shuffle only the probes. A large one is bucketed
    by tile, for :meth:`sum_nearby`. With ``by_tile``, a large layer of materialized ``polygons`` is
    bucketed by tile immediately.

    Every join returns one row of scope, ``key`` and shape columns per intersecting probe-shape pair.
    Scope and ``key`` together must uniquely identify a probe.
    """

    # Set on a loaded grid: the chains indexed by cell, and the blocks of cells near any chain.
    _filed: DataFrame | None = None
    _blocks: DataFrame | None = None
    # Set instead of _filed on a large loaded grid: the finest-level chains indexed by tile, and their bucket count.
    _tiled: DataFrame | None = None
    _buckets = 0

    def __init__(
        self,
        polygons: DataFrame,
        cell: float | str = FOOTPRINT_CELL_SIZE,
        scope: Sequence[str] = (),
        is_dense: bool = False,
        for_batches: bool = False,
        by_tile: bool = False,
    ):
        self.scope = list(scope)
        self._is_dense = is_dense
        self._for_batches = for_batches
        self.shape_columns = [
            name for name in polygons.columns if name != "geom" and name not in scope
        ]
        x_cells, y_cells = (
            f"(floor({high} / pow(2, _level)) - floor({low} / pow(2, _level)) + 1)"
            for low, high in zip(*RAY_BOX)
        )
        raw_chains = ring_chains(
            polygons, cell if isinstance(cell, str) else double(cell)
        )
        chains, observation = observe_metrics(
            raw_chains,
            levels="collect_set(_level)",
            smallest_ring="min(_extent)",
            filed_edges=f"coalesce(sum((size(_xs) - 1) * {x_cells} * {y_cells}), 0)",
        )
        if by_tile:
            chains.write.format("noop").mode("overwrite").save()
        self._chains = (
            raw_chains.drop("_extent")
            if by_tile
            else materialize(chains.drop("_extent"))
        )
        if for_batches:
            self._chains = materialize_spatially_sorted(self._chains, CHAIN_BOX[0])
        self._size_up([observation.get])
        if by_tile and self._is_large:
            self._store_by_tile()

    @property
    def loose_edges(self) -> int:
        """The number of edges that a join may have to shuffle, after replication to cells."""
        return self._edges if self._blocks is None and self._tiled is None else 0

    @property
    def _edges(self) -> int:
        return sum(stats["filed_edges"] for stats in self._layer_stats)

    @property
    def _is_large(self) -> bool:
        return self._edges > tiles.MANY_ROWS * _EDGES_PER_CONTACT

    def save(self, path: str) -> None:
        """Write the grid to a new directory, with chains bucketed and sorted by cell, or by tile for a large grid."""
        layout = TableLayout(self._chains.sparkSession, path)
        if self._is_large:
            tiling = self._tiling(0)
            tile_buckets = BucketSpec(
                tiling.tasks, [TILE_COLUMN], [TILE_COLUMN, "_south"]
            )
            layout.write(
                "tiles",
                self._in_tiles(tiling),
                FINE_GRAINED_STATS_OPTIONS,
                buckets=tile_buckets,
                shuffle=False,
            )
            layout.write("coarse", self._coarse_chains())
        else:
            cell_buckets = BucketSpec(
                get_shuffle_partitions(layout.spark), ["cell", *self.scope]
            )
            layout.write(
                "cells",
                self._in_own_cells(),
                FINE_GRAINED_STATS_OPTIONS,
                buckets=cell_buckets,
            )
        layout.write("blocks", self._blocks_near_shapes())
        layout.write_facts(
            scope=self.scope, shape_columns=self.shape_columns, layers=self._layer_stats
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PolygonGrid:
        """Load a saved grid lazily. No rows are read until it is probed."""
        layout = TableLayout(spark, path)
        loaded = cls.__new__(cls)
        metadata = layout.facts()
        loaded.scope, loaded.shape_columns = (
            metadata["scope"],
            metadata["shape_columns"],
        )
        loaded._is_dense = loaded._for_batches = False
        loaded._blocks = layout.read("blocks")
        loaded._size_up(metadata["layers"])
        if layout.part("tiles").exists():
            num_buckets = layout.part("tiles").facts()["buckets"]["count"]
            loaded._use_tiles(layout.read("tiles"), num_buckets, layout.read("coarse"))
        else:
            loaded._filed = layout.read("cells")
            first_cell = grid.cell_key_sql(RAY_BOX[0], "pow(2, _level)", "_level")
            loaded._chains = loaded._filed.where(f"cell = {first_cell}").drop("cell")
        return loaded

    def for_reuse(self) -> PolygonGrid:
        """Return the grid, bucketing it first if it is large and unbucketed so that it is shuffled only once."""
        if (
            self._blocks is not None
            or self._tiled is not None
            or self._edges < MANY_EDGES
        ):
            return self
        spark = self._chains.sparkSession
        self.save(path := new_scratch_path(spark))
        return self.load(spark, path)

    def for_small_areas(self) -> PolygonGrid:
        """Return a copy whose joins with materialized points or segments read only the area around them."""
        pruning_grid = copy.copy(self)
        pruning_grid._for_batches = True
        return pruning_grid

    def including(self, other: PolygonGrid, **shape_columns: str) -> PolygonGrid:
        """Return the union of this grid and ``other``, without reindexing the shapes of ``other``.

        Both must have the same scope. ``shape_columns`` maps this grid's columns to SQL expressions over the other's.
        """
        select_exprs = [
            f"{shape_columns.get(name, name)} AS {name}"
            for name in self._chains.columns
        ]
        merged = copy.copy(self)
        merged._filed = merged._tiled = merged._blocks = None
        merged._chains = self._chains.union(other._chains.selectExpr(*select_exprs))
        if other._tiled is not None and other._levels[0] < self._levels[0]:
            merged._tiled, merged._buckets = (
                other._tiled.selectExpr(*select_exprs, TILE_COLUMN),
                other._buckets,
            )
        merged._size_up(self._layer_stats + other._layer_stats)
        return merged

    def join(
        self, layer: DataFrame, key: Sequence[str] = ("gid",), at_most: float = math.inf
    ) -> DataFrame:
        """Join a layer whose ``geom`` holds points, lines or polygons.

        ``at_most`` is an upper bound on the number of points. If it is small, the polygons are not shuffled.
        """
        depth = geometry_depth(layer)
        full_key = [*self.scope, *key]
        if depth == POINT_DEPTH:
            can_broadcast = at_most * len(self._levels) <= MAX_BROADCAST_PROBES
            return (
                self._around(layer, GEOM, GEOM)
                ._join_points(layer, full_key, can_broadcast)
                .drop("on_boundary")
            )
        outline_matches = self.join_outlines(layer, key)
        if depth == LINE_DEPTH or self.is_empty:
            return outline_matches
        enclosed = self._enclosed_by(layer.select(*full_key, "geom"))
        return (
            outline_matches
            if enclosed is None
            else outline_matches.unionByName(enclosed).distinct()
        )

    def locate(self, points: DataFrame, key: Sequence[str] = ("gid",)) -> DataFrame:
        """Like :meth:`join` for points, with an ``on_boundary`` flag to distinguish boundary from interior matches."""
        return self._around(points, GEOM, GEOM)._join_points(
            points, [*self.scope, *key]
        )

    def summarize(
        self,
        layer: DataFrame,
        key: Sequence[str] = ("gid",),
        at_most: float = math.inf,
        **aggregates: str,
    ) -> DataFrame:
        """Add SQL ``aggregates`` over the shapes that each row of ``layer`` intersects, or nulls if there are none."""
        full_key = [*self.scope, *key]
        summary = aggregate(self.join(layer, key, at_most), full_key, **aggregates)
        return layer.join(summary.hint("merge"), full_key, "left").select(
            *layer.columns, *aggregates
        )

    def summarize_by_tile(
        self, points: DataFrame, key: Sequence[str] = ("gid",), **aggregates: str
    ) -> DataFrame:
        """Like :meth:`summarize` for points. Shuffles each side only once under ``allow_copartitioned_joins``."""
        if not self._is_large or self._for_batches:
            return self.summarize(points, key, **aggregates)
        tiling = replace(self._tiling(points.count()), margin=0.0)
        unskewed, skewed = split_skewed_probes(tiling.holding(points, GEOM))
        tiled_grid = self._within_tiles(
            self._in_tiles_of(unskewed, tiling), self._levels
        )
        summary = tiled_grid.summarize(tiling.deal(unskewed), key, **aggregates).drop(
            TILE_COLUMN
        )
        return (
            summary
            if skewed is None
            else summary.unionByName(self.summarize(skewed, key, **aggregates))
        )

    def join_outlines(
        self,
        layer: DataFrame,
        key: Sequence[str] = ("gid",),
        condition: str = "true",
        edge_condition: str = "true",
    ) -> DataFrame:
        """Join lines, or polygons treated as their rings only. The SQL ``condition`` prunes candidate pairs early.

        Pairs that fail ``edge_condition`` are only guaranteed to be found if a path starts inside the shape.
        A self-join can use this to test the edges of two shapes once rather than twice.
        """
        key = [*self.scope, *key]
        return self._join_probe_chains(
            build_chain_probes(layer, key, self._finest_cell),
            key,
            condition,
            edge_condition,
        )

    def join_own_outlines(
        self,
        polygons: DataFrame,
        id_column: str,
        key: str,
        condition: str,
        edge_condition: str,
    ) -> DataFrame:
        """Self-join this grid's ``polygons`` as in :meth:`join_outlines`, aliasing the probe ``id_column`` to ``key``.

        Shapes bucketed by tile are compared within each tile, so a pair may be returned once per tile.
        Shapes with a ring wider than a tile fall back to a join by cell, as do all shapes if any tile is skewed.
        """
        layer = polygons.selectExpr(*self.scope, f"{id_column} AS {key}", "geom")
        full_key = [*self.scope, key]
        if self._tiled is None or split_skewed_probes(self._tiled)[1] is not None:
            return self.join_outlines(layer, [key], condition, edge_condition)
        chains = self._tiled
        shape_key = [*self.scope, id_column]
        coarse_matches = []
        if len(self._levels) > 1:
            chains = (
                with_maybe_among(chains, self._coarse_chains(), shape_key)
                .where("NOT _maybe")
                .drop("_maybe")
            )
            coarse_polygons = materialize(
                bloom_prefilter(polygons, self._coarse_chains(), shape_key)
            )
            coarse_grid = PolygonGrid(coarse_polygons, self._finest_cell, self.scope)
            outlines = build_chain_probes(
                coarse_polygons.withColumnRenamed(id_column, key),
                full_key,
                self._finest_cell,
            )
            coarse_matches.append(
                coarse_grid.join_outlines(layer, [key], condition, edge_condition)
            )
            coarse_matches.append(
                self._join_probe_chains(
                    outlines, full_key, condition, edge_condition, sparse=True
                )
            )
        probe_chains = chains.withColumnsRenamed(
            {TILE_COLUMN: "_filed_under", id_column: key}
        )
        probe_chains = self._tiling(0).holding(probe_chains, XY("_xs[0]", "_ys[0]"))
        probe_chains = probe_chains.selectExpr(
            f"* EXCEPT ({TILE_COLUMN})",
            f"{TILE_COLUMN} = _filed_under AS _starts_here",
            f"_filed_under AS {TILE_COLUMN}",
        )
        # Only the tile in which a ray starts contains all the chains that the ray can cross.
        probes = chains_to_probes(
            probe_chains, [TILE_COLUMN, *full_key], self._finest_cell, "_starts_here"
        )
        tiled_grid = self._within_tiles(chains, self._levels[:1])
        with allow_copartitioned_joins(layer.sparkSession):
            tile_matches = materialize(
                tiled_grid._join_probe_chains(
                    probes, [TILE_COLUMN, *full_key], condition, edge_condition
                ).drop(TILE_COLUMN)
            )
        return union_all([tile_matches, *coarse_matches])

    def join_segments(
        self, segments: Segments, key: Sequence[str], max_distance: float = math.inf
    ) -> DataFrame:
        """Join segments of any length. Shapes farther than ``max_distance`` from a segment's start may be missed."""
        key = [*self.scope, *key]
        length_in_cells = segments.total / self._finest_cell
        length = geometry.segment_extent(START, END)
        max_subsegment_length = MAX_CELLS_ACROSS * self._finest_cell
        fraction = (
            "1D"
            if max_distance >= segments.longest
            else f"{double(max_distance)} / greatest({double(max_distance)}, {length})"
        )
        probes = self._on_levels(
            segments.rows.selectExpr(
                *key, *segments.start.alias(START), *segments.end.alias(END)
            )
            .dropna(subset=[*START, *END])
            .selectExpr("*", f"{fraction} AS _share")
            .selectExpr(
                "*",
                "0 AS _ray",
                *START.alias(FROM),
                *START.towards(END, "_share").alias(TO),
            )
        )
        pruned_grid = self._around(
            segments.rows, *geometry.bbox_corners(segments.start, segments.end)
        )
        if (
            length_in_cells > FEW_CELLS
            and min(max_distance, segments.longest) > max_subsegment_length
        ):
            is_long = F.expr(length) > max_subsegment_length
            probes = probes.where(~is_long).unionByName(
                pruned_grid._legs_near_shapes(spread(probes.where(is_long), *key))
            )
        # A segment covers at most 4 * (length in cells + 1) cells.
        can_broadcast = (
            4 * (length_in_cells + segments.count) * len(self._levels)
            <= MAX_BROADCAST_PROBES
        )
        may_cross = geometry.line_may_cross_box(START, END, *RAY_BOX)
        is_sparse = self._is_large and segments.count * _SPARSE_PROBES < self._edges
        candidates = pruned_grid._chains_near(
            self._in_cells(probes),
            *geometry.bbox_corners(START, END),
            may_cross,
            can_broadcast,
            is_sparse,
        )
        return self._touching(candidates, key, START, END)

    def sum_along(
        self,
        segments: Segments,
        key: Sequence[str],
        weight: str,
        max_distance: float = math.inf,
    ) -> DataFrame:
        """Add ``total``, the sum of ``weight`` over the shapes that :meth:`join_segments` matches to each segment."""
        return _with_total_weight(
            segments.rows,
            self.join_segments(segments, key, max_distance),
            [*self.scope, *key],
            weight,
        )

    def suits_tiles(self, segments: Segments) -> bool:
        """Return whether both sides are large enough to benefit from :meth:`sum_nearby`."""
        return (
            self._is_large
            and not self._for_batches
            and segments.count >= tiles.MANY_ROWS
        )

    def sum_nearby(
        self, segments: Segments, key: Sequence[str], weight: str
    ) -> DataFrame:
        """Like :meth:`sum_along` within ``MARGIN_CELLS``, shuffling each side at most once. Materializes the result.

        Segments are tested and aggregated in the tile where they start. Segments in skewed tiles, or near a ring
        wider than a tile, fall back to a join by cell.
        """
        tiling = self._tiling(segments.count)
        max_distance = MARGIN_CELLS * self._finest_cell
        unskewed, skewed = split_skewed_probes(
            tiling.holding(segments.rows, segments.start)
        )
        fallback_dfs = [] if skewed is None else [skewed]
        if len(self._levels) > 1:
            flagged = self._near_coarse_rings(unskewed, segments.start, max_distance)
            fallback_dfs.append(
                flagged.where("_is_near").select(*segments.rows.columns)
            )
            unskewed = flagged.where("NOT _is_near").drop("_is_near")
        tiled_grid = self._within_tiles(self._in_tiles(tiling), self._levels[:1])
        totals = tiled_grid.sum_along(
            segments.with_rows(tiling.deal(unskewed)), key, weight, max_distance
        )
        with allow_copartitioned_joins(totals.sparkSession):
            totals = materialize(totals.select(*segments.rows.columns, "total"))
        if not fallback_dfs:
            return totals
        fallback_segments = Segments(
            union_all(fallback_dfs), segments.start, segments.end, store=True
        )
        return totals.unionByName(
            materialize(self.sum_along(fallback_segments, key, weight, max_distance))
        )

    def gaps(
        self,
        points: DataFrame,
        crs: int | Projection,
        reach: float,
        key: Sequence[str] = ("gid",),
    ) -> DataFrame:
        """Return one row per point and shape with an edge within ``reach``, with the minimum distance in ``gap``.

        Both distances are measured in ``crs``. Only edges that are nearby in lon/lat are projected.
        """
        key = [*self.scope, *key]
        projected = XY.named("_at")
        projected_offset = XY.named("_beside")
        delta = double(1e-5)
        probes = with_projected_feet(
            points.selectExpr(*key, "geom", "int(NULL) AS _ray"), crs, projected
        )
        # Convert the search radius to degrees using the local scale. An extra 1% plus one unit covers the
        # scale variation within the bounding box, and the curvature of projected edges up to a mile long.
        for axis, offset_point in (
            ("x", XY(f"geom.x + {delta}", "geom.y")),
            ("y", XY("geom.x", f"geom.y + {delta}")),
        ):
            pad = f"{double(reach * 1.01 + 1)} * {delta} / {geometry.distance_sql(projected, projected_offset)}"
            probes = with_projected_feet(
                probes, crs, projected_offset, offset_point
            ).selectExpr("*", f"{pad} AS _pad_{axis}")
        low = XY("geom.x - _pad_x", "geom.y - _pad_y")
        high = XY("geom.x + _pad_x", "geom.y + _pad_y")
        edges = (
            self._chains_near(
                grid.explode_box_cells(
                    self._on_levels(probes), low, high, "_size", "_grid"
                ),
                low,
                high,
            )
            .transform(each_edge, CHAIN, *_EDGE_ENDPOINTS)
            .where(
                geometry.boxes_overlap(
                    low, high, *geometry.bbox_corners(*_EDGE_ENDPOINTS)
                )
            )
        )
        for endpoint in _EDGE_ENDPOINTS:
            edges = with_projected_feet(edges, crs, endpoint, endpoint)
        nearby_edges = edges.withColumn(
            "gap", geometry.edge_distance(projected, *_EDGE_ENDPOINTS)
        ).where(F.col("gap") <= reach)
        return aggregate(nearby_edges, [*key, *self.shape_columns], gap="min(gap)")

    def _store_by_tile(self) -> None:
        """Write the finest-level chains bucketed by tile, without bounding boxes. Materialize the rest separately."""
        spark = self._chains.sparkSession
        tiling = self._tiling(0)
        layout = TableLayout(spark, new_scratch_path(spark))
        chains_without_bbox = self._in_tiles(tiling).drop(*CHAIN_BOX[0], *CHAIN_BOX[1])
        layout.write(
            "tiles",
            chains_without_bbox,
            NO_DICTIONARY_OPTIONS,
            buckets=BucketSpec(tiling.tasks, [TILE_COLUMN]),
            shuffle=False,
        )
        coarse_chains = (
            materialize(self._coarse_chains())
            if len(self._levels) > 1
            else self._chains.where("false")
        )
        self._use_tiles(
            with_chain_box(layout.read("tiles")), tiling.tasks, coarse_chains
        )

    def _use_tiles(
        self, tiled_chains: DataFrame, buckets: int, coarse_chains: DataFrame
    ) -> None:
        """Use the bucketed ``tiled_chains`` for the finest level and ``coarse_chains`` for the other levels."""
        self._tiled, self._buckets, self._chains = tiled_chains, buckets, coarse_chains
        replicated = self._tiling(0).holding(
            tiled_chains.withColumnRenamed(TILE_COLUMN, "_filed_under"), RAY_BOX[0]
        )
        self._chains = coarse_chains.unionByName(
            replicated.where(f"{TILE_COLUMN} = _filed_under").drop(
                TILE_COLUMN, "_filed_under"
            )
        )

    def _size_up(self, layers: list[dict[str, Any]]) -> None:
        """Derive the join planning attributes from the statistics of each stored layer of chains."""
        non_empty = [stats for stats in layers if stats["levels"]]
        self._layer_stats, self.is_empty = layers, not non_empty
        self._levels = sorted(
            {level for stats in non_empty for level in stats["levels"]}
        ) or [0]
        self._finest_cell = 2.0 ** self._levels[0]
        self._smallest_ring = min(
            (stats["smallest_ring"] for stats in non_empty), default=None
        )
        self._small = self._blocks is None and self._edges <= BROADCAST_EDGES

    def _tiling(self, num_probes: int) -> Tiling:
        """Size tiles to fit the largest finest-level ring. Reuse the stored bucket count unless it is far too low."""
        num_partitions = estimate_partitions(
            self._chains.sparkSession, max(num_probes, self._edges / _EDGES_PER_CONTACT)
        )
        if self._tiled is not None and num_partitions <= 4 * self._buckets:
            num_partitions = self._buckets
        return Tiling(
            MAX_CELLS_ACROSS * self._finest_cell,
            MARGIN_CELLS * self._finest_cell,
            num_partitions,
            self.scope,
        )

    def _in_tiles(self, tiling: Tiling) -> DataFrame:
        """Return the finest-level chains, partitioned by tile."""
        if self._tiled is not None and tiling.tasks == self._buckets:
            return self._tiled
        return _partition_chains_by_tile(
            tiling.near(self._chains.where(f"_level = {self._levels[0]}"), *RAY_BOX),
            tiling,
        )

    def _in_tiles_of(self, points: DataFrame, tiling: Tiling) -> DataFrame:
        """Partition all chains by tile. Those in cells at least a tile wide go only where ``points`` can hit them."""
        is_bucketed = self._tiled is not None and tiling.tasks == self._buckets
        unbucketed = self._coarse_chains() if is_bucketed else self._chains
        wide_levels = [level for level in self._levels if 2.0**level >= tiling.size]
        replicated = tiling.near(
            unbucketed.where(~F.col("_level").isin(wide_levels)), *RAY_BOX
        )
        if wide_levels:
            low, high = XY.named("_min"), XY.named("_max")
            bbox_aggs = {
                f"_{agg}_{axis}": f"{agg}(geom.{axis})"
                for agg in ("min", "max")
                for axis in "xy"
            }
            cell_keys = ", ".join(
                grid.cell_key_sql(GEOM, double(2.0**level), str(level))
                for level in wide_levels
            )
            point_cells = points.selectExpr("*", f"explode(array({cell_keys})) AS cell")
            point_bboxes = aggregate(
                point_cells, [TILE_COLUMN, "cell", *self.scope], **bbox_aggs
            )
            chain_cells = grid.explode_box_cells(
                unbucketed.where(F.col("_level").isin(wide_levels)),
                *RAY_BOX,
                "pow(2, _level)",
                "_level",
            )
            bboxes_overlap = F.expr(geometry.boxes_overlap(low, high, *RAY_BOX))
            matched_chains = join_where(
                chain_cells,
                point_bboxes.hint("merge"),
                ["cell", *self.scope],
                bboxes_overlap,
            )
            replicated = replicated.unionByName(
                matched_chains.select(*replicated.columns)
            )
        partitioned = _partition_chains_by_tile(replicated, tiling)
        return partitioned.unionByName(self._tiled) if is_bucketed else partitioned

    def _within_tiles(self, chains: DataFrame, levels: list[int]) -> PolygonGrid:
        """Return a grid over tile-partitioned ``chains``, with the tile as an additional join key."""
        tiled_grid = copy.copy(self)
        tiled_grid.scope, tiled_grid._levels, tiled_grid._chains, tiled_grid._filed = (
            [TILE_COLUMN, *self.scope],
            levels,
            chains,
            None,
        )
        return tiled_grid

    def _coarse_chains(self) -> DataFrame:
        return self._chains.where(f"_level > {self._levels[0]}")

    def _near_coarse_rings(
        self, probes: DataFrame, position: XY, reach: float
    ) -> DataFrame:
        """Add ``_is_near``, true if a chain above the finest level is within ``reach``. May give false positives."""
        (low, high), margin = RAY_BOX, double(1.01 * reach)
        padded_bbox = low.shifted(f"-{margin}"), high.shifted(margin)
        coarse_cells = materialize(
            grid.explode_box_cells(
                self._coarse_chains(), *padded_bbox, "pow(2, _level)", "_level"
            ).select("cell")
        )
        flagged = probes.withColumn("_is_near", F.lit(False))
        for level in self._levels[1:]:
            probe_cells = flagged.selectExpr(
                "*",
                f"{grid.cell_key_sql(position, double(2.0**level), str(level))} AS cell",
            )
            with_membership = with_maybe_among(probe_cells, coarse_cells, ["cell"])
            flagged = with_membership.selectExpr(
                *probes.columns, "_is_near OR _maybe AS _is_near"
            )
        return flagged

    def _around(self, probes: DataFrame, low: XY, high: XY) -> PolygonGrid:
        """Prune the grid to the area needed for probes with bounding boxes from ``low`` to ``high``."""
        if not self._for_batches:
            return self
        pruned_grid = copy.copy(self)
        if self._filed is None:
            pruned_grid._chains = prune_by_batch_bounds(
                self._chains, RAY_BOX, probes, low, high
            )
        else:
            pruned_grid._filed = prune_by_batch_bounds(
                self._filed, RAY_BOX, probes, low, high
            )
        return pruned_grid

    def _join_points(
        self, points: DataFrame, key: Sequence[str], can_broadcast: bool = False
    ) -> DataFrame:
        probes = self._on_levels(
            points.selectExpr(*key, *GEOM.alias(START), "0 AS _ray")
        )
        probes = probes.selectExpr(
            "*", f"{grid.cell_key_sql(START, '_size', '_grid')} AS cell"
        )
        return self._contacts(
            self._chains_near(probes, START, START, few_probes=can_broadcast),
            key,
            START,
            START,
        )

    def _join_probe_chains(
        self,
        outlines: DataFrame,
        key: Sequence[str],
        condition: str,
        edge_condition: str,
        sparse: bool = False,
    ) -> DataFrame:
        probes = self._in_cells(self._on_levels(outlines), "size(_own_xs) > 2")
        may_intersect = f"{edge_condition} AND {geometry.boxes_overlap(*geometry.bbox_corners(START, END), *CHAIN_BOX)}"
        probe_edges = (
            self._chains_near(
                probes.drop(*START),
                *geometry.bbox_corners(FROM, TO),
                condition,
                sparse_probes=sparse,
            )
            .transform(each_edge, PROBE_CHAIN, START, END, "_step_no")
            .withColumn("_ray", F.expr("IF(_step_no = 1, _ray, NULL)"))
            .where(f"_ray IS NOT NULL OR {may_intersect}")
        )
        return self._touching(probe_edges, key, START, END)

    def _enclosed_by(self, polygons: DataFrame) -> DataFrame | None:
        """Return pairs where one of ``polygons`` contains an entire ring of this layer, or None if none can."""
        wide_enough = (
            with_extent(polygons)
            .where(F.col("extent") >= self._smallest_ring)
            .drop("extent")
        )
        container_grid = PolygonGrid(
            wide_enough, max(FOOTPRINT_CELL_SIZE, self._smallest_ring), self.scope
        )
        if container_grid.is_empty:
            return None
        shape_key = [*self.scope, *self.shape_columns]
        first_vertex = point("_xs[0]", "_ys[0]")
        rings = self._chains.where("_first = 1").selectExpr(
            *shape_key,
            "struct(_polygon_no, _ring_no) AS _ring",
            f"{first_vertex} AS geom",
        )
        return container_grid._join_points(rings, [*shape_key, "_ring"]).drop(
            "_ring", "on_boundary"
        )

    def _on_levels(self, probes: DataFrame) -> DataFrame:
        """Replicate each probe for every grid level in use, usually just one."""
        level_structs = ", ".join(
            f"struct({level}, {double(2.0**level)})" for level in self._levels
        )
        return probes.selectExpr(
            "*", f"inline(array({level_structs})) AS (_grid, _size)"
        )

    def _legs_near_shapes(self, probes: DataFrame) -> DataFrame:
        """Split long segments into subsegments and drop those far from any shape, before exploding them into cells."""
        block_size = f"({MAX_CELLS_ACROSS} * _size)"
        subsegment_start, subsegment_end = (
            START.towards(END, f"_share * ({index} / _legs)")
            for index in ("_leg", "(_leg + 1)")
        )
        endpoint_columns = {
            name: F.expr(value)
            for name, value in zip([*FROM, *TO], [*subsegment_start, *subsegment_end])
        }
        subsegments = (
            probes.selectExpr(
                "*",
                f"floor(_share * {geometry.segment_extent(START, END)} / {block_size}) + 1 AS _legs",
            )
            .selectExpr("*", "explode(sequence(0L, _legs - 1)) AS _leg")
            .withColumns(
                {**endpoint_columns, "_ray": F.expr("IF(_leg = 0, _ray, NULL)")}
            )
            .selectExpr("*", f"{grid.cell_key_sql(FROM, block_size, '_grid')} AS cell")
        )
        blocks = (
            materialize(self._blocks_near_shapes())
            if self._blocks is None
            else self._blocks
        )
        return subsegments.join(blocks, ["cell", *self.scope], "semi").select(
            *probes.columns
        )

    def _blocks_near_shapes(self) -> DataFrame:
        """Return the blocks of cells from which a single subsegment can reach a chain."""
        block_size, (low, high) = f"({MAX_CELLS_ACROSS} * pow(2, _level))", RAY_BOX
        blocks = grid.explode_box_cells(
            self._chains,
            low.shifted(f"-{block_size}"),
            high.shifted(block_size),
            block_size,
            "_level",
        )
        return blocks.select("cell", *self.scope).distinct()

    def _in_own_cells(self) -> DataFrame:
        """Return each chain indexed under every cell from which a probe or its ray can hit it."""
        if self._filed is not None:
            return self._filed
        return grid.explode_box_cells(
            self._chains, *RAY_BOX, "pow(2, _level)", "_level"
        )

    @staticmethod
    def _in_cells(probes: DataFrame, use_full_bbox: str = "false") -> DataFrame:
        """Explode each probe into its cells, keeping ``_ray`` only in the cell where the ray starts."""
        probe_cells = grid.explode_segment_cells(
            probes, FROM, TO, "_size", "_grid", use_full_bbox
        )
        return probe_cells.withColumn(
            "_ray",
            F.expr(
                f"IF(cell = {grid.cell_key_sql(START, '_size', '_grid')}, _ray, NULL)"
            ),
        )

    def _chains_near(
        self,
        probes: DataFrame,
        low: XY,
        high: XY,
        condition: str = "true",
        few_probes: bool = False,
        sparse_probes: bool = False,
    ) -> DataFrame:
        """Join each probe to the chains in its cell that may intersect its bounding box or cross its ray."""
        chains = self._in_own_cells()
        # Spark's size estimates ignore the rows added by explode, so always hint to prevent an automatic broadcast.
        if TILE_COLUMN in self.scope:
            chains = chains.hint("merge")
        elif self._is_dense:
            probes = spread(probes, "cell", *self.scope)
            chains = chains.hint("merge")
        elif few_probes and not self._small:
            probes = F.broadcast(probes)
        elif sparse_probes and self._filed is None:
            chains = bloom_prefilter(chains, probes, ["cell"]).hint("merge")
        else:
            chains = chains.hint("broadcast" if self._small else "merge")
        bboxes_overlap = geometry.boxes_overlap(
            low, high, XY("IF(_ray IS NULL, _west, _ring_west)", "_south"), CHAIN_BOX[1]
        )
        return join_where(
            probes,
            chains,
            ["cell", *self.scope],
            F.expr(f"{bboxes_overlap} AND {condition}"),
        )

    def _by_probe(self, edge_results: DataFrame, key: Sequence[str]) -> DataFrame:
        """Partition the edge test results by probe.

        They are tiny in the shuffle but fill several consecutive hash tables, so for a large layer
        the partition count is based on the layer's size.
        """
        if TILE_COLUMN in self.scope:
            return edge_results
        num_edges = 0 if self._for_batches else self._edges
        partitioned = repartition_if_large(
            edge_results, num_edges / _EDGES_PER_CONTACT, *key
        )
        return (
            edge_results.repartition(*key)
            if partitioned is edge_results
            else partitioned
        )

    def _end_generated_code(self, tests: DataFrame) -> DataFrame:
        """Insert a no-op whole-stage codegen boundary so the generated method stays within the JVM's compile limit."""
        # A coalesce would make Spark lose track of the partitioning by tile.
        return (
            tests.observe("edge_tests", F.count("*"))
            if TILE_COLUMN in self.scope
            else tests.coalesce(_MAX_TASKS)
        )

    def _touching(
        self, near: DataFrame, key: Sequence[str], start: XY, end: XY
    ) -> DataFrame:
        return self._contacts(near, key, start, end).drop("on_boundary")

    def _contacts(
        self, near: DataFrame, key: Sequence[str], start: XY, end: XY
    ) -> DataFrame:
        """Test probes against the edges of their candidate chains and aggregate to intersecting probe-shape pairs.

        Tests that are inconclusive in double precision are rerun exactly before the shuffle, so no coordinates are
        shuffled. Each ray crossing XORs in a hash of its ring. Even counts cancel out, so the result equals the
        shell's hash if and only if the ray starts inside the shell and outside every hole.
        """
        pair_key = [*key, *self.shape_columns]
        coord_columns = [*START, *END, *_EDGE_ENDPOINTS[0], *_EDGE_ENDPOINTS[1]]
        # Coordinates are never null here. Making them non-nullable removes null checks from the generated code.
        coord_aliases = zip(
            [*start, *end, *_EDGE_ENDPOINTS[0], *_EDGE_ENDPOINTS[1]], coord_columns
        )
        near = each_edge(near, CHAIN, *_EDGE_ENDPOINTS).selectExpr(
            *pair_key,
            "_polygon_no",
            "_ring_no",
            "_ray",
            *(f"coalesce({value}, 0D) AS {name}" for value, name in coord_aliases),
        )

        def build_edge_test(orientation_fn: OrientationFn, prefix: str = "") -> str:
            p, q, a, b = (
                XY(prefix + x, prefix + y) for x, y in (START, END, *_EDGE_ENDPOINTS)
            )
            intersects = (
                geometry.on_edge(p, a, b, orientation_fn)
                if start == end
                else geometry.edges_intersect(p, q, a, b, orientation_fn)
            )
            crosses = f"{prefix}_ray IS NOT NULL AND {geometry.ray_crosses(p, a, b, orientation_fn)}"
            return f"{_MEETS} * int({intersects}) + int({crosses})"

        inconclusive_inputs = f"IF(_verdict IS NULL, struct(_ray, {', '.join(coord_columns)}), NULL) AS _doubt"
        product_aliases: dict[str, str] = {}
        fast_test = F.expr(build_edge_test(partial(sure_side, columns=product_aliases)))
        edge_results = (
            with_pinned(
                near.selectExpr(
                    "*", *(f"{sql} AS {name}" for sql, name in product_aliases.items())
                ),
                _verdict=fast_test,
            )
            .where("NOT _verdict <=> 0")
            .transform(self._end_generated_code)
            .transform(_with_high_precision_result, build_edge_test)
            .selectExpr(
                *pair_key,
                "xxhash64(_polygon_no, _ray) AS _part",
                "_ring_no",
                "_verdict",
                inconclusive_inputs,
            )
            .withColumn(
                "_verdict",
                F.expr(
                    f"coalesce(_verdict, {with_exact_orientation(partial(build_edge_test, prefix='_doubt.'))})"
                ),
            )
            .drop("_doubt")
            .transform(self._by_probe, key)
        )
        part_results = aggregate(
            edge_results,
            [*pair_key, "_part"],
            _meets=f"max(_verdict) >= {_MEETS}",
            _inside="bit_xor(IF(_verdict = 1, xxhash64(_ring_no), 0L)) = xxhash64(0)",
        )
        return aggregate(
            part_results.where("_meets OR _inside"),
            pair_key,
            on_boundary="bool_or(_meets)",
        )


def _partition_chains_by_tile(chains: DataFrame, tiling: Tiling) -> DataFrame:
    """Repartition chains by tile, dropping their bounding boxes for the shuffle and recomputing them afterwards."""
    return with_chain_box(tiling.deal(chains.drop(*CHAIN_BOX[0], *CHAIN_BOX[1])))


def _with_total_weight(
    probes: DataFrame, touching: DataFrame, key: Sequence[str], weight: str
) -> DataFrame:
    totals = aggregate(touching, key, total=f"sum({weight})")
    return probes.join(totals.hint("merge"), key, "left").selectExpr(
        *probes.columns, "coalesce(total, 0) AS total"
    )


def _with_high_precision_result(
    tests: DataFrame, verdict: Callable[[OrientationFn], str]
) -> DataFrame:
    """Resolve each null ``_verdict`` caused by a single inconclusive orientation test, using twice the precision."""
    triangle_indices: dict[tuple[Position, ...], int] = {}

    def register_orientation(*triangle: Position) -> str:
        index = triangle_indices.setdefault(triangle, len(triangle_indices))
        return f"IF(_unsure = {index}, _corrected, _side_{index})"

    def select_first_inconclusive(values: Sequence[object]) -> str:
        branches = "".join(
            f"IF(_side_{index} IS NULL, {value}, "
            for index, value in enumerate(values[:-1])
        )
        return f"{branches}{values[-1]}{')' * (len(values) - 1)}"

    corrected_result = verdict(register_orientation)
    vertices = [XY.named(f"_unsure_{vertex}") for vertex in "abp"]
    vertex_exprs = [
        f"{select_first_inconclusive([triangle[vertex][axis] for triangle in triangle_indices])} AS {vertices[vertex][axis]}"
        for vertex in range(3)
        for axis in range(2)
    ]
    orientation_exprs = [
        f"{sure_side(*triangle)} AS _side_{index}"
        for triangle, index in triangle_indices.items()
    ]
    for exprs in (
        orientation_exprs,
        [
            f"{select_first_inconclusive(range(len(triangle_indices)))} AS _unsure",
            *vertex_exprs,
        ],
        *compensated_orientation(*vertices, "_corrected"),
    ):
        tests = tests.selectExpr("*", *exprs)
    return tests.selectExpr(
        "* EXCEPT (_verdict)", f"coalesce(_verdict, {corrected_result}) AS _verdict"
    )
