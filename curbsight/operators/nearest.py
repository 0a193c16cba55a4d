"""Nearest-neighbor search over points in a projected plane.

Probes (query points) have their coordinates in ``px``, ``py`` and targets in ``tx``, ``ty``. All other
columns of both sides are passed through, so their names must not collide. The ``by`` columns are the
exception: they are join keys, so a probe only matches targets with the same values in them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbsight.functions.formula import double, norm
from curbsight.functions.geometry import (
    XY,
    box_distance,
    distance,
    quantize_distance,
    distance_sql,
)
from curbsight.operators import grid, tiles
from curbsight.operators.frames import (
    aggregate,
    join_summary,
    join_where,
    bloom_prefilter,
    get_shuffle_partitions,
    repartition_if_large,
    estimate_partitions,
    union_all,
    with_pinned,
)
from curbsight.operators.tiles import TILE_COLUMN, Tiling, allow_copartitioned_joins
from curbsight.session import run_concurrently
from curbsight.sources.clustered import (
    FINE_GRAINED_STATS_OPTIONS,
    materialize_spatially_sorted,
    prune_by_batch_bounds,
)
from curbsight.sources.layouts import TableLayout
from curbsight.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    compute_metrics,
)

PROBE, TARGET = XY("px", "py"), XY("tx", "ty")
TARGET_BBOX_AGGS = {
    "_west": "min(tx)",
    "_east": "max(tx)",
    "_south": "min(ty)",
    "_north": "max(ty)",
}
BBOX_CORNERS = XY("_west", "_south"), XY("_east", "_north")

# Radius of the cheap first-pass search. Affects performance only.
DEFAULT_SEARCH_RADIUS = 128.0
# A cell with more targets than this is considered dense and is never joined directly to its probes.
DENSE_CELL_THRESHOLD = 256
# Maximum number of probes whose cell keys may be broadcast.
MAX_BROADCAST_PROBES = 400_000
# Minimum target count at which it pays to prefilter probes whose group has no targets.
MANY_TARGETS = 100_000
# Up to this many probe-leaf pairs, testing them all is cheaper than joining through the intermediate levels.
FEW_BOX_TESTS = 20_000_000
# Approximate maximum number of partition directories in a saved grid. Each covers a tile 2 ** level leaves wide.
MAX_SAVED_TILES = 4096
SAVED_TILE_LEVELS = range(4, 41, 2)

# Allows for distances that tie at six decimal places, plus rounding error.
_TIE_TOLERANCE = 2e-6
_MIN_LEAF_SIZE = 1e-6
# The nested grid for dense leaves is this many times finer.
_REFINEMENT_FACTOR = 64
# Bounding box columns and the aggregate functions that merge child boxes into their parent.
_BBOX_MERGE_AGGS = {
    "_count": "sum",
    "_west": "min",
    "_east": "max",
    "_south": "min",
    "_north": "max",
}
_TILE, _TILE_LEVEL = XY.named("_tile"), 2
# For large target sets, the first pass is partitioned into square blocks this many cells wide.
_CELLS_PER_PARTITION_BLOCK = 8
# Approximate number of candidate boxes that a location inherits from its tile.
_BOXES_PER_LOCATION = 10
# Target coordinates scaled from feet to approximate degrees, which is accurate enough for a sort key.
_TARGET_IN_DEGREES = XY("tx / 364000", "ty / 364000")


class DistanceTolerance(NamedTuple):
    """Tolerance for approximate search: accept any target within ``factor`` times the nearest distance, plus ``length``."""

    factor: float = 1.0
    length: float = 0.0


EXACT = DistanceTolerance()

# Derives the given coordinate columns (probe or target) from a DataFrame's other columns.
LocateFn = Callable[[DataFrame, XY], DataFrame]


def top_k_per_key(
    candidates: DataFrame,
    key: Sequence[str],
    tie_break: str,
    k: int = 1,
    dist: str = "dist",
) -> DataFrame:
    """Keep the ``k`` nearest rows per key, ranked in ``place``. Spark applies the limit before the shuffle."""
    window = Window.partitionBy(*key).orderBy(
        quantize_distance(dist).asc_nulls_last(), tie_break
    )
    return candidates.withColumn("place", F.row_number().over(window)).where(
        f"place <= {k}"
    )


def prune_targets(
    targets: DataFrame, probes: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Drop targets that cannot be any probe's nearest neighbor. Worthwhile when the probes cover a small area."""
    probe_extents = aggregate(
        probes,
        by,
        px="(min(px) + max(px)) / 2",
        py="(min(py) + max(py)) / 2",
        _diameter=norm("max(px) - min(px)", "max(py) - min(py)"),
    )
    with_extents = join_summary(targets, probe_extents, by)
    limits = aggregate(
        with_extents,
        [*by, *PROBE],
        _limit=f"min({distance_sql(PROBE, TARGET)} + _diameter) + {double(_TIE_TOLERANCE)}",
    )
    return join_where(
        targets,
        materialize(limits),
        by,
        distance(PROBE, TARGET) <= F.col("_limit"),
        "semi",
    )


class PointGrid:
    """Spatial index for exact ``k``-nearest-neighbor search, optionally within a distance ``limit``.

    The first pass resolves most probes with a single equi-join on nearby grid cells. The rest use a
    top-down branch-and-bound search over a bounding box hierarchy, with one join per level that prunes
    boxes which cannot contain a nearest neighbor. A probe far from any target is therefore compared with
    a few dozen boxes instead of every point in the area. Targets in dense leaves are indexed in a finer
    nested grid, which is searched only by the probes that have such a leaf as a candidate.

    Ties at six decimal places are broken by the lowest ``target_id``. With ``for_batches``, targets are stored
    spatially sorted, and each search for materialized probes reads only the targets near them or in their
    candidate boxes.
    """

    def __init__(
        self,
        targets: DataFrame,
        target_id: str,
        by: Sequence[str] = (),
        k: int = 1,
        limit: float = math.inf,
        reach: float = DEFAULT_SEARCH_RADIUS,
        for_batches: bool = False,
    ):
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        if reach < limit <= 2 * reach:
            # A slightly larger first-pass radius avoids the second pass.
            reach = limit
        self._configure(target_id, by, k, limit, reach)
        # ``targets`` keeps every row; ``_targets`` may later be deduplicated to the top k per location.
        self.targets = self._targets = targets
        self._build_leaves()
        if self._stats["fullest"] > DENSE_CELL_THRESHOLD:
            self._thin_out_crowds()
        self._for_batches = for_batches
        if for_batches:
            self._targets = materialize_spatially_sorted(
                self._targets, _TARGET_IN_DEGREES
            )

    @property
    def most_targets(self) -> int:
        """Upper bound on the number of searchable targets."""
        return self._stats["leaves"] * self._stats["fullest"]

    def save(self, path: str, max_tiles: int = MAX_SAVED_TILES) -> None:
        """Write the grid to a new directory that can be loaded with :class:`TiledPoints`."""
        layout = TableLayout(self._targets.sparkSession, path)
        tile_count_aggs = {
            f"at_{level}": f"approx_count_distinct({_leaf_tile_sql(level)})"
            for level in SAVED_TILE_LEVELS
        }
        tile_counts = compute_metrics(
            self._leaves.select("_i", "_j"), **tile_count_aggs
        )
        level = min(
            SAVED_TILE_LEVELS,
            key=lambda level: (max(tile_counts[f"at_{level}"], max_tiles), level),
        )

        def cluster_by_tile(df: DataFrame, *extra_sort_cols: str) -> DataFrame:
            sort_cols = ["tile", "_i", "_j", *extra_sort_cols]
            tiled = df.withColumn("tile", F.expr(_leaf_tile_sql(level)))
            return tiled.repartitionByRange(
                get_shuffle_partitions(layout.spark), *sort_cols
            ).sortWithinPartitions(*sort_cols)

        flagged = self._targets.withColumn("_can_win", F.lit(True))
        if self.targets is not self._targets:
            flagged = union_all(
                [
                    flagged,
                    self.targets.join(
                        self._targets, [self._target_id, *self._by], "anti"
                    ),
                ]
            )
        targets = cluster_by_tile(self._in_leaves(flagged), self._target_id).drop(
            "_i", "_j"
        )
        tile_boxes = self._merged_leaves(level).withColumnsRenamed(
            {"_part_i": "_i", "_part_j": "_j"}
        )
        leaves_by_tile, *_ = run_concurrently(
            layout.spark,
            self._leaves.groupBy(F.expr(_leaf_tile_sql(level))).count().collect,
            lambda: layout.write("targets", targets, partition_by=["tile"]),
            lambda: layout.write(
                "leaves", cluster_by_tile(self._leaves), FINE_GRAINED_STATS_OPTIONS
            ),
            lambda: layout.write("tiles", tile_boxes),
        )
        if self._crowded_cells is not None:
            layout.write("crowded_cells", self._crowded_cells)
        if self._finer:
            self._finer.save(layout.part("finer").path, max_tiles=4)
        settings = self._target_id, self._by, self._k, self._limit, self._reach
        layout.write_facts(
            settings=settings,
            stats=self._stats,
            level=level,
            leaves_by_tile=leaves_by_tile,
        )

    def nearest(
        self,
        probes: DataFrame,
        key: Sequence[str],
        slack: DistanceTolerance = EXACT,
        keep_unmatched: bool = False,
        at_most: float = math.inf,
        keep_positions: bool = True,
        together: Sequence[str] = (),
        locate: LocateFn | None = None,
    ) -> DataFrame:
        """Return each probe's nearest targets, with distance ``dist`` and rank ``place``. The result is materialized.

        The combination of ``key`` and the ``by`` columns must be unique. Unmatched probes are dropped,
        unless ``keep_unmatched`` is set, in which case they are returned with null target columns.
        ``at_most`` is an upper bound on the probe count; if it is small, the first pass shuffles only nearby targets.
        Disabling ``keep_positions`` drops the projected coordinates, which make up about half of a stored row.
        Rows that differ only in the ``by`` columns listed in ``together`` are co-located, which improves compression.
        If ``locate`` is given, large inputs are shuffled for the first pass without their coordinates,
        and ``locate`` recomputes them afterwards.
        """
        if slack.factor < 1 or slack.length < 0:
            raise ValueError(f"{slack} must allow the nearest target")
        if slack != EXACT and (self._k > 1 or self._limit < math.inf):
            raise ValueError(
                "slack applies only to the one nearest target, without a limit"
            )
        # Including the cell in the key lets a probe's candidates be ranked without another shuffle.
        key = ["cell", *self._by, *key]
        few_probes = at_most <= MAX_BROADCAST_PROBES
        if not keep_unmatched and not few_probes:
            probes = self._in_known_groups(probes)
        tiling = None if few_probes else self._squares(together)
        key += [TILE_COLUMN] if tiling else []
        candidates = self._targets_nearby(probes, slack, few_probes, tiling, locate)
        nearby = top_k_per_key(candidates, key, self._target_id, self._k)
        match_count_sql = (
            "int(dist IS NOT NULL)"
            if self._k == 1
            else f"count(dist) OVER (PARTITION BY {', '.join(key)})"
        )
        is_exhaustive = self._limit <= self._reach and self._crowded_cells is None
        nearby = nearby.selectExpr(
            "* EXCEPT (cell)",
            f"{is_exhaustive} OR {match_count_sql} = {self._k} AS _settled",
        ).drop(TILE_COLUMN)
        drop_cols = [] if keep_positions else [*PROBE, *TARGET]
        if drop_cols:
            nearby = nearby.drop(*TARGET).withColumns(
                {axis: F.expr(f"IF(_settled, NULL, {axis})") for axis in PROBE}
            )
        with (
            allow_copartitioned_joins(probes.sparkSession) if tiling else nullcontext()
        ):
            nearby, stats = materialize_with_metrics(
                nearby, left="count_if(NOT _settled)"
            )
        results = nearby.where("_settled").drop("_settled", *drop_cols)
        if stats["left"]:
            unresolved = nearby.where("NOT _settled AND place = 1").select(
                *probes.columns
            )
            location_cols = [*PROBE, *self._by]
            box_matches = self._search_boxes(
                unresolved.select(*location_cols).distinct(), stats["left"], slack
            )
            results = results.unionByName(
                materialize(
                    join_summary(unresolved, box_matches, location_cols, "left").drop(
                        *drop_cols
                    )
                )
            )
        return results if keep_unmatched else results.where("dist IS NOT NULL")

    def _configure(
        self, target_id: str, by: Sequence[str], k: int, limit: float, reach: float
    ) -> None:
        self._target_id, self._by, self._k, self._limit = (
            target_id,
            list(by),
            k,
            float(limit),
        )
        # Side lengths of the leaves, the first-pass cells, and the tiles whose probes share a box search.
        self._reach, self._leaf, self._cell = reach, 2.0 * reach, 4.0 * reach
        self._tile, self._crowd = self._leaf * 2**_TILE_LEVEL, max(
            DENSE_CELL_THRESHOLD, k
        )
        self._crowded_cells: DataFrame | None = None
        self._finer: PointGrid | None = None
        self._for_batches = False

    @property
    def _target_count(self) -> int:
        return min(self.most_targets, self._stats.get("targets", math.inf))

    def _in_known_groups(self, probes: DataFrame) -> DataFrame:
        """Prefilter to probes whose ``by`` key matches a target. May return a superset."""
        if (
            not self._by
            or self._target_count < MANY_TARGETS
            or self._stats.get("groups", math.inf) > MAX_BROADCAST_PROBES
        ):
            return probes
        groups = self._leaves.select(*self._by).distinct()
        return probes.join(F.broadcast(groups), self._by, "semi").select(
            *probes.columns
        )

    def _targets_in(self, boxes: DataFrame, low: XY, high: XY) -> DataFrame:
        """Prefilter to targets inside the boxes with corners ``low`` and ``high``. May return a superset."""
        return (
            prune_by_batch_bounds(self._targets, (TARGET, TARGET), boxes, low, high)
            if self._for_batches
            else self._targets
        )

    def _in_leaves(self, targets: DataFrame) -> DataFrame:
        leaf_size = double(self._leaf)
        return targets.selectExpr(
            "*", f"floor(tx / {leaf_size}) AS _i", f"floor(ty / {leaf_size}) AS _j"
        )

    def _build_leaves(self) -> None:
        """Materialize the bounding box and target count of each leaf."""
        self._leaves, self._stats = materialize_with_metrics(
            aggregate(
                self._in_leaves(self._targets),
                ["_i", "_j", *self._by],
                _count="count(*)",
                **TARGET_BBOX_AGGS,
            ),
            leaves="count(*)",
            targets="coalesce(sum(_count), 0)",
            groups=f"approx_count_distinct(xxhash64({', '.join(self._by) or 0}), 0.1D)",
            fullest="coalesce(max(_count), 0)",
            **{
                f"{agg}{axis}": f"coalesce({agg}({axis}), 0)"
                for axis in ("_i", "_j")
                for agg in ("min", "max")
            },
        )

    def _thin_out_crowds(self) -> None:
        """Deduplicate coincident targets to the top k, then build a finer grid for the leaves that remain dense."""
        location_window = Window.partitionBy(*TARGET, *self._by).orderBy(
            self._target_id
        )
        ranked = self._targets.withColumn("_rank", F.row_number().over(location_window))
        self._targets = materialize(ranked.where(f"_rank <= {self._k}").drop("_rank"))
        self._build_leaves()
        if self._stats["fullest"] <= self._crowd:
            return
        dense_leaves = self._leaves.where(f"_count > {self._crowd}")
        reach = double(self._reach)
        low = BBOX_CORNERS[0].shifted(f"-{reach}")
        high = BBOX_CORNERS[1].shifted(reach)
        covered_cells = grid.explode_box_cells(
            dense_leaves, low, high, double(self._cell)
        )
        self._crowded_cells = materialize(
            covered_cells.select("cell", *self._by).distinct()
        )
        if self._leaf > _MIN_LEAF_SIZE:
            dense_targets = self._in_leaves(self._targets).join(
                dense_leaves, ["_i", "_j", *self._by], "semi"
            )
            dense_targets = materialize(dense_targets.select(*self._targets.columns))
            self._finer = PointGrid(
                dense_targets,
                self._target_id,
                self._by,
                self._k,
                self._limit,
                self._reach / _REFINEMENT_FACTOR,
            )

    def _targets_nearby(
        self,
        probes: DataFrame,
        slack: DistanceTolerance,
        few_probes: bool,
        tiling: Tiling | None,
        locate: LocateFn | None,
    ) -> DataFrame:
        """Add each probe's ``cell`` and left join the targets within the search radius. Probes near dense leaves get nulls.

        Targets are replicated to every cell within the radius, so all of a probe's candidates are produced and
        pruned in one task. This extends a probe's effective radius by its distance from the cell boundary.
        If ``tiling`` partitions both sides into multi-cell blocks, most replication happens after the shuffle.
        """
        search_radius = self._reach * slack.factor + slack.length
        cell_size = double(self._cell)
        join_keys = ["cell", *self._by]
        dist = distance_sql(PROBE, TARGET)
        probes = probes.selectExpr(
            "*", f"{grid.cell_key_sql(PROBE, cell_size)} AS cell"
        )
        margin = double(search_radius + _TIE_TOLERANCE)
        targets = self._targets_in(
            probes, PROBE.shifted(f"-{margin}"), PROBE.shifted(margin)
        )
        if tiling:
            probes, targets = self._in_squares(probes, targets, tiling, locate)
            join_keys = [TILE_COLUMN, *join_keys]
        else:
            targets = grid.explode_nearby_cells(
                targets, TARGET, double(self._reach + _TIE_TOLERANCE), cell_size
            )
            if few_probes:
                targets = targets.join(
                    F.broadcast(probes.select(*join_keys)), join_keys, "semi"
                )
            if self._crowded_cells is not None:
                targets = materialize(
                    targets.join(self._crowded_cells, join_keys, "anti")
                )
        if self._limit <= search_radius:
            in_range = F.expr(dist) <= self._limit
        else:
            effective_radius = double(search_radius)
            if slack == EXACT and not self._for_batches:
                center_offsets = (
                    f"abs({axis} - {center})"
                    for axis, center in zip(PROBE, _snap_to_cell_center(self._cell))
                )
                effective_radius = f"({double(search_radius + self._cell / 2)} - greatest({', '.join(center_offsets)}, {cell_size} / 4))"
            # Exclude the boundary: a target at the edge of the radius could tie with one just outside it.
            in_range = F.expr(dist) <= min(self._limit, 2 * search_radius)
            in_range &= quantize_distance(dist) < F.expr(
                f"floor({effective_radius} * 1e6)"
            )
        joined = join_where(probes, targets.hint("merge"), join_keys, in_range, "left")
        return joined.selectExpr("*", f"{dist} AS dist")

    def _squares(self, together: Sequence[str]) -> Tiling | None:
        """Return the tiling that partitions the first pass, or None if there are few targets."""
        if self._target_count < tiles.MANY_ROWS:
            return None
        num_partitions = estimate_partitions(
            self._targets.sparkSession, self._target_count
        )
        partition_cols = [name for name in self._by if name not in together]
        return Tiling(
            _CELLS_PER_PARTITION_BLOCK * self._cell,
            self._reach + _TIE_TOLERANCE,
            num_partitions,
            partition_cols,
        )

    def _in_squares(
        self,
        probes: DataFrame,
        targets: DataFrame,
        tiling: Tiling,
        locate: LocateFn | None,
    ) -> tuple[DataFrame, DataFrame]:
        """Co-partition both sides, then replicate targets to their cells.

        Probes near dense leaves get a null ``cell`` so that they match nothing.
        """

        def repartition(df: DataFrame, position: XY) -> DataFrame:
            return (
                locate(tiling.deal(df.drop(*position)), position)
                if locate
                else tiling.deal(df)
            )

        if self._crowded_cells is not None:
            dense_cells = self._crowded_cells.withColumn("_is_crowded", F.lit(True))
            probes = probes.join(dense_cells, ["cell", *self._by], "left")
            probes = probes.withColumn(
                "cell", F.expr("IF(_is_crowded, NULL, cell)")
            ).drop("_is_crowded")
        targets = repartition(tiling.near(targets, TARGET, TARGET), TARGET)
        targets = grid.explode_nearby_cells(
            targets, TARGET, double(tiling.margin), double(self._cell)
        )
        return repartition(tiling.holding(probes, PROBE), PROBE), targets

    def _search_boxes(
        self, locations: DataFrame, at_most: int, slack: DistanceTolerance
    ) -> DataFrame:
        """Run a branch-and-bound search for distinct probe locations.

        ``_bound`` is a distance guaranteed to contain k targets, capped at the limit. A box at level n is 2^n leaves wide.
        """
        location_cols = locations.columns
        if at_most * self._stats["leaves"] <= FEW_BOX_TESTS:
            boxes = self._descend(locations, [self._top_level(), 0], slack=slack)
        else:
            boxes = self._leaves_by_tile(locations, at_most, slack)
        if self._for_batches or self._finer or self._target_count >= tiles.MANY_ROWS:
            boxes = materialize(boxes)
        candidates = (
            self._search_crowds(boxes, location_cols)
            if self._finer
            else self._open_leaves(boxes)
        )
        return top_k_per_key(candidates, location_cols, self._target_id, self._k)

    def _open_leaves(self, boxes: DataFrame) -> DataFrame:
        """Expand each row's leaf into its targets, keeping those within the distance bound."""
        targets = self._in_leaves(self._targets_in(boxes, *BBOX_CORNERS))
        leaf_key = ["_i", "_j", *self._by]
        if self._target_count >= tiles.MANY_ROWS:
            targets = bloom_prefilter(targets, boxes, leaf_key)
        return (
            boxes.join(targets, leaf_key)
            .withColumn("dist", distance(PROBE, TARGET))
            .where(
                F.col("dist")
                <= F.least(F.col("_bound") + _TIE_TOLERANCE, F.lit(self._limit))
            )
            .drop("_i", "_j", "_bound", *_BBOX_MERGE_AGGS)
        )

    def _search_crowds(
        self, boxes: DataFrame, location_cols: Sequence[str]
    ) -> DataFrame:
        """Like :meth:`_open_leaves`, but for dense leaves return only the nearest targets found by the finer grid."""
        is_dense = F.col("_count") > self._crowd
        candidates = self._open_leaves(boxes.where(~is_dense))
        dense_locations, count = materialize_with_count(
            boxes.where(is_dense).select(*location_cols).distinct()
        )
        if not count:
            return candidates
        # The tolerance was already applied when selecting the leaves, so this search must be exact.
        return candidates.unionByName(
            self._finer._search_boxes(dense_locations, count, EXACT).drop("place")
        )

    def _leaves_by_tile(
        self, locations: DataFrame, at_most: int, slack: DistanceTolerance
    ) -> DataFrame:
        """Find candidate leaves, searching the upper levels once per tile so that the cost per probe stays constant.

        Tiles are partitioned by their integer indices. Double keys would cause another shuffle, into only a few tasks.
        """
        tile_size = double(self._tile)
        tiled = locations.selectExpr(
            "*", *XY(*(f"floor({axis} / {tile_size})" for axis in PROBE)).alias(_TILE)
        )
        tiled = repartition_if_large(
            tiled, at_most * _BOXES_PER_LOCATION, *_TILE, *self._by
        )
        center = XY(*(f"({index_col} + 0.5D) * {tile_size}" for index_col in _TILE))
        tile_centers = (
            tiled.select(*_TILE, *self._by)
            .distinct()
            .selectExpr("*", *center.alias(PROBE))
        )
        levels = range(_TILE_LEVEL, max(self._top_level(), _TILE_LEVEL + 1) + 3, 3)[
            ::-1
        ]
        tile_candidates = self._descend(tile_centers, levels, radius=0.71 * self._tile)
        boxes = tiled.join(
            tile_candidates.drop(*PROBE).hint("merge"), [*_TILE, *self._by]
        )
        boxes = self._keep_promising(
            boxes, [*_TILE, *locations.columns], slack=slack
        ).drop(*_TILE)
        return self._keep_promising(
            self._open_boxes(boxes, _TILE_LEVEL, 0), locations.columns, slack=slack
        )

    def _top_level(self) -> int:
        """Return the lowest level at which two boxes per axis span all targets."""
        return max(
            self._stats[f"max{axis}"] - self._stats[f"min{axis}"]
            for axis in ("_i", "_j")
        ).bit_length()

    def _descend(
        self,
        locations: DataFrame,
        levels: Sequence[int],
        radius: float = 0.0,
        slack: DistanceTolerance = EXACT,
    ) -> DataFrame:
        """Traverse ``levels`` and return the last level's candidate boxes for probes within ``radius`` of each location."""
        boxes = locations.withColumn("_bound", F.lit(self._limit))
        for axis in ("_i", "_j"):
            first, last = (
                self._stats[f"{agg}{axis}"] >> levels[0] for agg in ("min", "max")
            )
            boxes = boxes.selectExpr(
                "*", f"explode(sequence({first}L, {last}L)) AS {axis}"
            )
        for level, child_level in pairwise(levels):
            boxes = self._keep_promising(
                self._open_boxes(boxes, level, child_level),
                locations.columns,
                radius,
                slack,
            )
        return boxes

    def _merged_leaves(self, level: int) -> DataFrame:
        """Aggregate the leaves into the boxes of ``level``, indexed by ``_part_i`` and ``_part_j``."""
        leaves = self._leaves.selectExpr(
            "* EXCEPT (_i, _j)",
            f"_i >> {level} AS _part_i",
            f"_j >> {level} AS _part_j",
        )
        merge_aggs = {name: f"{agg}({name})" for name, agg in _BBOX_MERGE_AGGS.items()}
        return (
            aggregate(leaves, ["_part_i", "_part_j", *self._by], **merge_aggs)
            if level
            else leaves
        )

    def _open_boxes(self, boxes: DataFrame, level: int, child_level: int) -> DataFrame:
        """Expand each row's box at ``level`` into the boxes it contains at ``child_level``."""
        children = self._merged_leaves(child_level)
        children = children.selectExpr(
            "*",
            f"_part_i >> {level - child_level} AS _i",
            f"_part_j >> {level - child_level} AS _j",
        )
        expanded = boxes.drop(*_BBOX_MERGE_AGGS).join(children, ["_i", "_j", *self._by])
        return expanded.selectExpr(
            "* EXCEPT (_i, _j, _part_i, _part_j)", "_part_i AS _i", "_part_j AS _j"
        )

    def _keep_promising(
        self,
        boxes: DataFrame,
        key: Sequence[str],
        radius: float = 0.0,
        slack: DistanceTolerance = EXACT,
    ) -> DataFrame:
        """Tighten each key's distance bound and prune the boxes beyond it, for a probe anywhere within ``radius``."""
        lower_bound = box_distance(PROBE, *BBOX_CORNERS)
        upper_bound = F.expr(self._sure_distance())
        with_bounds = with_pinned(
            boxes, _gap=lower_bound - radius, _sure=upper_bound + radius
        )
        within_bound = f"<= _bound + {double(_TIE_TOLERANCE)}"
        min_upper_bound = f"min(_sure) OVER (PARTITION BY {', '.join(key)})"
        return (
            with_bounds.where(f"_gap {within_bound}")
            .selectExpr(
                "* EXCEPT (_bound)", f"least(_bound, {min_upper_bound}) AS _bound"
            )
            .where(
                f"_sure = _bound OR _gap * {double(slack.factor)} + {double(slack.length)} {within_bound}"
            )
            .drop("_gap", "_sure")
        )

    def _sure_distance(self) -> str:
        """Return SQL for an upper bound on the distance to a box's k-th nearest target; null if it has fewer than k."""
        x_distances = "abs(px - _west), abs(px - _east)"
        y_distances = "abs(py - _south), abs(py - _north)"
        near, far = (
            XY(f"{func}({x_distances})", f"{func}({y_distances})")
            for func in ("least", "greatest")
        )
        if self._k > 1:
            return f"IF(_count >= {self._k}, {norm(*far)}, NULL)"
        # MINMAXDIST: every side of a minimum bounding box touches a target.
        return f"least({norm(near.x, far.y)}, {norm(far.x, near.y)})"


class TiledPoints:
    """Reader for a saved :class:`PointGrid`. Targets are partitioned by ``tile``, and each tile has a bounding box."""

    def __init__(self, spark: SparkSession, path: str):
        self._layout = TableLayout(spark, path)
        self._facts = self._layout.facts()

    def whole(self) -> PointGrid:
        """Load the full grid lazily. No rows are read until it is searched."""
        return self._open(None)

    def around(self, probes: DataFrame) -> PointGrid:
        """Load a grid of only the tiles that may contain a nearest neighbor of ``probes``, at any distance."""
        return self._open(self.tiles_for(probes))

    def tiles_for(self, probes: DataFrame) -> list[int]:
        """Return the IDs of the tiles that may contain a nearest neighbor, using only the tile bounding boxes."""
        tile_grid = self._without_rows()
        level = self._facts["level"]
        tile_grid._leaves = self._layout.read("tiles")
        tile_grid._stats = {
            name: value >> level
            for name, value in tile_grid._stats.items()
            if name.endswith(("_i", "_j"))
        }
        locations = probes.selectExpr(
            *_snap_to_cell_center(tile_grid._leaf).alias(PROBE), *tile_grid._by
        ).distinct()
        candidate_tiles = tile_grid._descend(
            locations, [tile_grid._top_level(), 0], radius=0.71 * tile_grid._leaf
        )
        return sorted(
            compute_metrics(candidate_tiles, tiles=f"collect_set({_leaf_tile_sql(0)})")[
                "tiles"
            ]
        )

    def _without_rows(self) -> PointGrid:
        point_grid = PointGrid.__new__(PointGrid)
        point_grid._configure(*self._facts["settings"])
        point_grid._stats = self._facts["stats"]
        return point_grid

    def _open(self, tiles: Sequence[int] | None) -> PointGrid:
        layout = self._layout
        point_grid = self._without_rows()
        leaves = self._layout.read("leaves")
        targets = layout.read(
            "targets", None if tiles is None else [f"tile={tile}" for tile in tiles]
        ).drop("tile")
        point_grid.targets, point_grid._targets = targets.drop(
            "_can_win"
        ), targets.where("_can_win").drop("_can_win")
        if tiles is not None:
            leaves = leaves.where(F.col("tile").isin(list(tiles)))
            leaf_counts = dict(self._facts["leaves_by_tile"])
            point_grid._stats = point_grid._stats | {
                "leaves": sum(leaf_counts[tile] for tile in tiles)
            }
        point_grid._leaves = leaves.drop("tile")
        if layout.part("crowded_cells").exists():
            point_grid._crowded_cells = layout.read("crowded_cells")
        if layout.part("finer").exists():
            point_grid._finer = TiledPoints(
                layout.spark, layout.part("finer").path
            ).whole()
        return point_grid


def _leaf_tile_sql(level: int) -> str:
    """Return SQL for the ID of the tile, ``2 ** level`` leaves wide, that contains the leaf ``_i``, ``_j``."""
    return f"(((_i >> {level}) << 32) + (_j >> {level}))"


def _snap_to_cell_center(side: float) -> XY:
    return XY(
        *(f"(floor({axis} / {double(side)}) + 0.5D) * {double(side)}" for axis in PROBE)
    )
