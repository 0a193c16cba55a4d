"""Spatial partitioning of large layers by map tile, so that a series of joins and aggregations needs one shuffle.

Each probe is assigned to the tile that contains it, and its join candidates are replicated to every tile within a
margin. Later steps include ``_tile`` in their keys, so Spark reuses the partitioning. Rows exploded to small cells,
projected coordinates and per-pair predicate results are then computed after the shuffle and never shuffled themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.functions.formula import double
from curbsight.functions.geometry import XY
from curbsight.operators import grid
from curbsight.operators.frames import aggregate, with_pinned
from curbsight.session import shared_setting

TILE_COLUMN = "_tile"
# Minimum row count at which partitioning by tile is worthwhile.
MANY_ROWS = 50_000
# A tile with more probes than this is skewed: too large for a single task.
CROWDED_TILE = 200_000


@dataclass(frozen=True)
class Tiling:
    """Square tiles of a given ``size`` and ``margin``, per ``scope`` value, hashed into ``tasks`` partitions."""

    size: float
    margin: float
    tasks: int
    scope: Sequence[str] = ()

    def holding(self, rows: DataFrame, position: XY) -> DataFrame:
        """Add the key of the tile that contains each row's position."""
        return rows.selectExpr(
            "*", self._key(grid.cell_key_sql(position, double(self.size)))
        )

    def near(self, rows: DataFrame, low: XY, high: XY) -> DataFrame:
        """Replicate each row to every tile within the margin of its bounding box."""
        margin = double(self.margin * (1 + 1e-6))
        replicated = grid.explode_box_cells(
            rows, low.shifted(f"-{margin}"), high.shifted(margin), double(self.size)
        )
        return replicated.selectExpr("* EXCEPT (cell)", self._key("cell"))

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition by tile. Filter pushdown is blocked, so all consumers in a plan reuse the same shuffle."""
        non_key_columns = {
            name: F.col(name) for name in rows.columns if name != TILE_COLUMN
        }
        return with_pinned(rows.repartition(self.tasks, TILE_COLUMN), **non_key_columns)

    def _key(self, cell: str) -> str:
        # Cast to string so that equal values hash equally even if the two sides use different integer types.
        scope_sql = ", ".join(f"string({name})" for name in self.scope)
        return f"coalesce({cell}, 0) ^ xxhash64({scope_sql or 0}) AS {TILE_COLUMN}"


def split_skewed_probes(probes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split probes into those in regular tiles and those in skewed tiles (or None), which need a splittable join."""
    tile_counts = aggregate(probes, [TILE_COLUMN], _probes="count(*)")
    skewed_tiles = [
        tile for tile, _ in tile_counts.where(f"_probes > {CROWDED_TILE}").collect()
    ]
    if not skewed_tiles:
        return probes, None
    return probes.where(~F.col(TILE_COLUMN).isin(skewed_tiles)), probes.where(
        F.col(TILE_COLUMN).isin(skewed_tiles)
    ).drop(TILE_COLUMN)


def allow_copartitioned_joins(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which tile-partitioned DataFrames join without a shuffle, even with extra join keys."""
    return shared_setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )
