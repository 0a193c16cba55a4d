"""Spatial clustering of layers, so that bounding box queries can skip unrelated data.

Rows are sorted along a Z-order curve and store their bounding box as top-level columns. Parquet's
min/max statistics for each row group and page then act as a spatial index.
"""

from __future__ import annotations

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.functions.geometry import GEOM, XY, bounds
from curbsight.operators.frames import aggregate, with_pinned
from curbsight.schemas import BOX_COLUMNS, POINT_DEPTH, geometry_depth
from curbsight.sources.changes import TableChange
from curbsight.sources.scratch import materialize, compute_metrics

_BITS_PER_AXIS = 28
FINE_GRAINED_STATS_OPTIONS = {
    "parquet.block.row.count.limit": "65536",
    "parquet.page.row.count.limit": "512",
}
_EXTENT_AGGREGATES = {
    "min_x": "min(min_x)",
    "min_y": "min(min_y)",
    "max_x": "max(max_x)",
    "max_y": "max(max_y)",
}
# Number of strips per axis that a batch's extent is split into. Each non-empty grid cell gets its own bounding box.
_NUM_STRIPS = 4


class BoundingBox(NamedTuple):
    """A longitude/latitude bounding box with inclusive bounds."""

    min_x: float
    min_y: float
    max_x: float
    max_y: float

    def padded(self, degrees: float) -> BoundingBox:
        """Return this box expanded by ``degrees`` on all sides."""
        return BoundingBox(
            self.min_x - degrees,
            self.min_y - degrees,
            self.max_x + degrees,
            self.max_y + degrees,
        )

    def holds(self, position: XY) -> Column:
        """Return a predicate for whether this box contains ``position``."""
        return F.col(position.x).between(self.min_x, self.max_x) & F.col(
            position.y
        ).between(self.min_y, self.max_y)

    def meets(self, low: XY, high: XY) -> Column:
        """Return a predicate for whether the box from ``low`` to ``high`` intersects this box."""
        west, south, east, north = (f"double('{bound}')" for bound in self)
        return F.expr(
            f"{low.x} <= {east} AND {high.x} >= {west} AND {low.y} <= {north} AND {high.y} >= {south}"
        )


def z_order(lon: str, lat: str) -> Column:
    """Return a Z-order (Morton) sort key that tends to keep nearby positions together. Resolution is about half a foot."""

    def spread_bits(degrees: str) -> str:
        # Parsing binary digits as base 4 inserts a zero bit between adjacent bits.
        quantized = f"floor(least(greatest({degrees} + 180, 0D), 360D) / 360 * {2**_BITS_PER_AXIS - 1})"
        return f"bigint(conv(bin({quantized}), 4, 10))"

    return F.expr(f"2 * {spread_bits(lat)} + {spread_bits(lon)}")


def cluster_by_location(layer: DataFrame) -> TableChange:
    """Add bounding boxes and Z-order the layer for writing. Co-located rows are split by gid to avoid skew."""
    keyed = with_pinned(
        layer.select("*", *bounds("geom", geometry_depth(layer))),
        _z=z_order("min_x", "min_y"),
    )
    return TableChange(
        keyed.repartitionByRange("_z", "gid")
        .sortWithinPartitions("_z", "gid")
        .drop("_z"),
        options=FINE_GRAINED_STATS_OPTIONS,
    )


def filter_by_bbox(layer: DataFrame, bbox: BoundingBox) -> DataFrame:
    """Return the rows whose bounding box intersects ``bbox``.

    The filter is pushed down to the Parquet reader for points and for geometries stored with bounding box columns.
    """
    depth = geometry_depth(layer)
    has_bbox_columns = set(BOX_COLUMNS) <= set(layer.columns)
    if depth == POINT_DEPTH and not has_bbox_columns:
        return layer.where(bbox.holds(GEOM))
    with_bounds = (
        layer if has_bbox_columns else layer.select("*", *bounds("geom", depth))
    )
    return with_bounds.where(bbox.meets(XY.named("min"), XY.named("max"))).select(
        *layer.columns
    )


def compute_layer_bbox(layer: DataFrame) -> BoundingBox | None:
    """Return the bounding box of the whole layer, or None if it has no geometry."""
    return _compute_extent(layer.select(*bounds("geom", geometry_depth(layer))))


def materialize_spatially_sorted(df: DataFrame, position: XY) -> DataFrame:
    """Materialize ``df`` Z-ordered by ``position`` (in degrees), so :func:`prune_by_batch_bounds` can skip most rows."""
    keyed = with_pinned(df, _z=z_order(*position))
    ordered = keyed.repartitionByRange(
        "_z", F.xxhash64(*df.columns)
    ).sortWithinPartitions("_z")
    return materialize(ordered.drop("_z"), options=FINE_GRAINED_STATS_OPTIONS)


def prune_by_batch_bounds(
    stored: DataFrame, stored_bounds: tuple[XY, XY], batch: DataFrame, low: XY, high: XY
) -> DataFrame:
    """Prune stored rows whose ``stored_bounds`` are far from every box in the batch, using predicate pushdown.

    The batch's boxes span ``low`` to ``high``. The batch is scanned twice, so it should also be materialized.
    """
    boxes = batch.selectExpr(
        *low.alias(XY.named("min")), *high.alias(XY.named("max"))
    ).dropna()
    extent = _compute_extent(boxes)
    if extent is None:
        return stored.where("false")
    cell_keys = {
        "across": F.width_bucket(
            "min_x", F.lit(extent.min_x), F.lit(extent.max_x), _NUM_STRIPS
        ),
        "upward": F.width_bucket(
            "min_y", F.lit(extent.min_y), F.lit(extent.max_y), _NUM_STRIPS
        ),
    }
    cell_bboxes = (
        aggregate(boxes.withColumns(cell_keys), list(cell_keys), **_EXTENT_AGGREGATES)
        .drop(*cell_keys)
        .collect()
    )
    return stored.where(
        reduce(
            operator.or_,
            (BoundingBox(*bbox).meets(*stored_bounds) for bbox in cell_bboxes),
        )
    )


def _compute_extent(boxes: DataFrame) -> BoundingBox | None:
    extent = compute_metrics(boxes, **_EXTENT_AGGREGATES)
    return None if extent["min_x"] is None else BoundingBox(**extent)
