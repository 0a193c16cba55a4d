"""Square grid index that turns spatial predicates into equi-join keys.

Each function that takes a DataFrame explodes it to one row per cell that the geometry overlaps, and adds
the join key ``cell``. Cell sizes and levels are SQL expressions, so they can vary by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from curbsight.functions.geometry import XY

_AXIS_BITS = 28
_AXIS_MASK = 2**_AXIS_BITS - 1


def cell_key_sql(point: XY, cell_size: str, level: str = "0") -> str:
    """Return SQL for the key of the cell that contains ``point``."""
    return _pack_cell_key(
        f"floor(({point.x}) / {cell_size})", f"floor(({point.y}) / {cell_size})", level
    )


def explode_box_cells(
    df: DataFrame, min_xy: XY, max_xy: XY, cell_size: str, level: str = "0"
) -> DataFrame:
    """Explode to one row per cell that overlaps the bounding box from ``min_xy`` to ``max_xy``."""

    def explode_axis_sql(start: str, end: str) -> str:
        return f"explode(sequence(floor(({start}) / {cell_size}), floor(({end}) / {cell_size})))"

    return (
        df.selectExpr("*", f"{explode_axis_sql(min_xy.x, max_xy.x)} AS _column")
        .selectExpr("*", f"{explode_axis_sql(min_xy.y, max_xy.y)} AS _row")
        .selectExpr(
            "* EXCEPT (_column, _row)",
            f"{_pack_cell_key('_column', '_row', level)} AS cell",
        )
    )


def explode_nearby_cells(
    df: DataFrame, point: XY, radius: str, cell_size: str, level: str = "0"
) -> DataFrame:
    """Explode to one row per cell that may contain a location within ``radius`` of ``point``."""
    return explode_box_cells(
        df, point.shifted(f"-{radius}"), point.shifted(radius), cell_size, level
    )


def explode_segment_cells(
    df: DataFrame,
    a: XY,
    b: XY,
    cell_size: str,
    level: str = "0",
    use_bbox: str = "false",
) -> DataFrame:
    """Explode to one row per cell along a segment. The count scales with its length, not its bounding box area.

    Rows where ``use_bbox`` is true get every cell in the bounding box instead.
    """

    def interpolate_y_sql(grid_x: str, fallback: int) -> str:
        fraction = f"IF({use_bbox} OR {a.x} = {b.x}, {fallback}, ({grid_x} * {cell_size} - {a.x}) / ({b.x} - {a.x}))"
        return f"{a.y} + ({b.y} - {a.y}) * least(1D, greatest(0D, {fraction}))"

    y_bounds = (
        f"{interpolate_y_sql('_column', 0)}, {interpolate_y_sql('(_column + 1)', 1)}"
    )
    tolerance = f"{cell_size} * 1e-6"
    min_xy = XY(f"least({a.x}, {b.x})", f"least({y_bounds}) - {tolerance}")
    max_xy = XY(f"greatest({a.x}, {b.x})", f"greatest({y_bounds}) + {tolerance}")
    return explode_box_cells(df, min_xy, max_xy, cell_size, level)


def _pack_cell_key(column: str, row: str, level: str) -> str:
    """Return SQL that packs a cell into one bigint, the cheapest key to shuffle and sort.

    Keys wrap around after 2^28 cells on either axis. Every join also compares coordinates, which
    filters out these collisions.
    """
    return (
        f"(shiftleft(bigint({level}), {2 * _AXIS_BITS})"
        f" | shiftleft({column} & {_AXIS_MASK}, {_AXIS_BITS}) | ({row} & {_AXIS_MASK}))"
    )
