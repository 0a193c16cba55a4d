"""Spatial indexes that can be stored alongside a city's layers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

from curbsight.operators.nearest import TiledPoints
from curbsight.operators.pairing import viewpoint_grid
from curbsight.operators.polygon_grid import PolygonGrid
from curbsight.operators.sightlines import footprint_grid
from curbsight.sources.changes import WritableModel

Grid = TypeVar("Grid")


@dataclass(frozen=True)
class IndexSpec(Generic[Grid]):
    """An index definition. ``build`` takes the ``sources`` DataFrames and any settings; ``load`` opens a saved index."""

    name: str
    sources: tuple[str, ...]
    build: Callable[..., WritableModel]
    load: Callable[[SparkSession, str], Grid]


# Edge chains bucketed by grid cell, for line-of-sight queries.
FOOTPRINT_INDEX = IndexSpec(
    "footprints", ("buildings",), footprint_grid, PolygonGrid.load
)
# Projected points keyed by street name and tile, for nearest-neighbor and radius searches. Takes a ``crs`` setting.
VIEWPOINT_INDEX = IndexSpec(
    "viewpoints", ("request_points", "streets"), viewpoint_grid, TiledPoints
)

INDEXES = (FOOTPRINT_INDEX, VIEWPOINT_INDEX)
