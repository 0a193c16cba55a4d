"""Per-city configuration and defaults."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import TypeVar

from curbsight.functions.names import NormalizationRules
from curbsight.functions.projection import Projection, projection_in_feet

Value = TypeVar("Value")

# Defaults. Lengths are in feet, which must be the unit of the local coordinate system.
LOCAL_CRS = 3734
SPACING = 30.0
RADIUS = 31.0
MAX_DISTANCE = 150.0
ADDRESSES_PER_ZONE = 500
# Land-use classes treated as residential.
RESIDENTIAL_CLASSES = ("APARTMENT", "RESIDENTIAL", "SENIOR HOUSING")
# The raw columns that hold house number, street name and street type.
ADDRESS_COLUMNS = ("addr_num", "str_name", "str_suffix")
# Default neighborhood for trial runs and bounding box queries.
TRIAL_NEIGHBORHOOD = "Tarnwick Flats"
# Default bounding box (west, south, east, north) for reading source files.
TRIAL_WINDOW = (-84.6, 41.5224, -80.9, 41.6)


def validate_length(name: str, value: float, allow_zero: bool = True) -> None:
    """Raise ``ValueError`` if a length is negative, not finite, or zero when ``allow_zero`` is false."""
    if not math.isfinite(value) or value < 0 or (value == 0 and not allow_zero):
        raise ValueError(
            f"{name} must be {'zero or more' if allow_zero else 'positive'}, not {value!r}"
        )


def group_cities_by_value(value_by_city: Mapping[str, Value]) -> dict[Value, list[str]]:
    """Map each distinct value of a setting to the cities that use it."""
    cities_by_value: dict[Value, list[str]] = {}
    for city, value in value_by_city.items():
        cities_by_value.setdefault(value, []).append(city)
    return cities_by_value


@dataclass(frozen=True)
class FieldMapping:
    """Candidate source field names for each target column, in order of preference."""

    addr_num: tuple[str, ...] = ("addr_num", "HOUSE_NO")
    str_name: tuple[str, ...] = ("str_name", "STREET")
    str_suffix: tuple[str, ...] = ("str_suffix", "ST_TYPE")
    street_name: tuple[str, ...] = ("st_name", "FULLNAME")
    hood_name: tuple[str, ...] = ("hood_name", "NAME")
    use_class: tuple[str, ...] = ("use_class", "LANDUSE")


@dataclass(frozen=True)
class CitySettings:
    """Parameters for a pipeline run, validated on construction so that invalid values fail fast."""

    crs: int | Projection = LOCAL_CRS
    spacing: float = SPACING
    radius: float = RADIUS
    max_distance: float = MAX_DISTANCE
    snap_tolerance: float = 0.0
    residential_classes: tuple[str, ...] = RESIDENTIAL_CLASSES
    names: NormalizationRules = NormalizationRules()
    fields: FieldMapping = FieldMapping()
    addresses_per_zone: int = ADDRESSES_PER_ZONE

    def __post_init__(self) -> None:
        projection_in_feet(self.crs)
        for name in ("spacing", "addresses_per_zone"):
            validate_length(name, getattr(self, name), allow_zero=False)
        for name in ("radius", "max_distance", "snap_tolerance"):
            validate_length(name, getattr(self, name))
