"""Map projections between longitude/latitude and local planar coordinates.

Lambert conformal conic follows Snyder, *Map Projections: A Working Manual* (1987). Transverse
Mercator and the latitude series follow Karney, *Transverse Mercator with an accuracy of a few
nanometers* (2011). Each method precomputes a few *constants* from its parameters and generates SQL that
references them as literals or as per-row columns. :mod:`curbsight.functions.datum` adds datum shifts.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbsight.functions.formula import double, norm, point

WGS84_SRID = 4326
US_FOOT = 1200 / 3937
INTERNATIONAL_FOOT = 0.3048

# A coordinate transformation is a chain of steps, each mapping one pair of SQL expressions to another.
TransformStep = Callable[[str, str], tuple[str, str]]

# Series coefficients. Row j holds the coefficients of n, n^2, ... for the term in sin(2 j angle),
# where n is the ellipsoid's third flattening.
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45, 26 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45, 2704 / 315),
    (0, 0, 56 / 15, -136 / 35, -1262 / 105),
    (0, 0, 0, 4279 / 630, -332 / 35),
    (0, 0, 0, 0, 4174 / 315),
)
_SPHERE_TO_MERCATOR = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
_MERCATOR_TO_SPHERE = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360),
    (0, -1 / 48, -1 / 15, 437 / 1440),
    (0, 0, -17 / 480, 37 / 840),
    (0, 0, 0, -4397 / 161280),
)


@dataclass(frozen=True)
class Ellipsoid:
    """A reference ellipsoid, defined by its semi-major axis in metres and its flattening."""

    axis: float
    flattening: float

    @property
    def eccentricity(self) -> float:
        return math.sqrt(self.flattening * (2 - self.flattening))

    @property
    def third_flattening(self) -> float:
        return self.flattening / (2 - self.flattening)

    def weights(self, table: Sequence[Sequence[float]]) -> list[float]:
        """Evaluate a coefficient table for this ellipsoid, returning one weight per series term."""
        return [
            sum(
                coeff * self.third_flattening**power
                for power, coeff in enumerate(row, 1)
            )
            for row in table
        ]


GRS80 = Ellipsoid(6378137.0, 1 / 298.257222101)


class Projection(ABC):
    """Base class for a coordinate reference system (CRS). Its methods take column names and return columns."""

    def to_plane(self, lon: str, lat: str) -> tuple[Column, Column]:
        """Project longitude and latitude to easting and northing."""
        return self._coordinates(True, lon, lat)

    def to_lon_lat(self, x: str, y: str) -> tuple[Column, Column]:
        """Convert easting and northing to longitude and latitude."""
        return self._coordinates(False, x, y)

    def shape_to_plane(self, geom: str, depth: int) -> Column:
        """Project every vertex of a geometry with ``depth`` levels of array nesting."""
        return F.expr(
            self._render(True, lambda steps: _transform_vertices(steps, geom, depth))
        )

    def shape_to_lon_lat(self, geom: str, depth: int) -> Column:
        """Apply the inverse of :meth:`shape_to_plane`."""
        return F.expr(
            self._render(False, lambda steps: _transform_vertices(steps, geom, depth))
        )

    def _coordinates(self, forward: bool, x: str, y: str) -> tuple[Column, Column]:
        return (
            F.expr(self._render(forward, lambda steps: _compose_steps(steps, x, y)[0])),
            F.expr(self._render(forward, lambda steps: _compose_steps(steps, x, y)[1])),
        )

    @abstractmethod
    def _render(
        self, forward: bool, to_sql: Callable[[list[TransformStep]], str]
    ) -> str:
        """Render the forward or inverse transform steps of this CRS using ``to_sql``."""


@dataclass(frozen=True)
class IdentityProjection(Projection):
    """A no-op projection for lon/lat sources and for layers that are already planar."""

    def _render(
        self, forward: bool, to_sql: Callable[[list[TransformStep]], str]
    ) -> str:
        return to_sql([])


class Method(Projection):
    """A CRS defined by a single set of formulas and their constants."""

    @abstractmethod
    def constants(self) -> list[float]:
        """Return the projection constants in the order expected by :meth:`steps`."""

    @staticmethod
    @abstractmethod
    def steps(constants: Sequence[str], forward: bool) -> list[TransformStep]:
        """Build the forward or inverse transform steps, given SQL for each constant."""

    def _render(
        self, forward: bool, to_sql: Callable[[list[TransformStep]], str]
    ) -> str:
        return to_sql(self.steps(list(map(double, self.constants())), forward))


@dataclass(frozen=True)
class Geographic(Method):
    """A geographic CRS with ``degrees`` degrees per angular unit and longitude measured from ``prime_meridian``."""

    degrees: float = 1.0
    prime_meridian: float = 0.0

    def constants(self) -> list[float]:
        return [self.degrees, self.prime_meridian]

    @staticmethod
    def steps(constants: Sequence[str], forward: bool) -> list[TransformStep]:
        degrees, prime_meridian = constants[:2]
        if forward:
            return [
                lambda lon, lat: (
                    f"({lon} - {prime_meridian}) / {degrees}",
                    f"{lat} / {degrees}",
                )
            ]
        return [
            lambda x, y: (f"{x} * {degrees} + {prime_meridian}", f"{y} * {degrees}")
        ]


@dataclass(frozen=True)
class LambertConic(Method):
    """Lambert conformal conic with two standard parallels, which may be equal, and a ``scale`` factor along them.

    Angles are in degrees, ``unit`` is metres per unit, and the false easting and northing are in those units.
    """

    origin_lat: float
    origin_lon: float
    parallels: tuple[float, float]
    false_easting: float = 0.0
    false_northing: float = 0.0
    unit: float = 1.0
    ellipsoid: Ellipsoid = GRS80
    scale: float = 1.0

    def _cone(self) -> tuple[float, float, float]:
        """Return the cone constant and the projected radii of the equator and the latitude of origin."""
        e = self.ellipsoid.eccentricity

        def snyder_m(lat: float) -> float:
            return math.cos(lat) / math.sqrt(1 - (e * math.sin(lat)) ** 2)

        def snyder_t(lat: float) -> float:
            ecc_ratio = (1 - e * math.sin(lat)) / (1 + e * math.sin(lat))
            return math.tan(math.pi / 4 - lat / 2) / ecc_ratio ** (e / 2)

        lat1, lat2 = map(math.radians, self.parallels)
        if lat1 == lat2:
            n = math.sin(lat1)
        else:
            n = math.log(snyder_m(lat1) / snyder_m(lat2)) / math.log(
                snyder_t(lat1) / snyder_t(lat2)
            )
        equator_radius = (
            self.scale
            * self.ellipsoid.axis
            / self.unit
            * snyder_m(lat1)
            / (n * snyder_t(lat1) ** n)
        )
        return (
            n,
            equator_radius,
            equator_radius * snyder_t(math.radians(self.origin_lat)) ** n,
        )

    def constants(self) -> list[float]:
        (n, equator_radius, origin_radius), ellps = self._cone(), self.ellipsoid
        apex = self.false_easting, self.false_northing + origin_radius
        return [
            self.origin_lon,
            n,
            equator_radius,
            ellps.eccentricity,
            *apex,
            *ellps.weights(_CONFORMAL_TO_GEODETIC),
        ]

    @staticmethod
    def steps(constants: Sequence[str], forward: bool) -> list[TransformStep]:
        (origin_lon, n, scale, e, apex_x, apex_y), to_geodetic = (
            constants[:6],
            constants[6:11],
        )

        def to_polar(lon: str, lat: str) -> tuple[str, str]:
            ecc_ratio = f"(1 - {e} * sin({lat})) / (1 + {e} * sin({lat}))"
            return (
                f"{n} * {lon}",
                f"{scale} * pow(tan(pi() / 4 - {lat} * 0.5D) / pow({ecc_ratio}, {e} / 2), {n})",
            )

        def from_polar(angle: str, radius: str) -> tuple[str, str]:
            return (
                f"{apex_x} + {radius} * sin({angle})",
                f"{apex_y} - {radius} * cos({angle})",
            )

        def to_apex_offset(x: str, y: str) -> tuple[str, str]:
            return f"({x} - {apex_x}) / {scale}", f"({apex_y} - {y}) / {scale}"

        def to_sphere(x: str, y: str) -> tuple[str, str]:
            return (
                f"atan2({x}, {y}) / {n}",
                f"pi() / 2 - 2 * atan(pow({norm(x, y)}, 1 / {n}))",
            )

        if forward:
            return [_from_degrees(origin_lon), to_polar, from_polar]
        return [to_apex_offset, to_sphere, _sphere_to_degrees(origin_lon, to_geodetic)]


@dataclass(frozen=True)
class TransverseMercator(Method):
    """Transverse Mercator. Units are as for :class:`LambertConic`."""

    origin_lat: float
    origin_lon: float
    scale: float
    false_easting: float = 0.0
    false_northing: float = 0.0
    unit: float = 1.0
    ellipsoid: Ellipsoid = GRS80

    def constants(self) -> list[float]:
        ellps = self.ellipsoid
        lat = math.radians(self.origin_lat)
        n = ellps.third_flattening
        e = ellps.eccentricity
        to_mercator = ellps.weights(_SPHERE_TO_MERCATOR)
        radius = (
            self.scale * ellps.axis / self.unit / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
        )
        conformal = math.atan(
            math.sinh(math.asinh(math.tan(lat)) - e * math.atanh(e * math.sin(lat)))
        )
        rectifying = conformal + sum(
            weight * math.sin(2 * j * conformal)
            for j, weight in enumerate(to_mercator, 1)
        )
        series = (
            *ellps.weights(_CONFORMAL_TO_GEODETIC),
            *to_mercator,
            *ellps.weights(_MERCATOR_TO_SPHERE),
        )
        return [
            self.origin_lon,
            e,
            radius,
            self.false_easting,
            self.false_northing - radius * rectifying,
            *series,
        ]

    @staticmethod
    def steps(constants: Sequence[str], forward: bool) -> list[TransformStep]:
        origin_lon, e, radius, x_offset, y_offset = constants[:5]
        to_geodetic = constants[5:10]
        to_mercator = constants[10:14]
        to_sphere = constants[14:18]

        def conformal_tangent(lon: str, lat: str) -> tuple[str, str]:
            return lon, f"sinh(asinh(tan({lat})) - {e} * atanh({e} * sin({lat})))"

        def to_spherical_tm(lon: str, tangent: str) -> tuple[str, str]:
            return (
                f"atanh(sin({lon}) / hypot(1, {tangent}))",
                f"atan2({tangent}, cos({lon}))",
            )

        def from_spherical_tm(x: str, y: str) -> tuple[str, str]:
            return f"atan2(sinh({x}), cos({y}))", f"asin(sin({y}) / cosh({x}))"

        if forward:
            unscaled = [
                _from_degrees(origin_lon),
                conformal_tangent,
                to_spherical_tm,
                _kruger_series_step(to_mercator),
            ]
            return [
                *unscaled,
                lambda x, y: (
                    f"{x_offset} + {radius} * {x}",
                    f"{y_offset} + {radius} * {y}",
                ),
            ]
        return [
            lambda x, y: (
                f"({x} - {x_offset}) / {radius}",
                f"({y} - {y_offset}) / {radius}",
            ),
            _kruger_series_step(to_sphere),
            from_spherical_tm,
            _sphere_to_degrees(origin_lon, to_geodetic),
        ]


@dataclass(frozen=True)
class PerRowProjection(Projection):
    """Projects each row using the EPSG code in ``column``, so a single query plan can handle many cities.

    Rows whose code is not in ``srids`` produce null.
    """

    column: str
    srids: tuple[int, ...]

    def _render(
        self, forward: bool, to_sql: Callable[[list[TransformStep]], str]
    ) -> str:
        cases = " ".join(
            f"WHEN {srid} THEN {projection(srid)._render(forward, to_sql)}"
            for srid in self.srids
        )
        return f"CASE {self.column} {cases} END"


# EPSG codes and their published parameters: Ohio North, Oregon South and UTM zone 17N.
_SYSTEMS: dict[int, Projection] = {
    WGS84_SRID: IdentityProjection(),
    3734: LambertConic(
        39 + 40 / 60, -82.5, (41 + 42 / 60, 40 + 26 / 60), 1968500.0, unit=US_FOOT
    ),
    2270: LambertConic(
        41 + 40 / 60, -120.5, (44.0, 42 + 20 / 60), 4921259.843, unit=INTERNATIONAL_FOOT
    ),
    3747: TransverseMercator(0.0, -81.0, 0.9996, 500000.0),
}


def known_srids() -> tuple[int, ...]:
    """Return the registered EPSG codes."""
    return tuple(_SYSTEMS)


def is_known_srid(column: str) -> str:
    """Return a SQL predicate for whether a column holds a registered EPSG code. Null evaluates to false."""
    return f"coalesce({column} IN ({', '.join(map(str, _SYSTEMS))}), false)"


def register_projection(srid: int, crs: Projection) -> None:
    """Register a CRS under its EPSG code."""
    _SYSTEMS[srid] = crs


def projection(crs: int | Projection) -> Projection:
    """Resolve an EPSG code to its projection. A :class:`Projection` is returned unchanged."""
    if isinstance(crs, Projection):
        return crs
    if crs not in _SYSTEMS:
        raise ValueError(
            f"unknown coordinate system {crs!r}; use one of {known_srids()} or register its parameters"
        )
    return _SYSTEMS[crs]


def local_projection(crs: int | Projection) -> Projection:
    """Like :func:`projection`, but reject the WGS 84 code because lengths cannot be measured in degrees."""
    if crs == WGS84_SRID:
        raise ValueError(
            "lengths need a projected coordinate system, not longitude and latitude"
        )
    return projection(crs)


def is_in_feet(crs: int | Projection) -> bool:
    """Return whether the CRS unit is the international foot or the US survey foot."""
    return math.isclose(
        getattr(projection(crs), "unit", 0), INTERNATIONAL_FOOT, rel_tol=1e-5
    )


def projection_in_feet(crs: int | Projection) -> Projection:
    """Like :func:`local_projection`, but reject units other than feet, which all library lengths and thresholds use."""
    resolved = local_projection(crs)
    if hasattr(resolved, "unit") and not is_in_feet(resolved):
        raise ValueError(
            f"lengths are in feet, but the coordinate system {crs!r} is not; use the zone's form in feet"
        )
    return resolved


def _wrap_degrees(angle: str) -> str:
    return f"({angle}) - 360 * rint(({angle}) * {double(1 / 360)})"


def _series_sum(weights: Sequence[str], term: Callable[[int], str]) -> str:
    """Return SQL for the sum over j of ``term(2 * j)`` times the j-th weight, starting at j = 1."""
    return " + ".join(
        f"{weight} * {term(2 * j)}" for j, weight in enumerate(weights, 1)
    )


def _kruger_series_step(weights: Sequence[str]) -> TransformStep:
    return lambda x, y: (
        f"{x} + ({_series_sum(weights, lambda k: f'sinh({k} * {x}) * cos({k} * {y})')})",
        f"{y} + ({_series_sum(weights, lambda k: f'cosh({k} * {x}) * sin({k} * {y})')})",
    )


def _from_degrees(origin_lon: str) -> TransformStep:
    return lambda lon, lat: (
        f"radians({_wrap_degrees(f'{lon} - {origin_lon}')})",
        f"radians({lat})",
    )


def _sphere_to_degrees(origin_lon: str, to_geodetic: Sequence[str]) -> TransformStep:
    return lambda lon, lat: (
        _wrap_degrees(f"{origin_lon} + degrees({lon})"),
        f"degrees({lat} + ({_series_sum(to_geodetic, lambda k: f'sin({k} * {lat})')}))",
    )


def _compose_steps(steps: list[TransformStep], x: str, y: str) -> tuple[str, str]:
    for step in steps:
        x, y = step(f"({x})", f"({y})")
    return f"({x})", f"({y})"


def _transform_vertices(steps: list[TransformStep], geom: str, depth: int) -> str:
    if depth == 0:
        return f"IF({geom} IS NULL, NULL, {point(*_compose_steps(steps, f'{geom}.x', f'{geom}.y'))})"
    if depth > 1 and steps:
        return f"transform({geom}, part{depth} -> {_transform_vertices(steps, f'part{depth}', depth - 1)})"
    for step in steps:
        geom = f"transform({geom}, vertex -> {point(*step('vertex.x', 'vertex.y'))})"
    return geom
