"""Coordinate systems as files declare them: on any datum, and with constants that differ from row to row.

A datum shift takes a position at height 0 to geocentric coordinates, moves, turns and scales those (a Helmert
transformation by position vector), and returns to the other ellipsoid by Bowring's formula (1976).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from curbsight.functions.formula import double, let
from curbsight.functions.projection import (
    GRS80,
    Ellipsoid,
    Geographic,
    LambertConic,
    Method,
    Projection,
    TransformStep,
    TransverseMercator,
)

# A system in a column: the name of its method, its constants, and those of its datum if that has a shift.
ZONE_SCHEMA = "struct<method: string, constants: array<double>, datum: array<double>>"

_PROJECTION_METHODS = (Geographic, LambertConic, TransverseMercator)
_MAX_CONSTANTS = 18


@dataclass(frozen=True)
class Datum:
    """An ellipsoid and what takes it to EPSG 4326: a ``shift`` in metres, a ``turn`` in arc seconds, and ``ppm``."""

    ellipsoid: Ellipsoid
    shift: tuple[float, float, float]
    turn: tuple[float, float, float] = (0.0, 0.0, 0.0)
    ppm: float = 0.0

    def constants(self) -> list[float]:
        """What :meth:`step` needs to know about this datum."""
        turn = (math.radians(seconds / 3600) for seconds in self.turn)
        return [
            self.ellipsoid.axis,
            self.ellipsoid.eccentricity**2,
            *self.shift,
            *turn,
            self.ppm / 1e6,
        ]

    @staticmethod
    def step(constants: Sequence[str], forward: bool) -> TransformStep:
        """The formulas from EPSG 4326 ``forward`` to the datum, or back, given SQL for each constant."""
        own = constants[:2]
        common = (double(GRS80.axis), double(GRS80.eccentricity**2))
        (axis, e2), (to_axis, to_e2) = (common, own) if forward else (own, common)
        dx, dy, dz, rx, ry, rz, growth = (
            f"(-{value})" if forward else value for value in constants[2:9]
        )

        def convert(lon: str, lat: str) -> tuple[str, str]:
            direction = f"cos(_at[1]) * cos(_at[0]), cos(_at[1]) * sin(_at[0]), (1 - {e2}) * sin(_at[1])"
            normal = f"{axis} / sqrt(1 - {e2} * pow(sin(_at[1]), 2))"
            turned = (
                f"_on[0] - {rz} * _on[1] + {ry} * _on[2]",
                f"_on[1] + {rz} * _on[0] - {rx} * _on[2]",
                f"_on[2] - {ry} * _on[0] + {rx} * _on[1]",
            )
            moved = (
                f"{by} + (1 + {growth}) * _on[3] * ({part})"
                for by, part in zip((dx, dy, dz), turned)
            )
            geocentric = {
                "_at": f"array(radians({lon}), radians({lat}))",
                "_on": f"array({direction}, {normal})",
                "_to": f"array({', '.join(moved)})",
            }
            across = "hypot(_to[0], _to[1])"
            squeeze = f"sqrt(1 - {to_e2})"
            upward = f"_to[2] + {to_e2} * {to_axis} / {squeeze} * pow(sin(_reduced), 3)"
            latitude = f"degrees(atan2({upward}, {across} - {to_e2} * {to_axis} * pow(cos(_reduced), 3)))"
            return (
                let("degrees(atan2(_to[1], _to[0]))", **geocentric),
                let(
                    latitude,
                    **geocentric,
                    _reduced=f"atan2(_to[2], {across} * {squeeze})",
                ),
            )

        return convert


@dataclass(frozen=True)
class Zone(Projection):
    """A ``system`` whose longitudes and latitudes are those of another ``datum``, if one is given."""

    system: Method
    datum: Datum | None = None

    @property
    def unit(self) -> float:
        """Metres per unit, or 0 for angles."""
        return getattr(self.system, "unit", 0.0)

    def as_row(self) -> dict[str, object]:
        """This zone as a value of the type ``ZONE``."""
        datum = self.datum and self.datum.constants()
        return {
            "method": type(self.system).__name__,
            "constants": self.system.constants(),
            "datum": datum,
        }

    def _render(
        self, forward: bool, write: Callable[[list[TransformStep]], str]
    ) -> str:
        shift = (
            [Datum.step(list(map(double, self.datum.constants())), forward)]
            if self.datum
            else []
        )
        return self.system._render(
            forward, lambda steps: write(shift + steps if forward else steps + shift)
        )


@dataclass(frozen=True)
class PerRowZoneProjection(Projection):
    """Uses the ``ZONE`` in each row's ``column``, so one plan serves any number of systems. A null one gives null."""

    column: str

    def _render(
        self, forward: bool, write: Callable[[list[TransformStep]], str]
    ) -> str:
        own, datum = (
            [f"{self.column}.{name}[{n}]" for n in range(_MAX_CONSTANTS)]
            for name in ("constants", "datum")
        )

        def shift(lon: str, lat: str) -> tuple[str, str]:
            x, y = Datum.step(datum, forward)(lon, lat)
            return (
                f"IF({self.column}.datum IS NULL, {lon}, {x})",
                f"IF({self.column}.datum IS NULL, {lat}, {y})",
            )

        def case(method: type[Method]) -> str:
            steps = method.steps(own, forward)
            return f"WHEN '{method.__name__}' THEN {write([shift, *steps] if forward else [*steps, shift])}"

        return (
            f"CASE {self.column}.method {' '.join(map(case, _PROJECTION_METHODS))} END"
        )
