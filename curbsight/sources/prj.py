"""Parse the coordinate reference system (CRS) from the well-known text (WKT) in a shapefile's .prj file."""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from curbsight.functions.datum import ZONE_SCHEMA, Datum, Zone
from curbsight.functions.formula import double, let
from curbsight.functions.projection import (
    GRS80,
    Ellipsoid,
    Geographic,
    LambertConic,
    Method,
    Projection,
    TransverseMercator,
    is_in_feet,
    known_srids,
    projection,
)
from curbsight.session import register_pickle_by_value

for module in (__name__, Zone.__module__, Method.__module__, double.__module__):
    register_pickle_by_value(module)

# Matches a keyword with its opening bracket, a quoted name, a number, or a closing bracket.
_TOKEN_PATTERN = r'(\w+)\s*[(\[]|("[^"]*")|([-+]?\d*\.?\d+(?:e[-+]?\d+)?)|([)\]])'
# Name variants that WKT writers use for the supported projection methods and their parameters.
_LAMBERT_CONIC_PATTERN = r"lambert_(conformal_conic|conic_conformal)(_[12]sp)?"
_TRANSVERSE_MERCATOR_PATTERN = r"transverse_mercator|gauss_kruger"
_PARAMETER_ALIASES = {
    "latitude_of_center": "latitude_of_origin",
    "longitude_of_center": "central_meridian",
    "longitude_of_origin": "central_meridian",
}


class PrjError(ValueError):
    """Raised for an invalid or unsupported .prj file. The message is the quarantine reason code."""


def parse_prj(text: str) -> Zone:
    """Parse .prj text into a geographic, Lambert conic or transverse Mercator CRS and its datum.

    A datum without a TOWGS84 shift must use the GRS 80 or WGS 84 ellipsoid, and is treated as the EPSG:4326 datum.
    """
    nodes = _parse_wkt_nodes(text)
    try:
        if not nodes.keys() & {"geogcs", "projcs/geogcs"}:
            raise PrjError("unreadable_prj")
        geogcs = {
            path.partition("geogcs/")[2]: matches[0] for path, matches in nodes.items()
        }
        axis, inverse_flattening = geogcs["datum/spheroid"][1:3]
        ellipsoid = Ellipsoid(axis, 1 / (inverse_flattening or math.inf))
        base_crs = Geographic(
            round(math.degrees(geogcs["unit"][1]), 12),
            geogcs.get("primem", ("", 0.0))[1],
        )
        crs = (
            _build_projection_method(nodes, ellipsoid, base_crs)
            if "projcs" in nodes
            else base_crs
        )
        zone = Zone(crs, _build_datum(ellipsoid, geogcs.get("datum/towgs84")))
        constants = [*crs.constants(), *(zone.datum.constants() if zone.datum else ())]
        if min(axis, base_crs.degrees, getattr(crs, "unit", 1)) > 0 and all(
            map(math.isfinite, constants)
        ):
            return zone
    except LookupError:
        raise PrjError("missing_parameter") from None
    except PrjError:
        raise
    except (ArithmeticError, TypeError, ValueError):
        pass
    raise PrjError("bad_parameter")


def projection_from_prj(text: str) -> Projection:
    """Parse .prj text into a projected CRS for planar measurements, rejecting a geographic CRS."""
    zone = parse_prj(text)
    if isinstance(zone.system, Geographic):
        raise PrjError("not_projected")
    return zone if zone.datum else zone.system


def parse_declared_zone(prj_col: str) -> Column:
    """Parse a column of .prj text into a struct with ``zone`` and ``in_feet``, or the error reason in ``fault``."""
    return_type = DataType.fromDDL(
        f"struct<zone: {ZONE_SCHEMA}, in_feet: boolean, fault: string>"
    )
    arrow_type = to_arrow_type(return_type)

    def parse_value(prj: str) -> dict[str, object]:
        try:
            zone = parse_prj(prj)
        except PrjError as error:
            return {"fault": str(error)}
        return {"zone": zone.as_row(), "in_feet": is_in_feet(zone)}

    def parse_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        return pa.array(
            list(map(parse_value, encoded.dictionary.to_pylist())), arrow_type
        ).take(encoded.indices)

    return F.arrow_udf(parse_batch, return_type)(prj_col)


def get_projections_by_dataset(prj_df: DataFrame) -> dict[str, Projection]:
    """Map each ``dataset`` to the projection parsed from the ``prj`` of its first ``in_feet`` shapefile, by path.

    Each projection can be passed as ``crs`` to any job or used in a city's settings.
    """
    first_prj_df = (
        prj_df.where("in_feet").groupBy("dataset").agg(F.min_by("prj", "file_path"))
    )
    return {
        dataset: projection_from_prj(prj) for dataset, prj in first_prj_df.collect()
    }


def detect_srid(prj_col: str) -> Column:
    """Return the known EPSG code whose projection, parameters and unit match the WKT in ``prj_col``, or null.

    Matching ignores CRS names, authority codes, case, whitespace and parameter order.
    """
    cases = " ".join(
        f"WHEN {_wkt_matches_sql(projection(srid))} THEN {srid}"
        for srid in known_srids()
    )
    return F.expr(
        let(f"CASE {cases} END", wkt=rf"regexp_replace(lower({prj_col}), r'\s', '')")
    )


def _parse_wkt_nodes(text: str) -> dict[str, list[list[str | float]]]:
    """Return the names and numbers in each closed WKT node, keyed by path, such as ``geogcs/datum/spheroid``."""
    nodes, stack = {}, []
    for keyword, name, number, close_bracket in re.findall(
        _TOKEN_PATTERN, text.lower()
    ):
        if keyword:
            stack.append((keyword, []))
        elif stack and close_bracket:
            path = "/".join(key for key, _ in stack)
            nodes.setdefault(path, []).append(stack.pop()[1])
        elif stack:
            stack[-1][1].append(
                re.sub(r"\W+", "_", name).strip("_") if name else float(number)
            )
    return nodes


def _build_projection_method(
    nodes: dict[str, list], ellipsoid: Ellipsoid, base_crs: Geographic
) -> Method:
    method = nodes["projcs/projection"][0][0]
    if not re.fullmatch(
        f"{_LAMBERT_CONIC_PATTERN}|{_TRANSVERSE_MERCATOR_PATTERN}", method
    ):
        raise PrjError("unsupported_projection")
    params = {
        _PARAMETER_ALIASES.get(name, name): value
        for name, value in nodes["projcs/parameter"]
    }
    common_kwargs = {
        "origin_lat": params["latitude_of_origin"] * base_crs.degrees,
        "origin_lon": params["central_meridian"] * base_crs.degrees
        + base_crs.prime_meridian,
        "false_easting": params["false_easting"],
        "false_northing": params["false_northing"],
        "unit": nodes["projcs/unit"][0][1],
        "ellipsoid": ellipsoid,
    }
    if params.get("scale_factor", 1) <= 0:
        raise PrjError("bad_parameter")
    if re.fullmatch(_TRANSVERSE_MERCATOR_PATTERN, method):
        return TransverseMercator(scale=params["scale_factor"], **common_kwargs)
    # With a scale factor and no standard parallels (1SP), the cone is tangent at the latitude of origin.
    is_tangent = "scale_factor" in params and "standard_parallel_1" not in params
    first_parallel = params[
        "latitude_of_origin" if is_tangent else "standard_parallel_1"
    ]
    parallels = (
        first_parallel * base_crs.degrees,
        params.get("standard_parallel_2", first_parallel) * base_crs.degrees,
    )
    return LambertConic(
        parallels=parallels, scale=params.get("scale_factor", 1.0), **common_kwargs
    )


def _build_datum(ellipsoid: Ellipsoid, shift: list[float] | None) -> Datum | None:
    matches_grs80 = (
        abs(ellipsoid.axis - GRS80.axis) < 1e-3
        and abs(ellipsoid.flattening - GRS80.flattening) < 1e-10
    )
    if matches_grs80 and not any(shift or ()):
        return None
    if shift is None:
        raise PrjError("no_datum_shift")
    dx, dy, dz, rx, ry, rz, ppm = (
        [*shift, 0.0, 0.0, 0.0, 0.0] if len(shift) == 3 else shift
    )
    return Datum(ellipsoid, (dx, dy, dz), (rx, ry, rz), ppm)


def _wkt_matches_sql(crs: Projection) -> str:
    """Build a SQL predicate that checks whether ``wkt``, lowercased and without whitespace, describes ``crs``."""

    def extract_number(prefix: str) -> str:
        return f"try_cast(regexp_extract(wkt, r'{prefix},([-+.0-9e]+)') AS double)"

    def extract_param(name: str, default: float = math.nan) -> str:
        return (
            f"coalesce({extract_number(rf'parameter\["{name}"')}, double('{default}'))"
        )

    def is_close(actual: str, expected: float, tolerance: float = 1e-7) -> str:
        return f"abs({actual} - {double(expected)}) <= {double(tolerance)}"

    ellipsoid = getattr(crs, "ellipsoid", GRS80)
    last_unit = extract_number(r'.*unit\["[^"]*"')
    # The flattening tolerance treats WGS 84 and GRS 80 as equivalent, as the projections do.
    conditions = [
        is_close(extract_number(r'spheroid\["[^"]*"'), ellipsoid.axis, 1e-3),
        is_close(
            extract_number(r'spheroid\["[^"]*",[^,]*'),
            1 / (ellipsoid.flattening or math.inf),
            1e-5,
        ),
        is_close(f"coalesce({extract_number(r'primem\["[^"]*"')}, 0D)", 0),
        r"NOT wkt RLIKE r'towgs84\[[^\]]*[1-9]'",
    ]
    if isinstance(crs, LambertConic):
        parallels = ", ".join(extract_param(f"standard_parallel_{i}") for i in (1, 2))
        method = "lambert_conformal_conic(_2sp)?"
        conditions += [
            is_close(f"least({parallels})", min(crs.parallels)),
            is_close(f"greatest({parallels})", max(crs.parallels)),
            is_close(extract_param("scale_factor", 1), crs.scale),
        ]
    elif isinstance(crs, TransverseMercator):
        method = "transverse_mercator"
        conditions.append(is_close(extract_param("scale_factor", 1), crs.scale))
    else:
        return " AND ".join(
            [
                *conditions,
                r"wkt RLIKE r'^\W*geogcs\['",
                is_close(last_unit, math.radians(1)),
            ]
        )
    conditions += [
        rf"""wkt RLIKE r'projection\["{method}"'""",
        is_close(extract_param("latitude_of_origin", 0), crs.origin_lat),
        is_close(extract_param("central_meridian", 0), crs.origin_lon),
        is_close(extract_param("false_easting", 0), crs.false_easting, 0.01),
        is_close(extract_param("false_northing", 0), crs.false_northing, 0.01),
        is_close(last_unit, crs.unit),
    ]
    return " AND ".join(conditions)
