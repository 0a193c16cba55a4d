"""Slow, simple reference reader for source files that shares no code or series expansions with the library."""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

AXIS = 6378137
ECCENTRICITY = (1 - (1 - 1 / 298.257222101) ** 2) ** 0.5
# Per SRID: latitude of origin and standard parallels, central meridian, false easting, and metres per unit.
LAMBERT_CONIC_PARAMS = {
    3734: ([39 + 40 / 60, 41.7, 40 + 26 / 60], -82.5, 1968500, 1200 / 3937),
    2270: ([41 + 40 / 60, 44, 42 + 20 / 60], -120.5, 4921259.843, 0.3048),
}
KNOWN_SRIDS = (4326, 3734, 2270, 3747)
LABEL_FIELDS = {
    "addresses": [
        ("addr_num", "HOUSE_NO"),
        ("str_name", "STREET"),
        ("str_suffix", "ST_TYPE"),
    ],
    "streets": [("st_name", "FULLNAME")],
    "buildings": [()],
    "neighborhoods": [("hood_name", "NAME")],
    "landuse": [("use_class", "LANDUSE")],
}


@dataclass
class Feature:
    """A shapefile record or GeoJSONL line. ``parts`` uses MultiPolygon nesting for all geometry types, with vertices as lists."""

    file: dict
    record_no: int
    outcome: str
    attributes: dict = field(default_factory=dict)
    kind: str | None = None
    parts: list = field(default_factory=list)

    @property
    def source(self) -> tuple[str, int]:
        return self.file["file_path"], self.record_no

    @property
    def vertices(self) -> list[list[float]]:
        return [vertex for paths in self.parts for path in paths for vertex in path]

    @property
    def pieces(self) -> int:
        return len(self.parts[0] if self.kind == "lines" else self.parts)

    @property
    def geom(self):
        coordinates = [
            [[tuple(vertex[:2]) for vertex in path] for path in paths]
            for paths in self.parts
        ]
        return {
            "point": coordinates[0][0][0],
            "lines": coordinates[0],
            "polygons": coordinates,
        }[self.kind]

    @property
    def label(self) -> str | None:
        label_parts = [
            next(
                (
                    str(self.attributes[name])
                    for name in aliases
                    if self.attributes.get(name) is not None
                ),
                None,
            )
            for aliases in LABEL_FIELDS[self.file["layer"]]
        ]
        return (
            " ".join(value or "" for value in label_parts)
            if len(label_parts) > 1
            else label_parts[0]
        )


def read_features(data_dir: str) -> list[Feature]:
    """Read all features from the ``layer_files`` table in source order, reprojected to longitude and latitude."""
    files = (
        pq.read_table(Path(data_dir) / "layer_files.parquet")
        .sort_by("file_path")
        .to_pylist()
    )
    bytes_by_path, features = {
        file["file_path"]: file["file_bytes"] for file in files
    }, []
    for file in files:
        stem, extension = file["file_path"].rsplit(".", 1)
        if extension == "geojsonl":
            features += _read_geojson_features(file)
        elif extension == "shp" and file["srid"] in KNOWN_SRIDS:
            features += _read_shapefile_features(
                file,
                *(
                    bytes_by_path.get(f"{stem}.{suffix}", b"")
                    for suffix in ("shp", "shx", "dbf")
                ),
            )
    for srid in KNOWN_SRIDS[1:]:
        vertices = [
            vertex
            for feature in features
            if feature.file["srid"] == srid
            for vertex in feature.vertices
        ]
        x, y = (
            np.array([vertex[axis] for vertex in vertices], float) for axis in (0, 1)
        )
        for vertex, *lon_lat in zip(vertices, *_unproject(x, y, srid)):
            vertex[:2] = lon_lat
    return features


def _read_geojson_features(file: dict) -> Iterator[Feature]:
    converters = {
        "Point": ("point", lambda position: [[[position]]]),
        "LineString": ("lines", lambda line: [[line]]),
        "MultiLineString": ("lines", lambda lines: [lines]),
        "Polygon": ("polygons", lambda rings: [rings]),
        "MultiPolygon": ("polygons", lambda polygons: polygons),
    }
    for line_no, line in enumerate(file["file_bytes"].split(b"\n"), 1):
        if not line.strip():
            continue
        try:
            parsed = json.loads(line)
        except ValueError:
            parsed = None
        if file["srid"] not in KNOWN_SRIDS:
            yield Feature(file, line_no, "bad_srid")
        elif not isinstance(parsed, dict):
            yield Feature(file, line_no, "bad_json")
        elif (geometry := parsed.get("geometry")) is None:
            yield Feature(file, line_no, "no_geometry", parsed.get("properties") or {})
        elif geometry["type"] not in converters or not geometry["coordinates"]:
            yield Feature(file, line_no, "bad_geometry")
        else:
            kind, to_parts = converters[geometry["type"]]
            yield Feature(
                file,
                line_no,
                "loaded",
                parsed.get("properties") or {},
                kind,
                to_parts(geometry["coordinates"]),
            )


def _read_shapefile_features(
    file: dict, shp: bytes, shx: bytes, dbf: bytes
) -> Iterator[Feature]:
    if len(dbf) < 32 or any(
        len(data) < max(100, 2 * int.from_bytes(data[24:28])) for data in (shp, shx)
    ):
        return
    num_records, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    if len(dbf) < header_size + num_records * record_size:
        return
    field_sizes = {
        dbf[start : start + 11].rstrip(b"\0").decode(): dbf[start + 16]
        for start in range(32, header_size - 1, 32)
    }
    record_format = "c" + "".join(f"{size}s" for size in field_sizes.values())
    offset = 100
    for record_no in range(1, num_records + 1):
        content_size = 2 * int.from_bytes(shp[offset + 4 : offset + 8])
        content = shp[offset + 8 : offset + 8 + content_size]
        offset = offset + 8 + content_size
        deletion_flag, *raw_values = struct.unpack_from(
            record_format, dbf, header_size + (record_no - 1) * record_size
        )
        if deletion_flag != b"*":
            attributes = {
                name: value.decode().strip(" ") or None
                for name, value in zip(field_sizes, raw_values)
            }
            kind, parts = _parse_shape(content)
            yield Feature(
                file,
                record_no,
                "loaded" if kind else "no_geometry",
                attributes,
                kind,
                parts,
            )


def _parse_shape(content: bytes) -> tuple[str | None, list]:
    if content[0] == 0:
        return None, []
    if content[0] == 1:
        return "point", [[[list(struct.unpack_from("<2d", content, 4))]]]
    num_parts, num_points = struct.unpack_from("<2i", content, 36)
    part_offsets = [*struct.unpack_from(f"<{num_parts}i", content, 44), num_points]
    points = [
        list(point)
        for point in struct.iter_unpack("<2d", content[44 + 4 * num_parts :])
    ]
    paths = [points[start:stop] for start, stop in zip(part_offsets, part_offsets[1:])]
    if content[0] == 3:
        return "lines", [paths]
    polygons = []
    for ring in paths:
        if (
            sum(
                (b[0] - a[0]) * (b[1] + a[1] - 2 * ring[0][1])
                for a, b in zip(ring, ring[1:])
            )
            > 0
        ):
            polygons.append([])
        polygons[-1].append(ring)
    return "polygons", polygons


def _unproject(
    x: np.ndarray, y: np.ndarray, srid: int
) -> tuple[list[float], list[float]]:
    lon, isometric_lat = (
        _inverse_lambert_conic(x, y, *LAMBERT_CONIC_PARAMS[srid])
        if srid in LAMBERT_CONIC_PARAMS
        else _inverse_utm_17(x, y)
    )
    lat = np.zeros_like(y)
    for _ in range(12):
        lat = np.arcsin(
            np.tanh(
                isometric_lat + ECCENTRICITY * np.arctanh(ECCENTRICITY * np.sin(lat))
            )
        )
    return lon.tolist(), np.degrees(lat).tolist()


def _isometric_latitude(lat: np.ndarray) -> np.ndarray:
    return np.arctanh(np.sin(lat)) - ECCENTRICITY * np.arctanh(
        ECCENTRICITY * np.sin(lat)
    )


def _inverse_lambert_conic(
    x, y, latitudes, central_meridian, false_easting, metres_per_unit
):
    lat = np.radians(latitudes)
    parallel_radius = np.cos(lat) / np.sqrt(1 - (ECCENTRICITY * np.sin(lat)) ** 2)
    isometric_lat = _isometric_latitude(lat)
    n = np.log(parallel_radius[1] / parallel_radius[2]) / (
        isometric_lat[2] - isometric_lat[1]
    )
    scale = (
        AXIS / metres_per_unit * parallel_radius[1] / n * np.exp(n * isometric_lat[1])
    )
    log_polar = (
        np.log(
            (scale * np.exp(-n * isometric_lat[0]) - y + 1j * (x - false_easting))
            / scale
        )
        / n
    )
    return central_meridian + np.degrees(log_polar.imag), -log_polar.real


def _inverse_utm_17(x, y):
    """Transverse Mercator is the length of the meridian, continued to complex latitudes."""
    arc, (nodes, weights) = (
        y + 1j * (x - 500_000)
    ) / 0.9996 / AXIS, np.polynomial.legendre.leggauss(12)
    lat = arc
    for _ in range(12):
        sin_nodes = np.sin(lat[:, None] * (nodes + 1) / 2)
        lat = (
            lat
            + arc
            - (1 - ECCENTRICITY**2)
            * lat
            / 2
            * ((1 - (ECCENTRICITY * sin_nodes) ** 2) ** -1.5 @ weights)
        )
    return (
        -81 + np.degrees(_isometric_latitude(lat).imag),
        _isometric_latitude(lat).real,
    )
