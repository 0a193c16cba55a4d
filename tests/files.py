"""Helpers for building small input layer files in tests."""

from __future__ import annotations

import json
from collections.abc import Iterable
from pathlib import Path

NAD83_PRJ = """GEOGCS["GCS_North_American_1983",DATUM["D_North_American_1983",
    SPHEROID["GRS_1980",6378137.0,298.257222101]],PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]"""
OHIO_NORTH_PRJ = f"""PROJCS["Ohio_North",{NAD83_PRJ},PROJECTION["Lambert_Conformal_Conic"],
    PARAMETER["False_Easting",1968500.0],PARAMETER["False_Northing",0.0],PARAMETER["Central_Meridian",-82.5],
    PARAMETER["Standard_Parallel_1",40.43333333333333],PARAMETER["Standard_Parallel_2",41.7],
    PARAMETER["Latitude_Of_Origin",39.66666666666666],UNIT["Foot_US",0.3048006096012192]]"""
UTM_17_PRJ = f"""PROJCS["UTM zone 17N",{NAD83_PRJ},PROJECTION["Transverse_Mercator"],
    PARAMETER["latitude_of_origin",0],PARAMETER["central_meridian",-81],PARAMETER["scale_factor",0.9996],
    PARAMETER["false_easting",500000],PARAMETER["false_northing",0],UNIT["metre",1,AUTHORITY["EPSG","9001"]]]"""


def make_feature_line(
    geometry_type: str, coordinates: object, **properties: object
) -> str:
    """Serialize a GeoJSON feature as one line of a .geojsonl file."""
    geometry = {"type": geometry_type, "coordinates": coordinates}
    return json.dumps(
        {"type": "Feature", "properties": properties, "geometry": geometry}
    )


def write_geojson(dataset: Path, **layers: Iterable[str]) -> None:
    """Write one .geojsonl file per layer to the ``dataset`` directory."""
    dataset.mkdir(parents=True, exist_ok=True)
    for layer, lines in layers.items():
        (dataset / f"{layer}.geojsonl").write_text(
            "".join(f"{line}\n" for line in lines)
        )
