"""Tests that per-file overhead stays low when a delivery contains many small datasets."""

import struct

import pyarrow as pa

from curbsight.sources import subfolders
from curbsight.sources.delivery import Delivery
from curbsight.sources.shapefile_records import SET_COLUMNS, decode_slices
from tests.support import rows, written_plans

GEOGRAPHIC_PRJ = 'GEOGCS["A",DATUM["B",SPHEROID["C",6378137.0,298.257222101]],UNIT["Degree",0.0174532925199433]]'


def test_task_file_listing_matches_spark_readers(spark, tmp_path, monkeypatch):
    # The file contents are synthetic and deliberately corrupt.
    stems = [
        "a/streets",
        "b c+%41/deep/streets",
        "_k=v/streets",
        "_hidden/streets",
        "a/.streets",
        "a/_streets",
        "top",
    ]
    contents = {
        f"{stem}.{extension}": "nonsense"
        for stem in stems
        for extension in ("shp", "dbf", "prj", "txt")
    }
    contents |= {
        "a/streets.prj": GEOGRAPHIC_PRJ,
        "a/streets.shx": "",
        "top.prj": "",
        "a/buildings.geojsonl": "{}",
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    reader_delivery = Delivery(spark, str(tmp_path))
    monkeypatch.setattr(subfolders, "MANY_SUBFOLDERS", 2)
    with written_plans(spark) as plans:
        task_delivery = Delivery(spark, str(tmp_path))
    assert not any("binaryFile" in plan for plan in plans)
    assert (
        rows(task_delivery.files.drop("uri")) == rows(reader_delivery.files.drop("uri"))
        and task_delivery.files.count() == 9
    )
    assert rows(task_delivery.shapefile_systems()) == rows(
        reader_delivery.shapefile_systems()
    )


def test_small_shapefiles_decode_into_one_batch_without_mixing_records():
    def make_point_slice(name, x, count=1):
        shp = struct.pack(">II", 1, 10) + struct.pack("<idd", 1, x, 0)
        shx = struct.pack(">II", 50, 10) * count
        return dict.fromkeys(SET_COLUMNS, name) | {
            "first": 0,
            "start": 100,
            "shp": shp,
            "shx": shx,
            "dbf": b"",
        }

    slices = pa.RecordBatch.from_pylist(
        [
            make_point_slice("a", 1),
            make_point_slice("b", 2),
            make_point_slice("empty", 3, count=0),
        ]
    )
    (batch,) = decode_slices(iter([slices]))
    actual = [
        (row["file_path"], row["record_no"], row["parts"][0][0][0]["x"])
        for row in batch.to_pylist()
    ]
    assert actual == [("a", 1, 1.0), ("b", 1, 2.0)]
