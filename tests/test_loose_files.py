"""Tests that raw input files are listed and inspected only once, regardless of how many steps use them."""

from curbsight.plans import ingest
from curbsight.sources.tables import TableFolder
from tests.support import rows, written_plans


def write_corrupt_shapefile(input_dir):
    """Write an intentionally corrupt shapefile and return the input directory path."""
    (input_dir / "town").mkdir(parents=True)
    for extension in ("shp", "prj"):
        (input_dir / f"town/streets.{extension}").write_text("nonsense")
    return str(input_dir)


def test_import_by_prj_scans_directory_once(spark, tmp_path):
    with written_plans(spark) as plans:
        report_df = ingest.import_by_prj(spark, write_corrupt_shapefile(tmp_path))
    assert rows(report_df, "file_path", "outcome") == [("town/streets.shp", "bad_prj")]
    assert sum("binaryFile" in plan for plan in plans) == 1


def test_import_declared_zones_scans_directory_once(spark, tmp_path):
    store = TableFolder(spark, tmp_path / "out")
    with written_plans(spark) as plans:
        ingest.import_declared_zones(
            spark, write_corrupt_shapefile(tmp_path / "in"), store.path
        )
    assert rows(store.read("declared_systems"), "file_path", "fault") == [
        ("town/streets.shp", "unreadable_prj")
    ]
    assert sum("binaryFile" in plan for plan in plans) == 1
