"""Tests for partition layout and partition pruning in multi-city tables."""

import re
from pathlib import Path

from curbsight.plans.city import prepare_cities_from_files
from curbsight.sources import subfolders
from curbsight.sources.changes import TableChange
from curbsight.sources.tables import TableFolder, city_partition_path
from tests.files import make_feature_line, write_geojson
from tests.support import grid_box, make_df, rows, written_plans

CITY_NAMES = [
    "plain",
    "two words",
    "50%",
    "a:b=c",
    "[x]{y}*",
    "Zürich",
    "007",
    "it's #1?",
]
SCHEMA = "gid bigint, tags map<string,string>, geom array<array<array<struct<x: double, y: double>>>>, dataset string"


def publish(spark, output_dir):
    records = [
        (n, [("use", None)], grid_box(0, 0, n, n), CITY_NAMES[n % len(CITY_NAMES)])
        for n in range(1, 41)
    ]
    df = make_df(spark, SCHEMA, records)
    store = TableFolder(spark, output_dir)
    store.publish(
        {
            "streets": TableChange(
                df, replaces=df.select("dataset").distinct(), partition_by=["dataset"]
            )
        }
    )
    return store


def test_direct_partition_write_matches_spark_writer(spark, tmp_path, monkeypatch):
    def list_partitions(store):
        return {
            path.parent.name
            for path in Path(store.location("streets").removeprefix("file:")).glob(
                "*/part-*"
            )
        }

    baseline = publish(spark, tmp_path / "usual")
    monkeypatch.setattr(subfolders, "MANY_SUBFOLDERS", len(CITY_NAMES))
    with written_plans(spark) as plans:
        direct = publish(spark, tmp_path / "the direct way")
    assert (
        not plans
        and list_partitions(direct) == list_partitions(baseline)
        and len(list_partitions(direct)) == len(CITY_NAMES)
    )
    assert (
        rows(direct.read("streets")) == rows(baseline.read("streets"))
        and direct.highest_key("streets") == 40
    )

    empty_df = direct.read("streets").where("false")
    direct.publish(
        {
            "streets": TableChange(
                empty_df,
                baseline.read("streets").select("dataset"),
                partition_by=["dataset"],
            )
        }
    )
    assert direct.read("streets").isEmpty() and direct.highest_key("streets") == 40


def test_reading_one_city_lists_only_its_partition(spark, tmp_path):
    store = publish(spark, tmp_path)
    all_files = store.read("streets").inputFiles()
    for name in CITY_NAMES:
        city_df = TableFolder(spark, city_partition_path(store.path, name)).read(
            "streets"
        )
        assert city_df.count() == 5 and len(
            {file.rsplit("/", 1)[0] for file in city_df.inputFiles()}
        ) == 1 < len(all_files)


def test_pairing_scans_cleaned_addresses_once_per_city(spark, tmp_path):
    write_geojson(
        tmp_path / "town",
        buildings=[make_feature_line("MultiPolygon", grid_box(0, 0, 9, 9))],
    )
    with written_plans(spark) as plans:
        assert prepare_cities_from_files(spark, str(tmp_path)).isEmpty()
    assert len(re.findall(r"\.clean\.[\w.]+/addresses\]", "".join(plans))) == 1
