"""Test running jobs from the command line."""

import json
import re
from pathlib import Path

import pytest

from curbsight import cli
from curbsight.functions import projection
from tests.files import OHIO_NORTH_PRJ
from tests.support import grid_point, grid_box, path, rows, values, write_tables


def test_every_job_is_listed_in_help_and_readme(capsys):
    documented_names = set(
        re.findall(r"`(\w+)`", (Path(__file__).parents[1] / "README.md").read_text())
    )
    assert not set(cli.discover_jobs()) - documented_names
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert not set(cli.discover_jobs()) - set(capsys.readouterr().out.split())


def test_updates_table_in_place_and_exports_it(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "town",
        addresses=[
            (1, "1 ELM ST", grid_point(5, 5)),
            (2, "2 ELM ST FLAT 1", grid_point(25, 5)),
        ],
        landuse_raw=[
            (1, "RESIDENTIAL", grid_box(0, 0, 10, 10)),
            (2, "R2", grid_box(20, 0, 30, 10)),
        ],
    )
    (tmp_path / "names.json").write_text(json.dumps({"unit": r" FLAT \d+$"}))
    cli.main(
        [
            "drop_non_residential",
            data_dir,
            "--out-dir",
            data_dir,
            "--allowed",
            '["R1", "R2"]',
        ]
    )
    cli.main(
        [
            "normalize_match_names",
            data_dir,
            "--out-dir",
            data_dir,
            "--names",
            f"@{tmp_path}/names.json",
        ]
    )
    cli.main(["show_table", data_dir, "addresses", "--result", f"{tmp_path}/export"])
    assert rows(spark.read.parquet(f"{tmp_path}/export"), "gid", "match_name") == [
        (2, "ELM ST")
    ]
    cli.main(["list_tables", data_dir])
    assert "versions/000000002" in capsys.readouterr().out


def test_prj_option_registers_custom_crs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(projection, "_SYSTEMS", dict(projection._SYSTEMS))
    data_dir = write_tables(tmp_path, streets=[(1, "ELM ST", [path((0, 0), (0, 0))])])
    (tmp_path / "streets.prj").write_text(OHIO_NORTH_PRJ)
    options = [
        "--crs",
        "99999",
        "--prj",
        f"99999={data_dir}/streets.prj",
        "--result",
        f"{data_dir}/result",
    ]
    cli.main(["street_piece_measures", data_dir, *options])
    assert values(spark.read.parquet(f"{data_dir}/result"), "mid_x") == [
        pytest.approx(2174335.223, abs=1e-3)
    ]


def test_invalid_settings_exit_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "prepare_cities_from_files",
                "in",
                "--out-dir",
                "out",
                "--settings",
                '{"a": {"spacing": -1}}',
            ]
        )
    assert "spacing must be positive" in capsys.readouterr().err
