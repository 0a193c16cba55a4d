"""Test atomic table publishing, scratch storage, spatial clustering and referential integrity."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from curbsight.operators.integrity import cascade_update
from curbsight.plans import maintenance
from curbsight.schemas import PAIRS_TABLE, SchemaError, conform_to_schema
from curbsight.sources.changes import TableChange
from curbsight.sources.clustered import BoundingBox, cluster_by_location, filter_by_bbox
from curbsight.sources.scratch import materialize, scratch_scope
from curbsight.sources.tables import TableFolder, input_token, read_table
from tests.support import (
    make_arrow_table,
    grid_point,
    make_df,
    path,
    rows,
    spark_settings,
    values,
    write_tables,
)

HOME_COUNTS_SCHEMA = "city string, homes bigint"


@pytest.fixture
def linked(spark, tmp_path):
    """Write related tables in which some foreign keys reference missing rows."""
    return write_tables(
        tmp_path,
        streets=[
            (10, "ELM ST", [path((0, 0), (9, 0))]),
            (20, None, [path((0, 0), (0, 9))]),
        ],
        pano_metadata=[
            ("a", None, grid_point(0, 0), None, False),
            ("A", None, grid_point(0, 0), None, None),
        ],
        request_points=[
            (5, 10, "a", grid_point(0, 0)),
            (6, 20, "A", grid_point(0, 1)),
            (7, 1, "gone", grid_point(0, 2)),
        ],
        addresses=[
            (30, "0 ELM ST", grid_point(1, 1)),
            (40, "4 ELM ST", grid_point(2, 2)),
        ],
        addr_req_point_join=[(5, 30), (6, 40), (6, 40), (7, 40), (1, 40), (5, 2)],
        screenshots=[(1, 30, "a"), (2, 2, None), (3, 40, "A")],
    )


def test_failed_publish_leaves_tables_unchanged(spark, tmp_path):
    store = TableFolder(spark, tmp_path)
    store.publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(PySparkException):
        store.publish(
            {
                "a": spark.range(5),
                "b": spark.range(1).selectExpr("bigint(raise_error('stop')) AS id"),
            }
        )
    assert [store.read(name).count() for name in store.names()] == [1, 1]


def test_table_changes_replace_by_key_append_or_overwrite(spark, tmp_path):
    store = TableFolder(spark, tmp_path / "with space")

    def publish_and_read(records, **change_options):
        store.publish(
            {
                "stock": TableChange(
                    make_df(spark, HOME_COUNTS_SCHEMA, records),
                    partition_by=["city"],
                    **change_options,
                )
            }
        )
        return rows(TableFolder(spark, store.path).read("stock"), "city", "homes")

    assert publish_and_read([]) == []
    publish_and_read([("007", 1), ("b", 2), (None, 3)], append=True)
    assert publish_and_read(
        [("b", 9)], replaces=make_df(spark, "city string", [("b",), (None,)])
    ) == [("007", 1), ("b", 9)]
    assert publish_and_read([("b", 10)], append=True) == [
        ("007", 1),
        ("b", 9),
        ("b", 10),
    ]
    assert publish_and_read([("c", 1)]) == [("c", 1)]


def test_input_token_changes_with_inputs_and_parameters(spark, tmp_path):
    def compute_token(addresses, *parameters):
        data_dir = tmp_path / "with space"
        if addresses is not None:
            write_tables(data_dir, addresses=addresses)
        return input_token([read_table(spark, data_dir, "addresses")], *parameters)

    initial_token = compute_token([], 30)
    assert compute_token(None, 30) == initial_token
    assert compute_token(None, 31) != initial_token
    assert compute_token([(1, "1 ELM ST", grid_point(0, 0))], 30) != initial_token


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scratch_file.exists()
    assert outer_scope_df.count() == 3


def test_schemas_are_validated_and_conformed(spark, tmp_path):
    with pytest.raises(SchemaError, match="geom is string"):
        read_table(
            spark,
            write_tables(
                tmp_path, buildings=make_arrow_table("gid bigint, geom string", [])
            ),
            "buildings",
        )
    raw_df = make_df(spark, "OBJECTID int, NAME string", [(1, "Centre")])
    assert rows(
        conform_to_schema(
            raw_df, "neighborhoods", {"gid": "OBJECTID", "hood_name": "NAME"}
        )
    ) == [(1, "Centre", None, None)]
    with pytest.raises(SchemaError, match="hood_name"):
        conform_to_schema(raw_df, "neighborhoods", {"gid": "OBJECTID"})


def test_spatial_clustering_lets_bbox_filter_skip_most_files(spark, tmp_path):
    geom_expr = "named_struct('x', id % 100 / 1000, 'y', id DIV 100 / 1000) AS geom"
    points_df = spark.range(10_000).selectExpr("xxhash64(id) AS gid", geom_expr)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        stored_df = TableFolder(spark, tmp_path).replace(
            "points", cluster_by_location(points_df)
        )
    filtered_df = filter_by_bbox(stored_df, BoundingBox(0.0, 0.0, 0.004, 0.004))
    assert filtered_df.count() == 25
    assert (
        "PushedFilters: [IsNotNull(min_x)"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    file_pdfs = [
        pq.read_table(urlparse(uri).path).to_pandas() for uri in stored_df.inputFiles()
    ]
    assert (
        sum(pdf.min_x.min() <= 0.004 and pdf.min_y.min() <= 0.004 for pdf in file_pdfs)
        <= len(file_pdfs) / 2
    )


def test_audit_reports_duplicate_and_null_keys(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, neighborhoods=[(1, "A"), (1, "A"), (1, "B"), (None, None)]
    )
    violations_df = maintenance.audit_constraints(spark, data_dir, data_dir).where(
        "violations > 0"
    )
    assert rows(violations_df, "rule", "violations") == [
        ("not_null", 1),
        ("primary_key", 3),
        ("unique", 2),
    ]
    assert '{"gid":1,"hood_name":"B"}' in values(
        TableFolder(spark, data_dir).read("offending_rows"), "row"
    )


def test_street_delete_cascades_to_request_points_and_pairs(spark, linked):
    deleted_df = maintenance.cascade_delete_streets(
        spark, linked, linked, make_df(spark, "gid bigint", [(20,), (1,)])
    )
    assert rows(deleted_df) == [
        (PAIRS_TABLE, 6, 40),
        (PAIRS_TABLE, 6, 40),
        ("request_points", 6, None),
        ("streets", 20, None),
    ]
    assert values(read_table(spark, linked, "request_points")) == [5, 7]
    assert maintenance.cascade_delete_streets(spark, linked, linked).isEmpty()


def test_cascade_update_preserves_unmapped_keys(spark, linked):
    tables = {
        name: read_table(spark, linked, name)
        for name in ("pano_metadata", "screenshots")
    }
    updated_tables = cascade_update(
        tables,
        {
            "pano_metadata": make_df(
                spark, "old_key string, new_key string", [("a", "b")]
            )
        },
    )
    assert rows(updated_tables["screenshots"], "id", "pano_id") == [
        (1, "b"),
        (2, None),
        (3, "A"),
    ]
