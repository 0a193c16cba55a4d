"""Tests that compare approximate results and model predictions with exact values and held-out labels."""

import math
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel

from curbsight.operators.classifiers import (
    predict_distress,
    predict_housing,
    with_shape_features,
)
from curbsight.operators.conventions import infer_name_rules
from curbsight.operators.spatial_join import spatial_join
from curbsight.operators.zoning import cluster_into_zones
from curbsight.plans import learning, nearest, onboarding
from curbsight.plans import geometry_sql as sql
from curbsight.sources.tables import TableFolder, read_table
from tests.support import grid_point, make_df, rows, query_duckdb, values, write_tables


def alter_held_out_labels(data_dir, table_name, label_col, key_col):
    """Return ``{table_name: table}`` with the label replaced on every labeled held-out row."""
    original = pq.read_table(f"{data_dir}/{table_name}.parquet")
    altered_labels = [
        "changed" if label is not None and key is not None and key % 5 == 0 else label
        for label, key in zip(
            original[label_col].to_pylist(), original[key_col].to_pylist()
        )
    ]
    return {
        table_name: original.set_column(
            original.schema.get_field_index(label_col),
            label_col,
            pa.array(altered_labels),
        )
    }


def assert_compact_zones(zoned_df, data_dir, target_zone_size):
    positions = query_duckdb(
        data_dir, f"SELECT gid, px, py FROM {sql.with_projected_xy('addresses')}"
    ).to_pandas()
    addresses = positions.merge(zoned_df.drop("geom").toPandas(), validate="one_to_one")
    zones = addresses.groupby("zone_gid")
    assert len(addresses) == len(positions)
    assert len(zones) == math.ceil(len(addresses) / target_zone_size)
    assert (addresses.zone_gid == zones.gid.transform("min")).all()
    assert (addresses.zone_size == zones.gid.transform("size")).all()
    assert np.allclose(
        addresses[["centre_x", "centre_y"]],
        zones[["px", "py"]].transform("mean"),
        rtol=0,
        atol=1e-6,
    )
    centroids = zones[["px", "py"]].mean()
    distances = np.linalg.norm(
        addresses[["px", "py"]].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        np.mean(centroids.index[distances.argmin(axis=1)] == addresses.zone_gid) >= 0.95
    )


def test_approx_nearest_point_is_within_error_bound(spark, small_sample):
    exact = dict(
        rows(
            query_duckdb(
                small_sample,
                f"SELECT addr_gid, dist FROM {sql.nearest('addresses', 'request_points')}",
            )
        )
    )
    approx = rows(nearest.approx_nearest_point(spark, small_sample), "addr_gid", "dist")
    assert [gid for gid, _ in approx] == sorted(exact)
    assert all(
        exact[gid] - 1e-6 <= dist <= 1.1 * exact[gid] + 10 for gid, dist in approx
    )


def test_distress_model_beats_baseline_without_label_leakage(
    spark, medium_sample, tmp_path
):
    store = TableFolder(spark, tmp_path / "out")
    predictions_df = learning.learn_distress_class(spark, medium_sample, store.path)
    screenshots_df = read_table(spark, medium_sample, "screenshots")
    labeled = predictions_df.join(screenshots_df, "id").toPandas()
    majority_class = labeled[labeled.split == "train"].distress_class.mode()[0]
    test_set = labeled[labeled.split == "test"]
    accuracy, baseline = (
        np.mean(test_set.distress_class == y_pred)
        for y_pred in (test_set.predicted_class, majority_class)
    )
    assert accuracy >= baseline + 0.15
    assert rows(store.read("distress_model_quality")) == [
        pytest.approx((len(test_set), accuracy, baseline))
    ]

    reloaded_df = predict_distress(
        screenshots_df, PipelineModel.load(store.location("distress_model"))
    )
    altered_tables = alter_held_out_labels(
        medium_sample, "screenshots", "distress_class", "addr_gid"
    )
    retrained_df = learning.learn_distress_class(
        spark, write_tables(tmp_path / "changed", **altered_tables)
    )
    for actual_df in (reloaded_df, retrained_df):
        assert rows(actual_df, "id", "predicted_class") == rows(
            predictions_df, "id", "predicted_class"
        )


@pytest.mark.parametrize(
    ("label", "expected"), [("minor", ("minor", 1.0)), (None, (None, None))]
)
def test_distress_model_handles_one_or_zero_training_classes(
    spark, tmp_path, label, expected
):
    screenshots = [
        (1, 1, "p", label, Decimal("0.5")),
        (2, 5, "p", "severe"),
        (3, None, None, None),
    ]
    predictions_df = learning.learn_distress_class(
        spark, write_tables(tmp_path, screenshots=screenshots)
    )
    assert rows(predictions_df, "predicted_class", "confidence") == [expected] * 3


def test_housing_model_classifies_footprints_without_label_leakage(
    spark, medium_sample, tmp_path
):
    store = TableFolder(spark, tmp_path / "out")
    predictions_df = learning.learn_residential_footprints(
        spark, medium_sample, store.path
    )
    model = RandomForestClassificationModel.load(store.location("housing_model"))
    features_df = with_shape_features(
        read_table(spark, medium_sample, "buildings").dropna(subset="geom"), 3734
    )
    assert rows(predict_housing(features_df, model), "gid", "residential_prob") == rows(
        predictions_df, "gid", "residential_prob"
    )

    is_residential = dict(
        rows(
            query_duckdb(
                medium_sample,
                f"SELECT gid, use_class IN {sql.RESIDENTIAL} FROM buildings",
            )
        )
    )
    test_scores = rows(
        predictions_df.where("split = 'test'"), "gid", "residential_prob"
    )
    positives, negatives = (
        np.array([score for gid, score in test_scores if is_residential[gid] == label])
        for label in (True, False)
    )
    assert (1 + np.sign(positives[:, None] - negatives).mean()) / 2 >= 0.8

    altered_dir = write_tables(
        tmp_path,
        **alter_held_out_labels(medium_sample, "buildings", "use_class", "gid"),
    )
    assert rows(learning.learn_residential_footprints(spark, altered_dir)) == rows(
        predictions_df
    )


def test_crawl_zones_are_compact_and_boundaries_cover_their_addresses(
    spark, medium_sample, tmp_path
):
    zoned_df = learning.learn_crawl_zones(spark, medium_sample, str(tmp_path))
    assert_compact_zones(zoned_df, medium_sample, 500)
    boundaries_df = TableFolder(spark, tmp_path).read("crawl_zones")
    covered_df = spatial_join(
        read_table(spark, medium_sample, "addresses"), boundaries_df
    )
    assert set(rows(zoned_df, "gid", "zone_gid")) <= set(
        rows(covered_df, "gid", "other_gid")
    )


def test_zones_stay_compact_across_block_boundaries(spark, small_sample):
    points_df = read_table(spark, small_sample, "addresses").select("gid", "geom")
    assert_compact_zones(
        cluster_into_zones(points_df, 3734, 20, zones_per_block=5), small_sample, 20
    )


def test_infers_city_specific_name_rules(spark, tmp_path):
    street_names = ["ELM ST", "OAK AVE", "ASH RD"]
    address_texts = [
        f"{house_no} {name}{unit}"
        for house_no in (1, 2)
        for name in street_names
        for unit in ("", " FLAT 3", " /B")
    ]
    streets = [
        *street_names,
        *(f"NORTH {name}" for name in street_names[:2]),
        "NEW MARKET ST",
        "ROUTE 66",
    ]
    data_dir = write_tables(
        tmp_path,
        addresses=[
            (gid, text, grid_point(0, 0))
            for gid, text in enumerate([*address_texts, "9 ROUTE 66"])
        ],
        streets=enumerate(streets),
    )
    rules = infer_name_rules(onboarding.infer_name_rules(spark, data_dir))
    unseen_df = make_df(
        spark,
        "text string",
        zip(["5 NORTH FIR LN FLAT 12", "5 FIR LN /A", "5 NEW MARKET ST", "5 ROUTE 66"]),
    )
    normalized_df = unseen_df.select(rules.match_name("text").alias("name"))
    assert values(normalized_df, "name") == [
        "FIR LN",
        "FIR LN",
        "NEW MARKET ST",
        "ROUTE 66",
    ]


def test_infers_rare_designators_and_bare_units_alongside_common_designator(
    spark, tmp_path
):
    street_names = ["ELM ST", "OAK AVE", "ROUTE 66"]
    units = [" UNIT A", " UNIT 204"] * 300 + [" FLAT 3", " A", " 12", ""]
    address_texts = [f"1 {name}{unit}" for name in street_names for unit in units]
    data_dir = write_tables(
        tmp_path,
        addresses=[(*row, grid_point(0, 0)) for row in enumerate(address_texts)],
        streets=enumerate(street_names),
    )
    evidence_df = onboarding.infer_name_rules(spark, data_dir)
    assert rows(evidence_df.where("accepted"), "rule", "token") == [
        ("doubtful", "<number>"),
        ("doubtful", "A"),
        ("unit", "FLAT"),
        ("unit", "UNIT"),
    ]
    numbered_route_df = make_df(spark, "text string", [("5 ROUTE 66",)])
    assert rows(
        numbered_route_df.select(infer_name_rules(evidence_df).match_name("text"))
    ) == [("ROUTE 66",)]


def test_detects_bare_units_in_sample_data(spark, medium_sample):
    bare_units_df = onboarding.infer_name_rules(spark, medium_sample).where(
        "accepted AND rule = 'doubtful'"
    )
    assert set(values(bare_units_df, "token")) >= {"A", "B", "C", "<number>"}
