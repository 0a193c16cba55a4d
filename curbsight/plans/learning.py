"""Jobs that learn labels and parameters from a city's data instead of requiring them to be set manually."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.operators import classifiers
from curbsight.operators.cleaning import BuildingDistances
from curbsight.operators.frames import aggregate
from curbsight.operators.zoning import zones_to_neighborhoods, cluster_into_zones
from curbsight.schemas import SCORE_COLUMNS, require_columns
from curbsight.settings import LOCAL_CRS, RESIDENTIAL_CLASSES
from curbsight.sources.scratch import materialize
from curbsight.sources.tables import TableFolder, read_table, read_tables

# Hold out every fifth address or footprint as the test set for model evaluation.
HOLDOUT_MODULUS = 5


def learn_distress_class(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a classifier on the four scores and manual distress labels, and predict a class for every screenshot.

    The train/test split is by address, so no address leaks into both sets. Publishes the model, and its accuracy
    alongside the majority-class baseline. Returns every screenshot with its ``split``,
    predicted class and the model's ``confidence``.
    """
    screenshots = read_table(spark, data_dir, "screenshots").selectExpr(
        "*", _train_test_split_sql("distress_class", "addr_gid")
    )
    train = screenshots.where("split = 'train'")
    outputs = {}
    if train.isEmpty():
        predictions = screenshots.selectExpr(
            "*", "string(NULL) AS predicted_class", "double(NULL) AS confidence"
        )
    else:
        outputs["distress_model"] = model = classifiers.fit_distress_model(train)
        predictions = materialize(
            classifiers.predict_distress(screenshots, model).drop(*SCORE_COLUMNS)
        )
    TableFolder(spark, out_dir).publish(
        {
            **outputs,
            "distress_model_quality": classifiers.evaluate_distress_model(predictions),
        }
    )
    return predictions.select("id", "split", "predicted_class", "confidence")


def learn_residential_footprints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    allowed: Sequence[str] = RESIDENTIAL_CLASSES,
    crs: int = LOCAL_CRS,
) -> DataFrame:
    """Classify footprints as residential from shape features alone, for buildings that have no use class.

    Publishes the model and its ROC AUC on the test set. Returns every
    footprint with its ``split``, its probability of being residential, and the predicted label.
    """
    buildings = require_columns(
        read_table(spark, data_dir, "buildings"), "buildings", ["use_class"]
    )
    label = F.col("use_class").isin(list(allowed)).cast("double").alias("label")
    labelled = buildings.where("geom IS NOT NULL").select(
        "gid", "geom", F.expr(_train_test_split_sql("use_class", "gid")), label
    )
    featurized = materialize(classifiers.with_shape_features(labelled, crs))
    train = featurized.where("split = 'train'")
    outputs = {}
    if train.isEmpty():
        predictions = featurized.withColumn("residential_prob", F.lit(0.5))
    else:
        outputs["housing_model"] = model = classifiers.fit_housing_model(train)
        predictions = materialize(
            classifiers.predict_housing(featurized, model).drop("measures")
        )
    TableFolder(spark, out_dir).publish(
        {
            **outputs,
            "housing_model_quality": classifiers.evaluate_housing_model(predictions),
        }
    )
    return predictions.selectExpr(
        "gid", "split", "residential_prob", "residential_prob >= 0.5 AS residential"
    )


def learn_snap_tolerance(
    spark: SparkSession, data_dir: str, reach: int = 100, crs: int = LOCAL_CRS
) -> DataFrame:
    """Find the distance threshold that best separates misplaced address points from those of demolished buildings.

    Applies Otsu's method to the log distances to the nearest building, for distances up to ``reach``. Only
    a histogram with one-foot bins is collected to the driver. Returns every address that intersects no
    footprint, with the tolerance and its classification as ``verdict``.
    """
    addresses, buildings = read_tables(spark, data_dir, "addresses", "buildings")
    unmatched = materialize(
        BuildingDistances(buildings, crs, reach)
        .least_gaps(addresses)
        .where("NOT touching")
    )
    binned = unmatched.where("gap IS NOT NULL").selectExpr(
        "gap", "greatest(1, ceil(gap)) AS feet"
    )
    tolerance = _find_otsu_threshold(
        aggregate(binned, ["feet"], count="count(*)", total="sum(log1p(gap))").collect()
    )
    verdict_sql = f"IF(gap <= {tolerance}, 'misplaced', 'demolished') AS verdict"
    return unmatched.selectExpr("gid", f"{tolerance} AS tolerance_ft", verdict_sql)


def learn_crawl_zones(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    addresses_per_zone: int = 500,
    crs: int = LOCAL_CRS,
) -> DataFrame:
    """Cluster addresses into compact crawl zones, for a region that has no neighborhood layer.

    Publishes ``crawl_zones`` with the neighborhoods schema. Returns every address with its zone's
    lowest gid, size and centre in the local CRS.
    """
    addresses = read_table(spark, data_dir, "addresses").select("gid", "geom")
    clustered = materialize(cluster_into_zones(addresses, crs, addresses_per_zone))
    TableFolder(spark, out_dir).publish(
        {"crawl_zones": zones_to_neighborhoods(clustered)}
    )
    return clustered.select("gid", "zone_gid", "zone_size", "centre_x", "centre_y")


def _find_otsu_threshold(histogram: Iterable[tuple[int, int, float]]) -> int:
    """Return the lowest bin upper bound that minimizes within-class variance (Otsu's method).

    Each bin is an (upper bound, count, sum) tuple. Returns 0 if there are fewer than two bins.
    """
    bins = sorted(histogram)
    count = sum(bin_count for _, bin_count, _ in bins)
    total = sum(bin_total for _, _, bin_total in bins)
    split_scores = {}
    count_below = 0
    total_below = 0.0
    for upper_bound, bin_count, bin_total in bins[:-1]:
        count_below = count_below + bin_count
        total_below = total_below + bin_total
        split_scores[upper_bound] = total_below**2 / count_below + (
            total - total_below
        ) ** 2 / (count - count_below)
    return max(split_scores, key=split_scores.get, default=0)


def _train_test_split_sql(label_col: str, key: str) -> str:
    return f"""CASE WHEN {label_col} IS NULL THEN 'unlabelled'
                    WHEN {key} % {HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END AS split"""
