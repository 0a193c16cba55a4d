"""Classifiers that predict missing labels: distress from image scores, and housing from footprint shape.

Training and scoring are separate functions, so a saved model can be applied to new data.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.functions.projection import Projection
from curbsight.operators.frames import aggregate, spread
from curbsight.operators.measures import compute_polygon_measures
from curbsight.schemas import SCORE_COLUMNS

_SHAPE_COUNT_FEATURES = {
    "vertices": "size(flatten(flatten(geom)))",
    "polygons": "size(geom)",
    "holes": "size(flatten(geom)) - size(geom)",
}
# Length and width are approximated by the sides of the rectangle with the same area and perimeter.
_SHAPE_SIZE_FEATURES = (
    "area",
    "outline",
    "outline / 4 + sqrt(greatest(outline * outline / 16 - area, 0))",
    "outline / 4 - sqrt(greatest(outline * outline / 16 - area, 0))",
    "coalesce(try_divide(area, outline * outline), 0)",
)


def fit_distress_model(labelled_df: DataFrame) -> PipelineModel:
    """Train a random forest that predicts ``distress_class`` from the four scores."""
    label_indexer = StringIndexer(
        inputCol="distress_class", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(labelled_df)
    forest = _fit_forest(
        _with_score_features(label_indexer.transform(labelled_df)),
        "id",
        len(label_indexer.labels),
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_class", labels=label_indexer.labels
    )
    return PipelineModel([forest, label_decoder])


def predict_distress(screenshots: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_class`` and the model's ``confidence`` in it."""
    scored_df = model.transform(_with_score_features(screenshots))
    confidence = F.array_max(vector_to_array("probability"))
    return scored_df.select(
        *screenshots.columns, "predicted_class", confidence.alias("confidence")
    )


def evaluate_distress_model(predictions: DataFrame) -> DataFrame:
    """Compute accuracy on the test ``split``, and the baseline of always predicting the majority training class."""
    class_counts = aggregate(
        predictions,
        ["distress_class"],
        train="count_if(split = 'train')",
        test="count_if(split = 'test')",
        correct="count_if(split = 'test' AND predicted_class = distress_class)",
    )
    return class_counts.selectExpr(
        "coalesce(sum(test), 0) AS test_rows",
        "try_divide(sum(correct), sum(test)) AS accuracy",
        "try_divide(max_by(test, struct(train, distress_class)), sum(test)) AS baseline_accuracy",
    )


def with_shape_features(buildings: DataFrame, crs: int | Projection) -> DataFrame:
    """Replace ``geom`` with ``measures``, an array of translation- and rotation-invariant footprint features."""
    passthrough_cols = [name for name in buildings.columns if name != "geom"]
    counts_df = buildings.withColumns(
        {name: F.expr(sql) for name, sql in _SHAPE_COUNT_FEATURES.items()}
    )
    measures_df = compute_polygon_measures(
        counts_df, [*passthrough_cols, *_SHAPE_COUNT_FEATURES], crs
    )
    return measures_df.selectExpr(
        *passthrough_cols,
        f"array({', '.join([*_SHAPE_SIZE_FEATURES, *_SHAPE_COUNT_FEATURES])}) AS measures",
    )


def fit_housing_model(labelled_df: DataFrame) -> RandomForestClassificationModel:
    """Train a random forest that predicts ``label`` (1 for residential, 0 otherwise) from ``measures``."""
    return _fit_forest(
        labelled_df.withColumn("features", array_to_vector("measures")),
        "gid",
        classes=2,
    )


def predict_housing(
    measures_df: DataFrame, model: RandomForestClassificationModel
) -> DataFrame:
    """Add ``residential_prob``, the predicted probability that a building is residential."""
    scored_df = model.transform(
        measures_df.withColumn("features", array_to_vector("measures"))
    )
    return scored_df.select(
        *measures_df.columns,
        (1 - vector_to_array("probability")[0]).alias("residential_prob"),
    )


def evaluate_housing_model(predictions: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve on the test ``split``."""
    test_df = predictions.where("split = 'test'")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="residential_prob")
    roc_auc = None if test_df.isEmpty() else evaluator.evaluate(test_df)
    return test_df.select(
        F.count("*").alias("test_rows"), F.lit(roc_auc).cast("double").alias("roc_area")
    )


def _fit_forest(
    examples: DataFrame, key: str, classes: int
) -> RandomForestClassificationModel:
    # The forest samples rows by position, so fix the partitioning and sort order to make training deterministic.
    sorted_df = spread(
        examples.select(key, "label", "features"), key
    ).sortWithinPartitions(key)
    training_df = sorted_df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": max(classes, 2)}}
    )
    forest = RandomForestClassifier(
        numTrees=24, maxDepth=6, maxBins=64, minInstancesPerNode=5, seed=1
    )
    # Copying drops the training summary, which references the session and cannot be serialized to executors.
    return forest.fit(training_df).copy()


def _with_score_features(screenshots: DataFrame) -> DataFrame:
    """Add a ``features`` vector of the four scores and their mean. Missing scores are imputed with the mean."""
    sum_sql = " + ".join(f"coalesce(double({score}), 0)" for score in SCORE_COLUMNS)
    count_sql = " + ".join(f"int({score} IS NOT NULL)" for score in SCORE_COLUMNS)
    mean_sql = f"coalesce(try_divide({sum_sql}, {count_sql}), -1)"
    features_sql = ", ".join(
        [
            mean_sql,
            *(f"coalesce(double({score}), {mean_sql})" for score in SCORE_COLUMNS),
        ]
    )
    return screenshots.withColumn(
        "features", array_to_vector(F.expr(f"array({features_sql})"))
    )
