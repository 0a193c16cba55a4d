"""Save and load trained models, so that later batches can be scored by the same model without retraining.

A model is stored as a folder on any file system Spark can access. Its parameters are bounded in size and are
serialized as plain NumPy arrays, so loading a model never executes stored code. A language model's word counts
grow with the corpus, so they are stored as a table.
"""

from __future__ import annotations

from dataclasses import asdict, fields
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyarrow import feather
from pyspark.sql import SparkSession

from curbsight.llm.crf import SpanTagger
from curbsight.llm.gru import GruNetwork, NetworkSettings
from curbsight.llm.language_model import LanguageModel
from curbsight.llm.quality import QualityModel
from curbsight.llm.url_filter import UrlModel

TextModel = LanguageModel | QualityModel | SpanTagger | UrlModel


def save_model(spark: SparkSession, model: TextModel, folder: str) -> None:
    """Save a model to ``folder``, which must not already contain one. A partially written model cannot be loaded."""
    match model:
        case QualityModel():
            kind, arrays = "quality", model._asdict()
        case UrlModel():
            kind, arrays = "url", {"weights": model.weights}
        case SpanTagger():
            kind = "tagger"
            arrays = {
                name: getattr(model, name)
                for name in ("kinds", "cues", "emission", "transition")
            }
        case LanguageModel():
            model.counts.write.parquet(f"{folder}/counts")
            kind = "language"
            arrays = _language_model_to_arrays(model)
        case _:
            raise TypeError(f"a {type(model).__name__} is not a text model")
    buffer = BytesIO()
    np.savez(buffer, **arrays)
    params_table = pa.table({"kind": [kind], "arrays": [buffer.getvalue()]})
    spark.createDataFrame(params_table).write.parquet(f"{folder}/parameters")


def load_model(spark: SparkSession, folder: str) -> TextModel:
    """Load a model written by :func:`save_model`. It produces the same results as the original."""
    kind, npz_bytes = spark.read.parquet(f"{folder}/parameters").first()
    arrays = np.load(BytesIO(npz_bytes), allow_pickle=False)
    match kind:
        case "quality":
            return QualityModel(**arrays)
        case "url":
            return UrlModel(arrays["weights"].tolist())
        case "tagger":
            tagger = SpanTagger(arrays["kinds"].tolist(), arrays["cues"])
            tagger.emission, tagger.transition = (
                arrays["emission"],
                arrays["transition"],
            )
            return tagger
        case "language":
            settings = NetworkSettings(
                **{
                    field.name: arrays[field.name].item()
                    for field in fields(NetworkSettings)
                }
            )
            return LanguageModel(
                counts=spark.read.parquet(f"{folder}/counts"),
                frequent=feather.read_table(
                    BytesIO(arrays["frequent"])
                ).combine_chunks(),
                unit_mass=arrays["unit_mass"],
                network=GruNetwork(settings, arrays["weights"]),
                train_tokens=arrays["train_tokens"].item(),
                distinct_tokens=arrays["distinct_tokens"].item(),
            )
        case _:
            raise ValueError(f"{folder} holds a model of the unknown kind {kind!r}")


def _language_model_to_arrays(model: LanguageModel) -> dict[str, object]:
    buffer = BytesIO()
    feather.write_feather(model.frequent, buffer)
    return asdict(model.network.settings) | {
        "frequent": np.frombuffer(buffer.getvalue(), np.uint8),
        "unit_mass": model.unit_mass,
        "weights": model.network.weights,
        "train_tokens": model.train_tokens,
        "distinct_tokens": model.distinct_tokens,
    }
