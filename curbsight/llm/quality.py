"""Score document quality with k-nearest neighbours (k-NN) in a latent semantic space.

Each text is represented as a TF-IDF vector of hashed features: words, punctuation and word-shape bigrams.
The bigrams capture all-caps text, repeated words and symbol noise in any language. A truncated SVD of the
labelled texts defines the latent space. The labelled vectors are capped in number and broadcast, and each
document is scored map-side with an exact, blockwise brute-force search.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.llm.batches import map_slices
from curbsight.llm.columns import text_of
from curbsight.llm.joins import sample_by_hash
from curbsight.llm.tokens import NUM_SHAPES, Tokens
from curbsight.sources.scratch import materialize

MAX_EXAMPLES = 4096
NUM_NEIGHBOURS = 7
QUALITY_THRESHOLD = 0.3

_NUM_WORD_FEATURES = _SHAPE_TERMS = 1024
_NUM_FEATURES = _NUM_WORD_FEATURES + _SHAPE_TERMS
_BLOCK_ROWS = 128
_TIE_TOLERANCE = 1e-9


class QualityModel(NamedTuple):
    """A k-NN model: the latent-space ``projection`` and the training examples' unit ``vectors`` and ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the L2-normalised embedding of each text, or a zero vector if it has no known terms."""
        return _normalize_rows(_term_weights(texts) @ self.projection)

    def vote(self, vectors: np.ndarray, num_neighbours: int) -> np.ndarray:
        """Return the mean label of each vector's nearest neighbours, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        scores = np.full(len(vectors), self.labels.mean())
        kth = -min(num_neighbours, len(self.labels))
        for start in range(0, len(vectors), _BLOCK_ROWS):
            similarities = vectors[start : start + _BLOCK_ROWS] @ self.vectors.T
            cutoff = np.maximum(
                np.partition(similarities, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE,
                _TIE_TOLERANCE,
            )
            weights = np.where(similarities >= cutoff, similarities, 0)
            total = weights.sum(axis=1)
            np.divide(
                weights @ self.labels,
                total,
                out=scores[start : start + _BLOCK_ROWS],
                where=total > 0,
            )
        return scores.round(9)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    dimensions: int = 32,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Train a model on the documents whose ``doc_id`` has a ``label_col`` value of 0 or 1 in ``labels``.

    Training uses a uniform sample of up to ``max_examples`` documents. Executors reduce each full text to a
    fixed-size feature vector before it is collected to the driver. Null ids and null labels are ignored,
    duplicate rows count once, and an id with conflicting labels gets their mean.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("double").alias("label")
    ).where("label IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        ((F.min("label") + F.max("label")) / 2).alias("label")
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    sample = sample_by_hash(
        materialize(valid_labels.join(docs.select("doc_id"), "doc_id", "semi")),
        sort_keys[0],
        max_examples,
    )
    texts = docs.select("doc_id", text_of().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )

    def featurize(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(map(bytes, _term_weights(batch).astype(np.float16)), pa.binary())
            for batch in slices
        )

    features = texts.select(
        "doc_id",
        "label",
        map_slices(F.col("text"), featurize, pa.binary()).alias("terms"),
    ).distinct()
    examples = features.orderBy(*sort_keys, "terms").limit(max_examples).collect()
    tf = (
        np.frombuffer(b"".join(row.terms for row in examples), np.float16)
        .reshape(-1, _NUM_FEATURES)
        .astype(np.float32)
    )
    idf = np.log((1 + len(tf)) / (1 + np.count_nonzero(tf, axis=0))) + 1
    projection = idf[:, None] * _randomized_svd(
        _normalize_rows(tf * idf.astype(np.float32)), dimensions
    )
    return QualityModel(
        projection,
        _normalize_rows(tf @ projection),
        np.array([row.label for row in examples]),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, num_neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Add a ``score`` column in [0, 1]: the weighted mean label of the ``num_neighbours`` most similar examples.

    The score depends only on the text. Examples tied with the k-th neighbour are included, and those without a
    positive similarity are excluded. A text with no neighbours, such as a null or empty one, gets the mean
    training label, or 0.5 if the model has no examples.
    """
    return docs.withColumn(
        "score", _score_column(docs.sparkSession, model, num_neighbours)
    )


def filter_by_quality_score(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = QUALITY_THRESHOLD,
    num_neighbours: int = NUM_NEIGHBOURS,
) -> DataFrame:
    """Keep the rows whose :func:`score_quality` score is at least ``threshold``, without modifying them."""
    return docs.where(
        _score_column(docs.sparkSession, model, num_neighbours) >= threshold
    )


def _score_column(
    spark: SparkSession, model: QualityModel, num_neighbours: int
) -> Column:
    broadcast_arrays = spark.sparkContext.broadcast(tuple(model))

    def score_slices(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = QualityModel(*broadcast_arrays.value)
        return (
            pa.array(local_model.vote(local_model.embed(texts), num_neighbours))
            for texts in slices
        )

    return map_slices(text_of(), score_slices, pa.float64())


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return ``log(1 + count)`` for each hashed term, with one row per text."""
    tokens = Tokens(texts)
    prev_shape = np.where(
        np.diff(tokens.text, prepend=-1) == 0, np.roll(tokens.shape, 1), 0
    )
    word_ids = _hash_to_buckets(tokens.key, _NUM_WORD_FEATURES)
    bigram_ids = _NUM_WORD_FEATURES + _hash_to_buckets(
        (prev_shape * NUM_SHAPES + tokens.shape).astype(np.uint64), _SHAPE_TERMS
    )
    flat_indices = np.concatenate(
        [
            tokens.text * _NUM_FEATURES + word_ids,
            tokens.text * _NUM_FEATURES + bigram_ids,
        ]
    )
    return np.log1p(
        np.bincount(flat_indices, minlength=len(texts) * _NUM_FEATURES).reshape(
            -1, _NUM_FEATURES
        )
    )


def _hash_to_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15) >> 32) * num_buckets >> 32).astype(
        np.intp
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-6)


def _randomized_svd(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomised subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], dimensions + 16), np.float32
    )
    for _ in range(4):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    _, singular_values, vt = np.linalg.svd(matrix @ basis, full_matrices=False)
    return (basis @ vt[singular_values > 1e-4][:dimensions].T).astype(np.float64)
