"""Allow or block URLs using rules, falling back to logistic regression. Implemented entirely in Spark SQL.

The model's features are the character 3-, 4- and 5-grams of the host and path, hashed into a fixed number of
buckets. The weights are embedded in the query plan as an array, so classification needs no join or shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.llm.columns import ascii_lower, text_of
from curbsight.operators.frames import aggregate
from curbsight.sources.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
NUM_HASH_BUCKETS = 1 << 16
MAX_EXAMPLES = 20_000

_NGRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """A rule that applies ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The rule as it is written, such as ``example.com/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights: one per hash bucket, followed by the intercept."""

    weights: Sequence[float]

    def block_probability(self, features: Column) -> Column:
        """Return the predicted probability that a URL with these hashed features should be blocked."""
        # A single JSON string that Spark constant-folds is far cheaper to send than one literal per weight.
        weights = F.from_json(
            F.lit(json.dumps([round(weight, 6) for weight in self.weights])),
            "array<double>",
        )
        return 1 / (
            1
            + F.exp(
                -F.aggregate(
                    features, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
                )
            )
        )


def train_url_model(
    labelled_df: DataFrame,
    num_buckets: int = NUM_HASH_BUCKETS,
    steps: int = 200,
    penalty: float = 1.0,
    max_examples: int = MAX_EXAMPLES,
    tolerance: float = 0.02,
) -> UrlModel:
    """Fit the model on a uniform sample of at most ``max_examples`` rows of ``url`` and boolean ``blocked``.

    Runs accelerated gradient descent for at most ``steps`` iterations, rewriting a table of weights each time, and
    stops early once the update's norm is within ``tolerance`` of the weights' norm. Each bucket's step size comes
    from the curvature of the loss, so there is no learning rate to tune. ``penalty`` is the L2 regularization
    strength. Rows with a null label are ignored, and a model trained on no examples allows everything. Duplicate
    rows are not removed, so conflicting labels are weighted by their frequency.
    """
    valid_df = labelled_df.where(F.col("blocked").isNotNull()).select(
        "url", F.col("blocked").cast("double").alias("label")
    )
    sample_df = valid_df.orderBy(F.xxhash64("url", "label")).limit(max_examples)
    features_df = sample_df.select(
        "label",
        _hashed_ngram_features(*_parse_host_and_path(), num_buckets).alias("features"),
    )
    examples_df = features_df.selectExpr(
        "*", "monotonically_increasing_id() AS example", "size(features) AS width"
    )
    exploded_df = materialize(
        examples_df.selectExpr("example", "label", "width", "explode(features) AS slot")
    ).coalesce(1)

    # The gradient is evaluated at ``ahead``, the Nesterov lookahead (weight plus momentum). At most one row per bucket.
    state_df = (
        exploded_df.select("slot")
        .distinct()
        .selectExpr("slot", "0D AS weight", "0D AS ahead")
    )
    for step in range(steps):
        scored_df = exploded_df.join(F.broadcast(state_df), "slot").selectExpr(
            "*", "1 / (1 + exp(-sum(ahead) OVER (PARTITION BY example))) AS p"
        )
        gradients_df = aggregate(
            scored_df,
            state_df.columns,
            slope="sum(p - label)",
            bend="sum(width * greatest(p * (1 - p), 0.05))",
        )
        new_weight = F.col("ahead") - (F.col("slope") + penalty * F.col("ahead")) / (
            F.col("bend") + penalty
        )
        lookahead = new_weight + step / (step + 3) * (new_weight - F.col("weight"))
        updated_df = gradients_df.select(
            "slot",
            new_weight.alias("weight"),
            lookahead.alias("ahead"),
            F.col("weight").alias("before"),
        )
        updated_df, norms = materialize_with_metrics(
            updated_df, step="sum(pow(weight - before, 2))", size="sum(pow(weight, 2))"
        )
        state_df = updated_df.drop("before")
        if not norms["step"] or norms["step"] <= tolerance**2 * norms["size"]:
            break
    weights_by_bucket = dict(state_df.select("slot", "weight").collect())
    return UrlModel(
        [weights_by_bucket.get(bucket, 0.0) for bucket in range(num_buckets + 1)]
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule``, ``block_probability`` and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The
    path follows, up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. The longest
    matching rule takes precedence, with ties going to the first listed. If no rule matches, ``rule`` is null
    and the URL is blocked if its probability exceeds ``threshold``.
    """
    host, path = F.col("host"), F.col("path")
    matched_rule = F.lit(None).cast("string")
    verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    for rule in sorted(reversed(rules), key=lambda rule: len(rule.name)):
        is_match = F.concat(F.lit("."), host).endswith(
            ascii_lower(F.lit(f".{rule.host}"))
        ) & path.startswith(rule.path)
        matched_rule = F.when(is_match, rule.name).otherwise(matched_rule)
        verdict = F.when(F.col("rule") == rule.name, rule.verdict).otherwise(verdict)
    probability = model.block_probability(
        _hashed_ngram_features(host, path, len(model.weights) - 1)
    )
    parsed_df = pages.withColumns(dict(zip(("host", "path"), _parse_host_and_path())))
    return parsed_df.withColumns(
        {"rule": matched_rule, "block_probability": probability}
    ).withColumn("verdict", verdict)


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(text_of("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def _hashed_ngram_features(host: Column, path: Column, num_buckets: int) -> Column:
    """Return the distinct hash buckets of a URL's n-grams, plus the intercept's index.

    The host is padded with dots so that every domain label is delimited the same way.
    """

    def hash_ngrams(part: str, text: Column, length: int) -> Column:
        ngrams = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return F.transform(
            ngrams, lambda ngram: F.pmod(F.hash(F.lit(part), ngram), F.lit(num_buckets))
        )

    parts = {"host": F.concat(F.lit("."), host, F.lit(".")), "path": F.lower(path)}
    bucket_arrays = (
        hash_ngrams(part, text, length)
        for part, text in parts.items()
        for length in _NGRAM_LENGTHS
    )
    return F.array_distinct(F.concat(*bucket_arrays, F.array(F.lit(num_buckets))))
