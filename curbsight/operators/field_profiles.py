"""Infer source-to-target field mappings by profiling the values in source layers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from curbsight.operators.frames import aggregate, join_summary
from curbsight.operators.loading import CITY_KEY
from curbsight.sources.scratch import materialize

# Common abbreviations of street types, and word stems of land uses.
_STREET_TYPES = "ALY|AV|AVE|BLVD|CIR|CT|DR|HWY|LN|PKWY|PL|RD|SQ|ST|TER|TRL|WAY"
_HOUSING_STEMS = "APART|CONDO|DUPLEX|DWELL|FAMILY|HOUSING|RESID|TOWNHO"
_OTHER_USE_STEMS = "AGRI|COMMERC|INDUST|INSTIT|MIXED|OFFICE|PARK|RETAIL|VACANT"

# SQL predicates on a single value. A field's profile holds the fraction of its values matching each one.
_VALUE_FEATURES = {
    "number": r"value RLIKE r'^[0-9]{1,6}[A-Za-z]?\z'",
    "words": r"value RLIKE r'\p{L}{2}'",
    "type_first": rf"value RLIKE r'(?i)^({_STREET_TYPES})\b'",
    "type_last": rf"value RLIKE r'(?i)\S\s+({_STREET_TYPES})\.?\s*\z'",
    "use": rf"value RLIKE r'(?i)\b({_HOUSING_STEMS}|{_OTHER_USE_STEMS})'",
    "echoed": "in_addresses_and_streets",
}
# Target field -> (layer, SQL expression that scores a field's profile from 0 to 1).
_TARGET_FIELDS = {
    "addr_num": (
        "addresses",
        "number * IF(serial, 0.4, 0.5 + 0.5 * least(1, distinct_values / sqrt(value_count)))",
    ),
    "str_name": (
        "addresses",
        "words * (1 - type_first) * (1 - 0.3 * type_last) * (0.6 + 0.4 * echoed)",
    ),
    "str_suffix": ("addresses", "type_first"),
    "street_name": ("streets", "words * (0.4 + 0.3 * type_last + 0.3 * echoed)"),
    "hood_name": (
        "neighborhoods",
        "words * (0.5 + 0.5 * distinct_values / value_count)",
    ),
    "use_class": ("landuse", "words * (0.4 + 0.6 * use)"),
}
_MIN_FIT_SCORE = 0.5
_FIELD_KEY = [*CITY_KEY, "layer", "field"]


def propose_mapping(records: DataFrame) -> DataFrame:
    """Return the best-scoring ``source`` field in ``attributes`` for each dataset and ``target``.

    Rows with the target ``residential_class`` list the land-use labels that appear to be residential.
    """
    exploded = records.selectExpr(
        *CITY_KEY, "layer", "explode(attributes) AS (field, value)"
    ).where("value IS NOT NULL")
    value_counts = materialize(
        aggregate(exploded, [*_FIELD_KEY, "value"], n="count(*)")
    )
    stack_args = ", ".join(
        f"'{name}', double(IF(layer = '{layer}', {score_expr}, 0))"
        for name, (layer, score_expr) in _TARGET_FIELDS.items()
    )
    scored = _profile_fields(value_counts).selectExpr(
        *_FIELD_KEY, f"stack({len(_TARGET_FIELDS)}, {stack_args}) AS (target, score)"
    )
    best_matches = aggregate(
        scored.where(f"score >= {_MIN_FIT_SCORE}"),
        [*CITY_KEY, "layer", "target"],
        field="min_by(field, struct(-score, field))",
        score="max(score)",
    )
    best_matches = materialize(best_matches)
    residential_values = value_counts.where(
        rf"value RLIKE r'(?i)(?<!NON.)\b({_HOUSING_STEMS})'"
    )
    labels = residential_values.join(
        best_matches.where("target = 'use_class'"), _FIELD_KEY
    ).selectExpr(
        *CITY_KEY, "layer", "'residential_class' AS target", "value AS field", "score"
    )
    return best_matches.unionByName(labels).withColumnRenamed("field", "source")


def _profile_fields(value_counts: DataFrame) -> DataFrame:
    """Return one row of features per field. ``serial`` flags fields that look like auto-increment IDs."""
    stem_expr = rf"regexp_replace(upper(trim(value)), r'^[NSEW]{{1,2}}\s+|\s+({_STREET_TYPES})\.?\z', '')"
    value_counts = value_counts.selectExpr(
        "*", f"{stem_expr} AS stem", "bigint(try_cast(value AS int)) AS whole"
    )
    stems = aggregate(
        value_counts,
        [*CITY_KEY, "stem"],
        in_addresses_and_streets="bool_or(layer = 'addresses') AND bool_or(layer = 'streets')",
    )
    return aggregate(
        join_summary(value_counts, stems, [*CITY_KEY, "stem"]),
        _FIELD_KEY,
        value_count="sum(n)",
        distinct_values="count(*)",
        serial="(max(n) = 1 AND count(*) > 3 AND min(whole) <= 3 AND max(whole) < 3 + 1.25 * count(*)) IS TRUE",
        **{
            feature: f"sum(IF({predicate}, n, 0)) / sum(n)"
            for feature, predicate in _VALUE_FEATURES.items()
        },
    )
