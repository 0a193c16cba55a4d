"""Infer a city's normalization rules for units and compass prefixes from its addresses and street names."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.functions.names import NormalizationRules, street_key
from curbsight.operators.frames import aggregate, join_summary, lookup, union_all
from curbsight.sources.scratch import materialize


class _RuleTemplate(NamedTuple):
    """A regex that matches candidate strings (``shape``) and a regex template for accepted tokens (``pattern``)."""

    shape: str
    token_group: int
    rest_group: int
    pattern: str


_RULE_TEMPLATES = {
    "compass": _RuleTemplate(r"^(\p{L}+\.?)\s+(\S.*)\z", 1, 2, r"^(%s)\s+"),
    "unit": _RuleTemplate(
        r"^(.*\S)\s+(\p{L}+\.?(?=\s)|[^\p{L}\w\s])\s*\w+\z", 2, 1, r"\s+(%s)\s*\b\w+\z"
    ),
    "doubtful": _RuleTemplate(r"^(.*\S)\s+([0-9]+|\p{L})\z", 2, 1, r"\s(%s)\z"),
}


def name_rule_evidence(
    addresses: DataFrame, streets: DataFrame, min_streets: int = 2
) -> DataFrame:
    """Return tokens whose removal leaves a known street name, with support counts and the inferred regex.

    A token is ``accepted`` if this holds for at least half of the rows that contain it, across at least
    ``min_streets`` streets. That separates a convention from a word that merely begins or ends some names.
    Tokens are evaluated independently, so a small town's convention is still detected in a large region.
    """
    parses = materialize(_candidate_parses(addresses, streets))
    explicit_stats = materialize(
        _evaluate_tokens(parses.where("rule != 'doubtful'"), min_streets)
    )
    # The A in "ELM ST UNIT A" follows a unit marker, so it is not evidence for unmarked units.
    markers = explicit_stats.where("rule = 'unit' AND accepted").selectExpr(
        "token AS marker"
    )
    unmarked_parses = join_summary(
        parses.where("rule = 'doubtful'"), markers, ["marker"], "anti"
    )
    token_stats = explicit_stats.unionByName(
        materialize(_evaluate_tokens(unmarked_parses, min_streets))
    )

    token_regex = r"IF(token = '<number>', '[0-9]+', regexp_replace(token, r'(\p{Punct})', r'\\$1'))"
    alternatives = aggregate(
        token_stats.where("accepted"),
        ["rule"],
        choices=f"sort_array(collect_list({token_regex}))",
    )
    template = lookup(
        {name: rule.pattern for name, rule in _RULE_TEMPLATES.items()}, F.col("rule")
    )
    patterns = alternatives.select(
        "rule",
        F.replace(template, F.lit("%s"), F.array_join("choices", "|")).alias("pattern"),
    )
    return join_summary(token_stats, patterns, ["rule"], "left")


def infer_name_rules(
    evidence: DataFrame, fallback: NormalizationRules = NormalizationRules()
) -> NormalizationRules:
    """Build rules from :func:`name_rule_evidence` output, using ``fallback`` for rules with no accepted tokens."""
    return replace(
        fallback,
        **dict(
            evidence.where("accepted").select("rule", "pattern").distinct().collect()
        ),
    )


def _candidate_parses(addresses: DataFrame, streets: DataFrame) -> DataFrame:
    """Parse each distinct string with each rule into a ``token`` and the remaining known ``street``, if any."""
    address_keys = addresses.select(
        street_key("address").alias("text"), F.lit(False).alias("is_street")
    )
    street_names = streets.selectExpr(
        "street_name AS text", "true AS is_street"
    ).dropna()
    texts = aggregate(
        union_all([address_keys, street_names]),
        ["text"],
        row_count="count(*)",
        is_street="bool_or(is_street)",
    )
    parses = [
        F.struct(
            F.lit(name).alias("rule"),
            F.regexp_extract("text", rule.shape, rule.token_group).alias("token"),
            F.regexp_extract("text", rule.shape, rule.rest_group).alias("rest"),
        )
        for name, rule in _RULE_TEMPLATES.items()
    ]
    marker = F.regexp_extract(
        "text", _RULE_TEMPLATES["unit"].shape, _RULE_TEMPLATES["unit"].token_group
    ).alias("marker")
    candidates = texts.select(
        "row_count", "is_street", marker, F.inline(F.array(*parses))
    )
    candidates = candidates.where("token != '' AND (rule = 'compass' OR NOT is_street)")
    known_names = texts.selectExpr("text AS rest", "is_street AS rest_is_street")
    # The remainder must match a street name. When parsing a street's own prefix, it may also match an address key.
    return join_summary(candidates, known_names, ["rest"], "left").selectExpr(
        "rule",
        "marker",
        "IF(token RLIKE '^[0-9]', '<number>', token) AS token",
        "row_count",
        "IF(rest_is_street OR (is_street AND rest_is_street IS NOT NULL), rest, NULL) AS street",
    )


def _evaluate_tokens(parses: DataFrame, min_streets: int) -> DataFrame:
    """Count total rows, matched rows and distinct streets per rule and token, and flag accepted tokens."""
    support = aggregate(
        parses,
        ["rule", "token"],
        rows_with_token="sum(row_count)",
        rows_explained="sum(nvl2(street, row_count, 0))",
        streets="count(DISTINCT street)",
    )
    accepted_expr = f"streets >= {min_streets} AND 2 * rows_explained >= rows_with_token AS accepted"
    return support.where("streets > 0").selectExpr("*", accepted_expr)
