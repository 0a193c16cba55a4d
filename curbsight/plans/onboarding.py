"""Jobs that infer the settings for a new city, for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbsight.operators.conventions import name_rule_evidence
from curbsight.operators.field_profiles import propose_mapping
from curbsight.sources.delivery import Delivery
from curbsight.sources.tables import read_tables


def infer_name_rules(
    spark: SparkSession, data_dir: str, least_streets: int = 2
) -> DataFrame:
    """Infer a city's unit designators and directional prefixes, and suggest patterns for them.

    Returns each token whose removal yields a known street name, with its support and
    whether it is ``accepted``. ``pattern`` matches all accepted tokens of a rule and can be passed
    directly to :class:`~curbsight.functions.names.NormalizationRules`.
    """
    return name_rule_evidence(
        *read_tables(spark, data_dir, "addresses", "streets"), least_streets
    )


def infer_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the source-to-target column mapping and residential land-use labels for each input city.

    Fields are scored on their values, never on their names. For each dataset, returns every ``target`` of
    :class:`~curbsight.settings.FieldMapping` with its best ``source`` field and a ``score`` of at most 1.
    Land-use labels that appear to be residential are listed under the target ``residential_class``.
    """
    return propose_mapping(Delivery(spark, data_dir).attributes())
