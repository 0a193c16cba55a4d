"""Map the source features of multiple cities to the target table schemas in a single query plan."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.functions.names import build_address, has_zero_house_number
from curbsight.operators.frames import lookup, union_all, with_group_totals
from curbsight.operators.keys import assign_ids
from curbsight.operators.layers import collect_parts
from curbsight.operators.zones import build_neighborhood_grid
from curbsight.settings import FieldMapping, group_cities_by_value
from curbsight.sources.scratch import materialize

CITY_KEY = ["dataset"]
SOURCE_KEY = ["file_path", "record_no"]


class LayerSpec(NamedTuple):
    """A layer's geometry type and the name of the label column in its target table."""

    kind: str
    label: str | None


LAYERS = {
    "addresses": LayerSpec("point", "address"),
    "streets": LayerSpec("lines", "street_name"),
    "buildings": LayerSpec("polygons", None),
    "neighborhoods": LayerSpec("polygons", "hood_name"),
    "landuse": LayerSpec("polygons", "use_class"),
}
CLIPPED_LAYERS = ("addresses", "streets", "buildings")
# SQL for the geometry type expected by a feature's layer; null for unknown layers.
EXPECTED_KIND = (
    "CASE layer "
    + "".join(f"WHEN '{name}' THEN '{layer.kind}' " for name, layer in LAYERS.items())
    + "END"
)

# A feature with the wrong geometry type cannot be loaded into its table, but can still intersect other features.
_HAS_SHAPE = "outcome IN ('loaded', 'wrong_kind')"


def label_features(
    features: DataFrame,
    fields: FieldMapping,
    city_fields: Mapping[str, FieldMapping] | None = None,
) -> DataFrame:
    """Add a ``label`` column and set ``outcome`` to the rejection reason for features that cannot be loaded.

    ``city_fields`` overrides ``fields`` per dataset.
    """
    label = _build_label_column(fields)
    for mapping, cities in group_cities_by_value(city_fields or {}).items():
        label = F.when(
            F.col("dataset").isin(cities), _build_label_column(mapping)
        ).otherwise(label)
    outcome_sql = f"""CASE
        WHEN outcome != 'loaded' THEN outcome
        WHEN layer = 'streets' AND label IS NULL THEN 'null_name'
        WHEN kind != {EXPECTED_KIND} THEN 'wrong_kind'
        ELSE outcome END"""
    return features.withColumn("label", label).withColumn(
        "outcome", F.expr(outcome_sql)
    )


def select_layer(labelled: DataFrame, name: str, *passthrough_cols: str) -> DataFrame:
    """Return the valid features of one layer, with the label and ``geom`` columns of its target table."""
    layer = LAYERS[name]
    label_exprs = [f"label AS {layer.label}"] if layer.label else []
    valid_features = labelled.where(f"layer = '{name}' AND outcome = 'loaded'")
    return valid_features.selectExpr(
        *passthrough_cols, *label_exprs, f"{layer.kind} AS geom"
    )


def select_zone_polygons(labelled: DataFrame) -> DataFrame:
    """Return the neighborhood and land-use features as ``polygons``. Points and lines become zero-area rings."""
    zones = labelled.where(
        f"layer IN ('neighborhoods', 'landuse') AND {_HAS_SHAPE}"
    ).selectExpr(
        "* EXCEPT (attributes, text, outcome, point, lines)",
        "'loaded' AS outcome",
        # Zone gids only need to be unique, since their order never matters.
        "xxhash64(file_path, record_no) AS gid",
        "nvl2(point, array(array(array_repeat(point, 4))), NULL) AS point",
        "transform(lines, path -> array(concat(path, reverse(path)))) AS lines",
    )
    geometry_cols = "polygons", "lines", "point"
    return (
        collect_parts(zones, *geometry_cols)
        .drop(*geometry_cols)
        .withColumnRenamed("geom", "polygons")
    )


def clip_layers(
    labelled: DataFrame, above: Mapping[str, int] | None = None
) -> DataFrame:
    """Return the addresses, streets and buildings of any geometry type that lie in their own city's neighborhoods.

    Addresses with house number zero are dropped. Features with the expected geometry type have the outcome
    ``loaded`` and sequential gids per city and layer, starting after that layer's offset in ``above``.
    """
    is_candidate = F.col("layer").isin(*CLIPPED_LAYERS) & (
        (F.col("layer") != "addresses") | ~has_zero_house_number("label")
    )
    candidates = (
        labelled.where(is_candidate).where(_HAS_SHAPE).drop("attributes", "text")
    )
    zone_grid = build_neighborhood_grid(
        select_layer(select_zone_polygons(labelled), "neighborhoods", *CITY_KEY, "gid"),
        CITY_KEY,
    )
    matches = union_all(
        zone_grid.join(
            candidates.where(F.col("kind") == kind).selectExpr(
                *CITY_KEY, *SOURCE_KEY, f"{kind} AS geom"
            ),
            SOURCE_KEY,
        )
        for kind in ("point", "lines", "polygons")
    )
    with_ids = assign_ids(
        candidates.join(matches, SOURCE_KEY, "semi"),
        SOURCE_KEY,
        scope=[*CITY_KEY, "layer", "outcome"],
    )
    return with_ids.withColumn(
        "gid", F.col("gid") + F.coalesce(lookup(above or {}, F.col("layer")), F.lit(0))
    )


def judge_neighborhoods(labelled: DataFrame) -> DataFrame:
    """Flag neighborhoods with null or duplicate names, including those without geometry.

    The first record for each name in a city has the outcome ``loaded`` and is assigned a gid.
    """
    parsed = labelled.where(
        "layer = 'neighborhoods' AND outcome IN ('loaded', 'no_geometry')"
    )
    neighborhoods = parsed.selectExpr(
        *CITY_KEY, "layer", *SOURCE_KEY, "label AS hood_name", "polygons AS geom"
    )
    source_key_sql = f"struct({', '.join(SOURCE_KEY)})"
    outcome_sql = f"""CASE WHEN hood_name IS NULL THEN 'null_name'
                       WHEN {source_key_sql} > earliest THEN 'repeated_name' ELSE 'loaded' END AS outcome"""
    with_earliest = with_group_totals(
        neighborhoods, [*CITY_KEY, "hood_name"], earliest=f"min({source_key_sql})"
    )
    validated = materialize(
        with_earliest.selectExpr("* EXCEPT (earliest)", outcome_sql)
    )
    with_ids = assign_ids(
        validated.where("outcome = 'loaded'"), SOURCE_KEY, scope=CITY_KEY
    )
    return union_all([with_ids, validated.where("outcome != 'loaded'")])


def _build_label_column(fields: FieldMapping) -> Column:
    def coalesce_attributes(names: tuple[str, ...]) -> Column:
        return F.coalesce(
            *(F.col("attributes")[name] for name in names), F.lit(None).cast("string")
        )

    layer = F.col("layer")
    address = build_address(
        *map(coalesce_attributes, (fields.addr_num, fields.str_name, fields.str_suffix))
    )
    return (
        F.when(layer == "addresses", address)
        .when(layer == "streets", coalesce_attributes(fields.street_name))
        .when(layer == "neighborhoods", coalesce_attributes(fields.hood_name))
        .when(layer == "landuse", coalesce_attributes(fields.use_class))
    )
