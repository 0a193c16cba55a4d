"""End-to-end pipelines that build the crawler's input tables from raw layers or downloaded files.

A run is a sequence of stages, each of which publishes its tables atomically. Restarting the same run
skips completed stages; changing an input or a setting reruns them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.functions.projection import PerRowProjection
from curbsight.operators.buildings import Stacks
from curbsight.operators.cleaning import clean_addresses, with_address_text
from curbsight.operators.frames import (
    aggregate,
    empty_table,
    join_summary,
    lookup,
    union_all,
)
from curbsight.operators.integrity import ConstraintAudit, IntegrityError
from curbsight.operators.loading import (
    CITY_KEY,
    LAYERS,
    SOURCE_KEY,
    select_layer,
    select_zone_polygons,
    clip_layers,
    judge_neighborhoods,
    label_features,
)
from curbsight.operators.pairing import Anchors, filter_paired_points
from curbsight.operators.sightlines import footprint_grid
from curbsight.operators.streets import (
    place_request_points,
    split_disjoint,
    unmeasurable,
)
from curbsight.operators.zones import clip, build_neighborhood_grid
from curbsight.operators.zoning import zones_to_neighborhoods, cluster_into_zones
from curbsight.schemas import CITY_TABLES, PAIRS_TABLE, conform_to_schema
from curbsight.session import run_concurrently
from curbsight.settings import (
    LOCAL_CRS,
    CitySettings,
    FieldMapping,
    group_cities_by_value,
)
from curbsight.sources.changes import TableChange, Tables
from curbsight.sources.delivery import Delivery, Srids
from curbsight.sources.prj import get_projections_by_dataset
from curbsight.sources.scratch import (
    materialize,
    materialize_all,
    materialize_with_count,
    lazy_init,
    scratch_scope,
)
from curbsight.sources.subfolders import coalesce_small_file_reads
from curbsight.sources.tables import TableFolder, TableVersion, input_token, read_tables

# SRIDs with units of feet. A city without settings uses the first one found in any of its files, else the last.
MEASUREMENT_SRIDS = (2270, LOCAL_CRS)

# In a multi-city run, these columns are part of every key.
_SCOPE_COLUMNS = [*CITY_KEY, "local_srid"]
_CRAWLER_TABLES = ("pano_metadata", "screenshots")
_OPTIONAL_LAYERS = ("neighborhoods", "landuse_raw")
_CLEANED_TABLES = ("addresses", "streets", "candidate_points")

Layers = dict[str, DataFrame]


def prepare_city(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    city: str = "city",
    settings: CitySettings = CitySettings(),
) -> DataFrame:
    """Build the crawler's tables from one city's raw layers: load, clean, pair and verify.

    Publishes the eight core tables, the closest-point table and the overlapping buildings report
    to ``out_dir/city``. Returns each cleaned address with its number of ``viewpoints`` and their
    minimum and maximum distance.

    Two layers are optional. Without ``landuse_raw``, non-residential addresses are filtered out by the
    footprints' use classes, if present. Without ``neighborhoods``, nothing is clipped, and the cleaned
    addresses are clustered into compact zones that serve as neighborhoods.
    """
    optional = [
        name for name in _OPTIONAL_LAYERS if TableFolder(spark, data_dir).has(name)
    ]
    return _run_city(spark, data_dir, out_dir, city, settings, optional).read(
        "home_viewpoints"
    )


def prepare_bare_city(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    city: str = "city",
    settings: CitySettings = CitySettings(),
) -> DataFrame:
    """Run :func:`prepare_city` on addresses, buildings and streets only, ignoring any optional layers.

    Returns each cleaned address with its building, its number of ``viewpoints``, their minimum distance,
    and the zone it was clustered into.
    """
    out = _run_city(spark, data_dir, out_dir, city, settings, optional=[])
    homes = (
        out.read("home_viewpoints")
        .join(out.read("home_buildings"), "gid")
        .join(out.read("home_zones"), "gid")
    )
    return homes.select(
        "gid", "address", "building_gid", "viewpoints", "nearest_ft", "zone_gid"
    )


def prepare_cities_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    srids: Srids = None,
    settings: Mapping[str, CitySettings] | None = None,
) -> DataFrame:
    """Build the address-viewpoint pairs for all cities in a delivery from their downloaded files, in one run.

    ``settings`` holds per-city overrides of the defaults. Cities with equal settings share a query
    plan in which the dataset is part of every join key, so they never affect each other. Unreadable
    input is quarantined, and a missing layer is treated as empty. A city without settings whose .prj
    files declare an unregistered CRS in feet uses that CRS for measurements.

    Publishes the core tables partitioned by city, and a ``cities`` table with the ``local_srid`` each is
    measured in. Other jobs can access a single city through ``out_dir/dataset=<city>``. Returns each cleaned
    address with its source record and its number of ``viewpoints``.
    """
    delivery = Delivery(spark, data_dir, srids, list(LAYERS))
    out = TableFolder(spark, out_dir)
    unregistered = delivery.unregistered_systems()
    custom_projections = (
        {} if unregistered is None else get_projections_by_dataset(unregistered)
    )
    settings = dict(
        sorted(
            (
                {city: CitySettings(crs) for city, crs in custom_projections.items()}
                | (settings or {})
            ).items()
        )
    )
    cities, token = run_concurrently(
        spark,
        partial(_resolve_local_srids, delivery.files, settings),
        partial(input_token, [delivery.source], srids, settings),
    )

    def run_stage(stage: str, build: Callable[[], Layers]) -> TableVersion:
        return out.run_stage(
            stage,
            token,
            lambda: _with_city_partition_overwrite(build(), cities.select(*CITY_KEY)),
        )

    features = run_stage(
        "load", partial(_load_files, out, delivery, cities, settings)
    ).read("loaded_features")
    layers = {
        name: select_layer(features, name, *_SCOPE_COLUMNS, "gid") for name in LAYERS
    }
    cleaned = run_stage(
        "clean",
        partial(_run_per_settings, partial(_clean_layers, out), layers, settings),
    )

    def build_pair_tables() -> Layers:
        # Opening one small file per city costs more than processing its rows, so read them only once.
        with coalesce_small_file_reads(spark):
            materialized = materialize_all(
                *(
                    join_summary(cleaned.read(name), cities, CITY_KEY)
                    for name in _CLEANED_TABLES
                )
            )
        return _run_per_settings(
            _pair_addresses, layers | dict(zip(_CLEANED_TABLES, materialized)), settings
        )

    homes = run_stage("pair", build_pair_tables).read("home_viewpoints")
    sources = features.where("layer = 'addresses'").select(
        *CITY_KEY, "gid", *SOURCE_KEY
    )
    return homes.join(sources, [*CITY_KEY, "gid"]).select(
        *SOURCE_KEY, "address", "viewpoints"
    )


def _run_city(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    city: str,
    settings: CitySettings,
    optional: Sequence[str],
) -> TableFolder:
    """Run one city's incomplete stages, using the listed ``optional`` layers, and return its table store."""
    if not re.fullmatch(r"\w[\w-]*", city):
        raise ValueError(
            f"the city's name becomes a folder, so it must look like 'tarnwick_oh', not {city!r}"
        )
    table_names = ["addresses_raw", "buildings", "streets", *optional]
    inputs = dict(zip(table_names, read_tables(spark, data_dir, *table_names)))
    out = TableFolder(spark, out_dir).subfolder(city)
    token = input_token(list(inputs.values()), settings)

    loaded = out.run_stage("load", token, partial(_load_city, inputs))
    layers = {
        "addresses": with_address_text(inputs["addresses_raw"]),
        "landuse": conform_to_schema(
            inputs.get("landuse_raw", inputs["buildings"]), "landuse_raw"
        ),
        "buildings": loaded.read("buildings"),
        "streets": loaded.read("loaded_streets"),
    }
    with scratch_scope(spark):
        get_stacks = lazy_init(partial(_build_footprint_grid, layers["buildings"]))
        cleaned = out.run_stage(
            "clean",
            token,
            partial(_clean_layers, out, inputs | layers, settings, stacked=get_stacks),
        )
        layers |= {name: cleaned.read(name) for name in _CLEANED_TABLES}
        if "neighborhoods" not in inputs:
            out.run_stage(
                "zone", token, partial(_learn_zones, layers["addresses"], settings)
            )
        out.run_stage(
            "pair",
            token,
            lambda: _pair_addresses(
                layers | {"buildings": get_stacks().footprints}, settings
            ),
        )
    out.run_stage("verify", token, partial(_verify_constraints, out))
    return out


def _load_city(given: Layers) -> Layers:
    spark = given["buildings"].sparkSession
    layers = {
        "buildings": conform_to_schema(given["buildings"], "buildings").dropna(),
        "loaded_streets": conform_to_schema(given["streets"], "streets").dropna(),
    }
    if "neighborhoods" in given:
        neighborhood_grid = build_neighborhood_grid(given["neighborhoods"])
        layers = {
            name: clip(layer, neighborhood_grid) for name, layer in layers.items()
        }
        layers["neighborhoods"] = conform_to_schema(
            given["neighborhoods"], "neighborhoods"
        )
    return layers | {name: empty_table(spark, name) for name in _CRAWLER_TABLES}


def _build_footprint_grid(buildings: DataFrame) -> Stacks:
    """Return the buildings' ``Stacks`` with the grid index prebuilt, for reuse by the clean and pair stages."""
    stacks = Stacks(buildings)
    stacks.lay_out()
    return stacks


def _learn_zones(addresses: DataFrame, settings: CitySettings) -> Layers:
    zoned = materialize(
        cluster_into_zones(
            addresses.select("gid", "geom"), settings.crs, settings.addresses_per_zone
        )
    )
    return {
        "neighborhoods": zones_to_neighborhoods(zoned),
        "home_zones": zoned.select("gid", "zone_gid"),
    }


def _load_files(
    out: TableFolder,
    delivery: Delivery,
    cities: DataFrame,
    settings: Mapping[str, CitySettings],
) -> Layers:
    field_mappings = {
        city: city_settings.fields for city, city_settings in settings.items()
    }
    labelled = materialize(
        label_features(delivery.features(), FieldMapping(), field_mappings).join(
            cities, CITY_KEY
        )
    )
    max_keys = out.highest_keys("addresses", "streets")
    clipped, hoods = run_concurrently(
        cities.sparkSession,
        partial(clip_layers, labelled, max_keys),
        partial(judge_neighborhoods, labelled),
    )
    hood_outcomes = hoods.selectExpr(
        *CITY_KEY,
        "layer",
        *SOURCE_KEY,
        "outcome",
        "hood_name AS label",
        "geom AS polygons",
    )
    return {
        **{
            name: empty_table(cities.sparkSession, name).withColumn(
                "dataset", F.lit("")
            )
            for name in _CRAWLER_TABLES
        },
        "cities": cities,
        "loaded_features": union_all([clipped, select_zone_polygons(labelled)]),
        "buildings": select_layer(clipped, "buildings", *CITY_KEY, "gid"),
        "neighborhoods": conform_to_schema(
            hoods.where("outcome = 'loaded'"), "neighborhoods", keep=CITY_KEY
        ),
        "layers_quarantine": union_all(
            [labelled.drop("local_srid"), hood_outcomes]
        ).where("outcome != 'loaded'"),
    }


def _clean_layers(
    out: TableFolder,
    layers: Layers,
    settings: CitySettings,
    scope: Sequence[str] = (),
    stacked: Callable[[], Stacks] | None = None,
) -> Layers:
    """Clean the addresses, report overlapping buildings, and place request points along the repaired streets."""
    buildings = layers["buildings"]

    def build_addresses_and_overlaps() -> list[DataFrame]:
        zone_layers = layers.get("neighborhoods"), layers["landuse"]
        return clean_addresses(
            layers["addresses"], *zone_layers, buildings, settings, scope, stacked
        )

    def build_streets_and_points() -> tuple[DataFrame, DataFrame]:
        normalized = layers["streets"].withColumn(
            "street_name", settings.names.strip_compass("street_name")
        )
        repaired = split_disjoint(normalized, scope, out.highest_key("streets"))
        max_point_gid = out.highest_key("request_points")
        return repaired, place_request_points(
            repaired, settings.crs, settings.spacing, scope, max_point_gid
        )

    (addresses, overlaps), (streets, points) = run_concurrently(
        buildings.sparkSession, build_addresses_and_overlaps, build_streets_and_points
    )
    return {
        "addresses": conform_to_schema(addresses, "addresses", keep=scope),
        "home_buildings": addresses.select(*scope, "gid", "building_gid"),
        "streets": conform_to_schema(streets, "streets", keep=scope),
        "candidate_points": conform_to_schema(points, "request_points", keep=scope),
        "overlapping_buildings": overlaps,
        "unmeasurable_streets": unmeasurable(layers["streets"]),
    }


def _pair_addresses(
    layers: Layers, settings: CitySettings, scope: Sequence[str] = ()
) -> Layers:
    """Pair addresses with viewpoints and drop unpaired request points."""
    addresses = layers["addresses"]
    points = layers["candidate_points"]
    key_columns = [*scope, "gid"]
    footprints = footprint_grid(layers["buildings"], scope).for_reuse()
    anchors = Anchors(
        addresses, points, layers["streets"], footprints, settings.crs, scope
    )
    pairs = anchors.visible_pairs(settings.radius, settings.max_distance)
    viewpoint_stats = aggregate(
        pairs.withColumnRenamed("addr_gid", "gid"),
        key_columns,
        viewpoints="count(*)",
        nearest_ft="min(dist)",
        farthest_ft="max(dist)",
    )
    return {
        "closest_points": anchors.closest_points(),
        PAIRS_TABLE: conform_to_schema(pairs, PAIRS_TABLE, keep=scope),
        "request_points": filter_paired_points(points, pairs, scope),
        "home_viewpoints": addresses.select(*key_columns, "address")
        .join(viewpoint_stats, key_columns, "left")
        .fillna(0, "viewpoints"),
    }


def _verify_constraints(out: TableFolder) -> Layers:
    """Audit the published tables and raise ``IntegrityError`` if any constraint is violated."""
    audit = ConstraintAudit(
        dict(zip(CITY_TABLES, read_tables(out.spark, out.path, *CITY_TABLES)))
    )
    violations, violation_count = materialize_with_count(audit.offending_rows())
    summary = audit.summary(violations)
    if violation_count:
        violated_rules = (
            f"{row.table_name}.{row.column_name} {row.rule}"
            for row in summary.where("violations > 0").collect()
        )
        raise IntegrityError(
            f"the tables in {out.path} break these rules: {', '.join(sorted(violated_rules))}"
        )
    return {"audit": summary}


def _run_per_settings(
    build: Callable[[Layers, CitySettings, Sequence[str]], Layers],
    layers: Layers,
    settings: Mapping[str, CitySettings],
) -> Layers:
    """Run ``build`` once per group of cities with equal settings and union the results."""
    group_filters = {
        group_settings: F.col("dataset").isin(cities)
        for group_settings, cities in group_cities_by_value(settings).items()
    }
    group_filters[CitySettings(PerRowProjection("local_srid", MEASUREMENT_SRIDS))] = (
        ~F.col("dataset").isin(list(settings))
    )
    results = [
        build(
            {name: layer.where(is_member) for name, layer in layers.items()},
            group_settings,
            _SCOPE_COLUMNS,
        )
        for group_settings, is_member in group_filters.items()
    ]
    return {
        name: union_all(tables[name] for tables in results).drop("local_srid")
        for name in results[0]
    }


def _with_city_partition_overwrite(tables: Layers, cities: DataFrame) -> Tables:
    """Return table changes that overwrite only these cities' rows and partition the core tables by city."""
    return {
        name: TableChange(
            df, replaces=cities, partition_by=CITY_KEY if name in CITY_TABLES else ()
        )
        for name, df in tables.items()
    }


def _resolve_local_srids(
    files: DataFrame, settings: Mapping[str, CitySettings]
) -> DataFrame:
    """Return each dataset's measurement SRID, or 0 if its settings specify a CRS without an SRID."""
    configured_srids = {
        name: city.crs if isinstance(city.crs, int) else 0
        for name, city in settings.items()
    }
    when_clauses = " ".join(
        f"WHEN bool_or(srid = {srid}) THEN {srid}" for srid in MEASUREMENT_SRIDS
    )
    detected_srids = aggregate(
        files,
        CITY_KEY,
        local_srid=f"CASE {when_clauses} ELSE {MEASUREMENT_SRIDS[-1]} END",
    )
    return materialize(
        detected_srids.withColumn(
            "local_srid",
            F.coalesce(lookup(configured_srids, F.col("dataset")), "local_srid"),
        )
    )
