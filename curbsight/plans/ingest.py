"""Jobs that ingest downloaded files into tables.

``data_dir`` holds a ``layer_files`` table or one subdirectory of files per dataset. The CRS comes from the
.prj files or from ``srids``. Output tables are partitioned by dataset. Reloading a dataset
overwrites its rows and leaves other datasets unchanged. Invalid input is quarantined with
a reason and never fails a job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.functions.geometry import XY, bounds
from curbsight.functions.projection import is_in_feet, known_srids
from curbsight.operators.frames import aggregate, join_summary, lookup, union_all
from curbsight.operators.keys import assign_ids
from curbsight.operators.loading import (
    CITY_KEY,
    CLIPPED_LAYERS,
    EXPECTED_KIND,
    LAYERS,
    SOURCE_KEY,
    select_layer,
    clip_layers,
    judge_neighborhoods,
    label_features,
)
from curbsight.schemas import BOX_COLUMNS, conform_to_schema
from curbsight.settings import TRIAL_WINDOW, FieldMapping
from curbsight.sources.changes import TableChange, Tables
from curbsight.sources.clustered import BoundingBox
from curbsight.sources.delivery import GEOJSON, SHAPEFILE, VERTICES_SQL, Delivery, Srids
from curbsight.sources.linked import without_links_in
from curbsight.sources.scratch import materialize, materialize_all
from curbsight.sources.tables import TableFolder

_IMPORTED_OUTCOMES = {SHAPEFILE: ["loaded", "no_geometry"], GEOJSON: ["loaded"]}
_ATTRIBUTES_SQL = """array_join(
    transform(map_entries(attributes), field -> concat(field.key, '=', coalesce(field.value, ''))), '|'
) AS attributes"""
_GEOMETRY_SIZE_EXPRS = (
    "bigint(coalesce(array_size(polygons), array_size(lines), nvl2(point, 1, NULL))) AS pieces",
    f"bigint(array_size({VERTICES_SQL})) AS vertices",
)


def import_shapefiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, srids: Srids = None
) -> DataFrame:
    """Import shapefiles into one ``imported_<layer>`` table per layer, in longitude and latitude.

    An entire shapefile is rejected if a component file is missing or truncated, or if its CRS is unknown.
    Returns each non-deleted record of the remaining shapefiles with its attributes as ``name=value|...``, its
    geometry type, part and vertex counts, and bounding box.
    """
    delivery = Delivery(spark, data_dir, srids)
    features = _publish_import(
        delivery, delivery.features([SHAPEFILE]), SHAPEFILE, TableFolder(spark, out_dir)
    )
    records = features.where("record_no IS NOT NULL")
    return records.select(
        *SOURCE_KEY,
        F.expr(_ATTRIBUTES_SQL),
        "kind",
        *map(F.expr, _GEOMETRY_SIZE_EXPRS),
        *bounds(VERTICES_SQL, 1),
    )


def read_delivery_window(
    spark: SparkSession,
    data_dir: str,
    window: Sequence[float] = TRIAL_WINDOW,
    srids: Srids = None,
) -> DataFrame:
    """Read the records in a bounding box directly from the source shapefiles, without importing them.

    ``window`` is (west, south, east, north) in degrees. Shapefiles whose header extent is outside it are
    pruned. Returns each record whose bounding box intersects the window, as :func:`import_shapefiles` would.
    """
    window = BoundingBox(*window)
    if not (window.min_x <= window.max_x and window.min_y <= window.max_y):
        raise ValueError(
            f"a window is west, south, east and north, which {tuple(window)} is not"
        )
    features = Delivery(spark, data_dir, srids).features([SHAPEFILE], near=window)
    records = features.select(
        *SOURCE_KEY, F.expr(_ATTRIBUTES_SQL), "kind", *bounds(VERTICES_SQL, 1)
    )
    return records.where(window.meets(XY.named("min"), XY.named("max")))


def import_declared_zones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import shapefiles in unregistered projection zones and datums, using the CRS defined in each .prj file.

    Supports any geographic, Lambert conic or transverse Mercator CRS, and reprojects them all in one query plan.
    A shapefile is quarantined if it is corrupt, or with the reason ``no_prj``, ``unreadable_prj``,
    ``unsupported_projection``, ``missing_parameter``, ``bad_parameter`` or ``no_datum_shift``.

    Publishes the same tables as :func:`import_shapefiles`, plus each shapefile's CRS in ``declared_systems``, from
    which ``get_projections_by_dataset`` builds a city's ``crs``. Returns each non-deleted record with its bounding
    box, and whether its CRS is ``in_feet``.
    """
    delivery = Delivery(spark, data_dir, by_code=False)
    shapefile_crs = materialize(delivery.shapefile_systems().drop("srid"))
    outcome_sql = "IF(outcome = 'bad_srid', coalesce(fault, IF(has_prj, 'unreadable_prj', 'no_prj')), outcome)"
    decoded = materialize(delivery.features([SHAPEFILE]))
    rejected = decoded.where("record_no IS NULL").join(
        shapefile_crs, [*CITY_KEY, "file_path"], "left"
    )
    rejected_with_reason = rejected.withColumn("outcome", F.expr(outcome_sql)).select(
        *decoded.columns
    )
    crs_tables = {
        "declared_systems": TableChange(
            shapefile_crs.drop("has_prj"), replaces=delivery.datasets()
        )
    }
    records = decoded.where("record_no IS NOT NULL")
    _publish_import(
        delivery,
        records.union(rejected_with_reason),
        SHAPEFILE,
        TableFolder(spark, out_dir),
        crs_tables,
        is_stored=True,
    )
    bboxes = records.select(*SOURCE_KEY, *bounds(VERTICES_SQL, 1))
    return join_summary(bboxes, shapefile_crs, ["file_path"]).select(
        *SOURCE_KEY, "in_feet", *BOX_COLUMNS
    )


def import_by_prj(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import shapefiles using only their .prj files to detect the CRS, and report the status of each.

    Publishes the same tables as :func:`import_shapefiles`. Returns each .shp with its detected ``srid``,
    whether that CRS is ``in_feet`` and therefore usable for measuring lengths, and its ``outcome``: no_prj,
    bad_prj, broken or loaded. Loaded shapefiles also have a ``records`` count and an overall bounding box.
    """
    delivery = Delivery(spark, data_dir, by_constants=False)
    shapefile_crs = materialize(
        delivery.shapefile_systems().select("file_path", "has_prj", "srid")
    )
    outcome_sql = """CASE WHEN record_no IS NOT NULL THEN outcome WHEN NOT has_prj THEN 'no_prj'
                      WHEN has_prj AND srid IS NULL THEN 'bad_prj' ELSE 'broken' END"""
    decoded = join_summary(
        delivery.features([SHAPEFILE]), shapefile_crs, ["file_path"], "left"
    )
    validated = decoded.withColumn("outcome", F.expr(outcome_sql)).drop(
        "srid", "has_prj"
    )
    features = _publish_import(
        delivery, validated, SHAPEFILE, TableFolder(spark, out_dir)
    )

    bbox_aggs = {
        f"{bound}_{axis}": f"{bound}({bound}_{axis})"
        for bound in ("min", "max")
        for axis in "xy"
    }
    file_stats = aggregate(
        features.select(*SOURCE_KEY, "outcome", *bounds(VERTICES_SQL, 1)),
        ["file_path"],
        fault="max(outcome) FILTER (WHERE record_no IS NULL)",
        records="count(record_no)",
        **bbox_aggs,
    )
    return shapefile_crs.join(file_stats, "file_path", "left").select(
        "file_path",
        "srid",
        lookup({srid: is_in_feet(srid) for srid in known_srids()}, F.col("srid")).alias(
            "in_feet"
        ),
        F.expr("coalesce(fault, 'loaded') AS outcome"),
        F.expr("IF(fault IS NULL, coalesce(records, 0), NULL) AS records"),
        *bbox_aggs,
    )


def import_dataset_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, srids: Srids = None
) -> DataFrame:
    """Import line-delimited GeoJSON into one ``imported_<layer>`` table per layer, in longitude and latitude.

    Returns every non-blank line with its ``outcome`` and, if it was loaded, its geometry type, part and
    vertex counts, and first vertex.
    """
    delivery = Delivery(spark, data_dir, srids)
    features = _publish_import(
        delivery, delivery.features([GEOJSON]), GEOJSON, TableFolder(spark, out_dir)
    )
    first_vertex = XY.of(f"{VERTICES_SQL}[0]").alias(XY("x", "y"))
    return features.selectExpr(
        "file_path",
        "record_no AS line_no",
        "outcome",
        "kind",
        *_GEOMETRY_SIZE_EXPRS,
        *first_vertex,
    )


def load_neighborhoods(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    srids: Srids = None,
    fields: FieldMapping = FieldMapping(),
    city_fields: Mapping[str, FieldMapping] | None = None,
) -> DataFrame:
    """Load each city's neighborhoods unfiltered, quarantining those with a missing or duplicate name.

    ``fields`` specifies the source field that holds the name, and ``city_fields`` overrides it per dataset.
    Returns every readable neighborhood with its ``outcome`` and, if it was loaded, its new gid.
    """
    delivery = Delivery(spark, data_dir, srids, ["neighborhoods"])
    labelled, cities = materialize_all(
        label_features(delivery.features(), fields, city_fields), delivery.datasets()
    )
    validated = judge_neighborhoods(labelled)
    loaded = conform_to_schema(
        validated.where("outcome = 'loaded'"), "neighborhoods", keep=CITY_KEY
    )
    unreadable = labelled.where("outcome NOT IN ('loaded', 'no_geometry')").select(
        *CITY_KEY, *SOURCE_KEY, "outcome", "text"
    )
    rejected = union_all(
        [validated.where("outcome != 'loaded'").drop("layer", "gid"), unreadable]
    )
    TableFolder(spark, out_dir).publish(
        {
            "neighborhoods": TableChange(
                loaded, replaces=cities, partition_by=CITY_KEY
            ),
            "neighborhoods_quarantine": TableChange(rejected, replaces=cities),
        }
    )
    return validated.selectExpr(
        *SOURCE_KEY, "hood_name", "geom IS NOT NULL AS has_geom", "outcome", "gid"
    )


def load_city_layers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    srids: Srids = None,
    fields: FieldMapping = FieldMapping(),
    city_fields: Mapping[str, FieldMapping] | None = None,
) -> DataFrame:
    """Load the addresses, streets and buildings of multiple cities, filtered to each city's neighborhoods.

    ``fields`` maps source fields to the target schema, and ``city_fields`` overrides it per dataset.
    Addresses without a house number and streets without a name are dropped. Returns the source record, layer and
    ``label`` (address or street name) of every retained feature. A feature with the wrong geometry type for its
    table, such as a polygon in the address layer, is still returned but is written to the quarantine table.
    When a city is reloaded, its addresses and streets get gids never used before in the output directory.
    """
    delivery = Delivery(spark, data_dir, srids, [*CLIPPED_LAYERS, "neighborhoods"])
    labelled, cities = materialize_all(
        label_features(delivery.features(), fields, city_fields), delivery.datasets()
    )
    out = TableFolder(spark, out_dir)
    loaded = clip_layers(labelled, out.highest_keys("addresses", "streets"))
    tables = {
        name: TableChange(
            select_layer(loaded, name, *CITY_KEY, "gid"),
            replaces=cities,
            partition_by=CITY_KEY,
        )
        for name in CLIPPED_LAYERS
    }
    tables["layers_quarantine"] = TableChange(
        labelled.where("outcome != 'loaded'"), replaces=cities
    )
    out.publish(tables | without_links_in(out, cities, CLIPPED_LAYERS))
    return loaded.select(*SOURCE_KEY, "layer", "label")


def _publish_import(
    delivery: Delivery,
    features: DataFrame,
    file_format: str,
    out: TableFolder,
    further: Tables | None = None,
    is_stored: bool = False,
) -> DataFrame:
    """Publish the layer, quarantine and count tables for one file format, and return its features.

    Additional tables in ``further`` are published with them. Features with an unknown layer, or the wrong geometry
    type for their layer, go to ``imported_other``. Set ``is_stored`` if ``features`` is already materialized,
    to avoid copying it again.
    """
    datasets = delivery.datasets()
    materialized = (
        (features, materialize(datasets))
        if is_stored
        else materialize_all(features, datasets)
    )
    features, replace_keys = (
        df.withColumn("format", F.lit(file_format)) for df in materialized
    )
    is_valid = F.col("outcome").isin(_IMPORTED_OUTCOMES[file_format])
    layer_key = [*CITY_KEY, "format", "layer"]
    with_ids = assign_ids(
        features.where(is_valid).drop("outcome", "text"),
        SOURCE_KEY,
        scope=[*CITY_KEY, "layer"],
    )
    has_expected_kind = F.expr(
        f"(coalesce(kind, {EXPECTED_KIND}) = {EXPECTED_KIND}) IS TRUE"
    )

    imported = {"other": with_ids.where(~has_expected_kind)}
    for name, (kind, _) in LAYERS.items():
        layer_df = with_ids.where(has_expected_kind & (F.col("layer") == name))
        imported[name] = layer_df.selectExpr(
            *CITY_KEY, "format", "gid", *SOURCE_KEY, "attributes", f"{kind} AS geom"
        )
    counts = features.groupBy(*layer_key).agg(
        F.count_if(is_valid).alias("loaded"), F.count_if(~is_valid).alias("rejected")
    )
    out.publish(
        {
            **{
                f"imported_{name}": TableChange(df, replace_keys, partition_by=CITY_KEY)
                for name, df in imported.items()
            },
            "import_quarantine": TableChange(
                features.where(~is_valid).select(
                    *layer_key, *SOURCE_KEY, "outcome", "text"
                ),
                replace_keys,
            ),
            "import_counts": TableChange(counts, replace_keys),
            **(further or {}),
        }
    )
    return features
