"""Jobs that maintain keys and referential integrity across a city's tables.

Each job publishes its changed tables atomically, so an interrupted run never leaves a dangling foreign key.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.functions.names import has_zero_house_number
from curbsight.functions.projection import projection_in_feet
from curbsight.operators.frames import aggregate, join_summary, union_all
from curbsight.operators.integrity import (
    ConstraintAudit,
    broken_links,
    cascade_delete,
    cascade_update,
)
from curbsight.operators.keys import assign_ids
from curbsight.operators.pairing import deduplicate_pairs
from curbsight.schemas import CITY_TABLES, PAIRS_TABLE
from curbsight.session import run_concurrently
from curbsight.settings import LOCAL_CRS
from curbsight.sources.clustered import cluster_by_location
from curbsight.sources.indexes import FOOTPRINT_INDEX, VIEWPOINT_INDEX
from curbsight.sources.tables import TableFolder, read_tables

INVALID_STREETS = "street_name IS NULL OR geom IS NULL"


def audit_constraints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the eight city tables against their primary key, unique, not-null and foreign key constraints.

    Raises an error if a table has a missing or mistyped column. Publishes ``offending_rows``, and returns
    every constraint with its violation count.
    """
    audit = ConstraintAudit(_read_tables_by_name(spark, data_dir, *CITY_TABLES))
    return audit.summary(
        TableFolder(spark, out_dir).replace("offending_rows", audit.offending_rows())
    )


def cascade_delete_streets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    streets: str | DataFrame = INVALID_STREETS,
) -> DataFrame:
    """Delete streets, cascade to their request points and those points' pairs, and return the deleted rows.

    ``streets`` is a SQL predicate that selects the streets to delete, or a DataFrame of their gids.
    """
    tables = _read_tables_by_name(
        spark, data_dir, "streets", "request_points", PAIRS_TABLE
    )
    gids = (
        tables["streets"].where(streets).select("gid")
        if isinstance(streets, str)
        else streets
    )
    result = cascade_delete(tables, "streets", gids)
    TableFolder(spark, out_dir).publish(result.remaining)
    output_cols = {
        "streets": ["gid"],
        "request_points": ["gid"],
        PAIRS_TABLE: ["req_gid AS gid", "addr_gid"],
    }
    return union_all(
        result.deleted[name].selectExpr(f"'{name}' AS table_name", *output_cols[name])
        for name in output_cols
    )


def cascade_delete_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete addresses with house number 0 and their pairs, and set screenshot foreign keys to them to null.

    Returns the affected rows.
    """
    tables = _read_tables_by_name(
        spark, data_dir, "addresses", PAIRS_TABLE, "screenshots"
    )
    result = cascade_delete(
        tables,
        "addresses",
        tables["addresses"].where(has_zero_house_number("address")).select("gid"),
    )
    TableFolder(spark, out_dir).publish(result.remaining)
    affected = {
        "addresses": result.deleted["addresses"].selectExpr(
            "gid AS row_id", "gid AS addr_gid", "'deleted' AS action"
        ),
        PAIRS_TABLE: result.deleted[PAIRS_TABLE].selectExpr(
            "req_gid AS row_id", "addr_gid", "'deleted' AS action"
        ),
        "screenshots": result.unlinked["screenshots"].selectExpr(
            "id AS row_id", "addr_gid", "'unlinked' AS action"
        ),
    }
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "*") for name, df in affected.items()
    )


def cascade_delete_panoramas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete panoramas that are marked as not downloaded, and set foreign keys to them to null.

    Returns every request point and screenshot with its resulting ``pano_id``, and whether it was ``unlinked``.
    """
    tables = _read_tables_by_name(
        spark, data_dir, "pano_metadata", "request_points", "screenshots"
    )
    result = cascade_delete(
        tables,
        "pano_metadata",
        tables["pano_metadata"].where("NOT downloaded").select("pano_id"),
    )
    published = TableFolder(spark, out_dir).publish(result.remaining)
    return union_all(
        published.read(name)
        .join(result.unlinked[name].selectExpr(key, "true AS cleared"), key, "left")
        .selectExpr(
            f"'{name}' AS table_name",
            f"{key} AS row_id",
            "pano_id",
            "cleared IS NOT NULL AS unlinked",
        )
        for name, key in (("request_points", "gid"), ("screenshots", "id"))
    )


def renumber_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign consecutive keys to addresses, streets and request points, and cascade them to all dependent tables.

    This is the only job that deliberately reuses keys, so do not run it while a crawl is in progress. Stored
    crawl results are remapped to the new point keys. Also publishes the old-to-new key mappings, and any foreign
    key violations in the input as ``broken_links``. Returns the pairs with their old and new keys, street and
    screenshot count.
    """
    parent_tables = ("addresses", "streets", "request_points")
    tables = _read_tables_by_name(
        spark, data_dir, *parent_tables, PAIRS_TABLE, "screenshots"
    )

    def build_key_map(name: str) -> DataFrame:
        return assign_ids(
            tables[name].selectExpr("gid AS old_key"), ["old_key"], "new_key"
        )

    key_maps = dict(
        zip(
            parent_tables,
            run_concurrently(
                spark, *(partial(build_key_map, name) for name in parent_tables)
            ),
        )
    )
    updated = cascade_update(tables, key_maps)
    source = TableFolder(spark, data_dir)
    if source.has("crawl_results"):
        crawl_results = source.read("crawl_results")
        point_key_map = key_maps["request_points"].toDF("req_gid", "new_key")
        remapped = join_summary(
            crawl_results, point_key_map, ["req_gid"], "left"
        ).withColumn("req_gid", F.col("new_key"))
        updated["crawl_results"] = remapped.select(*crawl_results.columns)
    published = TableFolder(spark, out_dir).publish(
        {
            **updated,
            **{f"{name}_key_map": key_maps[name] for name in parent_tables},
            "broken_links": broken_links(tables),
        }
    )
    screenshot_counts = aggregate(
        published.read("screenshots"), ["addr_gid"], screenshot_count="count(*)"
    )
    addresses = (
        key_maps["addresses"]
        .toDF("old_addr_gid", "addr_gid")
        .join(screenshot_counts, "addr_gid", "left")
        .fillna(0)
    )
    points = published.read("request_points").selectExpr("gid AS req_gid", "street_gid")
    points = points.join(
        key_maps["request_points"].toDF("old_req_gid", "req_gid"), "req_gid"
    )
    return (
        deduplicate_pairs(published.read(PAIRS_TABLE))
        .transform(join_summary, points, ["req_gid"])
        .transform(join_summary, addresses, ["addr_gid"])
        .select(
            "old_req_gid",
            "old_addr_gid",
            "req_gid",
            "addr_gid",
            "street_gid",
            "screenshot_count",
        )
    )


def store_by_location(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite addresses, request points and buildings clustered by location, so spatial queries scan less data.

    Run it in place after loading the layers. Row contents are unchanged. Returns each table's row and file counts.
    """
    tables = _read_tables_by_name(
        spark, data_dir, "addresses", "request_points", "buildings"
    )
    published = TableFolder(spark, out_dir).publish(
        {name: cluster_by_location(df) for name, df in tables.items()}
    )
    file_name_dfs = (
        published.read(name).selectExpr(
            f"'{name}' AS table_name", "_metadata.file_name"
        )
        for name in tables
    )
    return aggregate(
        union_all(file_name_dfs),
        ["table_name"],
        row_count="count(*)",
        file_count="count(DISTINCT file_name)",
    )


def index_city(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, crs: int = LOCAL_CRS
) -> DataFrame:
    """Build persistent spatial indexes on the buildings and on the request points in ``crs``, for later searches.

    Run it in place after loading the layers. The pairing jobs then skip projecting the points and shuffling
    the buildings, and a neighborhood trial reads only nearby data. Any job that modifies one of these
    layers in place refreshes its index in the same commit.

    Publishes the four layers unchanged, with the addresses clustered by location. Returns each layer's row count.
    """
    projection_in_feet(crs)
    tables = _read_tables_by_name(
        spark, data_dir, "addresses", "request_points", "streets", "buildings"
    )
    published = TableFolder(spark, out_dir).publish(
        tables | {"addresses": cluster_by_location(tables["addresses"])},
        indexes={FOOTPRINT_INDEX: {}, VIEWPOINT_INDEX: {"crs": crs}},
    )
    counts = (
        published.read(name).selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count"
        )
        for name in tables
    )
    return union_all(counts)


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return dict(zip(names, read_tables(spark, data_dir, *names)))
