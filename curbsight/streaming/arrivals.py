"""Streaming jobs for incoming layer files and addresses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbsight.functions.projection import is_known_srid
from curbsight.operators.cleaning import ResidentialAddressFilter, with_address_text
from curbsight.operators.frames import aggregate
from curbsight.operators.nearest import PointGrid
from curbsight.operators.pairing import to_homes, to_viewpoints
from curbsight.operators.sightlines import IS_CLEAR, PAIR_KEY, footprint_grid, with_hits
from curbsight.session import run_concurrently
from curbsight.settings import LOCAL_CRS, RESIDENTIAL_CLASSES
from curbsight.sources import geojson, shapefile
from curbsight.sources.changes import TableChange, Tables
from curbsight.sources.scratch import materialize
from curbsight.sources.tables import TableFolder, read_tables
from curbsight.streaming.runner import (
    StreamOptions,
    merge_aggregates,
    read_stream,
    run_stream,
    upsert,
)


def stream_layer_arrivals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain a manifest of delivered layers that shows when each is ready for import.

    Returns the ``layer_manifest`` table, with one row per dataset and layer: the file count and total
    bytes so far, whether the layer is ``complete``, and whether all its files have a known SRID.
    """

    def has_extension(extension: str) -> str:
        return f"bool_or(endswith(file_path, '.{extension}'))"

    out = TableFolder(spark, out_dir)
    table_name = "layer_manifest"
    key = ["dataset", "layer"]
    manifest_df = aggregate(
        read_stream(data_dir, "layer_files", out, options),
        key,
        file_count="count(*)",
        total_bytes="sum(length(file_bytes))",
        complete=f"{has_extension(geojson.EXTENSION)} OR ({' AND '.join(map(has_extension, shapefile.EXTENSIONS))})",
        known_srid=f"bool_and({is_known_srid('srid')})",
    )
    return run_stream(
        manifest_df,
        out,
        table_name,
        lambda batch_df: {table_name: upsert(batch_df, key)},
        options,
    )


def stream_clean_addresses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    allowed: Sequence[str] = RESIDENTIAL_CLASSES,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Incrementally maintain one residential address per building as raw records arrive.

    Records are validated as in the batch cleaning job; rejected ones are appended to ``refused_addresses``
    with a reason. Returns the ``building_addresses`` table, with one row per building: the address from
    the record with the highest gid, the number of ``records`` and the latest edit time.
    """
    layers = read_tables(spark, data_dir, "neighborhoods", "landuse_raw", "buildings")
    address_filter = ResidentialAddressFilter(*layers, allowed, for_batches=True)
    out = TableFolder(spark, out_dir)
    table_name = "building_addresses"

    def compute_changes(batch_df: DataFrame) -> Tables:
        validated_df = materialize(
            address_filter.judge(batch_df, at_most=batch_df.count())
        )
        accepted_df = validated_df.where("refusal IS NULL").selectExpr(
            "building_gid",
            "gid AS raw_gid",
            "address",
            "1L AS records",
            "edited_at AS last_edited_at",
        )
        address_upsert = merge_aggregates(
            accepted_df,
            out,
            table_name,
            ["building_gid"],
            raw_gid="max(raw_gid)",
            address="max_by(address, raw_gid)",
            records="sum(records)",
            last_edited_at="max(last_edited_at)",
        )
        rejected_df = validated_df.where("refusal IS NOT NULL").selectExpr(
            *batch_df.columns, "refusal AS reason"
        )
        return {
            table_name: address_upsert,
            "refused_addresses": TableChange(rejected_df, append=True),
        }

    stream_df = with_address_text(read_stream(data_dir, "addresses_raw", out, options))
    return run_stream(
        stream_df.select("gid", "address", "geom", "edited_at"),
        out,
        table_name,
        compute_changes,
        options,
    )


def stream_nearest_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    crs: int = LOCAL_CRS,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Match each incoming address to its nearest request point, so it can be photographed without a new run.

    Returns the ``nearest_points`` table, with one row per address: the nearest point, its distance, the
    number of buildings the sight line intersects (``hits``), and whether the view is ``clear``.
    """
    points_df, buildings_df = read_tables(
        spark, data_dir, "request_points", "buildings"
    )
    footprint_index, viewpoint_index = run_concurrently(
        spark,
        lambda: footprint_grid(buildings_df, for_batches=True),
        lambda: PointGrid(
            materialize(to_viewpoints(points_df, crs)), "req_gid", for_batches=True
        ),
    )
    out = TableFolder(spark, out_dir)
    table_name = "nearest_points"

    def compute_changes(batch_df: DataFrame) -> Tables:
        nearest_df = viewpoint_index.nearest(
            batch_df, ["addr_gid"], keep_unmatched=True, at_most=batch_df.count()
        )
        hits_df = with_hits(nearest_df, footprint_index, ["addr_gid"])
        return {
            table_name: TableChange(
                hits_df.selectExpr(*PAIR_KEY, "dist", "hits", f"{IS_CLEAR} AS clear"),
                append=True,
            )
        }

    stream_df = to_homes(read_stream(data_dir, "addresses", out, options), crs)
    return run_stream(stream_df, out, table_name, compute_changes, options)
