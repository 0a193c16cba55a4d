"""Read downloaded map layers in any supported format into a single DataFrame of features.

A delivery is a set of files ``<dataset>/<layer>.<extension>``, where a dataset is one city. Its
features have these columns:

* ``dataset``, ``layer``, ``file_path`` and ``record_no`` identify the source record.
* ``outcome`` is ``loaded``, or the reason the record or its whole file was rejected.
* ``attributes`` maps field names to string values, so each file can have its own schema.
* ``kind`` indicates which of ``point``, ``lines`` and ``polygons`` holds the lon/lat geometry.
* ``text`` is the raw line of a GeoJSON feature that was not loaded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from curbsight.functions.datum import ZONE_SCHEMA, PerRowZoneProjection
from curbsight.functions.formula import point
from curbsight.functions.geometry import XY, edges
from curbsight.functions.projection import WGS84_SRID, PerRowProjection, known_srids
from curbsight.operators.frames import lookup, spread, union_all, with_pinned
from curbsight.operators.keys import assign_ids
from curbsight.schemas import POLYGON_DEPTH
from curbsight.sources import filesystem, geojson, shapefile
from curbsight.sources.byte_ranges import exist
from curbsight.sources.clustered import BoundingBox
from curbsight.sources.listing import list_files_distributed
from curbsight.sources.prj import parse_declared_zone, detect_srid
from curbsight.sources.scratch import materialize
from curbsight.sources.shapefile import DataFrameSelector
from curbsight.sources.subfolders import (
    limit_listing_parallelism,
    coalesce_small_file_reads,
)
from curbsight.sources.tables import TableFolder, read_table

Srids = int | Mapping[str, int] | None

SHAPEFILE, GEOJSON = FORMATS = ("shapefile", "geojson")

# Flattens a feature's vertices into one array, for any geometry kind.
VERTICES_SQL = "coalesce(flatten(flatten(polygons)), flatten(lines), nvl2(point, array(point), NULL))"

_DATA_EXTENSIONS = (*shapefile.EXTENSIONS, geojson.EXTENSION)
# The readers normalize every geometry kind in ``parts`` to the nesting depth of polygons.
_WELL_FORMED_SQL = """(array_size(parts) > 0 AND forall(parts, paths -> array_size(paths) > 0 AND forall(paths, path ->
    forall(path, vertex -> abs(vertex.x) + abs(vertex.y) < double('Infinity'))
    AND CASE kind WHEN 'polygons' THEN array_size(path) >= 4 AND get(path, 0) = try_element_at(path, -1)
                  WHEN 'lines' THEN array_size(path) >= 2 ELSE true END))) IS TRUE"""
# Sample points per side when reprojecting a shapefile's bounding box, and the span in degrees at which pruning stops.
_STEPS_PER_SIDE, _WIDEST_BOX = 32, 45


class Delivery:
    """Input files from a folder's ``layer_files`` table or, if it has none, the raw files in its subfolders.

    A raw shapefile's CRS comes from its .prj. It is matched to a known EPSG code if ``by_code`` is set, falling
    back to the declared projection parameters if ``by_constants`` is set. GeoJSON is assumed to be lon/lat.
    ``srids`` overrides both: one EPSG code, or a mapping from ``dataset`` or ``dataset/layer`` to a code.
    ``layers`` restricts the delivery to the named layers.

    Raw ``files`` are listed and their .prj files parsed only once. With many datasets, listing runs on executors.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        srids: Srids = None,
        layers: Sequence[str] | None = None,
        by_code: bool = True,
        by_constants: bool = True,
    ):
        tables = TableFolder(spark, folder)
        self._spark = spark
        self._folder = tables.path
        self._srids = srids
        self._by_code = by_code
        self._by_constants = by_constants
        self._wanted = (
            F.lit(True) if layers is None else F.col("layer").isin(list(layers))
        )
        self._is_loose = not tables.has("layer_files")
        if not self._is_loose:
            files = read_table(spark, folder, "layer_files").where(self._wanted)
            self.files = files.withColumn("zone", F.lit(None).cast(ZONE_SCHEMA))
        elif (
            listing := list_files_distributed(
                spark, self._folder, _DATA_EXTENSIONS, read="prj"
            )
        ) is not None:
            all_files = self._labelled(materialize(listing))
            files = self._with_systems(
                all_files.where("content IS NULL"),
                all_files.where("content IS NOT NULL"),
            )
            self.files = materialize(spread(files, "file_path"))
        else:
            with coalesce_small_file_reads(spark):
                self.files = materialize(spread(self.source, "file_path"))

    @cached_property
    def source(self) -> DataFrame:
        """The same rows as ``files``, read directly from the folder instead of a materialized copy."""
        if not self._is_loose:
            return self.files
        return self._with_systems(
            self._list_loose(*_DATA_EXTENSIONS), self._list_loose("prj")
        )

    def datasets(self) -> DataFrame:
        """Return the distinct ``dataset`` names."""
        return self.files.select("dataset").distinct()

    def shapefile_systems(self) -> DataFrame:
        """Return one row per raw .shp file, with a ``has_prj`` flag and its ``srid`` if known.

        Rows with WKT in ``prj`` also have either a parse error in ``fault`` or an ``in_feet`` flag for the CRS.
        """
        if not self._is_loose:
            raise ValueError(
                f"{self._folder} holds a layer_files table, and only loose files come with a .prj"
            )
        # Spark omits empty files from listings, so check explicitly whether the .prj exists.
        has_prj = F.arrow_udf(exist, "boolean")(
            F.regexp_replace("uri", r"shp\z", "prj")
        ).alias("has_prj")
        shapefiles = self.files.where(F.col("file_path").endswith(".shp"))
        return shapefiles.select(
            "dataset", "file_path", has_prj, "srid", "prj", "in_feet", "fault"
        )

    def unregistered_systems(self) -> DataFrame | None:
        """Return the :meth:`shapefile_systems` rows with no SRID, or None for a ``layer_files`` table."""
        return (
            self.shapefile_systems().where("srid IS NULL") if self._is_loose else None
        )

    def features(
        self, formats: Sequence[str] = FORMATS, near: BoundingBox | None = None
    ) -> DataFrame:
        """Decode files in the given formats, validate their geometries and reproject them to lon/lat.

        Shapefiles whose header bounding box lies outside ``near`` are skipped.
        """
        outcome = f"IF(outcome = 'loaded' AND NOT {_WELL_FORMED_SQL}, 'bad_geometry', outcome)"
        decoded = self._decode(formats, choose=near and partial(self._sets_near, near))
        validated = with_pinned(decoded, outcome=F.expr(outcome))
        is_loaded = F.col("outcome") == "loaded"
        lon_lat = self._in_lon_lat("parts", POLYGON_DEPTH)
        reprojected = with_pinned(
            validated,
            parts=F.when(is_loaded, lon_lat),
            kind=F.when(is_loaded, F.col("kind")),
        )
        return reprojected.drop("zone").selectExpr(
            "* EXCEPT (srid, parts, text)",
            "IF(kind = 'point', parts[0][0][0], NULL) AS point",
            "IF(kind = 'lines', parts[0], NULL) AS lines",
            "IF(kind = 'polygons', parts, NULL) AS polygons",
            "IF(outcome = 'loaded', NULL, text) AS text",
        )

    def attributes(self) -> DataFrame:
        """Return the ``attributes`` of all readable records, including those in files with an unknown CRS."""
        return self._decode(FORMATS, F.lit(WGS84_SRID)).select(
            "dataset", "layer", "attributes"
        )

    def _in_lon_lat(self, geom_col: str, depth: int) -> Column:
        by_srid = PerRowProjection("srid", known_srids()).shape_to_lon_lat(
            geom_col, depth
        )
        return (
            F.coalesce(
                by_srid, PerRowZoneProjection("zone").shape_to_lon_lat(geom_col, depth)
            )
            if self._is_loose
            else by_srid
        )

    def _sets_near(self, bbox: BoundingBox, shapefiles: DataFrame) -> DataFrame:
        """Prune shapefiles whose ``box`` is guaranteed to lie outside ``bbox``.

        Reprojection curves the edges of a box, so its outline is densified and reprojected, and the resulting bounds
        are buffered by the longest segment. Files whose box is invalid or too wide for this test are kept.
        """
        fractions = (
            f"least(greatest(1.5D - abs(n / {_STEPS_PER_SIDE} - {center}D), 0D), 1D)"
            for center in (1.5, 2.5)
        )
        vertex = point(
            *(
                f"box[{axis}] + (box[{axis + 2}] - box[{axis}]) * {frac}"
                for axis, frac in enumerate(fractions)
            )
        )
        densified = with_pinned(
            shapefiles,
            _ring=F.expr(
                f"transform(sequence(0, {4 * _STEPS_PER_SIDE}), n -> {vertex})"
            ),
        )
        reprojected = with_pinned(densified, _ring=self._in_lon_lat("_ring", 1))
        margin = f"array_max(transform({edges('_ring')}, edge -> hypot(edge.x2 - edge.x1, edge.y2 - edge.y1)))"
        low, high = XY.named("_low"), XY.named("_high")
        with_bounds = reprojected.selectExpr(
            "*",
            *XY("array_min(_ring.x)", "array_min(_ring.y)")
            .shifted(f"-{margin} - 1e-9")
            .alias(low),
            *XY("array_max(_ring.x)", "array_max(_ring.y)")
            .shifted(f"{margin} + 1e-9")
            .alias(high),
        )
        is_nonzero = "exists(box, value -> abs(value) > 1e-300)"
        can_prune = F.expr(
            f"(greatest(_high_x - _low_x, _high_y - _low_y) < {_WIDEST_BOX} AND {is_nonzero}) IS TRUE"
        )
        return with_bounds.where(bbox.meets(low, high) | ~can_prune).select(
            *shapefiles.columns
        )

    def _decode(
        self,
        formats: Sequence[str],
        srid: Column | None = None,
        choose: DataFrameSelector | None = None,
    ) -> DataFrame:
        srid = F.col("srid") if srid is None else srid
        decoded_dfs = []
        if SHAPEFILE in formats:
            records = shapefile.read_shapefiles(
                self.files.withColumn("srid", srid), choose=choose
            )
            decoded_dfs.append(records.withColumn("text", F.lit(None).cast("string")))
        if GEOJSON in formats:
            lines = (
                self._loose_lines()
                if self._is_loose
                else geojson.split_into_lines(self.files)
            )
            parsed = geojson.parse_lines(lines.withColumn("srid", srid))
            decoded_dfs.append(parsed.withColumn("zone", F.lit(None).cast(ZONE_SCHEMA)))
        return union_all(decoded_dfs)

    def _list_loose(self, *extensions: str) -> DataFrame:
        files = self._read_loose(self._spark.read.format("binaryFile"), *extensions)
        return files.selectExpr(
            "*", "_metadata.file_path AS uri", "length AS file_size"
        )

    def _with_systems(self, data_files: DataFrame, prj_files: DataFrame) -> DataFrame:
        """Join each .shp in ``data_files`` to the CRS declared in its .prj."""
        return (
            data_files.select(
                "file_path", "dataset", "layer", "srid", "uri", "file_size"
            )
            .join(self._declared_systems(prj_files).hint("merge"), "file_path", "left")
            .withColumn(
                "srid", F.coalesce("srid", F.when(F.lit(self._by_code), F.col("code")))
            )
            .withColumn(
                "zone",
                F.when(F.lit(self._by_constants) & F.isnull("srid"), F.col("zone")),
            )
            .drop("code")
        )

    @staticmethod
    def _declared_systems(prj_files: DataFrame) -> DataFrame:
        """Parse each .prj into its CRS and EPSG ``code``, if known, keyed by the ``file_path`` of its .shp."""
        shp_path = F.regexp_replace("file_path", r"prj\z", "shp").alias("file_path")
        wkt_df = prj_files.select(
            shp_path, F.expr("make_valid_utf8(string(content)) AS prj")
        )
        parsed = wkt_df.withColumn("declared", parse_declared_zone("prj"))
        return parsed.select(
            *wkt_df.columns, "declared.*", detect_srid("prj").alias("code")
        )

    def _loose_lines(self) -> DataFrame:
        """Read and number GeoJSON lines using Spark's text reader, which splits large files across tasks."""
        lines = self._read_loose(
            self._spark.read.format("text").option("lineSep", "\n"), geojson.EXTENSION
        )
        lines = lines.selectExpr(
            "*",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS line",
        )
        numbered = assign_ids(
            lines.withColumnRenamed("value", "text"),
            ["block", "line"],
            "record_no",
            scope=["file_path"],
        )
        return numbered.drop("block", "line")

    def _read_loose(self, reader: DataFrameReader, *extensions: str) -> DataFrame:
        reader = reader.options(
            recursiveFileLookup=True, pathGlobFilter=f"*.{{{','.join(extensions)}}}"
        )
        full_path = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
        with limit_listing_parallelism(self._spark):
            files = reader.load(filesystem.escape_glob(self._folder))
        relative_path = F.expr(f"substring({full_path}, {len(self._folder) + 2})")
        return self._labelled(files.withColumn("file_path", relative_path))

    def _labelled(self, files: DataFrame) -> DataFrame:
        """Derive ``dataset``, ``layer`` and ``srid`` from ``file_path`` and filter to the requested layers."""
        return (
            files.withColumn("dataset", F.substring_index("file_path", "/", 1))
            .withColumn("layer", F.regexp_extract("file_path", r"([^/]*)\.[^.]*\z", 1))
            .withColumn("srid", self._given_srid())
            .where(self._wanted)
        )

    def _given_srid(self) -> Column:
        if isinstance(self._srids, Mapping):
            overrides = [
                lookup(self._srids, F.concat_ws("/", "dataset", "layer")),
                lookup(self._srids, F.col("dataset")),
            ]
        else:
            overrides = [F.lit(self._srids)]
        return F.coalesce(
            *overrides,
            F.when(F.col("file_path").endswith(geojson.EXTENSION), WGS84_SRID),
        ).cast("int")
