"""Read shapefile sets: geometries in .shp, record offsets in .shx and attributes in .dbf.

Spark groups the files into sets and validates each set using only its headers. It then splits each
valid set into slices of a few thousand records, so that a large layer is decoded in parallel.
For files given by URI, each task reads only its own byte ranges, so there is no file size limit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.functions.formula import let
from curbsight.functions.projection import is_known_srid
from curbsight.operators.frames import aggregate, spread, with_pinned
from curbsight.sources.byte_ranges import ENTRY, HEADER, read_heads
from curbsight.sources.scratch import materialize
from curbsight.sources.shapefile_records import (
    DBF_BLOCK_SIZE,
    RECORD_SCHEMA,
    SET_COLUMNS,
    decode_slices,
)

EXTENSIONS = ("shp", "shx", "dbf")
RECORDS_PER_SLICE = 4096

# A function that filters a DataFrame with one row per shapefile set.
DataFrameSelector = Callable[[DataFrame], DataFrame]


def read_shapefiles(
    files: DataFrame,
    records_per_slice: int = RECORDS_PER_SLICE,
    choose: DataFrameSelector | None = None,
) -> DataFrame:
    """Return the non-deleted records of all valid sets in source coordinates, plus one row per rejected set.

    ``files`` must have either ``file_bytes``, or ``uri`` and ``file_size``. A rejected set has a null
    ``record_no`` and the rejection reason in ``outcome``. The .shx determines the record count; records
    past the end of the .dbf have null attribute values. A set's CRS is its ``srid``, falling back to its ``zone``.

    ``choose`` can filter valid sets on those two columns and on ``box``, the bounding box from the header
    (west, south, east, north). No records are read from sets that it filters out.
    """

    def select_valid_sets(sets: DataFrame) -> DataFrame:
        valid_sets = sets.where("outcome IS NULL")
        return materialize(choose(valid_sets)) if choose else valid_sets

    component_files = files.withColumns(
        {
            "stem": F.regexp_replace("file_path", r"\.[^.]*\z", ""),
            "extension": F.substring_index("file_path", ".", -1),
        }
    ).where(F.col("extension").isin(*EXTENSIONS))
    if "uri" in files.columns:
        raw_headers = component_files.withColumn(
            "head", F.arrow_udf(read_heads, "binary").asNondeterministic()("uri")
        )
        uri_aggs = {
            f"{ext}_uri": f"max(uri) FILTER (WHERE extension = '{ext}')"
            for ext in EXTENSIONS
        }
        sets = materialize(_validate_sets(_read_headers(raw_headers), **uri_aggs))
        slices = _plan_slices(select_valid_sets(sets), records_per_slice)
    else:
        raw_headers = component_files.selectExpr(
            "*",
            f"substring(file_bytes, 1, {HEADER}) AS head",
            "length(file_bytes) AS file_size",
        )
        spans = F.expr(
            f"IF(entries > 0 AND NOT cut, {_slice_spans_sql(records_per_slice)}, NULL)"
        )
        sets = materialize(
            _validate_sets(
                _read_headers(raw_headers).withColumn("spans", spans),
                spans="max(spans)",
            )
        )
        slices = _split_into_slices(
            component_files, select_valid_sets(sets), records_per_slice
        )
    rejected = sets.where("outcome IS NOT NULL").select(*SET_COLUMNS, "outcome")
    return slices.mapInArrow(decode_slices, RECORD_SCHEMA).unionByName(
        rejected, allowMissingColumns=True
    )


def _read_headers(component_files: DataFrame) -> DataFrame:
    """Parse each file's ``head`` bytes into columns, and flag files shorter than their declared size as ``cut``."""
    dbf_header = f"""struct({_little_endian_sql("head", 4, 4)} AS records,
                     {_little_endian_sql("head", 8, 2)} AS header,
                     {_little_endian_sql("head", 10, 2)} AS width)"""
    declared_size = f"greatest({HEADER}, 2 * {_big_endian_sql('head', '24')})"
    min_size = f"IF(extension = 'dbf', greatest({DBF_BLOCK_SIZE}, dbf.header + dbf.records * dbf.width), {declared_size})"
    bbox = f"transform(sequence(36, 60, 8), at -> {_ieee_double_sql('head', 'at')})"
    return (
        component_files.withColumn(
            "box", F.expr(f"IF(extension = 'shp', {bbox}, NULL)")
        )
        .withColumn("dbf", F.expr(f"IF(extension = 'dbf', {dbf_header}, NULL)"))
        .withColumn(
            "entries",
            F.expr(
                f"IF(extension = 'shx', ({declared_size} - {HEADER}) DIV {ENTRY}, NULL)"
            ),
        )
        .withColumn("cut", F.expr(f"file_size < {min_size}"))
    )


def _slice_spans_sql(records_per_slice: int) -> str:
    """Return SQL that computes each slice's byte range in the .shp from the .shx index."""
    # An index entry holds a record's offset and length in 16-bit words; the record header adds four words.
    offset = _big_endian_sql("chunk", "at")
    length = _big_endian_sql("chunk", "at + 4")
    entry_offsets = f"sequence(0, length(chunk) - {ENTRY}, {ENTRY})"
    record_count, _ = _slice_sizes_sql(records_per_slice)
    span = let(
        f"""named_struct('start', 2 * array_min(transform({entry_offsets}, at -> {offset})),
                         'stop', 2 * array_max(transform({entry_offsets}, at -> {offset} + 4 + {length})))""",
        chunk=f"substring(whole, {HEADER} + 1 + {ENTRY} * first, {ENTRY} * {record_count})",
    )
    return let(
        f"transform(sequence(0, entries - 1, {records_per_slice}), first -> {span})",
        whole="file_bytes",
    )


def _validate_sets(headers: DataFrame, **further: str) -> DataFrame:
    """Return one row per set, with any ``further`` aggregates. ``outcome`` is the rejection reason, or null."""
    sets = aggregate(
        headers,
        ["stem"],
        **{
            name: f"max_by({name}, extension = 'shp')"
            for name in ("dataset", "layer", "srid", "zone")
        },
        **{name: f"max({name})" for name in ("entries", "dbf", "box")},
        **further,
        files="count(*)",
        cut="bool_or(cut)",
    )
    outcome = f"""CASE
        WHEN files < {len(EXTENSIONS)} THEN 'missing_file'
        WHEN cut THEN 'truncated'
        WHEN zone IS NULL AND NOT {is_known_srid("srid")} THEN 'bad_srid' END"""
    return sets.selectExpr(
        "*", "concat(stem, '.shp') AS file_path", f"{outcome} AS outcome"
    )


def _slice_sizes_sql(records_per_slice: int) -> tuple[str, str]:
    """Return SQL for the record count of the slice starting at ``first``, and for how many of those are in the .dbf."""
    record_count = f"least({records_per_slice}, entries - first)"
    return record_count, f"greatest(0, least({record_count}, dbf.records - first))"


def _plan_slices(sets: DataFrame, records_per_slice: int) -> DataFrame:
    """Return one row per slice of files given by URI, with the ``plan`` a task needs to fetch it."""
    record_count, dbf_count = _slice_sizes_sql(records_per_slice)
    uris = ", ".join(f"{ext}_uri AS {ext}" for ext in EXTENSIONS)
    plan = f"struct({uris}, dbf.header, dbf.width, {record_count} AS count, {dbf_count} AS described) AS plan"
    slices = sets.where("entries > 0").selectExpr(
        "*", f"explode(sequence(0, entries - 1, {records_per_slice})) AS first"
    )
    return spread(slices.selectExpr(*SET_COLUMNS, "first", plan), "file_path", "first")


def _split_into_slices(
    component_files: DataFrame, sets: DataFrame, records_per_slice: int
) -> DataFrame:
    """Return one row per slice with its bytes from all three files. The .dbf bytes start with the file header."""
    record_count, dbf_count = _slice_sizes_sql(records_per_slice)
    part = f"""CASE extension
        WHEN 'shp' THEN substring(file_bytes, least(span.start, size) + 1, least(span.stop - span.start, size))
        WHEN 'shx' THEN substring(file_bytes, {HEADER} + 1 + {ENTRY} * first, {ENTRY} * {record_count})
        ELSE concat(substring(file_bytes, 1, dbf.header),
                    substring(file_bytes, dbf.header + 1 + dbf.width * first, dbf.width * {dbf_count})) END"""
    whole_files = component_files.select("stem", "extension", "file_bytes").join(
        sets, "stem"
    )
    parts = (
        with_pinned(
            whole_files, file_bytes=F.col("file_bytes"), size=F.length("file_bytes")
        )
        .selectExpr("*", "posexplode(spans) AS (slice_no, span)")
        .selectExpr("*", f"bigint(slice_no) * {records_per_slice} AS first")
        .selectExpr(*SET_COLUMNS, "first", "span.start", "extension", f"{part} AS part")
    )
    by_extension = {
        ext: f"max(part) FILTER (WHERE extension = '{ext}')" for ext in EXTENSIONS
    }
    return aggregate(parts, [*SET_COLUMNS, "first", "start"], **by_extension)


def _big_endian_sql(data: str, offset: str) -> str:
    return f"bigint(conv(hex(substring({data}, {offset} + 1, 4)), 16, 10))"


def _ieee_double_sql(data: str, offset: str) -> str:
    """Return SQL that decodes a little-endian double. NaN decodes as infinity; zero and subnormals as nearly zero."""
    magnitude = "(1 + (high % 1048576 + low / pow(2, 32)) / 1048576) * pow(2, shiftright(high, 20) % 2048 - 1023)"
    words = {
        "low": _little_endian_sql(data, offset, 4),
        "high": _little_endian_sql(data, f"{offset} + 4", 4),
    }
    return let(f"IF(shiftright(high, 31) = 1, -1, 1) * {magnitude}", **words)


def _little_endian_sql(data: str, offset: int | str, width: int) -> str:
    reversed_bytes = ", ".join(
        f"substring({data}, {offset} + {position}, 1)"
        for position in range(width, 0, -1)
    )
    return f"bigint(conv(hex(concat({reversed_bytes})), 16, 10))"
