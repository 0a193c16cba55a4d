"""A versioned store of Parquet tables with atomic multi-table commits.

Manually added tables live at ``<folder>/<name>.parquet``. Jobs never overwrite them or each other's
output: they write to a new ``<folder>/versions/<version>/<name>`` and then create an empty commit
marker in that version. Readers only see committed versions, so a job that fails midway has no
effect, and a job can safely replace the tables it is reading.

A store may hold many cities, partitioned by a ``dataset`` column; gids are unique only within a city. The
path ``<folder>/dataset=<city>`` opens one city for reading and writing as if it were a standalone store.

The store also maintains key high-water marks and spatial indexes. Each table records the highest keys it has
ever held or referenced, so that keys are never reused. Spatial indexes are rebuilt as part of every version
that changes one of their source layers.
"""

from __future__ import annotations

import copy
import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbsight.operators.frames import literal_rows, get_shuffle_partitions, union_all
from curbsight.schemas import (
    BOX_COLUMNS,
    CITY_TABLES,
    KEY_COLUMNS,
    SchemaError,
    check_schema,
)
from curbsight.session import run_concurrently
from curbsight.sources import filesystem, subfolders
from curbsight.sources.changes import TableChange, WritableModel, Tables
from curbsight.sources.indexes import INDEXES, Grid, IndexSpec
from curbsight.sources.layouts import TableLayout
from curbsight.sources.scratch import (
    ZSTD_OPTIONS,
    compute_metrics,
    observe_metrics,
    scratch_scope,
    get_checkpoint_dir,
)

log = logging.getLogger(__name__)

# Marker files: the version is committed; the table is a delta on earlier versions; the table's schema.
_PUBLISHED = "_PUBLISHED"
_PARTIAL = "_partial"
_SCHEMA = "_schema"
# Metadata files: a table's key high-water marks; the single city that a version is scoped to.
_MARKS, _CITY = "_highest_keys", "_city"
_CITY_PARTITION_MARKER = "/dataset="


class TableVersion:
    """The output of one commit by ``stage``, built from the inputs identified by ``token``."""

    def __init__(self, spark: SparkSession, path: str, city: str | None = None):
        self.spark = spark
        self.path = path
        self._city = city
        number, self.stage, self.token, _ = filesystem.base_name(path).split(".")
        self.number = int(number)

    def names(self) -> list[str]:
        """List the tables and models in this version."""
        entries = map(
            filesystem.base_name, filesystem.glob(self.spark, self.path, "[^_]*")
        )
        return [name for name in entries if "." not in name]

    def has(self, entry: str) -> bool:
        """Return whether this version contains a table or file with the given name."""
        return filesystem.exists(self.spark, f"{self.path}/{entry}")

    def changes(self, name: str) -> bool:
        """Return whether this version may have changed a table for the store or city it was opened from."""
        if not self.has(name):
            return False
        is_city_scoped = self._city and self.has(_CITY)
        return (
            not is_city_scoped
            or filesystem.read_text(self.spark, f"{self.path}/{_CITY}") == self._city
        )

    def read(self, name: str) -> DataFrame:
        """Read the rows this version wrote for a table, filtered to the city it was opened from, if any."""
        return _filter_by_city(self.read_all(name, self._city), self._city)

    def read_all(self, name: str, city_hint: str | None = None) -> DataFrame:
        """Like :meth:`read`, but for all cities. If ``city_hint`` has a partition, only that one is listed and read."""
        path = f"{self.path}/{name}"
        schema = json.loads(filesystem.read_text(self.spark, f"{path}/{_SCHEMA}"))
        reader = self.spark.read.schema(StructType.fromJson(schema))
        if city_hint and self.has(
            f"{name}/{(city_dir := subfolders.partition_dir_name('dataset', city_hint))}"
        ):
            return reader.option("basePath", path).parquet(
                f"{path}/{filesystem.escape_glob(city_dir)}"
            )
        with subfolders.limit_listing_parallelism(self.spark):
            return reader.parquet(path)

    def write(
        self,
        name: str,
        content: DataFrame | TableChange | WritableModel,
        is_first: bool = False,
        max_keys: Mapping[str, int] | None = None,
    ) -> None:
        """Write a table or model to this version. The first version of a table is always a full snapshot.

        ``max_keys`` holds the previous high-water marks of its key columns. New rows can only increase them.
        """
        path = f"{self.path}/{name}"
        if not isinstance(content, DataFrame | TableChange):
            content.save(path)
            return
        change = content if isinstance(content, TableChange) else TableChange(content)
        df = (
            _repartition_for_write(change.rows, change.partition_by)
            if change.partition_by
            else change.rows
        )
        key_aggs, max_keys = _max_key_aggregates(name, df), dict(max_keys or {})
        df, observation = observe_metrics(df, **key_aggs) if key_aggs else (df, None)
        if path.startswith("file:") and _is_multi_city_overwrite(change):
            subfolders.write_partition_dirs(df, path, "dataset")
        else:
            df.write.options(**ZSTD_OPTIONS | dict(change.options)).partitionBy(
                *change.partition_by
            ).parquet(path)
        max_keys |= {
            column: max(observation.get[column], max_keys.get(column, 0))
            for column in key_aggs
        }
        if max_keys:
            filesystem.create(self.spark, f"{path}/{_MARKS}", json.dumps(max_keys))
        # Partition directory names carry no types, and schema inference costs a Spark job per version.
        filesystem.create(self.spark, f"{path}/{_SCHEMA}", df.schema.json())
        if is_first:
            return
        if change.replaces is not None:
            self.write(f"{name}.replaces", change.replaces)
        if change.replaces is not None or change.append:
            filesystem.create(self.spark, f"{path}/{_PARTIAL}")


class TableFolder:
    """A table store rooted at ``folder``, or by default at a new directory in the cluster's shared storage.

    Only one job at a time should publish a given table.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        folder = (
            folder or f"{get_checkpoint_dir(spark)}/curbsight-out-{uuid.uuid4().hex}"
        )
        root, _, city = str(folder).partition(_CITY_PARTITION_MARKER)
        self.spark = spark
        self._root = filesystem.qualify_path(spark, root)
        self.city = city.rstrip("/") or None
        self.path = (
            city_partition_path(self._root, self.city) if self.city else self._root
        )
        self._fixed_versions: list[TableVersion] | None = None

    def subfolder(self, name: str) -> TableFolder:
        """Return a separate store in a subdirectory of this one."""
        return TableFolder(self.spark, f"{self.path}/{name}")

    def is_at(self, folder: str) -> bool:
        """Return whether ``folder`` resolves to this store's path."""
        return self.path == TableFolder(self.spark, folder).path

    def versions(self) -> list[TableVersion]:
        """List the published versions, newest first."""
        if self._fixed_versions is not None:
            return self._fixed_versions
        markers = filesystem.glob(self.spark, self._root, f"versions/*/{_PUBLISHED}")
        return [
            TableVersion(self.spark, marker.removesuffix(f"/{_PUBLISHED}"), self.city)
            for marker in reversed(markers)
        ]

    def as_of(self, version: TableVersion) -> TableFolder:
        """Return a snapshot of the store as of ``version`` (inclusive), for reading."""
        snapshot = copy.copy(self)
        snapshot._fixed_versions = [
            version,
            *(other for other in self.versions() if other.path < version.path),
        ]
        return snapshot

    def names(self) -> list[str]:
        """List all tables and models."""
        unversioned = map(
            filesystem.base_name, filesystem.glob(self.spark, self._root, "*.parquet")
        )
        published = (name for version in self.versions() for name in version.names())
        return sorted(
            {name.removesuffix(".parquet") for name in (*unversioned, *published)}
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return filesystem.exists(self.spark, self.location(name))

    def location(self, name: str) -> str:
        """Return the path where a table or model was last written."""
        latest = next(
            (version for version in self.versions() if version.has(name)), None
        )
        return f"{latest.path}/{name}" if latest else f"{self._root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table: its latest full snapshot with all later deltas applied."""
        return _filter_by_city(self._read_all(name, self.city), self.city)

    def plain_location(self, name: str) -> str:
        """Return the single path holding exactly a table's current rows, for readers that need plain Parquet."""
        if self.city or len(self._in_effect(name)) > 1:
            raise ValueError(
                f"{name} in {self.path} is not one plain set of files; export it with show_table first"
            )
        return self.location(name)

    def highest_key(self, parent: str) -> int:
        """Return the highest ``parent`` key this store has ever held or referenced, or 0. New keys must exceed it.

        Dangling foreign keys and deleted rows are included. All cities in a store share the same high-water marks.
        """
        key_tables = {
            name: columns
            for name, columns in KEY_COLUMNS.items()
            if parent in columns.values()
        }
        max_keys_per_table = run_concurrently(
            self.spark, *(partial(self._marks, name) for name in key_tables)
        )
        return max(
            max_keys.get(column, 0)
            for columns, max_keys in zip(key_tables.values(), max_keys_per_table)
            for column in columns
            if columns[column] == parent
        )

    def highest_keys(self, *parents: str) -> dict[str, int]:
        """Return the :meth:`highest_key` of each given table."""
        return {parent: self.highest_key(parent) for parent in parents}

    def open_index(self, index: IndexSpec[Grid], **settings: Any) -> Grid | None:
        """Load the stored index, or return None unless it was built with ``settings`` from the current layers."""
        stored = self._stored_index(index)
        if stored and stored.facts() == {
            "settings": settings,
            "sources": self._last_changes(index.sources),
        }:
            return index.load(self.spark, stored.part("grid").path)
        return None

    def publish(
        self,
        tables: Tables,
        stage: str = "job",
        token: str = "0",
        indexes: Mapping[IndexSpec, Mapping[str, Any]] | None = None,
    ) -> TableVersion:
        """Write ``tables`` and build ``indexes`` with their settings in one atomic commit.

        An index's source layers must be in ``tables`` or already published, since manually added files can change.
        """
        previous = self.versions()
        number = previous[0].number + 1 if previous else 1
        path = f"{self._root}/versions/{number:09d}.{self._own(stage)}.{token}.{uuid.uuid4().hex[:8]}"
        version = TableVersion(self.spark, path, self.city)

        def write_table(name: str) -> None:
            content = (
                self._within_city(name, tables[name]) if self.city else tables[name]
            )
            version.write(
                name,
                content,
                not any(other.has(name) for other in previous),
                self._marks(name),
            )

        run_concurrently(self.spark, *(partial(write_table, name) for name in tables))
        if self.city:
            filesystem.create(self.spark, f"{path}/{_CITY}", self.city)
        stale = (
            index for index in INDEXES if not tables.keys().isdisjoint(index.sources)
        )
        to_build = {
            index: stored.facts()["settings"]
            for index in stale
            if (stored := self._stored_index(index))
        }
        to_build |= indexes or {}
        run_concurrently(
            self.spark,
            *(partial(self._build_index, version, *item) for item in to_build.items()),
        )
        filesystem.create(self.spark, f"{version.path}/{_PUBLISHED}")
        log.info("published %s in %s", ", ".join(tables), version.path)
        return version

    def replace(self, name: str, table: DataFrame | TableChange) -> DataFrame:
        """Publish one table and return the rows written."""
        return self.publish({name: table}).read(name)

    def last_run(self, stage: str) -> TableVersion | None:
        """Return the latest version that ``stage`` published for this store or city."""
        return next(
            (
                version
                for version in self.versions()
                if version.stage == self._own(stage)
            ),
            None,
        )

    def run_stage(
        self, stage: str, token: str, build: Callable[[], Tables]
    ) -> TableVersion:
        """Publish the result of ``build``, unless the last run of ``stage`` had the same ``token``."""
        latest = self.last_run(stage)
        if latest and latest.token == token:
            log.info("stage %s is already finished in %s", stage, latest.path)
            return latest
        with scratch_scope(self.spark):
            return self.publish(build(), stage, token)

    def _own(self, name: str) -> str:
        """Namespace a stage or index name by city, so that cities do not collide."""
        return (
            f"{name}-{hashlib.sha256(self.city.encode()).hexdigest()[:12]}"
            if self.city
            else name
        )

    def _marks(self, name: str) -> dict[str, int]:
        """Return the high-water mark of each key column of a table. Manually added tables are scanned."""
        if name not in KEY_COLUMNS or not self.has(name):
            return {}
        if filesystem.exists(
            self.spark, marks_path := f"{self.location(name)}/{_MARKS}"
        ):
            return json.loads(filesystem.read_text(self.spark, marks_path))
        df = self._read_all(name)
        key_aggs = _max_key_aggregates(name, df)
        return compute_metrics(df.select(*key_aggs), **key_aggs) if key_aggs else {}

    def _last_changes(self, names: Sequence[str]) -> list[str | None]:
        """Return, for each table, the name of the latest version that may have changed it."""
        versions = {
            filesystem.base_name(version.path): version for version in self.versions()
        }
        return [
            next(
                (key for key, version in versions.items() if version.changes(name)),
                None,
            )
            for name in names
        ]

    def _index_in(self, version: TableVersion, index: IndexSpec) -> TableLayout:
        return TableLayout(self.spark, f"{version.path}/{self._own(index.name)}.index")

    def _stored_index(self, index: IndexSpec) -> TableLayout | None:
        return next(
            filter(
                TableLayout.exists,
                (self._index_in(version, index) for version in self.versions()),
            ),
            None,
        )

    def _build_index(
        self, version: TableVersion, index: IndexSpec, settings: Mapping[str, Any]
    ) -> None:
        """Build an index inside an unpublished version, from the source layers as of that version."""
        snapshot = self.as_of(version)
        layout = self._index_in(version, index)
        source_versions = snapshot._last_changes(index.sources)
        if None in source_versions:
            raise ValueError(
                f"publish {' and '.join(index.sources)} before or together with their index"
            )
        with scratch_scope(self.spark):
            index.build(*map(snapshot.read, index.sources), **settings).save(
                layout.part("grid").path
            )
        layout.write_facts(settings=settings, sources=source_versions)

    def _read_all(self, name: str, city_hint: str | None = None) -> DataFrame:
        versions = self._in_effect(name)
        if not versions:
            return self.spark.read.parquet(f"{self._root}/{name}.parquet")
        upsert_versions = [
            version for version in versions[:-1] if version.has(f"{name}.replaces")
        ]
        if not upsert_versions:
            return union_all(version.read_all(name, city_hint) for version in versions)
        df = _union_versions(versions, name, city_hint)
        keys = _union_versions(upsert_versions, f"{name}.replaces")
        key_conditions = [
            df[column].eqNullSafe(keys[column])
            for column in keys.columns
            if column != "_version"
        ]
        return df.join(
            keys, [*key_conditions, df["_version"] < keys["_version"]], "anti"
        ).drop("_version")

    def _within_city(
        self, name: str, content: DataFrame | TableChange | WritableModel
    ) -> TableChange:
        """Scope a change to this city's partition."""
        if not isinstance(content, DataFrame | TableChange):
            raise ValueError(
                f"the model {name} cannot be stored among many cities; give the job a folder of its own"
            )
        change = content if isinstance(content, TableChange) else TableChange(content)
        keys = literal_rows(self.spark) if change.replaces is None else change.replaces
        return replace(
            change,
            rows=change.rows.withColumn("dataset", F.lit(self.city)),
            replaces=(
                None if change.append else keys.withColumn("dataset", F.lit(self.city))
            ),
            partition_by=["dataset", *change.partition_by],
        )

    def _in_effect(self, name: str) -> list[TableVersion]:
        """Return a table's latest full snapshot and all later deltas, newest first."""
        active_versions = []
        for version in self.versions():
            if version.has(name):
                active_versions.append(version)
                if not version.has(f"{name}/{_PARTIAL}"):
                    break
        return active_versions


def city_partition_path(folder: str, city: str) -> str:
    """Return the path that opens one city of a multi-city store."""
    return f"{folder}{_CITY_PARTITION_MARKER}{city}"


def read_tables(
    spark: SparkSession, folder: str, *names: str, with_boxes: bool = False
) -> list[DataFrame]:
    """Read the tables of one city and validate their schemas. Multi-city tables are rejected.

    The bounding box columns of spatially sorted tables are dropped unless ``with_boxes`` is set.
    """
    store = TableFolder(spark, folder)
    dfs = run_concurrently(spark, *(partial(store.read, name) for name in names))
    for df, name in zip(dfs, names):
        if name in CITY_TABLES and "dataset" in df.columns:
            raise SchemaError(
                f"{name} holds many cities with equal gids; open one as {city_partition_path(folder, 'NAME')}"
            )
    if not with_boxes:
        dfs = [
            df.drop(*BOX_COLUMNS) if set(BOX_COLUMNS) <= set(df.columns) else df
            for df in dfs
        ]
    return [check_schema(df, name) for df, name in zip(dfs, names)]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table and validate its schema."""
    return read_tables(spark, folder, name)[0]


def input_token(inputs: Sequence[DataFrame], *parameters: object) -> str:
    """Hash the parameters and the input files' paths, sizes and mtimes, to distinguish a restart from a new run."""
    paths = {
        filesystem.escape_glob(unquote(uri)) for df in inputs for uri in df.inputFiles()
    }
    listing = inputs[0].sparkSession.read.format("binaryFile").load(sorted(paths))
    files_hash = listing.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    return hashlib.sha256(repr((files_hash, parameters)).encode()).hexdigest()[:16]


def _max_key_aggregates(name: str, df: DataFrame) -> dict[str, str]:
    """Return SQL aggregates for the maximum of each serial key column of a table."""
    key_columns = (
        column for column in KEY_COLUMNS.get(name, ()) if column in df.columns
    )
    return {column: f"greatest(max({column}), 0)" for column in key_columns}


def _is_multi_city_overwrite(change: TableChange) -> bool:
    """Return whether a change overwrites many cities, is partitioned only by city and sets no writer options."""
    if (
        list(change.partition_by) != ["dataset"]
        or change.options
        or change.replaces is None
    ):
        return False
    return change.replaces.count() >= subfolders.MANY_SUBFOLDERS


def _filter_by_city(df: DataFrame, city: str | None) -> DataFrame:
    return df.where(F.col("dataset") == city).drop("dataset") if city else df


def _union_versions(
    versions: Sequence[TableVersion], name: str, city_hint: str | None = None
) -> DataFrame:
    return union_all(
        v.read_all(name, city_hint).withColumn("_version", F.lit(v.number))
        for v in versions
    )


def _repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Range-partition rows so that a small output partition gets one file and a large one is split across tasks."""
    keys = [name for name, dtype in df.dtypes if dtype == "bigint"]
    return df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession),
        *partition_by,
        F.xxhash64(*partition_by, *keys),
    )
