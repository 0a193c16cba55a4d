"""A folder of intermediate tables that can be reopened without triggering a Spark job."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbsight.sources import filesystem
from curbsight.sources.bucketed import BucketSpec
from curbsight.sources.scratch import ZSTD_OPTIONS

_METADATA_FILE = "_facts.json"


@dataclass(frozen=True)
class TableLayout:
    """Tables under ``path``, each stored with its schema and bucket spec, plus shared metadata."""

    spark: SparkSession
    path: str

    def part(self, name: str) -> TableLayout:
        """Return the layout rooted at the subfolder ``name``."""
        return TableLayout(self.spark, f"{self.path}/{name}")

    def write_facts(self, **metadata: Any) -> None:
        """Write JSON-serializable metadata, failing if it already exists."""
        filesystem.create(
            self.spark, f"{self.path}/{_METADATA_FILE}", json.dumps(metadata)
        )

    def facts(self) -> dict[str, Any]:
        """Read the metadata written by :meth:`write_facts`."""
        return json.loads(
            filesystem.read_text(self.spark, f"{self.path}/{_METADATA_FILE}")
        )

    def exists(self) -> bool:
        """Return whether the metadata file exists."""
        return filesystem.exists(self.spark, f"{self.path}/{_METADATA_FILE}")

    def write(
        self,
        name: str,
        rows: DataFrame,
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
        shuffle: bool = True,
    ) -> None:
        """Write a table, either bucketed by ``buckets`` or partitioned by ``partition_by``.

        Pass ``shuffle=False`` if the rows are already partitioned to match the buckets.
        """
        table = self.part(name)
        options = ZSTD_OPTIONS | dict(options or {})
        if buckets:
            buckets.write(rows, table.path, options, shuffle)
        else:
            rows.write.options(**options).partitionBy(*partition_by).parquet(table.path)
        table.write_facts(
            schema=rows.schema.jsonValue(), buckets=buckets and asdict(buckets)
        )

    def read(self, name: str, subfolders: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or only the given partition ``subfolders``, which avoids listing the others."""
        table = self.part(name)
        metadata = table.facts()
        schema = StructType.fromJson(metadata["schema"])
        if metadata["buckets"]:
            return BucketSpec(**metadata["buckets"]).read(
                self.spark, table.path, schema
            )
        paths = (
            [table.path]
            if subfolders is None
            else [f"{table.path}/{subfolder}" for subfolder in subfolders]
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", table.path)
            .parquet(*paths)
        )
