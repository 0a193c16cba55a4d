"""Parquet directories bucketed by key, so that joins on that key avoid a shuffle.

Spark only supports bucketing for catalog tables, so a directory is registered under a temporary table name while it
is written or opened. The table is external, so dropping it preserves the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets hashed on ``key``, each sorted by ``order`` (the key by default)."""

    count: int
    key: Sequence[str]
    order: Sequence[str] = ()

    def write(
        self,
        rows: DataFrame,
        path: str,
        options: Mapping[str, str] | None = None,
        shuffle: bool = True,
    ) -> None:
        """Write a new directory with one file per bucket. If ``shuffle`` is false, each task writes its own files."""
        rows = rows.repartition(self.count, *self.key) if shuffle else rows
        writer = (
            rows.write.options(**options or {})
            .bucketBy(self.count, *self.key)
            .sortBy(*self.order or self.key)
        )
        with _temp_table_name(rows.sparkSession) as table_name:
            writer.saveAsTable(table_name, format="parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a directory created by :meth:`write` as a DataFrame with bucketing metadata."""
        columns_ddl = ", ".join(
            f"`{column.name}` {column.dataType.simpleString()}" for column in schema
        )
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet CLUSTERED BY ({', '.join(self.key)}) "
                f"SORTED BY ({', '.join(self.order or self.key)}) INTO {self.count} BUCKETS LOCATION '{escaped_path}'"
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"curbsight_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
