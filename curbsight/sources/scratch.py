"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

A DataFrame that is used more than once is written to Parquet and read back. This truncates its lineage,
survives executor loss, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from pathlib import Path
from typing import Any, TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curbsight.session import run_concurrently
from curbsight.sources.filesystem import TemporaryFolder

Built = TypeVar("Built")

# Unlike the default codec, zstd compresses the leading bytes shared by keys and nearby coordinates.
ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
# Keys and coordinates have high cardinality, so dictionary encoding only adds overhead.
NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
# Skip the _SUCCESS marker, since nothing checks for it on scratch tables.
_WRITER_OPTIONS = (
    ZSTD_OPTIONS
    | NO_DICTIONARY_OPTIONS
    | {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
)

_lock = threading.RLock()
_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. A local session without one gets a temporary folder."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_application_folder(spark, Path(tempfile.gettempdir()).as_uri()).path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path. Data written there is cleaned up along with materialized DataFrames."""
    return f"{_get_scratch_folder(spark).path}/{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    spark: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Eagerly write ``df`` to Parquet and read it back, using ``spark`` if given or its own session otherwise.

    ``options`` are passed to the Parquet writer.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    df.write.options(**_WRITER_OPTIONS).options(**options or {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on several DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with the SQL aggregates observed during the write."""
    df, observation = observe_metrics(df, **metrics)
    return materialize(df), observation.get


def compute_metrics(df: DataFrame, **metrics: str) -> dict[str, Any]:
    """Compute SQL aggregates over all rows in a single job without a shuffle."""
    df, observation = observe_metrics(df, **metrics)
    df.write.format("noop").mode("overwrite").save()
    return observation.get


def observe_metrics(df: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach named SQL aggregates to ``df`` and return it with the Observation that holds them after a write."""
    observation = Observation()
    return (
        df.observe(
            observation, *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
        ),
        observation,
    )


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(df, row_count="count(*)")
    return materialized_df, metrics["row_count"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block when the block exits, rather than at application exit."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark), "curbsight-scratch")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def lazy_init(factory: Callable[[], Built]) -> Callable[[], Built]:
    """Defer ``factory`` until first use and cache its result. It runs in the scratch scope that is active now."""
    return cache(partial(copy_context().run, factory))


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    return _scoped_folder.get() or _get_application_folder(
        spark, get_checkpoint_dir(spark)
    )


def _get_application_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    with _lock:
        if parent not in _application_folders:
            _application_folders[parent] = TemporaryFolder(
                spark, parent, "curbsight-scratch"
            )
        return _application_folders[parent]
