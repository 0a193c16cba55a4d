"""DataFrame utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.schemas import TABLES
from curbsight.session import spark_settings

# A single task can process this many rows, so inputs up to this size need no skew handling.
FEW_ROWS = 2_000_000
_ROWS_PER_TASK = 100_000
# Maximum size of the bloom_prefilter bitmap, in 64-bit words.
_BITMAP_WORDS = 2**19


def with_pinned(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each one exactly once per row.

    Spark inlines a column's expression into every filter that uses it, and re-evaluates it for every
    row that a later ``explode`` produces. A single-row generator acts as an optimization barrier.
    """
    temp_cols = [f"_new_{name}" for name in columns]
    dropped_cols = ", ".join(
        [*temp_cols, *(name for name in df.columns if name in columns)]
    )
    generator = (
        f"inline(array(struct({', '.join(temp_cols)}))) AS ({', '.join(columns)})"
    )
    return df.withColumns(dict(zip(temp_cols, columns.values()))).selectExpr(
        f"* EXCEPT ({dropped_cols})", generator
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_where(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    condition: Column,
    how: str = "inner",
) -> DataFrame:
    """Equi-join on ``on`` with an additional ``condition``, keeping only the join key columns from ``left``."""
    right_aliases = {name: f"_right_{name}" for name in on}
    keys_match = F.expr(
        " AND ".join(f"{name} = {alias}" for name, alias in right_aliases.items())
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), keys_match & condition, how
    ).drop(*right_aliases.values())


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a per-key aggregate in a form that allows skew join optimization.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
    In a plain join, ``summary`` would keep its partitioning, and a hot key's rows would all go to one task.
    """
    return rows.join(
        with_pinned(summary, **{name: F.col(name) for name in on}), list(on), how
    )


def with_maybe_among(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add ``_maybe``, a Bloom filter test of whether a row's ``on`` columns occur in ``keys``.

    False positives are possible, but false negatives are not. The filter is a broadcast bitmap of key
    hashes with bounded size, so ``rows`` is not shuffled.
    """
    hash_expr = f"xxhash64({', '.join(on)})"
    word_index = f"pmod({hash_expr} >> 6, {_BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int({hash_expr} & 63))"
    cast_keys = keys.select(
        *(F.col(name).try_cast(rows.schema[name].dataType).alias(name) for name in on)
    )
    bitmap = aggregate(
        cast_keys.selectExpr(f"{word_index} AS _word", f"{bit_mask} AS _bit"),
        ["_word"],
        _bits="bit_or(_bit)",
    )
    joined = rows.join(F.broadcast(bitmap), F.expr(f"{word_index} = _word"), "left")
    return joined.selectExpr(
        *rows.columns, f"({bit_mask} & coalesce(_bits, 0)) != 0 AS _maybe"
    )


def bloom_prefilter(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep the rows flagged by :func:`with_maybe_among`, reducing the shuffle of a join against few keys."""
    return with_maybe_among(rows, keys, on).where("_maybe").drop("_maybe")


def with_group_totals(
    rows: DataFrame, by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add named per-group SQL aggregates to every row. Rows with a null grouping key get nulls.

    Unlike a window function, this does not require a whole group to fit in one task.
    """
    return join_summary(rows, aggregate(rows, by, **aggregates), by, "left").select(
        *rows.columns, *aggregates
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, rows: float) -> int:
    """Return a partition count that keeps partition size bounded for a row count of ``rows``."""
    return max(int(rows) // _ROWS_PER_TASK, get_shuffle_partitions(spark))


def tune_shuffle_for_rows(spark: SparkSession, rows: float) -> AbstractContextManager:
    """Return a context manager that tunes shuffles for inputs with a row count of at most ``rows``.

    For small inputs it disables AQE so that each step runs as one job, because pausing for statistics
    after every shuffle takes longer than the work itself. The settings apply to the whole session
    until the context exits, so don't run large jobs concurrently.
    """
    if rows > FEW_ROWS:
        return nullcontext()
    num_partitions = min(get_shuffle_partitions(spark), 1 + int(rows) // _ROWS_PER_TASK)
    return spark_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_partitions),
        },
    )


def spread(df: DataFrame, *key: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step with high fan-out.

    AQE sizes partitions by input size, so it would coalesce a small but expensive input into one task.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *key)


def repartition_if_large(df: DataFrame, rows: float, *key: str) -> DataFrame:
    """Repartition like :func:`spread` before a step that holds about ``rows`` rows in memory.

    Small inputs are returned unchanged. The partition count grows with the row count, so partition
    size stays bounded regardless of the session's shuffle partition setting.
    """
    num_partitions = int(rows) // _ROWS_PER_TASK
    return (
        df
        if num_partitions < 2
        else df.repartition(
            max(num_partitions, get_shuffle_partitions(df.sparkSession)), *key
        )
    )


def aggregate(df: DataFrame, by: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by columns and compute named SQL aggregates."""
    return df.groupBy(*by).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def lookup(mapping: Mapping[object, object], key: Column) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is absent."""
    return (
        F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))[key]
        if mapping
        else F.lit(None)
    )


def literal_rows(spark: SparkSession, *expressions: str) -> DataFrame:
    """Create a DataFrame from constant SQL expressions, which may generate multiple rows."""
    return spark.range(0, 1, numPartitions=1).selectExpr(*expressions)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Create an empty DataFrame with the schema of the named table."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {column}"
        for column, data_type in TABLES[name].columns.items()
    )
    return literal_rows(spark, *null_exprs).where("false")
