"""Join and sampling helpers that avoid skew regardless of row and task count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 2000


def join_skewed(
    df: DataFrame,
    summary_df: DataFrame,
    on: Sequence[str],
    count_col: str,
    how: str = "inner",
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner or left join ``df`` to ``summary_df``, which has one row per join key with its row count in ``count_col``.

    A key is hot if it accounts for more than 1 / ``hot_keys`` of all rows, so fewer than ``hot_keys`` keys are hot.
    Hot keys use a broadcast join, so their rows are not shuffled. The remaining keys use a shuffle join.
    Both DataFrames are read more than once and should be materialized.
    """
    on = list(on)
    total_count = summary_df.select(F.sum(count_col)).first()[0] or 0
    hot_df = F.broadcast(
        summary_df.where(F.col(count_col) > max(1, total_count // hot_keys))
    )
    return df.join(hot_df, on).unionByName(
        df.join(hot_df, on, "anti").join(summary_df, on, how)
    )


def sample_by_hash(df: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest 64-bit ``hash_col``: a uniform sample independent of partitioning.

    A plain sort and limit would send ``limit`` rows from every task to a single task. To avoid that, a histogram of
    the high-order bits is used to pick a threshold that prefilters the input to not many more than ``limit`` rows.
    """
    # Buckets double in width from the lowest hash up, so the threshold is at most twice as high as necessary.
    bucket = F.floor(F.log2(hash_col.cast("double") + 2.0**63 + 1))
    cumulative_count, max_bucket = 0, 0
    for max_bucket, count in sorted(df.groupBy(bucket).count().collect()):
        if (cumulative_count := cumulative_count + count) >= limit:
            break
    return df.where(bucket <= max_bucket).orderBy(hash_col).limit(limit)
