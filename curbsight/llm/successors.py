"""Pair each document with the next one in id order, without a single-partition sort."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbsight.llm.columns import text_of
from curbsight.operators.frames import get_shuffle_partitions, spread

RANGES_PER_TASK = 16


def with_next_document(
    docs: DataFrame, enrich: Callable[[DataFrame], DataFrame] = lambda docs: docs
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the columns added by ``enrich``, plus the next row's values as ``next_<name>``.

    The last document wraps around to the first. Null ids sort first, ties are broken by text, and null text is
    treated as empty. Other columns are dropped. ``enrich`` runs once, after the only shuffle, and its output is
    reused for the ``next_`` columns.
    """
    enriched = enrich(_partition_by_id_range(docs))
    window = Window.partitionBy("range").orderBy("is_borrowed", "doc_id", "text")
    value_cols = (
        name for name in enriched.columns if name not in ("range", "is_borrowed")
    )
    paired = enriched.withColumns(
        {f"next_{name}": F.lead(name).over(window) for name in value_cols}
    )
    return paired.where("NOT is_borrowed").drop("range", "is_borrowed")


def _partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Partition documents into id ranges of similar size, copying each range's lowest-id rows to the previous range."""
    ranked = docs.select(
        "doc_id",
        text_of().alias("text"),
        F.coalesce("doc_id", F.lit(-(2**63))).alias("rank"),
    )
    num_ranges = RANGES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    probabilities = _array_literal(
        [i / num_ranges for i in range(num_ranges)], "double"
    )
    quantiles = ranked.select(
        F.percentile_approx("rank", probabilities, 4 * num_ranges)
    ).first()[0] or [0]
    range_starts = sorted(
        min_rank
        for _, min_rank in ranked.groupBy(_find_range_index(quantiles))
        .min("rank")
        .collect()
    ) or [0]

    is_range_start = _array_literal(range_starts)[F.col("home")] == F.col("rank")
    replica_flags = F.when(is_range_start, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    replicated = ranked.withColumn("home", _find_range_index(range_starts)).withColumn(
        "is_borrowed", F.explode(replica_flags)
    )
    target_range = F.pmod(
        F.col("home") - F.col("is_borrowed").cast("int"), F.lit(len(range_starts))
    )
    return spread(
        replicated.select("doc_id", "text", "is_borrowed", target_range.alias("range")),
        "range",
    )


def _find_range_index(starts: list[int]) -> Column:
    """Binary search the sorted ``starts`` for the index of the last value <= ``rank``, or 0 if there is none."""
    bounds = _array_literal(starts)
    strides = F.lit([1 << power for power in reversed(range(len(starts).bit_length()))])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(bounds, idx + step) <= F.col("rank"), idx + step
        ).otherwise(idx),
    )


def _array_literal(values: list, element_type: str = "bigint") -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
