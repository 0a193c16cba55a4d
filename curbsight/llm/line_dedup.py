"""Deduplicate lines that many documents share, using an index built incrementally from batches.

A line's *key* is the line trimmed of ASCII whitespace, with A to Z lowercased. The index stores
128-bit key hashes in leveled sorted runs: Parquet tables bucketed and sorted by hash. Each new batch
is anti-joined against the runs with a sort-merge join that does not shuffle them. The remaining hashes
are new, and the batch's highest ``doc_id`` containing such a line becomes its *owner*. The batch then
writes its own run, with these owners and its document count for every hash. Whenever a level
accumulates ``fan_in`` runs, they are compacted into one run on the next level.

Everything runs in Spark SQL. Texts are shuffled once, to join them with the line numbers to drop.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbsight.llm.columns import ascii_lower, document_key, temp_column_name, text_of
from curbsight.llm.joins import join_skewed
from curbsight.operators.frames import aggregate, get_shuffle_partitions
from curbsight.sources import filesystem
from curbsight.sources.bucketed import BucketSpec
from curbsight.sources.scratch import materialize, compute_metrics, new_scratch_path

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
FAN_IN = 3

_WHITESPACE = " \t\n\x0b\x0c\r"
_HASH_COLUMNS = ["hash_high", "hash_low"]
_INDEX_ENTRY_SCHEMA = (
    "hash_high bigint, hash_low bigint, owner bigint, documents bigint"
)
_COMPLETE_MARKER = "_COMPLETE"


def dedupe_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    num_batches: int = 4,
    with_counts: bool = True,
) -> DataFrame:
    """Remove lines whose key occurs in at least ``min_documents`` documents, except from the highest such ``doc_id``.

    Keys shorter than ``min_length`` code points are always kept. The corpus is added to a new :class:`LineIndex`
    in ``num_batches`` ID ranges, highest first; the result does not depend on the number of batches. See
    :meth:`LineIndex.strip` for the output columns and edge cases.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, new_scratch_path(spark), min_length)
    lines = index.hash_lines(docs)
    percentiles = F.lit([i / num_batches for i in range(num_batches)])
    boundaries = (
        lines.select(F.percentile_approx("document.doc_id", percentiles, 100)).first()[
            0
        ]
        or []
    )
    doc_id = F.col("document.doc_id")
    for high, low in pairwise([None, *sorted(set(boundaries[1:]), reverse=True), None]):
        lower_bound_filter = F.lit(True) if low is None else doc_id > low
        upper_bound_filter = (
            F.lit(True) if high is None else (doc_id <= high) | doc_id.isNull()
        )
        index.add(lines.where(lower_bound_filter & upper_bound_filter))
    return index.strip(docs, lines, min_documents, with_counts)


@dataclass(frozen=True, order=True)
class SortedRun:
    """A sorted table of the line hashes from batches ``first`` through ``last``."""

    first: int
    last: int
    level: int
    buckets: int
    path: str


class LineIndex:
    """A persistent index of line hashes, stored as runs in ``folder``. A later session can reopen it and resume.

    A run becomes visible only once it is marked complete, and is named after its batch, so an interrupted job is safe
    to rerun. Compacted runs are not deleted; retain them for as long as their batches may be replayed. A new run has
    one bucket per shuffle partition of the session, and never fewer than the previous run. Only one job at a time
    should add batches, and always with the same ``min_length``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_length: int = MIN_LENGTH,
        fan_in: int = FAN_IN,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)
        self.min_length, self.fan_in = min_length, fan_in

    def dedupe_batch(
        self, docs: DataFrame, min_documents: int = MIN_DOCUMENTS
    ) -> DataFrame:
        """Index new documents and return them without the lines that are now frequent. Existing owners do not change.

        Idempotent: a batch is identified by a content hash, so replaying it adds nothing and returns the same rows.
        """
        lines = self.hash_lines(docs)
        checksum_exprs = {
            column: f"sum(CAST(xxhash64(document, line, {column}) AS decimal(28)))"
            for column in _HASH_COLUMNS
        }
        batch_name = hashlib.sha256(
            repr(sorted(compute_metrics(lines, **checksum_exprs).items())).encode()
        ).hexdigest()[:32]
        existing_ids = [
            run.last
            for run in self._complete_runs()
            if f"-{batch_name}." in filesystem.base_name(run.path)
        ]
        return self.strip(
            docs,
            lines,
            min_documents,
            up_to=existing_ids[0] if existing_ids else self.add(lines, batch_name),
        )

    def hash_lines(self, docs: DataFrame) -> DataFrame:
        """Materialize the ``document``, ``line`` number and hash of every line whose key meets ``min_length``."""
        lines = docs.select(
            document_key().alias("document"),
            F.split(ascii_lower(text_of()), "\n").alias("lines"),
        ).select("document", F.posexplode_outer("lines").alias("line", "content"))
        keys = lines.select(
            "document", "line", F.btrim("content", F.lit(_WHITESPACE)).alias("key")
        )
        hash_cols = (
            F.xxhash64(F.lit(name), "key").alias(name) for name in _HASH_COLUMNS
        )
        return materialize(
            keys.where(F.length("key") >= self.min_length).select(
                "document", "line", *hash_cols
            )
        )

    def add(self, lines: DataFrame, name: str = "batch") -> int:
        """Index a batch of hashed lines and return its batch ID. Its documents must not be in any earlier batch."""
        runs = self.runs()
        hash_doc_pairs = lines.select(*_HASH_COLUMNS, "document.doc_id").distinct()
        new_hashes = aggregate(lines, _HASH_COLUMNS, owner="max(document.doc_id)")
        for run in runs:
            new_hashes = new_hashes.join(
                self._read(run).hint("merge"), _HASH_COLUMNS, "anti"
            )
        doc_counts = aggregate(hash_doc_pairs, _HASH_COLUMNS, documents="count(*)")
        batch_id, num_buckets = (
            (runs[-1].last + 1, runs[-1].buckets) if runs else (1, 1)
        )
        entries = new_hashes.join(doc_counts, _HASH_COLUMNS, "right")
        self._write(
            entries,
            batch_id,
            batch_id,
            0,
            max(num_buckets, get_shuffle_partitions(self.spark)),
            name,
        )
        self._compact()
        return batch_id

    def strip(
        self,
        docs: DataFrame,
        lines: DataFrame,
        min_documents: int = MIN_DOCUMENTS,
        with_counts: bool = True,
        up_to: float = math.inf,
    ) -> DataFrame:
        """Drop lines from ``text`` that occur in at least ``min_documents`` documents and are owned by another one.

        ``lines`` holds the hashed lines of ``docs``. Lines are split on ``\\n``, and the owner keeps all its copies
        of a line. ``with_counts`` adds ``n_lines``, counted before dropping, and ``n_dropped``. A null or empty text
        counts as one empty line and is unchanged; a text whose lines are all dropped becomes empty. Rows with the
        same ``doc_id`` count as one document, as do all rows with a null ``doc_id``, which rank below every ID. Only
        batches with an ID of at most ``up_to`` are considered.
        """
        frequent_hashes = materialize(
            self._merged(self.runs(up_to)).where(F.col("documents") >= min_documents)
        )
        duplicates = join_skewed(
            lines, frequent_hashes, _HASH_COLUMNS, "documents"
        ).where("NOT document.doc_id <=> owner")
        key_col = temp_column_name("key")
        dropped_col = temp_column_name("dropped")
        lines_col = temp_column_name("lines")
        dropped_by_doc = duplicates.groupBy(F.col("document").alias(key_col)).agg(
            F.collect_set("line").alias(dropped_col)
        )

        # Use a shuffle hash join to avoid sorting the texts. The build side is only a few bytes per dropped line.
        joined = docs.withColumn(key_col, document_key()).join(
            dropped_by_doc.hint("shuffle_hash"), key_col, "left"
        )
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
        )
        deduped_text = F.array_join(
            F.transform(kept_indices, lambda i: F.col(lines_col)[i]), "\n"
        )
        output_cols = {
            "text": F.when(F.col(dropped_col).isNull(), F.col("text")).otherwise(
                deduped_text
            )
        }
        if with_counts:
            output_cols["n_lines"] = F.size(lines_col).cast("bigint")
            output_cols["n_dropped"] = F.coalesce(
                F.array_size(dropped_col), F.lit(0)
            ).cast("bigint")
        return (
            joined.withColumn(lines_col, F.split(text_of(), "\n"))
            .withColumns(output_cols)
            .drop(key_col, dropped_col, lines_col)
        )

    def runs(self, up_to: float = math.inf) -> list[SortedRun]:
        """Return the active runs as of batch ``up_to``, oldest first."""
        complete_runs = [run for run in self._complete_runs() if run.last <= up_to]

        def is_compacted(run: SortedRun) -> bool:
            return any(
                other.level > run.level and other.first <= run.first <= other.last
                for other in complete_runs
            )

        return sorted(run for run in complete_runs if not is_compacted(run))

    def _complete_runs(self) -> list[SortedRun]:
        markers = filesystem.glob(self.spark, self.folder, f"run-*/{_COMPLETE_MARKER}")
        paths = (marker.removesuffix(f"/{_COMPLETE_MARKER}") for marker in markers)
        return [
            SortedRun(*map(int, filesystem.base_name(path).split("-")[1:-1]), path)
            for path in paths
        ]

    def _compact(self) -> None:
        while (
            len(latest_runs := self.runs()[-self.fan_in :]) == self.fan_in
            and latest_runs[0].level == latest_runs[-1].level
        ):
            first_run = latest_runs[0]
            last_run = latest_runs[-1]
            self._write(
                self._merged(latest_runs),
                first_run.first,
                last_run.last,
                last_run.level + 1,
                last_run.buckets,
                "merged",
            )

    def _merged(self, runs: list[SortedRun]) -> DataFrame:
        """Merge-join runs, smallest first, into one entry per hash. Only one run records a given hash's owner."""

        def merge(newer: DataFrame, older: DataFrame) -> DataFrame:
            joined = older.hint("merge").join(
                newer.toDF(*_HASH_COLUMNS, "new_owner", "more"), _HASH_COLUMNS, "full"
            )
            total_sql = "coalesce(documents, 0) + coalesce(more, 0) AS documents"
            return joined.selectExpr(
                *_HASH_COLUMNS, "coalesce(owner, new_owner) AS owner", total_sql
            )

        return reduce(merge, map(self._read, reversed(runs)))

    def _write(
        self,
        entries: DataFrame,
        first_batch: int,
        last_batch: int,
        level: int,
        num_buckets: int,
        name: str,
    ) -> None:
        path = f"{self.folder}/run-{first_batch:06d}-{last_batch:06d}-{level}-{num_buckets}-{name}.{uuid.uuid4().hex[:8]}"
        run_df = entries.selectExpr(
            *_HASH_COLUMNS, "bigint(owner) AS owner", "documents"
        )
        BucketSpec(num_buckets, _HASH_COLUMNS).write(
            run_df, path, {"parquet.enable.dictionary": "false"}
        )
        filesystem.create(self.spark, f"{path}/{_COMPLETE_MARKER}")

    def _read(self, run: SortedRun) -> DataFrame:
        return BucketSpec(run.buckets, _HASH_COLUMNS).read(
            self.spark, run.path, StructType.fromDDL(_INDEX_ENTRY_SCHEMA)
        )
