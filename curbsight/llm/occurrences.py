"""Occurrence tables for phrase mining, processed on executors one size-bounded run at a time.

An *occurrence* consists of a text segment (``piece``), a word ``position`` within it, and the ``group`` of the phrase
that starts there. A *run* holds the occurrences from a few megabytes of documents, sorted by piece and position, and
stores each group once. A candidate group has a ``head`` and ``tail``, which identify the phrase across runs, and its
``count`` in this run. For a unigram, head and tail are the language and the word. For a longer phrase, they are the IDs
of the phrase without its last word and without its first. A frequent-phrase group has only its ID, ``phrase``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext

from curbsight.llm.batches import flatten_to_bytes, slice_batches

RUN_SCHEMA = "run bigint, occurrences binary, groups binary"
# A *slot* is a bit-packed ID for one group of one run. From high to low bits, it holds the partition, run and group.
GROUP_BITS, _RUN_BITS = 26, 13

_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_SPACES = b" \t"
_LETTER, _SPACE, _PIECE_END = range(3)
_BYTE_KINDS = bytes(
    _PIECE_END if byte in _PIECE_ENDS else _SPACE if byte in _SPACES else _LETTER
    for byte in range(256)
)
_COLUMN_ENCODINGS = {
    "piece": "DELTA_BINARY_PACKED",
    **dict.fromkeys(("head", "tail"), "DELTA_LENGTH_BYTE_ARRAY"),
    **dict.fromkeys(("position", "group", "count", "phrase"), "BYTE_STREAM_SPLIT"),
}


class OccurrenceRun(NamedTuple):
    """Occurrences of phrases of a single length in a batch of documents."""

    occurrences: pa.Table
    groups: pa.Table

    @classmethod
    def of(
        cls,
        piece: np.ndarray,
        position: np.ndarray,
        head: pa.DictionaryArray,
        tail: pa.DictionaryArray,
    ) -> OccurrenceRun:
        """Build a run by grouping sorted candidate occurrences by head and tail."""
        num_tails = max(len(tail.dictionary), 1)
        pair_ids = (
            head.indices.to_numpy().astype(np.int64) * num_tails
            + tail.indices.to_numpy()
        )
        unique_pairs, group_ids, counts = np.unique(
            pair_ids, return_inverse=True, return_counts=True
        )
        keys = {
            "head": head.dictionary.take(unique_pairs // num_tails),
            "tail": tail.dictionary.take(unique_pairs % num_tails),
        }
        return cls(
            pa.table(
                {
                    "piece": piece,
                    "position": position,
                    "group": group_ids.astype(np.int32),
                }
            ),
            pa.table({**keys, "count": counts}),
        )

    def semi_join(self, group_ids: np.ndarray, phrase_ids: np.ndarray) -> OccurrenceRun:
        """Filter occurrences to the candidates in ``group_ids`` and map those groups to the frequent ``phrase_ids``."""
        order = np.argsort(phrase_ids)
        new_group_ids = pc.index_in(
            self.occurrences["group"], pa.array(group_ids[order])
        )
        matched = (
            self.occurrences.drop_columns("group")
            .append_column("group", new_group_ids)
            .drop_null()
        )
        return OccurrenceRun(matched, pa.table({"phrase": phrase_ids[order]}))

    def merge_join(self) -> OccurrenceRun:
        """Generate longer candidates by joining frequent phrases with those that start one word later."""
        piece, position, group = (
            self.occurrences[name].to_numpy() for name in ("piece", "position", "group")
        )
        phrase_ids = self.groups["phrase"].combine_chunks()
        # This is a self-join on a sorted table, so each row can only match the next row.
        left_rows = np.flatnonzero(
            (piece[1:] == piece[:-1]) & (position[1:] == position[:-1] + 1)
        )
        head, tail = (
            pa.DictionaryArray.from_arrays(group[rows], phrase_ids)
            for rows in (left_rows, left_rows + 1)
        )
        return OccurrenceRun.of(piece[left_rows], position[left_rows], head, tail)

    def as_row(self, run_id: int) -> pa.RecordBatch:
        """Serialize the run as a single row of ``RUN_SCHEMA``."""
        return pa.record_batch(
            {
                "run": [run_id],
                "occurrences": [_serialize_table(self.occurrences)],
                "groups": [_serialize_table(self.groups)],
            }
        )


def word_runs(
    batches: Iterator[pa.RecordBatch], run_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Convert rows of ``lang`` and ``text`` into serialized unigram runs."""
    partition_id = TaskContext.get().partitionId()
    run_ids = iter(range(partition_id << _RUN_BITS, (partition_id + 1) << _RUN_BITS))
    for batch in batches:
        offset = 0
        for texts in slice_batches([batch["text"]], run_bytes):
            if (run_id := next(run_ids, None)) is None:
                raise ValueError(
                    f"a partition makes more than {2**_RUN_BITS} runs; split it or raise run_bytes"
                )
            yield _build_unigram_run(
                batch["lang"].slice(offset, len(texts)), texts
            ).as_row(run_id)
            offset += len(texts)


def list_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``head``, ``tail``, ``count`` and ``slot`` for each candidate group generated from the serialized runs."""
    for run_id, candidates, _ in _iter_candidates(batches):
        groups = candidates.groups
        if len(groups) >> GROUP_BITS:
            raise ValueError(
                f"a text has more than {2**GROUP_BITS} distinct phrases of one length"
            )
        slots = pa.array((run_id << GROUP_BITS) + np.arange(len(groups)))
        yield from groups.append_column("slot", slots).to_batches(1 << 16)


def keep_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filter each serialized run to the occurrences of its ``frequent`` candidates, whose IDs are in ``phrases``."""
    for run_id, candidates, row in _iter_candidates(batches):
        group_ids, phrase_ids = (
            row[name].flatten().to_numpy() for name in ("frequent", "phrases")
        )
        yield candidates.semi_join(group_ids, phrase_ids).as_row(run_id)


def _iter_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, OccurrenceRun, pa.RecordBatch]]:
    """Yield each serialized run's ID, candidates and row. Unigrams are used as is; phrases are extended by one word."""
    for batch in batches:
        for row in (batch.slice(index, 1) for index in range(len(batch))):
            run = OccurrenceRun(
                _deserialize_table(row["occurrences"][0]),
                _deserialize_table(row["groups"][0]),
            )
            yield row["run"][0].as_py(), (
                run.merge_join() if "phrase" in run.groups.column_names else run
            ), row


def _build_unigram_run(langs: pa.Array, texts: pa.Array) -> OccurrenceRun:
    """Build a run of unigrams. An extra group per language, keyed by the empty word, holds its total word count."""
    data, text_starts = flatten_to_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )
    lowercased = data.tobytes().lower()
    byte_kinds = np.frombuffer(lowercased.translate(_BYTE_KINDS), np.uint8)
    word_starts, word_ends = (
        np.flatnonzero(np.diff(byte_kinds == _LETTER, prepend=False)).reshape(-1, 2).T
    )
    offsets = np.concatenate([[0], np.cumsum(word_ends - word_starts)]).astype(np.int32)
    word_bytes = lowercased.translate(None, _PIECE_ENDS + _SPACES)
    words = pa.StringArray.from_buffers(
        len(word_starts), pa.py_buffer(offsets), pa.py_buffer(word_bytes)
    )

    piece_ends = np.searchsorted(word_starts, np.flatnonzero(byte_kinds == _PIECE_END))
    piece_lengths = np.diff(piece_ends, prepend=0)
    piece = np.repeat(np.arange(len(piece_lengths), dtype=np.int32), piece_lengths)
    position = (
        np.arange(len(word_starts)) - (piece_ends - piece_lengths)[piece]
    ).astype(np.int32)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(word_starts, text_starts))
    )
    word_langs = langs.cast(pa.string()).dictionary_encode().take(text_indices)

    run = OccurrenceRun.of(piece, position, word_langs, words.dictionary_encode())
    totals = run.groups.group_by("head", use_threads=False).aggregate(
        [("count", "sum")]
    )
    total_groups = pa.table(
        {
            "head": totals["head"],
            "tail": pa.repeat("", len(totals)),
            "count": totals["count_sum"],
        }
    )
    return run._replace(groups=pa.concat_tables([run.groups, total_groups]))


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    encodings = {name: _COLUMN_ENCODINGS[name] for name in table.column_names}
    pq.write_table(
        table, sink, compression="zstd", use_dictionary=False, column_encoding=encodings
    )
    return sink.getvalue().to_pybytes()


def _deserialize_table(serialized: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(serialized.as_buffer())).read(
        use_threads=False
    )
