"""Benchmark decontamination: find benchmark questions and answers in documents with an Aho-Corasick automaton.

Documents and benchmark items are both tokenized into words: runs of digits, lowercased ASCII letters and
non-ASCII characters. Each ``window``-word n-gram of an item is one pattern, and a shorter item is a
single pattern. One automaton holds all patterns, so each document is scanned once and never shuffled.
Matches are mapped back to offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.llm.automaton import AhoCorasickAutomaton, TokenizedWords
from curbsight.llm.batches import map_slices
from curbsight.llm.columns import temp_column_name, text_of
from curbsight.sources.scratch import materialize_with_metrics

WINDOW_WORDS = 10
# Limit on total item text. Every Python worker holds an automaton about 20 times the size of that text.
MAX_ITEM_BYTES = 16 << 20

_MATCH_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "item_id": pa.string(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    item_text_cols: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    max_item_bytes: int = MAX_ITEM_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the ``item_text_cols`` of ``items``, e.g. question and answer.

    * ``matches``: the maximal passages covered by a single item's n-grams, in order. Each has ``item_id`` as a
      string, the word range ``first_word`` to ``end_word``, and the code point range ``start`` to ``end``
      in the original text. Ends are exclusive.
    * ``n_words``, ``n_hit``: the document's word count, and the number of words covered by any match.
    * ``item_ids``: the distinct ids of the matching items, sorted as strings.

    Null and empty texts have no words and never match, in either input. Duplicate items count once, and a null
    ``item_id`` becomes the empty string. Raises ``ValueError`` if the items exceed ``max_item_bytes`` in total.
    """
    scanned, scan_col = _with_scan_results(
        docs, items, item_text_cols, window, max_item_bytes
    )
    matches = F.col(scan_col)["matches"]
    result_cols = {
        "n_words": F.col(scan_col)["n_words"],
        "n_hit": _count_covered_words(matches),
        "item_ids": F.array_sort(F.array_distinct(matches["item_id"])),
        "matches": matches,
    }
    return scanned.withColumns(result_cols).drop(scan_col)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    item_text_cols: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    max_item_bytes: int = MAX_ITEM_BYTES,
) -> DataFrame:
    """Drop the documents in which :func:`find_contamination` finds a match, leaving the rest unchanged."""
    scanned, scan_col = _with_scan_results(
        docs, items, item_text_cols, window, max_item_bytes
    )
    return scanned.where(F.size(F.col(scan_col)["matches"]) == 0).drop(scan_col)


def _with_scan_results(
    docs: DataFrame,
    items: DataFrame,
    item_text_cols: Sequence[str],
    window: int,
    max_item_bytes: int,
) -> tuple[DataFrame, str]:
    """Add a struct column with the word count and sorted matches. Return the DataFrame and that column's name."""
    if window < 1:
        raise ValueError(f"a window has at least one word, not {window}")
    encoded_ids, texts = _collect_items(items, item_text_cols, max_item_bytes)
    automaton = AhoCorasickAutomaton.of_windows(
        texts, encoded_ids.indices.to_numpy(), window
    )
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (encoded_ids.dictionary, *automaton)
    )

    def scan_slices(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_ids, *arrays = broadcast.value
        return (
            _scan_texts(text_slice, AhoCorasickAutomaton(*arrays), item_ids)
            for text_slice in slices
        )

    scan_col = temp_column_name("scan")
    return (
        docs.withColumn(
            scan_col, map_slices(text_of(), scan_slices, _SCAN_RESULT_TYPE)
        ),
        scan_col,
    )


def _collect_items(
    items: DataFrame, item_text_cols: Sequence[str], max_bytes: int
) -> tuple[pa.DictionaryArray, pa.Array]:
    """Collect the distinct (item id, text) pairs to the driver, sorted by id, after checking their total size."""
    exploded_text = F.explode(F.array(*map(text_of, item_text_cols))).alias("text")
    pairs = items.select(text_of("item_id").alias("item_id"), exploded_text).distinct()
    materialized, metrics = materialize_with_metrics(
        pairs, total="coalesce(sum(octet_length(item_id) + octet_length(text)), 0)"
    )
    if metrics["total"] > max_bytes:
        raise ValueError(
            f"the items have {metrics['total']} bytes; raise max_item_bytes if the executors have the memory"
        )
    item_ids, texts = (
        column.combine_chunks()
        for column in materialized.toArrow().sort_by("item_id").columns
    )
    return item_ids.cast(pa.string()).dictionary_encode(), texts


def _scan_texts(
    texts: pa.Array, automaton: AhoCorasickAutomaton, item_ids: pa.Array
) -> pa.Array:
    """Return the word count and sorted matches of each text."""
    words = TokenizedWords(texts)
    first, end, owner = _merge_passages(words, *automaton.find(words))
    text_start = words.firsts[words.text[first]]
    fields = (
        first - text_start,
        end - text_start,
        *words.code_points(first, end),
        item_ids.take(owner),
    )
    offsets = pa.array(np.searchsorted(first, words.firsts), pa.int32())
    matches = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, type=_MATCH_TYPE)
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.firsts), matches], type=_SCAN_RESULT_TYPE
    )


def _merge_passages(
    words: TokenizedWords, first: np.ndarray, end: np.ndarray, owner: np.ndarray
) -> np.ndarray:
    """Merge each item's overlapping or adjacent matches within a text, and sort the passages by word range."""
    first, end, owner = np.stack([first, end, owner])[:, np.lexsort([first, owner])]
    # Offset the positions so that ranges from different texts or items are never overlapping or adjacent.
    group_offset = owner * (len(words.values) + len(words.firsts)) + words.text[first]
    prev_max_end = np.maximum.accumulate(np.concatenate([[-1], end + group_offset]))[
        :-1
    ]
    passage_starts = np.flatnonzero(first + group_offset > prev_max_end)
    passages = np.stack(
        [
            first[passage_starts],
            np.maximum.reduceat(end, passage_starts),
            owner[passage_starts],
        ]
    )
    return passages[:, np.lexsort(passages[::-1])]


def _count_covered_words(matches: Column) -> Column:
    """Count the words in the union of the sorted word ranges."""

    def add_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc["reach"], match["end_word"])
        newly_covered = max_end - F.greatest(acc["reach"], match["first_word"])
        return F.struct(
            (acc["words"] + newly_covered).alias("words"), max_end.alias("reach")
        )

    return F.aggregate(
        matches, F.expr("named_struct('words', 0L, 'reach', 0L)"), add_match
    )["words"]
