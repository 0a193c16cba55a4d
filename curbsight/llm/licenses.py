"""Detect license notices in documents with an exact set-similarity join against templates, entirely in Spark SQL.

Words are runs of digits, lowercased letters A to Z, and non-ASCII characters. A *block* ends at an empty line or at
a line that ends a sentence, so a notice wrapped over several lines stays in one block. *Containment* is the fraction
of a template's distinct words that appear in a block, in any order.

The join follows PPJoin (Xiao, Wang, Lin and Yu, 2008). Words are ranked by block frequency across the corpus, rarest
first. Let ``need`` be the minimum overlap, in words, between a block and a template:

* **Length filter**: a block with fewer than ``need`` words from the template vocabulary cannot match.
* **Prefix filter**: both sides must share a word before their last ``need - 1``. Only prefix words are join keys.
* **Positional filter**: from the first shared word onward, both sides must have at least ``need`` words left.

Overlap is computed exactly for the remaining candidate pairs, so no block that meets the threshold is missed. Texts
are read once and never shuffled, and only data derived from the templates is broadcast.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbsight.llm.columns import ascii_lower, text_of
from curbsight.llm.license_texts import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseNotice,
)
from curbsight.operators.frames import aggregate, literal_rows, with_pinned
from curbsight.sources.scratch import materialize

CONTAINMENT_THRESHOLD = 0.85
# Limit on the total word count of all templates, which bounds the size of the index broadcast to every task.
MAX_TEMPLATE_WORDS = 500_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BLOCK_END_PATTERN = r"\n(?<=[.!?\n]\r?\n)"
_MATCH_SCHEMA = "struct<start: bigint, end: bigint, label: string, containment: double, is_best: boolean>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseNotice] = LICENSE_TEMPLATES,
    phrases: Sequence[LicenseNotice] = LICENSE_PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``n_words`` and detected license notices.

    * ``places``: the zero-based start index (``word``) and ``label`` of every occurrence of one of ``phrases``.
    * ``matches``: for every block and template with ``containment`` of at least ``threshold``, the block's code point
      offsets ``start`` and ``end`` (exclusive), and the ``label``. A match ``is_best`` unless another template shares
      a strict superset of its words with the block, or the same words at higher containment. Ties are all best.
    * ``labels``: the sorted, distinct labels of all phrase occurrences and best matches.
    * ``score``: 1 if any phrase occurs, otherwise the highest containment among the matches, or 0 if there are none.

    Null and empty texts have no words, and duplicate rows get identical results. Other columns are dropped.
    Templates and phrases without words match nothing. Cost scales with text length, regardless of the match count.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    index = _TemplateIndex(templates, threshold)
    scanned = materialize(_scan_documents(docs, index, phrases))
    blocks = scanned.selectExpr("row", "inline(blocks)")
    matches_with_offsets = _with_offsets(
        materialize(_flag_best_matches(index.join(blocks))), scanned
    )
    match_sql = (
        f"CAST(struct(start, stop, label, containment, is_best) AS {_MATCH_SCHEMA})"
    )
    matches_by_doc = aggregate(
        matches_with_offsets, ["row"], matches=f"sort_array(collect_list({match_sql}))"
    )
    joined = scanned.join(matches_by_doc, "row", "left").withColumn(
        "matches", F.coalesce("matches", F.array())
    )
    return joined.selectExpr(
        "doc_id",
        "n_words",
        "places",
        "matches",
        "sort_array(array_union(places.label, filter(matches, match -> match.is_best).label)) AS labels",
        "IF(size(places) > 0, 1D, coalesce(array_max(matches.containment), 0D)) AS score",
    )


class _TemplateIndex:
    """Templates as word sets, each with the minimum overlap required for a block to match."""

    def __init__(self, templates: Sequence[LicenseNotice], threshold: float):
        unique_templates = dict.fromkeys(
            (label, frozenset(_split_words(text))) for label, text in templates
        )
        min_ratio = Fraction(str(threshold))
        self.templates = [
            (label, words, math.ceil(min_ratio * len(words)))
            for label, words in unique_templates
            if words
        ]
        if sum(len(words) for _, words, _ in self.templates) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"the templates have more than {MAX_TEMPLATE_WORDS} words; scan for them in parts"
            )
        self.vocabulary = sorted(
            set().union(*(words for _, words, _ in self.templates))
        )

    def join(self, blocks: DataFrame) -> DataFrame:
        """Match materialized blocks, returning ``row``, ``block``, ``label``, ``containment`` and ``shared`` ranks."""
        spark = blocks.sparkSession
        ranks = self._ranks(blocks)
        template_rows, prefix_rows = [], []
        for template_id, (label, words, min_overlap) in enumerate(self.templates):
            sorted_ranks = sorted(ranks[word] for word in words)
            template_rows.append((template_id, label, sorted_ranks))
            prefix = sorted_ranks[: len(sorted_ranks) - min_overlap + 1]
            prefix_rows += [
                (rank, template_id, min_overlap, len(sorted_ranks) - pos)
                for pos, rank in enumerate(prefix)
            ]

        # Few blocks contain a word from any template's prefix, so filter to those before sorting their words.
        prefix_ranks = {rank for rank, *_ in prefix_rows}
        prefix_words = [word for word, rank in ranks.items() if rank in prefix_ranks]
        ranked_blocks = (
            blocks.where(F.exists("words", lambda word: word.isin(prefix_words)))
            .select("row", "block", F.explode("words").alias("word"))
            .join(
                _create_literal_df(spark, "word string, rank int", list(ranks.items())),
                "word",
            )
            .transform(
                aggregate, ["row", "block"], ranks="sort_array(collect_list(rank))"
            )
        )
        overlap_lower_bound = min(
            (min_overlap for *_, min_overlap in self.templates), default=1
        )
        probes = ranked_blocks.where(F.size("ranks") >= overlap_lower_bound).selectExpr(
            "*",
            f"posexplode(slice(ranks, 1, size(ranks) - {overlap_lower_bound} + 1)) AS (place, rank)",
        )
        candidates = (
            probes.join(
                _create_literal_df(
                    spark,
                    "rank int, template int, need int, words_left int",
                    prefix_rows,
                ),
                "rank",
            )
            .where("size(ranks) >= need")
            .where("least(words_left, size(ranks) - place) >= need")
        )
        overlaps = candidates.join(
            _create_literal_df(
                spark, "template int, label string, wanted array<int>", template_rows
            ),
            "template",
        ).withColumn("shared", F.array_intersect("ranks", "wanted"))
        # Deduplicate pairs that share several prefix words by keeping only the row for the first one.
        return overlaps.where(
            "size(shared) >= need AND rank = array_min(shared)"
        ).selectExpr(
            "row",
            "block",
            "label",
            "size(shared) / size(wanted) AS containment",
            "shared",
        )

    def _ranks(self, blocks: DataFrame) -> dict[str, int]:
        """Rank template words by corpus frequency, rarest first. Other words cannot overlap, so they need no rank."""
        counts = dict(
            blocks.select(F.explode("words").alias("word"))
            .groupBy("word")
            .count()
            .collect()
        )
        return {
            word: rank
            for rank, word in enumerate(
                sorted(self.vocabulary, key=lambda word: counts.get(word, 0))
            )
        }


def _scan_documents(
    docs: DataFrame, index: _TemplateIndex, phrases: Sequence[LicenseNotice]
) -> DataFrame:
    """Return each document's ``row`` ID, phrase matches, and per-block lengths and distinct template words."""

    def to_block_struct(words: Column, block_index: Column) -> Column:
        vocab_words = F.array_distinct(
            F.filter(words, lambda word: word.isin(index.vocabulary))
        )
        return F.struct(block_index.alias("block"), vocab_words.alias("words"))

    split_docs = with_pinned(
        docs.select("doc_id", "text"),
        text=F.split(ascii_lower(text_of()), _BLOCK_END_PATTERN),
    )
    tokenized = with_pinned(
        split_docs,
        blocks=F.transform(
            "text", lambda block: F.regexp_extract_all(block, F.lit(_WORD_PATTERN), 0)
        ),
    )
    return tokenized.withColumn("words", F.flatten("blocks")).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        _find_phrase_matches(F.col("words"), phrases).alias("places"),
        F.transform("text", lambda block: F.length(block)).alias("block_lengths"),
        F.filter(
            F.transform("blocks", to_block_struct),
            lambda block: F.size(block["words"]) > 0,
        ).alias("blocks"),
    )


def _find_phrase_matches(words: Column, phrases: Sequence[LicenseNotice]) -> Column:
    """Return a sorted array with the start index (``word``) and ``label`` of every phrase occurrence."""

    def find_occurrences(label: str, phrase_words: tuple[str, ...]) -> Column:
        def match_at(word: Column, pos: Column) -> Column:
            is_match = (word == phrase_words[0]) & (
                F.slice(words, pos + 1, len(phrase_words)) == F.lit(list(phrase_words))
            )
            return F.when(
                is_match,
                F.struct(pos.cast("bigint").alias("word"), F.lit(label).alias("label")),
            )

        longest_word = max(phrase_words, key=len)
        return F.when(
            F.array_contains(words, longest_word),
            F.array_compact(F.transform(words, match_at)),
        )

    unique_phrases = dict.fromkeys(
        (label, _split_words(text)) for label, text in phrases
    )
    matches = F.array(
        *(
            find_occurrences(label, phrase_words)
            for label, phrase_words in unique_phrases
            if phrase_words
        )
    )
    return F.sort_array(
        F.flatten(
            F.array_compact(
                matches.cast("array<array<struct<word: bigint, label: string>>>")
            )
        )
    )


def _flag_best_matches(matches: DataFrame) -> DataFrame:
    """Replace ``shared`` with an ``is_best`` flag. A block has at most one match per template."""
    is_better_sql = """size(array_except(match.shared, rival.shared)) = 0
        AND (size(rival.shared) > size(match.shared) OR rival.containment > match.containment)"""
    matches_by_block = aggregate(
        matches,
        ["row", "block"],
        rivals="collect_list(struct(label, containment, shared))",
    )
    return matches_by_block.selectExpr("*", "explode(rivals) AS match").selectExpr(
        "row",
        "block",
        "match.label",
        "match.containment",
        f"NOT exists(rivals, rival -> {is_better_sql}) AS is_best",
    )


def _with_offsets(matches: DataFrame, scanned: DataFrame) -> DataFrame:
    """Add each materialized match's ``start`` and ``stop`` code point offsets, using one running sum per document."""
    lengths = scanned.join(matches, "row", "semi").selectExpr(
        "row", "posexplode(block_lengths) AS (block, length)"
    )
    running_window = (
        Window.partitionBy("row")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Adding the block index accounts for the single newline between consecutive blocks.
    end_offsets = lengths.withColumn(
        "stop", F.sum("length").over(running_window) + F.col("block")
    )
    return matches.join(end_offsets.hint("merge"), ["row", "block"]).withColumn(
        "start", F.col("stop") - F.col("length")
    )


def _split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(_WORD_PATTERN, (text or "").encode().lower().decode()))


def _create_literal_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Build a broadcast DataFrame of template-derived rows. One JSON literal is far cheaper than one per value."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    rows_array = F.from_json(
        F.lit(json.dumps([dict(zip(column_names, row)) for row in rows])),
        f"array<struct<{schema}>>",
    )
    return F.broadcast(literal_rows(spark).select(F.inline(rows_array)))
