"""Near-duplicate detection with SimHash, using a segment-popcount embedding for the similarity search.

Each 64-bit fingerprint is split into segments, whose popcounts are the coordinates of a point. The
Manhattan distance between two points is a lower bound on the Hamming distance between their
fingerprints. Each coordinate is unary-encoded in its own segment, so a point fits in one integer and the
Manhattan distance is the popcount of an XOR.

The range join is exact. Axes are assigned to groups round-robin, and points within distance ``d`` differ
in at most ``d`` groups, so they share a unit cell in at least one of the grids that omit ``d`` groups.
Within a cell, candidate pairs are pruned by the lower bound and then verified against their fingerprints.

Exact duplicates share a fingerprint and collapse to one point. Skewed cells are split into blocks, and the
block pairs are distributed across tasks. Tasks emit only spanning edges, never all pairs in a group.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.llm.batches import map_slices
from curbsight.llm.columns import document_key, temp_column_name, text_of
from curbsight.llm.joins import join_skewed
from curbsight.operators.components import connected_components, merge_roots
from curbsight.operators.frames import aggregate, spread
from curbsight.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_BITS, _SEED = 64, 42
_HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash near-duplicate detection.

    Two texts match if their fingerprints, computed over shingles of ``shingle_words`` words, are within Hamming
    distance ``max_distance``. ``segment_bits`` and ``block_size`` (for skewed cells) only affect performance.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segment_bits: int = 2
    block_size: int = 1024

    def __post_init__(self) -> None:
        if (
            _BITS % self.segment_bits
            or not 0 <= self.max_distance < _BITS // self.segment_bits - 1
        ):
            raise ValueError(
                "segments must divide 64 bits evenly, into at least max_distance + 2"
            )


def fingerprint(
    text: Column, shingle_words: int = SimHashSettings.shingle_words
) -> Column:
    """Compute the SimHash of a non-null text column as a signed 64-bit integer.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Each space-joined shingle is hashed with
    XXH64 (seed 42); a text with fewer than ``shingle_words`` words is a single shingle. A bit is set if it is
    set in more than half of the hashes, so ties give 0 and a text with no words has fingerprint 0.
    """

    def hash_slices(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices:
            yield pa.array(
                [
                    _simhash(text, shingle_words)
                    for text in texts.cast(pa.binary()).to_pylist()
                ],
                pa.int64(),
            )

    return map_slices(text, hash_slices, pa.int64())


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Null and empty texts have fingerprint 0, which is matched like any other. Duplicate rows are preserved.
    Rows with a null id are also matched, and a group with only null ids has a null ``component_id``.
    """
    return _assign_duplicate_groups(docs, settings).selectExpr(
        "document.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Deduplicate documents, keeping exactly one unmodified row per :func:`near_duplicate_groups` group.

    The row with the lowest ``doc_id`` is kept. Null ids sort last, ties are broken by a hash of the text, and
    exact duplicate rows collapse to one. Texts are shuffled once, after map-side removal of exact duplicates.
    """
    doc_stats = aggregate(
        _assign_duplicate_groups(docs, settings),
        ["document"],
        stays="bool_or(document = leader)",
        repeats="count(*)",
    )
    doc_stats, metrics = materialize_with_metrics(
        doc_stats, repeated="count_if(repeats > 1)"
    )
    join_key = temp_column_name("key")
    canonical_keys = doc_stats.where("stays").select(F.col("document").alias(join_key))
    # Materialized fields are nullable. Cast up front, since an implicit cast in the join would reshuffle the texts.
    keyed_docs = docs.withColumn(
        join_key, document_key().cast(canonical_keys.schema[join_key].dataType)
    )
    # Both dropDuplicates and a sort-merge join would sort the texts. Avoid both when all rows are already unique.
    unique_docs = (
        keyed_docs.dropDuplicates([join_key]) if metrics["repeated"] else keyed_docs
    )
    return unique_docs.join(canonical_keys.hint("shuffle_hash"), join_key).drop(
        join_key
    )


def link_fingerprints(
    fingerprints: DataFrame, count: int, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (``a``, ``b``) that give the same connected components as all pairs within ``max_distance``.

    ``count`` is the number of distinct values in the ``fingerprint`` column.
    """
    cell_keys = [
        F.xxhash64(F.lit(mask), F.col("point").bitwiseAND(mask))
        for mask in _grid_masks(count, settings)
    ]
    points = fingerprints.select(
        "fingerprint",
        _unary_embedding(F.col("fingerprint"), settings.segment_bits).alias("point"),
    )
    cell_points = points.withColumn("cell", F.explode(F.array(*cell_keys)))
    skewed_cells = aggregate(
        cell_points, ["cell"], blocks=f"int(ceil(count(*) / {settings.block_size}))"
    ).where("blocks > 1")

    # A tile is a pair of blocks within one cell. Each point is replicated to every tile that includes its block.
    num_blocks = F.coalesce("blocks", F.lit(1))
    salted = cell_points.join(materialize(skewed_cells), "cell", "left").withColumn(
        "own", F.pmod(F.hash("fingerprint"), num_blocks)
    )
    replicated = salted.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    tile_key = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    tiles = replicated.where("blocks IS NULL OR own != other").select(
        tile_key.alias("tile"), "point", "fingerprint"
    )
    find_edges = partial(_link_tiles, max_distance=settings.max_distance)
    return (
        spread(tiles, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, "a bigint, b bigint")
        .distinct()
    )


def _assign_duplicate_groups(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and ``leader``, the key of its group's canonical document."""
    fingerprint_col = fingerprint(text_of(), settings.shingle_words).alias(
        "fingerprint"
    )
    hashed_docs = materialize(
        docs.select(document_key().alias("document"), fingerprint_col)
    )
    rank_expr = "min(struct(document.doc_id IS NULL AS is_nameless, document))"
    fingerprints, count = materialize_with_count(
        aggregate(hashed_docs, ["fingerprint"], rank=rank_expr, copies="count(*)")
    )

    components = connected_components(link_fingerprints(fingerprints, count, settings))
    members = materialize(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
    )
    matched = members.where("component IS NOT NULL")
    unmatched = members.where("component IS NULL")
    groups = materialize(
        aggregate(matched, ["component"], rank="min(rank)", size="count(*)")
    )
    ranked = (
        join_skewed(matched.drop("rank"), groups, ["component"], "size")
        .drop("size")
        .unionByName(unmatched)
    )
    canonical_keys = materialize(
        ranked.selectExpr("fingerprint", "copies", "rank.document AS leader")
    )
    return join_skewed(hashed_docs, canonical_keys, ["fingerprint"], "copies")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _unary_embedding(bits: Column, segment_bits: int) -> Column:
    """Replace each segment with its unary-encoded popcount."""

    def encode_segment(offset: int) -> Column:
        popcount = F.bit_count(
            F.shiftrightunsigned(bits, offset).bitwiseAND((1 << segment_bits) - 1)
        )
        return F.shiftleft(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), popcount) - 1, offset
        )

    return reduce(
        lambda acc, segment: acc.bitwiseOR(segment),
        map(encode_segment, range(0, _BITS, segment_bits)),
    )


def _grid_masks(count: int, settings: SimHashSettings) -> list[int]:
    """Return one bitmask per grid, as a signed integer, selecting the bits of a point that determine its cell.

    More axis groups give more grids with sparser cells. The number of groups is chosen to minimise the estimated
    cost per point, assuming that shuffling a point costs as much as a few dozen comparisons.
    """
    width = settings.segment_bits
    max_distance = settings.max_distance
    num_axes = _BITS // width
    collision_prob = math.comb(2 * width, width) / 4**width

    def estimate_cost(num_groups: int) -> float:
        return math.comb(num_groups, max_distance) * (
            20 + count * collision_prob ** (num_axes * (1 - max_distance / num_groups))
        )

    num_groups = min(range(max_distance + 1, num_axes + 1), key=estimate_cost)
    masks = [
        sum(
            ((1 << width) - 1) << axis * width
            for axis in range(group, num_axes, num_groups)
        )
        for group in range(num_groups)
    ]
    unsigned_masks = (
        reduce(operator.or_, subset)
        for subset in combinations(masks, num_groups - max_distance)
    )
    return [mask - (mask >> 63 << 64) for mask in unsigned_masks]


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from batches sorted by tile, buffering each batch's last tile until it is complete."""
    pending = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.concatenate(
            [pending, [column.to_numpy() for column in batch.columns]], axis=1
        )
        complete, pending = np.split(
            rows, [np.searchsorted(rows[0], rows[0, -1])], axis=1
        )
        yield _find_spanning_links(*complete, max_distance)
    yield _find_spanning_links(*pending, max_distance)


def _find_spanning_links(
    tiles: np.ndarray, points: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs of rows within each tile and return an edge from each component's root to its other nodes."""

    def is_within_distance(
        values: np.ndarray, rows: np.ndarray, offset: int
    ) -> np.ndarray:
        return (
            np.bitwise_count((values[rows] ^ values[rows + offset]).view(np.uint64))
            <= max_distance
        )

    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots, rows = np.arange(len(nodes)), np.arange(len(tiles))
    remaining_in_tile = np.searchsorted(tiles, tiles, side="right") - rows - 1
    for offset in range(1, remaining_in_tile.max(initial=0) + 1):
        rows = rows[remaining_in_tile[rows] >= offset]
        candidates = rows[is_within_distance(points, rows, offset)]
        verified = candidates[is_within_distance(fingerprints, candidates, offset)]
        roots = merge_roots(
            roots, np.stack([node_ids[verified], node_ids[verified + offset]])
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})
