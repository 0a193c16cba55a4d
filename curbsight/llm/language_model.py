"""Score whole documents with a GRU language model trained on the corpus itself.

Text is split on ASCII whitespace, with A to Z lowercased and an end token appended. The network
(:mod:`curbsight.llm.gru`) predicts *units*. Each of the most frequent words has a dedicated unit.
Every other word maps to a suffix hash bucket and gets a fraction of that unit's probability
proportional to its count plus 0.5. This gives every word in the corpus its own probability while
the network's vocabulary size stays fixed.

Word counts grow with the corpus, so they stay in a DataFrame. Counts for the most frequent words
are broadcast, which also keeps hot keys out of the join that looks up the remaining words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.llm.batches import flatten_to_bytes, map_slices, slice_batches
from curbsight.llm.columns import text_of
from curbsight.llm.gru import GruNetwork, NetworkSettings
from curbsight.operators.frames import aggregate, get_shuffle_partitions
from curbsight.sources.scratch import materialize

MAX_BROADCAST_WORDS = 1 << 18
WARM_UP_TOKENS = 1_000_000
TOKENS_PER_SHARD = 2_000_000

# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END_TOKEN = ""
_PSEUDO_COUNT = 0.5
_MAX_BROADCAST_WORD_LENGTH = 48
_SLICE_BYTES = 12 << 20
# Weights are quantized to integer multiples of this before averaging, so summation order does not affect the result.
_WEIGHT_QUANTIZATION_STEP = 2.0**-24
_PARTIAL_SCORE_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "log_counts": pa.float64(),
        "log_context": pa.float64(),
        "rare_words": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the corpus statistics that convert unit probabilities to word probabilities.

    ``counts`` holds every training ``token`` with its count ``n``. ``frequent`` holds the top tokens, in the
    order of the network's word units. ``unit_mass`` is the sum of the smoothed word counts for each unit.
    """

    counts: DataFrame
    frequent: pa.Table
    unit_mass: np.ndarray
    network: GruNetwork
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each input row, returning ``doc_id`` and the following columns only.

        * ``n_tokens``, ``n_known``: the number of tokens, and how many of them were seen in training;
        * ``train_tokens``: the size of the training corpus;
        * ``score``: the log10 probability of the whole text under the model;
        * ``base_score``: the same under a smoothed unigram baseline. The difference is the gain from context.

        Null or empty text is scored as a single end token. Duplicate rows and null IDs are scored like any other row.
        """
        sc = docs.sparkSession.sparkContext
        top_tokens_bc = sc.broadcast(self.frequent)
        network = self.network
        log_mass = np.log10(self.unit_mass)

        def score_slices(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                _score_texts(texts, top_tokens_bc.value, network, log_mass)
                for texts in slices
            )

        scored_df = docs.select(
            "doc_id",
            map_slices(
                text_of(), score_slices, _PARTIAL_SCORE_TYPE, _SLICE_BYTES
            ).alias("part"),
        )
        partial_scores = materialize(
            scored_df.select(
                "doc_id", "part.*", F.monotonically_increasing_id().alias("row")
            )
        )
        rare_counts = partial_scores.select(
            "row", F.explode("rare_words").alias("token")
        ).join(self.counts, "token")
        # Partial scores treat every rare word as unseen, so add the log count ratio for those seen in training.
        corrections = aggregate(
            rare_counts,
            ["row"],
            known="count(*)",
            gain=f"sum(log10(1 + n / {_PSEUDO_COUNT}D))",
        )
        log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
        log_total = math.log10(
            self.train_tokens + _PSEUDO_COUNT * (self.distinct_tokens + 1)
        )
        return partial_scores.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            F.expr("n_known + coalesce(known, 0) AS n_known"),
            F.lit(self.train_tokens).cast("bigint").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_context")).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    epochs: int = 1,
    warm_up_tokens: int = WARM_UP_TOKENS,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    share_tokens: int = TOKENS_PER_SHARD,
) -> LanguageModel:
    """Count the words in ``docs`` and train the network on the full corpus.

    Each epoch splits the documents into shards of about ``share_tokens`` tokens, trains a replica of the network on
    each shard, and averages the weights. Averaging only works if the replicas start close to a solution, so the network
    is first warmed up on a uniform sample of about ``warm_up_tokens`` tokens. A hash of ID and text determines each
    document's shard and position in it, so the model does not depend on how ``docs`` is partitioned or ordered.

    ``broadcast_words`` limits how many word counts are broadcast. Duplicate rows are counted each time. Empty input
    produces an empty vocabulary and an untrained network.
    """
    word_units = settings.units // 2
    suffix_buckets = settings.units - word_units
    texts = docs.select(
        F.xxhash64("doc_id", "text").alias("draw"), text_of().alias("text")
    )
    counts = _count_tokens(texts, suffix_buckets)
    suffix_stats = aggregate(counts, ["ending"], n="sum(n)", words="count(*)").collect()
    train_tokens = sum(row.n for row in suffix_stats)
    distinct_tokens = sum(row.words for row in suffix_stats)
    top_tokens = _collect_top_tokens(counts, max(broadcast_words, word_units))
    word_vocab = top_tokens.take(np.arange(min(word_units, len(top_tokens))))

    # Each suffix bucket reserves one pseudo-count for unseen words. Unused word units (small corpus) get near-zero mass.
    unit_mass = np.concatenate(
        [np.full(word_units, 1e-9), np.full(suffix_buckets, _PSEUDO_COUNT)]
    )
    for row in suffix_stats:
        unit_mass[word_units + row.ending] += row.n + _PSEUDO_COUNT * row.words
    for unit_id, word in enumerate(word_vocab.to_pylist()):
        unit_mass[unit_id] = word["n"] + _PSEUDO_COUNT
        if word["n"]:
            unit_mass[word_units + word["ending"]] -= unit_mass[unit_id]

    sample_modulus, n_shards = (
        max(1, math.ceil(train_tokens / size))
        for size in (warm_up_tokens, share_tokens)
    )
    warm_up_df = texts.where(F.pmod("draw", F.lit(sample_modulus)) == 0)
    network = GruNetwork.untrained(settings, unit_mass)
    for seed, (epoch_df, n_epoch_shards) in enumerate(
        [(warm_up_df, 1), *[(texts, n_shards)] * epochs]
    ):
        sharded_df = _shard_texts(
            epoch_df, n_epoch_shards, seed, word_vocab["token"], settings
        )
        network = _train_and_average(
            sharded_df, network, 2 * max(share_tokens, warm_up_tokens)
        )
    return LanguageModel(
        counts.select("token", "n"),
        top_tokens,
        unit_mass,
        network,
        train_tokens,
        distinct_tokens,
    )


def _count_tokens(texts: DataFrame, suffix_buckets: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_slice in slice_batches(
            (batch["text"] for batch in batches), _SLICE_BYTES
        ):
            token, n = pc.value_counts(_tokenize(text_slice).values).flatten()
            yield pa.record_batch(
                {
                    "token": token,
                    "ending": _hash_suffixes(token, suffix_buckets).astype(np.int32),
                    "n": n,
                }
            )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "token string, ending int, n bigint"
    )
    return materialize(aggregate(partial_counts, ["token", "ending"], n="sum(n)"))


def _collect_top_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Collect the end token followed by at most ``limit`` of the most frequent words, skipping overly long ones.

    The cutoff comes from a histogram of the counts. A sort and limit would send ``limit`` words from every task to one.
    """
    eligible_df = counts.where(F.octet_length("token") <= _MAX_BROADCAST_WORD_LENGTH)
    bucket = F.floor(16 * F.log2("n"))
    histogram = sorted(eligible_df.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        key
        for (key, _), total in zip(histogram, accumulate(size for _, size in histogram))
        if total <= limit
    ]
    top_tokens = eligible_df.where(
        (F.col("token") == _END_TOKEN) | (bucket >= min(top_buckets, default=math.inf))
    ).toArrow()
    if not len(top_tokens):
        return pa.table({"token": [_END_TOKEN], "ending": [0], "n": [0]})
    flagged = top_tokens.append_column(
        "is_word", pc.not_equal(top_tokens["token"], _END_TOKEN)
    )
    return flagged.sort_by(
        [("is_word", "ascending"), ("n", "descending"), ("token", "ascending")]
    ).combine_chunks()


def _shard_texts(
    texts: DataFrame,
    n_shards: int,
    seed: int,
    vocab: pa.ChunkedArray,
    settings: NetworkSettings,
) -> DataFrame:
    """Encode each text as packed ``units``, a third of its size, then partition and sort by shard ID (``share``)."""

    def encode_slices(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_lists in map(_tokenize, slices):
            unit_ids = _to_unit_ids(
                token_lists.values, _lookup_ranks(token_lists.values, vocab), settings
            )
            offsets = (token_lists.offsets.to_numpy() * unit_ids.itemsize).astype(
                np.int32
            )
            yield pa.Array.from_buffers(
                pa.binary(),
                len(token_lists),
                [None, pa.py_buffer(offsets), pa.py_buffer(unit_ids)],
            )

    shuffle_key = F.xxhash64("draw", F.lit(seed))
    encoded_df = texts.select(
        F.pmod(shuffle_key, F.lit(n_shards)).alias("share"),
        shuffle_key.alias("turn"),
        map_slices(F.col("text"), encode_slices, pa.binary(), _SLICE_BYTES).alias(
            "units"
        ),
    )
    n_partitions = min(n_shards, get_shuffle_partitions(texts.sparkSession))
    sharded_df = encoded_df.repartitionById(
        n_partitions, (F.col("share") % n_partitions).cast("int")
    )
    return sharded_df.sortWithinPartitions("share", "turn").drop("turn")


def _train_and_average(
    sharded_df: DataFrame, base_network: GruNetwork, max_tokens: int
) -> GruNetwork:
    """Train a replica of ``base_network`` on each shard and average the replicas, weighted by token count."""
    unit_dtype = np.min_scalar_type(base_network.settings.units)
    n_weights = len(base_network.weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, max_tokens * unit_dtype.itemsize):
            network = GruNetwork(base_network.settings, base_network.weights)
            unit_ids = np.frombuffer(shard, unit_dtype)
            network.learn(unit_ids)
            quantized = np.rint(network.weights / _WEIGHT_QUANTIZATION_STEP).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "place": np.arange(n_weights),
                    "steps": quantized,
                    "seen": np.full(n_weights, len(unit_ids)),
                }
            )

    replicas_df = sharded_df.mapInArrow(
        train_partition, "place bigint, steps bigint, seen bigint"
    )
    mean_df = aggregate(
        replicas_df,
        ["place"],
        steps="double(sum(CAST(steps AS decimal(18)) * seen)) / sum(seen)",
    )
    averaged = mean_df.toArrow().sort_by("place")["steps"].to_numpy()
    return (
        GruNetwork(base_network.settings, averaged * _WEIGHT_QUANTIZATION_STEP)
        if len(averaged)
        else base_network
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[bytearray]:
    """Yield each shard's concatenated unit IDs, splitting shards that duplicate rows have pushed past ``max_bytes``."""
    current_shard_id, buffer = None, bytearray()
    for batch in batches:
        for shard_id, packed_ids in zip(
            batch["share"].to_pylist(), batch["units"].to_pylist()
        ):
            if buffer and (shard_id != current_shard_id or len(buffer) >= max_bytes):
                yield buffer
                buffer = bytearray()
            current_shard_id = shard_id
            buffer += packed_ids
    if buffer:
        yield buffer


def _score_texts(
    texts: pa.Array, top_tokens: pa.Table, network: GruNetwork, log_mass: np.ndarray
) -> pa.StructArray:
    """Return each text's partial score from the broadcast counts, and the rare words that still need a count lookup."""
    token_lists = _tokenize(texts)
    tokens = token_lists.values
    offsets = token_lists.offsets.to_numpy()
    ranks = _lookup_ranks(tokens, top_tokens["token"])
    unit_ids = _to_unit_ids(tokens, ranks, network.settings)
    lengths = np.diff(offsets).astype(np.int64)
    counts = np.append(top_tokens["n"].to_numpy(), 0)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, offsets[:-1])

    rare_indices = np.flatnonzero(ranks < 0)
    columns = [
        lengths,
        sum_per_text((counts > 0)[ranks]),
        sum_per_text(np.log10(counts + _PSEUDO_COUNT)[ranks]),
        network.log_likelihoods(unit_ids, lengths) / math.log(10)
        - sum_per_text(log_mass[unit_ids]),
        pa.ListArray.from_arrays(
            np.searchsorted(rare_indices, offsets), tokens.take(rare_indices)
        ),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_PARTIAL_SCORE_TYPE))


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase and split on ASCII whitespace. A trailing space is appended so the split emits the empty end token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _lookup_ranks(tokens: pa.Array, vocab: pa.ChunkedArray) -> np.ndarray:
    """Return the index of each token in ``vocab``, or -1 if it is missing."""
    return pc.index_in(tokens, vocab).fill_null(-1).to_numpy()


def _hash_suffixes(tokens: pa.Array, n_buckets: int) -> np.ndarray:
    """Bucket tokens by a hash of their last three bytes, a strong signal of language and part of speech."""
    data, offsets = flatten_to_bytes(tokens)
    byte_windows = np.ndarray(
        len(data) + 1, ">u4", bytes(4) + data.tobytes(), strides=(1,)
    )
    masks = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF], np.uint32)
    suffixes = byte_windows[offsets[1:]] & masks[np.minimum(np.diff(offsets), 3)]
    return (suffixes * np.uint32(0x9E3779B1) >> 12) % n_buckets


def _to_unit_ids(
    tokens: pa.Array, ranks: np.ndarray, settings: NetworkSettings
) -> np.ndarray:
    word_units = settings.units // 2
    suffix_ids = word_units + _hash_suffixes(
        tokens, settings.units - word_units
    ).astype(np.int32)
    return np.where((ranks >= 0) & (ranks < word_units), ranks, suffix_ids).astype(
        np.min_scalar_type(settings.units)
    )
