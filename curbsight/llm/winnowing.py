"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), in pure Spark SQL.

Each n-gram of ``gram_words`` words gets a Karp-Rabin rolling hash. From each ``window`` consecutive hashes
the minimum is selected (the rightmost on ties) and stored with its position. Two texts that share
``gram_words + window - 1`` consecutive words therefore share a selected hash, wherever the passage occurs,
and a passage shorter than ``gram_words`` never produces a match. About ``2 / (window + 1)`` of the hashes are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.llm.columns import bind_once, text_of

NGRAM_WORDS = 5
WINDOW_SIZE = 8

# The base and prime modulus of the rolling hash. A hash and a position pack into one positive 64-bit integer.
_BASE, _MODULUS = 402_653_189, (1 << 33) - 9
_POSITION_BITS = 30
_MAX_POSITION = (1 << _POSITION_BITS) - 1


def with_fingerprint(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    gram_words: int = NGRAM_WORDS,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Add the fingerprint of ``text`` as column ``name``: an ordered array of ``hash`` and ``position`` structs.

    ``position`` is the zero-based index of the n-gram's first word. Words are split on ASCII whitespace and
    lowercased. A text with too few words for an n-gram, or too few n-grams for a window, has one entry. A null
    or blank text has none.
    """

    def hash_ngrams(word_hashes: Column) -> Column:
        def pack_ngram(start: Column) -> Column:
            hashes = (
                F.coalesce(F.get(word_hashes, start + offset), F.lit(0))
                for offset in range(gram_words)
            )
            ngram_hash = reduce(
                lambda acc, word_hash: (acc * _BASE + word_hash) % _MODULUS, hashes
            )
            # Invert the position so that a plain minimum picks the rightmost of equal hashes.
            return F.shiftleft(ngram_hash, _POSITION_BITS) + (_MAX_POSITION - start)

        return F.when(
            F.size(word_hashes) > 0,
            F.transform(_starts(word_hashes, gram_words), pack_ngram),
        )

    def select_window_minima(packed_hashes: Column) -> Column:
        def window_min(start: Column) -> Column:
            window_hashes = [
                F.get(packed_hashes, start + offset) for offset in range(window)
            ]
            return F.least(*window_hashes) if window > 1 else window_hashes[0]

        return F.when(
            packed_hashes.isNotNull(),
            F.transform(_starts(packed_hashes, window), window_min),
        ).otherwise(F.array())

    def unpack_entry(packed: Column) -> Column:
        position = (_MAX_POSITION - packed.bitwiseAND(_MAX_POSITION)).cast("int")
        return F.struct(
            F.shiftright(packed, _POSITION_BITS).alias("hash"),
            position.alias("position"),
        )

    words = F.regexp_extract_all(F.lower(text_of(text)), F.lit(r"\S+"), 0)
    word_hashes = F.transform(
        words, lambda word: F.shiftrightunsigned(F.xxhash64(word), 32)
    )
    selected_hashes = bind_once(
        bind_once(word_hashes, hash_ngrams), select_window_minima
    )
    return docs.withColumn(
        name, F.transform(F.array_distinct(selected_hashes), unpack_entry)
    )


def jaccard_similarity(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of the hashes in two fingerprints, or 1 if both are empty."""
    intersection = F.array_intersect(first["hash"], second["hash"])
    union = F.array_union(first["hash"], second["hash"])
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def find_shared_hashes(
    pairs: DataFrame, first_col: str, second_col: str, *keys: str
) -> DataFrame:
    """Find the hashes common to two fingerprint columns, for each row identified by ``keys``.

    Returns the keys and each shared ``hash``, with its ``first_positions`` and ``second_positions``.
    """
    exploded_df = pairs.select(
        F.struct(*keys).alias("pair"),
        F.posexplode(F.array(first_col, second_col)).alias("side", "marks"),
    )
    position_aggs = (
        F.sort_array(
            F.collect_set(F.when(F.col("side") == side, F.col("position")))
        ).alias(name)
        for side, name in enumerate(("first_positions", "second_positions"))
    )
    positions_df = (
        exploded_df.select("pair", "side", F.inline("marks"))
        .groupBy("pair", "hash")
        .agg(*position_aggs)
    )
    shared_df = positions_df.where(
        "size(first_positions) > 0 AND size(second_positions) > 0"
    )
    return shared_df.select("pair.*", "hash", "first_positions", "second_positions")


def _starts(items: Column, length: int) -> Column:
    """Return the start index of each sliding window of ``length`` items. A shorter array is a single window."""
    return F.sequence(F.lit(0), F.greatest(F.size(items) - length, F.lit(0)))
