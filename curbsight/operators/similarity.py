"""Exact top-1 similarity join on trigram Jaccard similarity, without comparing all pairs.

Uses prefix and positional filtering (Xiao et al., WWW 2008). With each text's trigrams sorted by
ascending frequency, two similar texts must share a trigram in their prefixes, so frequent trigrams
such as those of "ST" are rarely used as join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.functions.formula import double
from curbsight.functions.names import trigrams
from curbsight.operators.frames import (
    aggregate,
    join_summary,
    join_where,
    spread,
    repartition_if_large,
    union_all,
    with_pinned,
)
from curbsight.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# The inverted index is broadcast only if it has at most this many postings.
BROADCAST_POSTINGS = 1_000_000

# A first pass over each text's rarest trigrams finds a good match, which raises the threshold for the full search.
_INITIAL_PROBE_TOKENS = 2
# Salt each trigram's postings into blocks of about 512 names to spread frequent trigrams across tasks.
_BLOCK_COUNT_SQL = "ceil(token.names / 512)"
_ROUNDING_TOLERANCE = "1e-9"


def find_most_similar(
    texts: DataFrame, names: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``name`` with the highest ``similarity`` for each distinct ``text``, or nulls if below ``threshold``.

    Similarity is the Jaccard index of the trigram sets. Ties go to the first name in sort order.
    Texts with the same trigrams are searched once.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold!r}")
    texts = materialize(
        texts.select("text").distinct().withColumn("grams", _pack_trigrams("text"))
    )
    names = (
        names.select("name")
        .dropna()
        .distinct()
        .withColumn("grams", _pack_trigrams("name"))
    )
    trigram_sets = union_all(
        [
            texts.select("grams").distinct(),
            aggregate(names, ["grams"], name="min(name)"),
        ]
    )
    trigram_sets, metrics = materialize_with_metrics(
        trigram_sets, grams="coalesce(sum(size(grams)), 0)"
    )
    trigram_sets = materialize(
        _with_tokens_by_frequency(trigram_sets, metrics["grams"])
    )
    postings, num_postings = materialize_with_count(
        _build_inverted_index(trigram_sets.where("name IS NOT NULL"), threshold)
    )
    queries = trigram_sets.where("name IS NULL").selectExpr(
        "grams", "filter(tokens, token -> token.names > 0) AS tokens"
    )

    def search_index(query_df: DataFrame, position_filter: str) -> DataFrame:
        if num_postings <= BROADCAST_POSTINGS:
            partitioned = repartition_if_large(
                spread(query_df, "grams"), metrics["grams"], "grams"
            )
            return _find_matches(
                _probes(partitioned, position_filter), F.broadcast(postings)
            )
        probes = repartition_if_large(
            _probes(spread(query_df, "grams"), position_filter),
            metrics["grams"],
            "gram",
            "block",
        )
        return _find_matches(probes, postings.hint("merge"))

    initial_matches = materialize(
        _best(
            search_index(
                queries.withColumn("bar", F.lit(threshold)),
                f"at < {_INITIAL_PROBE_TOKENS}",
            )
        )
    )
    refined_queries = queries.join(initial_matches.hint("merge"), "grams", "left")
    refined_queries = refined_queries.withColumn(
        "bar", F.coalesce("similarity", F.lit(threshold))
    )
    best_matches = _best(
        initial_matches.unionByName(
            search_index(refined_queries, f"at >= {_INITIAL_PROBE_TOKENS}")
        )
    )
    return join_summary(texts, best_matches, ["grams"], "left").select(
        "text", "name", "similarity"
    )


def _pack_trigrams(text: str) -> Column:
    """Encode trigrams as order-preserving integers, which take a quarter of the memory of strings."""
    return F.transform(
        trigrams(text), lambda gram: F.conv(F.hex(gram), 16, 10).cast("int")
    )


def _with_tokens_by_frequency(trigram_sets: DataFrame, total: int) -> DataFrame:
    """Add ``tokens``: each text's trigrams with the number of names containing them, rarest first."""
    exploded = trigram_sets.selectExpr("name", "explode(grams) AS gram")
    # Safe to broadcast: letters, digits and the space form at most 37 ** 3 trigrams, regardless of input size.
    frequencies = F.broadcast(aggregate(exploded, ["gram"], names="count(name)"))
    with_frequencies = (
        repartition_if_large(trigram_sets, total, "grams")
        .selectExpr("*", "explode(grams) AS gram")
        .join(frequencies, "gram")
    )
    return aggregate(
        with_frequencies,
        ["grams", "name"],
        tokens="sort_array(collect_list(struct(names, gram)))",
    )


def _build_inverted_index(names: DataFrame, threshold: float) -> DataFrame:
    """Index each name by its prefix trigrams: those that can be the first it shares with a similar text."""
    return (
        names.selectExpr(
            "name", "grams AS name_grams", "posexplode(tokens) AS (name_at, token)"
        )
        .withColumn("name_size", F.size("name_grams"))
        .where(
            f"name_size - name_at >= name_size * {double(threshold)} - {_ROUNDING_TOLERANCE}"
        )
        .selectExpr(
            "* EXCEPT (token)",
            "token.gram",
            f"pmod(xxhash64(name), {_BLOCK_COUNT_SQL}) AS block",
        )
    )


def _probes(queries: DataFrame, position_filter: str) -> DataFrame:
    """Explode each query into its prefix trigrams that satisfy ``position_filter``, with one row per block."""
    return (
        queries.selectExpr(
            "grams", "bar", "size(tokens) AS known", "posexplode(tokens) AS (at, token)"
        )
        .withColumn("size", F.size("grams"))
        .where(
            f"{position_filter} AND known - at >= size * bar - {_ROUNDING_TOLERANCE}"
        )
        .selectExpr(
            "* EXCEPT (token)",
            "token.gram",
            f"explode(sequence(0L, {_BLOCK_COUNT_SQL} - 1)) AS block",
        )
    )


def _find_matches(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Return names that meet each probe's threshold (``bar``), assuming its trigram is the first they share."""
    max_overlap = "least(known - at, name_size - name_at)"
    can_meet_threshold = F.expr(
        f"{max_overlap} >= bar * (size + name_size - {max_overlap}) - {_ROUNDING_TOLERANCE}"
    )
    return (
        join_where(probes, postings, ["gram", "block"], can_meet_threshold)
        .transform(with_pinned, shared=F.size(F.array_intersect("grams", "name_grams")))
        .withColumn("similarity", F.expr("shared / (size + name_size - shared)"))
        .where("similarity >= bar")
        .select("grams", "name", "similarity")
    )


def _best(matches: DataFrame) -> DataFrame:
    best_matches = aggregate(
        matches, ["grams"], best="min(struct(-similarity AS negated, name))"
    )
    return best_matches.selectExpr("grams", "best.name", "-best.negated AS similarity")
