"""Collocation mining with set-oriented relational passes (SETM; Houtsma and Swami, 1995).

Texts are ASCII-lowercased and split into *segments* at ``. , ; : ! ?`` and line breaks, then into words at spaces
and tabs. Phrases never cross a segment boundary, and each language is counted separately. For each phrase length:

1. Generate candidates by merge-joining the previous length's stored occurrences on segment and adjacent position.
2. Count the candidates by group, first within each run and then across runs.
3. Semi-join the candidates with the frequent groups.
4. Store the remaining occurrences, still sorted by segment and position.

Occurrences stay in their original :mod:`runs <curbsight.llm.occurrences>`. Only one row per run and distinct
phrase is shuffled, so a phrase that makes up a third of the corpus causes no more skew than any other common one.
Phrases are identified by their words and exact ids, never by hashes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbsight.llm.columns import text_of
from curbsight.llm.joins import join_skewed
from curbsight.llm.occurrences import (
    GROUP_BITS,
    RUN_SCHEMA,
    keep_frequent,
    list_groups,
    word_runs,
)
from curbsight.operators.frames import (
    aggregate,
    get_shuffle_partitions,
    spread,
    union_all,
)
from curbsight.session import spark_settings
from curbsight.sources.bucketed import BucketSpec
from curbsight.sources.filesystem import TemporaryFolder
from curbsight.sources.scratch import materialize, get_checkpoint_dir

MIN_COUNT = 30
MAX_WORDS = 4
SUBSUMPTION_PERCENT = 80
TOP_K = 2000
RUN_BYTES = 8 << 20
UNKNOWN_LANGUAGE = "und"

# Each stored run is a single row of a few megabytes that is already compressed.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.row.count.limit": "2",
}
# Groups are counted sequentially in this many hash buckets. Each bucket's shuffle files are deleted when it finishes.
_TOP_K_BUCKETS = 2
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Number of buckets per language whose top phrases are merged in each round.
_FAN_IN = 16


def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    subsumption_percent: int = SUBSUMPTION_PERCENT,
    top: int = TOP_K,
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Return the ``top`` phrases per ``lang`` that have 2 to ``max_words`` words and a count ``a`` >= ``min_count``.

    Each split point divides a phrase into two parts with counts ``l`` and ``r``, and is scored by their Dice
    coefficient in integer millionths. ``score`` is the minimum over all splits, taking the first on ties. A phrase
    is dropped if a single longer phrase accounts for at least ``subsumption_percent`` of its occurrences. ``rank``
    orders by score, then ``a``, then the bytes of ``phrase``. ``n`` is the language's total word count.

    See :func:`find_frequent_phrases` for null and duplicate handling. Languages with no such phrase have no rows.
    """
    phrases = find_frequent_phrases(docs, min_count, max_words, run_bytes)
    candidates = phrases.selectExpr(
        "*", "size(words) AS length", "CAST(a AS decimal(20)) AS exact"
    ).where("length > 1")
    # Checking one extra word is enough: if a much longer phrase subsumes a phrase, so does a subphrase one word longer.
    subphrases_expr = (
        "stack(2, head, prefixes[length - 2], tail, suffixes[1]) AS (id, f)"
    )
    subphrases = candidates.selectExpr("exact", "length - 1 AS length", subphrases_expr)
    subsumed = subphrases.where(
        100 * F.col("exact") >= subsumption_percent * F.col("f").cast("decimal(20)")
    )
    min_split_expr = """array_min(transform(sequence(1, length - 1), k -> named_struct(
        'score', 2000000 * exact DIV (CAST(prefixes[k - 1] AS decimal(20)) + suffixes[k]),
        'k', k, 'l', prefixes[k - 1], 'r', suffixes[k])))"""
    scored = (
        candidates.join(
            subsumed.select("id", "length").distinct(), ["id", "length"], "anti"
        )
        .selectExpr(
            "lang", "array_join(words, ' ') AS phrase", "a", f"{min_split_expr} AS cut"
        )
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    top_phrases = _top_k_per_language(
        scored, [F.desc("score"), F.desc("a"), F.col("phrase")], top
    )
    word_totals = phrases.where("size(words) = 0").selectExpr("lang", "a AS n")
    return top_phrases.join(word_totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Return all phrases of up to ``max_words`` words with a per-``lang`` count ``a`` >= ``min_count``.

    Each row has the phrase's ``words`` and an ``id`` that is unique among phrases of the same length. ``head`` and
    ``tail`` are the ids of the phrase without its last and first word, respectively. ``prefixes`` holds the counts
    of its first 1, 2, ... words, and ``suffixes`` the counts after dropping its first 0, 1, ... words. The empty
    phrase holds the total word count. Counts include overlapping occurrences. The result is materialized.

    A null ``lang`` is treated as ``und``. Null and empty texts have no words, duplicate rows are each counted, and
    columns other than ``lang`` and ``text`` are ignored. ``run_bytes`` limits how much text is held in memory at
    once, although a single longer text is loaded whole; it does not affect the result.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be at least 1")
    lang = F.make_valid_utf8(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    )
    texts = docs.select(lang.alias("lang"), text_of().alias("text"))
    with spark_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        mining_pass = _MiningPass(
            texts.mapInArrow(partial(word_runs, run_bytes=run_bytes), RUN_SCHEMA),
            min_count,
        )
        phrases_by_length = [materialize(_to_unigrams(mining_pass.counts()))]
        while len(phrases_by_length) < max_words:
            mining_pass = _MiningPass(
                mining_pass.frequent_occurrences(), min_count, before=mining_pass
            )
            phrases_by_length.append(
                materialize(
                    _with_subphrase_counts(mining_pass.counts(), phrases_by_length[-1])
                )
            )
    mining_pass.folder.remove()
    return union_all(phrases_by_length)


class _MiningPass:
    """Stores runs and their frequent candidate groups. Deletes the previous pass, ``before``, after reading it."""

    def __init__(
        self, runs: DataFrame, min_count: int, before: _MiningPass | None = None
    ):
        spark = runs.sparkSession
        bucket_spec = BucketSpec(get_shuffle_partitions(runs.sparkSession), ["run"])
        self.folder = TemporaryFolder(
            spark, get_checkpoint_dir(spark), "curbsight-phrases"
        )
        bucket_spec.write(
            runs, f"{self.folder.path}/runs", _LARGE_ROW_WRITE_OPTIONS, shuffle=False
        )
        self._runs = bucket_spec.read(spark, f"{self.folder.path}/runs", runs.schema)
        if before:
            before.folder.remove()

        key_type = "bigint NOT NULL" if before else "string NOT NULL"
        schema = f"head {key_type}, tail {key_type}, count bigint NOT NULL, slot bigint NOT NULL"
        groups = self._runs.mapInArrow(list_groups, schema)
        paths = []
        for bucket in range(_TOP_K_BUCKETS):
            frequent = _find_frequent_groups(
                groups.where(
                    f"pmod(xxhash64(head, tail), {_TOP_K_BUCKETS}) = {bucket}"
                ),
                min_count,
            )
            paths.append(f"{self.folder.path}/frequent-{bucket}")
            frequent.write.parquet(paths[-1], compression="zstd")
        self._frequent = spark.read.schema(frequent.schema).parquet(*paths)

    def counts(self) -> DataFrame:
        """Return the ``id``, ``head``, ``tail`` and count ``a`` of each frequent candidate."""
        return self._frequent.where("slot = phrase").selectExpr(
            "phrase AS id", "own.head", "own.tail", "own.a"
        )

    def frequent_occurrences(self) -> DataFrame:
        """Return the runs for the next pass. Each run is joined to its frequent groups, at most one per word."""
        slots = self._frequent.selectExpr(
            "*", f"slot >> {GROUP_BITS} AS run", f"int(slot % {2**GROUP_BITS}) AS group"
        )
        groups_by_run = aggregate(
            slots,
            ["run"],
            frequent="collect_list(group)",
            phrases="collect_list(phrase)",
        )
        return self._runs.join(groups_by_run.hint("shuffle_hash"), "run").mapInArrow(
            keep_frequent, RUN_SCHEMA
        )


def _find_frequent_groups(groups: DataFrame, min_count: int) -> DataFrame:
    """Return the ``slot`` and ``phrase`` id of each group whose total count across runs is at least ``min_count``.

    A phrase's id is its lowest slot, and only that slot's row carries the phrase details in ``own``. The
    aggregation and the semi-join reuse the same shuffle.
    """
    groups = spread(groups, "head", "tail")
    totals = aggregate(
        groups, ["head", "tail"], a="sum(count)", phrase="min(slot)"
    ).where(F.col("a") >= min_count)
    joined = groups.join(totals.hint("shuffle_hash"), ["head", "tail"])
    return joined.selectExpr(
        "slot", "phrase", "IF(slot = phrase, struct(head, tail, a, count), NULL) AS own"
    )


def _to_unigrams(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "id",
        "head AS lang",
        "array_remove(array(tail), '') AS words",
        "a",
        "bigint(NULL) AS head",
        "bigint(NULL) AS tail",
        "array(a) AS prefixes",
        "array(a) AS suffixes",
    )


def _with_subphrase_counts(counts: DataFrame, subphrases: DataFrame) -> DataFrame:
    """Add each phrase's words and prefix and suffix counts by joining to ``subphrases``, which are one word shorter."""
    heads = subphrases.selectExpr(
        "id AS head", "a AS weight", "lang", "words", "prefixes"
    )
    tails = subphrases.selectExpr(
        "id AS tail", "a AS weight", "try_element_at(words, -1) AS last", "suffixes"
    )
    with_heads = materialize(
        join_skewed(counts, heads, ["head"], "weight").drop("weight")
    )
    return join_skewed(with_heads, tails, ["tail"], "weight").selectExpr(
        "id",
        "lang",
        "array_append(words, last) AS words",
        "a",
        "head",
        "tail",
        "array_append(prefixes, a) AS prefixes",
        "array_prepend(suffixes, a) AS suffixes",
    )


def _top_k_per_language(
    phrases: DataFrame, order_by: Sequence[Column], top: int
) -> DataFrame:
    """Return the ``top`` phrases per language with their ``rank``, merging over progressively fewer hash buckets."""
    num_buckets = get_shuffle_partitions(phrases.sparkSession)
    while True:
        window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))
        ).orderBy(*order_by)
        phrases = phrases.withColumn(
            "rank", F.row_number().over(window).cast("bigint")
        ).where(F.col("rank") <= top)
        if num_buckets == 1:
            return phrases
        num_buckets = math.ceil(num_buckets / _FAN_IN)
