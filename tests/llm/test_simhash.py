"""Test SimHash fingerprints against a per-bit majority vote, and near-duplicate groups against all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from curbsight.llm import jobs
from curbsight.llm.joins import join_skewed
from curbsight.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from curbsight.session import spark_settings
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    ascii_lower,
    make_documents_df,
    sort_rows,
    generate_text,
    read_sample_rows,
    write_corpus,
)
from tests.support import make_df, rows


def reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def groups(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def reference_hamming_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_simhash_groups_match_all_pairs_reference(spark, small_sample, tmp_path):
    docs = [
        *read_sample_rows(small_sample, "documents", "doc_id", "text"),
        *EDGE_CASE_DOCS,
    ]
    docs += [(600 - step, generate_text(7, 600 + 4 * step)) for step in range(40)]
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = groups(fingerprints, reference_hamming_pairs(fingerprints, 3))
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(fingerprint):
        return min(
            (
                other_id
                for other_id, other_fingerprint in doc_fingerprints
                if other_fingerprint in components[fingerprint] and other_id is not None
            ),
            default=None,
        )

    expected = sort_rows(
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )
    assert (
        rows(jobs.simhash_groups(spark, write_corpus(tmp_path, documents=docs)))
        == expected
    )


@pytest.mark.parametrize(
    ("settings", "assumed_count"),
    [
        (SimHashSettings(block_size=16), 10),
        (SimHashSettings(), 10**10),
        (SimHashSettings(max_distance=5, segment_bits=8, block_size=64), 1000),
        (SimHashSettings(max_distance=1, segment_bits=4), 1000),
    ],
)
def test_links_preserve_connected_components_across_settings_and_skewed_buckets(
    spark, settings, assumed_count
):
    rng = random.Random(0)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    base_fingerprints = [rng.getrandbits(64) for _ in range(250)]
    unsigned_fingerprints = {
        *base_fingerprints,
        *(flip_random_bits(base, rng.randint(1, 6)) for base in base_fingerprints),
        0,
        2**63,
        2**64 - 1,
    }
    unsigned_fingerprints |= {
        flip_random_bits(base_fingerprints[0], rng.randint(1, 5)) for _ in range(400)
    }
    fingerprints = (
        np.array(list(unsigned_fingerprints), np.uint64).view(np.int64).tolist()
    )
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        edges = rows(
            link_fingerprints(
                make_df(spark, "fingerprint bigint", zip(fingerprints)),
                assumed_count,
                settings,
            )
        )
    assert groups(fingerprints, edges) == groups(
        fingerprints, reference_hamming_pairs(fingerprints, settings.max_distance)
    )


@pytest.mark.parametrize("repeats", [1, 50])
def test_drop_near_duplicates_shuffles_text_once(spark, repeats):
    unique_docs = [
        (1, generate_text(1, 80)),
        (3, generate_text(2, 80)),
        (4, None),
        (None, generate_text(3, 80)),
    ]
    docs_df = make_documents_df(
        spark,
        [*unique_docs, (2, generate_text(1, 80)), (None, generate_text(2, 80)), (5, "")]
        * repeats,
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(docs_df)
        # Expect one shuffle for the texts and one for the retained keys.
        assert (
            deduplicated_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange hashpartitioning")
            == 2
        )
        assert deduplicated_df.columns == docs_df.columns
        assert rows(deduplicated_df, "doc_id", "text") == sort_rows(unique_docs)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_join_skewed_matches_regular_join(spark):
    skewed_df = make_df(
        spark, "key int", [(1,)] * 5 + [(2,)] * 3 + [(3,), (4,), (None,)]
    )
    key_counts_df = make_df(spark, "key int, n int", [(1, 5), (2, 3), (3, 1), (9, 1)])
    for how in ("inner", "left"):
        assert rows(
            join_skewed(skewed_df, key_counts_df, ["key"], "n", how, hot_keys=1)
        ) == rows(skewed_df.join(key_counts_df, "key", how))
