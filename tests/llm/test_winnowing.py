"""Test winnowing fingerprints against a sequential reference and verify the detection guarantee."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from curbsight.llm.winnowing import (
    _BASE,
    _MODULUS,
    jaccard_similarity,
    find_shared_hashes,
    with_fingerprint,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents_df,
    get_physical_plan,
    generate_text,
)
from tests.support import make_df, rows


def reference_winnow(text, gram_words, window):
    word_hashes = [
        xxhash.xxh64_intdigest(word.encode(), 42) >> 32
        for word in re.findall(r"(?a)\S+", (text or "").lower())
    ]
    if not word_hashes:
        return []
    word_hashes += [0] * (gram_words - len(word_hashes))
    rolling_hash, ngram_hashes = 0, []
    for pos, word_hash in enumerate(word_hashes):
        outgoing_term = (
            word_hashes[pos - gram_words] * _BASE**gram_words
            if pos >= gram_words
            else 0
        )
        rolling_hash = (rolling_hash * _BASE + word_hash - outgoing_term) % _MODULUS
        ngram_hashes.append(rolling_hash)
    ngram_hashes = ngram_hashes[gram_words - 1 :]
    windows = (
        range(start, min(start + window, len(ngram_hashes)))
        for start in range(max(len(ngram_hashes) - window + 1, 1))
    )
    return [
        (ngram_hashes[pos], pos)
        for pos in sorted(
            {
                min(reversed(indices), key=ngram_hashes.__getitem__)
                for indices in windows
            }
        )
    ]


@pytest.mark.parametrize(("gram_words", "window"), [(5, 8), (1, 1), (2, 3)])
def test_fingerprint_selects_rightmost_minimum_hash_per_window(
    spark, gram_words, window
):
    docs = [
        *EDGE_CASE_DOCS,
        (1, "la " * 40),
        (2, "tic tac " * 30),
        *((size, generate_text(size, size)) for size in range(3, 15)),
    ]
    fingerprinted_df = with_fingerprint(
        make_documents_df(spark, docs).repartition(2),
        gram_words=gram_words,
        window=window,
    )
    actual_rows = fingerprinted_df.collect()
    assert len(actual_rows) == len(docs) and "Python" not in get_physical_plan(
        fingerprinted_df
    )
    for row in actual_rows:
        assert (row.fingerprint, row.key) == (
            reference_winnow(row.text, gram_words, window),
            "mine",
        )


def test_detects_twelve_word_overlaps_and_ignores_four_word_overlaps(spark):
    rng = random.Random(0)

    def random_words(count):
        return [f"w{rng.getrandbits(40)}" for _ in range(count)]

    pairs = []
    for pair_id in range(200):
        passage, offset_a, offset_b = (
            random_words(12 if pair_id % 2 else 4),
            rng.randrange(30),
            rng.randrange(30),
        )
        texts = (
            " ".join(
                random_words(offset) + passage + random_words(rng.randrange(1, 30))
            )
            for offset in (offset_a, offset_b)
        )
        pairs.append((pair_id, offset_b - offset_a, *texts))
    fingerprinted_df = with_fingerprint(
        with_fingerprint(
            make_df(spark, "n int, shift int, a string, b string", pairs), "a", "a"
        ),
        "b",
        "b",
    )
    shared_hashes = find_shared_hashes(
        fingerprinted_df, "a", "b", "n", "shift"
    ).collect()
    assert {row.n for row in shared_hashes} == set(range(1, 200, 2))
    assert all(
        row.second_positions == [row.first_positions[0] + row.shift]
        for row in shared_hashes
    )


def test_jaccard_similarity_of_equal_different_and_empty_texts(spark):
    pairs = [
        (1, generate_text(1), generate_text(1).upper()),
        (2, generate_text(1), generate_text(2)),
        (3, None, " "),
        (4, "", "word"),
    ]
    fingerprinted_df = with_fingerprint(
        with_fingerprint(make_df(spark, "n int, a string, b string", pairs), "a", "a"),
        "b",
        "b",
    )
    assert rows(
        fingerprinted_df.select("n", jaccard_similarity(F.col("a"), F.col("b")))
    ) == [(1, 1.0), (2, 0.0), (3, 1.0), (4, 0.0)]
    assert with_fingerprint(make_documents_df(spark, [])).isEmpty()
