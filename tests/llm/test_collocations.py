"""Test collocation mining against brute-force n-gram counts over every text segment."""

import random
import re
from collections import Counter

import pytest

from curbsight.llm import jobs
from curbsight.llm.collocations import find_frequent_phrases, mine_collocations
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    SCHEMAS,
    ascii_lower,
    generate_text,
    read_sample_rows,
    add_clashing_columns,
    write_corpus,
)
from tests.support import make_df, rows


def reference_ngram_counts(docs, max_words=4):
    counts = Counter()
    for _, text, lang in docs:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = tuple(re.findall(r"[^ \t]+", segment))
            for start in range(len(words)):
                for length in range(min(max_words, len(words) - start) + 1):
                    counts[
                        "und" if lang is None else lang, words[start : start + length]
                    ] += 1
    return counts


def reference_top_collocations(docs, min_count=30, top_k=2000):
    counts = reference_ngram_counts(docs)
    candidates = {
        (lang, words): count
        for (lang, words), count in counts.items()
        if len(words) > 1 and count >= min_count
    }
    subsumed = {
        (lang, subphrase)
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + 1)
        if (subphrase := words[start:stop]) != words
        and 100 * count >= 80 * counts[lang, subphrase]
    }
    scored = []
    for lang, words in candidates.keys() - subsumed:
        count, splits = counts[lang, words], [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (2_000_000 * count // (left + right), k, left, right)
            for k, left, right in splits
        )
        scored.append(
            (lang, " ".join(words), count, left, right, counts[lang, ()], score)
        )
    rank_by_lang = Counter()
    for lang, *rest in sorted(
        scored, key=lambda row: (row[0], -row[-1], -row[2], row[1].encode())
    ):
        rank_by_lang[lang] += 1
        if rank_by_lang[lang] <= top_k:
            yield lang, rank_by_lang[lang], *rest


def test_job_matches_reference(spark, small_sample, tmp_path):
    docs = read_sample_rows(small_sample, "documents", "doc_id", "text", "lang")
    docs += [(doc_id, text, None) for doc_id, text in EDGE_CASE_DOCS]
    docs += [(950, "la " * 5000, "und"), (951, "É b \t 😀 ￮; x Y\x0bz\x00 w," * 30, "")]
    docs += [
        (
            952,
            "a b c d. " * 40
            + "a b. " * 10
            + "c d! " * 11
            + "only twenty-nine times\n" * 29,
            "xx",
        )
    ]
    result_df = jobs.phrase_collocations(spark, write_corpus(tmp_path, documents=docs))
    assert [
        dtype for name, dtype in result_df.dtypes if name not in ("lang", "phrase")
    ] == ["bigint"] * 6
    expected = list(reference_top_collocations(docs))
    assert rows(result_df) == expected
    assert [row[2] for row in expected if row[0] == "xx"] == ["c d", "a b c d"]


def test_small_run_size_and_top_k_preserve_counts_and_tie_breaking(spark):
    rng = random.Random(1)
    docs = [
        (
            seed,
            generate_text(seed, 40, "a é 😀 ￮"),
            rng.choice(["en", "en", "de", None]),
        )
        for seed in range(150)
    ]
    docs_df = add_clashing_columns(
        make_df(spark, SCHEMAS["documents"], docs * 2)
    ).repartition(5)
    assert rows(
        mine_collocations(docs_df, min_count=2, top=300, run_bytes=9000)
    ) == list(reference_top_collocations(docs * 2, 2, 300))


def test_frequent_phrases_include_prefix_and_suffix_counts(spark):
    docs = [(1, "to be or not to be, to be sure", "en")]
    result_df = find_frequent_phrases(
        make_df(spark, SCHEMAS["documents"], docs), min_count=3, max_words=3
    )
    assert rows(result_df, "words", "a", "prefixes", "suffixes") == [
        ([], 9, [9], [9]),
        (["be"], 3, [3], [3]),
        (["to"], 3, [3], [3]),
        (["to", "be"], 3, [3, 3], [3, 3]),
    ]


@pytest.mark.parametrize(
    "docs", [[], [(1, None, None), (2, " .,", "en")]], ids=["no rows", "no words"]
)
def test_empty_input_returns_no_collocations(spark, docs):
    assert mine_collocations(
        make_df(spark, SCHEMAS["documents"], docs), min_count=1, max_words=2
    ).isEmpty()
