"""Test benchmark contamination detection against a brute-force n-gram search."""

import random
import re
from hashlib import sha256

import pytest

from curbsight.llm import jobs
from curbsight.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    SCHEMAS,
    ascii_lower,
    make_documents_df,
    sort_rows,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    write_corpus,
)
from tests.support import make_df, rows


def words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def reference_contamination(docs, items):
    ngram_index = {}
    for item_id, text in items:
        item_words = words(text)
        for start in range(max(len(item_words) - 9, bool(item_words))):
            ngram_index.setdefault(item_words[start : start + 10], set()).add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in docs:
        doc_words = words(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(doc_words) - length + 1):
                if item_ids := ngram_index.get(doc_words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(doc_words), len(hit_positions), len(matched_ids), sha256(
            ",".join(sorted(matched_ids)).encode()
        ).hexdigest(), bool(hit_positions)


def test_job_matches_reference(spark, small_sample, tmp_path):
    items = read_sample_rows(small_sample, "benchmark", "item_id", "text")
    items += [
        (100, "TWO, words!"),
        (99, "words"),
        (99, "words"),
        (None, "one"),
        (7, None),
        (8, "?!"),
        (9, "école İ"),
    ]
    items += [(101, generate_text(905, 30_000)[5000:9000]), (102, "ba ba")]
    docs = [
        *read_sample_rows(small_sample, "documents", "doc_id", "text"),
        *EDGE_CASE_DOCS,
        (950, "ba ba ba, aba ba"),
    ]
    expected = sort_rows(reference_contamination(docs, items))
    data_dir = write_corpus(tmp_path, documents=docs, benchmark=items)
    assert rows(jobs.benchmark_contamination(spark, data_dir)) == expected
    assert 5 < sum(row[-1] for row in expected) < len(docs) / 2


def test_match_offsets_refer_to_original_text(spark):
    items = [
        ("q1", "What is the capital of Åland?", "Mariehamn"),
        ("q2", "the capital of", None),
    ]
    items_df = make_df(spark, "item_id string, question string, answer string", items)
    text = "😀 Quiz:  WHAT is -- the\ncapital of Åland?! (mariehamn) Not Mariehamns."
    docs_df = make_documents_df(
        spark, [(1, text), (1, text), (1, "clean"), (None, text)]
    )
    results = find_contamination(docs_df, items_df, ["question", "answer"], 3).collect()
    assert sorted(row.n_hit for row in results) == [0, 7, 7, 7]
    for row in (row for row in results if row.n_hit):
        assert [
            (match.item_id, text[match.start : match.end]) for match in row.matches
        ] == [
            ("q1", "WHAT is -- the\ncapital of Åland?! (mariehamn"),
            ("q2", "the\ncapital of"),
        ]
        assert (row.item_ids, row.score, row["a.b"]) == (["q1", "q2"], "mine", "mine")
    with pytest.raises(ValueError, match="max_item_bytes"):
        find_contamination(
            docs_df, items_df, ["question", "answer"], 3, max_item_bytes=35
        )


def test_nested_and_overlapping_patterns_match_reference(spark, tmp_path):
    rng = random.Random(3)
    items = [
        (i % 25, " ".join(rng.choices("abc", k=rng.randint(3, 16)))) for i in range(40)
    ]
    docs = [
        (i, " ".join(rng.choices("aabbccd", k=rng.choice([0, 2, 9, 700]))))
        for i in range(120)
    ]
    data_dir = write_corpus(tmp_path, documents=docs, benchmark=items)
    assert rows(jobs.benchmark_contamination(spark, data_dir)) == sort_rows(
        reference_contamination(docs, items)
    )


def test_large_benchmark_uses_single_scan_without_shuffle(spark, tmp_path):
    items = [(i, generate_text(i, 80)) for i in range(20_000)]
    docs = [
        (
            n,
            f"{generate_text(30_000 + n)} {items[700 * n][1][: 10 * n]} {generate_text(40_000 + n)}",
        )
        for n in range(25)
    ]
    result_df = jobs.benchmark_contamination(
        spark, write_corpus(tmp_path, documents=docs, benchmark=items)
    )
    assert get_physical_plan(result_df).count(
        "FileScan"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    assert rows(result_df) == sort_rows(reference_contamination(docs, items[::700]))


def test_handles_empty_tables(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCS)
    items_df = make_df(spark, SCHEMAS["benchmark"], [(1, "one")])
    assert rows(drop_contaminated(docs_df, items_df.where("false"))) == rows(docs_df)
    assert find_contamination(make_documents_df(spark, []), items_df).isEmpty()
