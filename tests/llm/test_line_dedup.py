"""Test line deduplication against an in-memory reference, and index persistence across batches."""

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import DataFrameWriter

from curbsight.llm import jobs
from curbsight.llm.line_dedup import LineIndex, dedupe_lines
from curbsight.session import spark_settings
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    ascii_lower,
    make_documents_df,
    sort_rows,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    write_corpus,
)
from tests.support import rows

BOILERPLATE_LINE = "Écrivez-nous: all rights reserved, by the way."


def key(line):
    return ascii_lower(line).strip(" \t\n\x0b\x0c\r")


def reference_line_dedup(docs):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[key(line)].add(doc_id)
    owner_by_line = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if owner_by_line.get(key(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), sha256(
            "\n".join(retained_lines).encode()
        ).hexdigest()


def test_job_matches_reference(spark, small_sample, tmp_path):
    rng = random.Random(0)
    variants = [
        BOILERPLATE_LINE,
        f" \t{BOILERPLATE_LINE.upper()}\r",
        BOILERPLATE_LINE.lower(),
        f"\u00a0{BOILERPLATE_LINE}",
        "é" * 39,
        "😀" * 40,
        "",
        "short",
    ]
    line_pool = variants + [generate_text(seed, 12) for seed in range(40)]
    random_docs = [
        (doc_id, "\n".join(rng.choices(line_pool, k=5)))
        for doc_id in [*range(-20, 0), *range(500, 520), None]
    ]
    docs = [
        *read_sample_rows(small_sample, "documents", "doc_id", "text"),
        *EDGE_CASE_DOCS,
        *random_docs,
        *random_docs[:9],
    ]
    docs += [
        (doc_id, "\n".join(variants * 3)) for doc_id in (-30, 300, 301, 600, 601, None)
    ]
    docs.append((400, "\n".join([BOILERPLATE_LINE] * 20_000)))
    assert rows(
        jobs.deduplicated_lines(spark, write_corpus(tmp_path, documents=docs))
    ) == sort_rows(reference_line_dedup(docs))


def test_reopened_index_preserves_owners_and_counts_after_compaction(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_save = DataFrameWriter.saveAsTable

    def capture_plan_and_save(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_save(writer, *args, **kwargs)

    def add_batch(*doc_ids):
        index = LineIndex(spark, str(tmp_path / "it's an index"), fan_in=2)
        deduped_df = index.dedupe_batch(
            make_documents_df(
                spark, [(doc_id, f"a\n{BOILERPLATE_LINE}\nb") for doc_id in doc_ids]
            ),
            3,
        )
        return rows(deduped_df, "doc_id", "text", "n_lines", "key"), [
            (run.first, run.last) for run in index.runs()
        ]

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", capture_plan_and_save)
    (tmp_path / "it's an index/run-000001-000009-5-8-unfinished").mkdir(parents=True)
    assert add_batch(1) == ([(1, f"a\n{BOILERPLATE_LINE}\nb", 3, "mine")], [(1, 1)])
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert add_batch(2) == ([(2, f"a\n{BOILERPLATE_LINE}\nb", 3, "mine")], [(1, 2)])
    assert add_batch(3) == ([(3, "a\nb", 3, "mine")], [(1, 2), (3, 3)])
    assert all(
        fragment in plans[-1]
        for fragment in ("SortMergeJoin", "LeftAnti", "Bucketed: true")
    )


def test_replayed_batch_is_idempotent(spark, tmp_path):
    first_batch, second_batch = (
        [(doc_id, BOILERPLATE_LINE) for doc_id in doc_ids]
        for doc_ids in ((1, 2, 3), (4, 5))
    )

    def dedupe(docs):
        return rows(
            LineIndex(spark, str(tmp_path), fan_in=2).dedupe_batch(
                make_documents_df(spark, docs)
            ),
            "doc_id",
            "text",
        )

    assert dedupe(first_batch) == dedupe(first_batch[::-1]) == first_batch
    assert dedupe(second_batch) == [(4, ""), (5, "")]
    assert dedupe(first_batch) == first_batch
    assert [
        (run.first, run.last) for run in LineIndex(spark, str(tmp_path)).runs()
    ] == [(1, 2)]


def test_handles_empty_table(spark):
    assert dedupe_lines(make_documents_df(spark, [])).isEmpty()
