"""Test the comparison of each document with its successor in ID order against an in-memory reference."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from curbsight.llm import jobs
from tests.llm.corpus import EDGE_CASE_DOCS, make_documents_df, sort_rows, generate_text
from tests.llm.test_winnowing import reference_winnow
from tests.support import rows


def reference_successor_comparison(docs):
    docs = sorted(
        ((doc_id, text or "") for doc_id, text in docs),
        key=lambda doc: (doc[0] is not None, doc[0] or 0, doc[1]),
    )
    for (doc_id, text), (_, next_text) in zip(docs, docs[1:] + docs[:1]):
        edited_text = text[: len(text) - len(text) // 4] + next_text[: len(text) // 4]
        fingerprints = [
            reference_winnow(variant, 5, 8)
            for variant in (text, edited_text, next_text)
        ]
        doc_hashes, *other_hash_sets = (
            {hash_value for hash_value, _ in variant} for variant in fingerprints
        )
        serialized = (
            ",".join(f"{hash_value:X}:{position}" for hash_value, position in variant)
            for variant in fingerprints[:2]
        )
        jaccard_scores = (
            (
                len(doc_hashes & other) / len(doc_hashes | other)
                if doc_hashes | other
                else 1.0
            )
            for other in other_hash_sets
        )
        yield doc_id, len(text), sha256(
            edited_text.encode()
        ).hexdigest(), *serialized, *jaccard_scores


@pytest.mark.parametrize(
    "docs",
    [
        [],
        [(5, generate_text(5))],
        [
            *EDGE_CASE_DOCS,
            *((2**60 + 7 * n, generate_text(n, n % 50)) for n in range(700)),
        ],
    ],
    ids=["none", "one", "many"],
)
def test_fingerprint_report_uses_successor_in_id_order(spark, docs):
    edited_text_col = F.expr(
        "concat(left(text, n_chars - n_chars DIV 4), left(next_text, n_chars DIV 4))"
    )
    assert rows(
        jobs.fingerprint_report(make_documents_df(spark, docs), edited_text_col)
    ) == sort_rows(reference_successor_comparison(docs))
