"""Test k-NN quality scores against a brute-force reference, and check accuracy on held-out labels."""

import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbsight.llm import jobs
from curbsight.llm.joins import sample_by_hash
from curbsight.llm.quality import (
    QualityModel,
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    SCHEMAS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    add_clashing_columns,
    write_corpus,
)
from tests.support import make_df, rows, values


def test_blockwise_knn_votes_match_brute_force():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(700, 6))
    train_vectors, query_vectors = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [400]
    )
    labels = rng.integers(0, 2, len(train_vectors)).astype(float)
    neighbours = [
        (similarities, np.argsort(similarities)[-7:])
        for similarities in query_vectors @ train_vectors.T
    ]
    expected = [
        np.average(labels[top_k], weights=similarities[top_k])
        for similarities, top_k in neighbours
    ]
    assert QualityModel(None, train_vectors, labels).vote(
        query_vectors, 7
    ) == pytest.approx(expected, abs=1e-8)


def test_vote_includes_tied_neighbours_and_excludes_dissimilar_ones():
    model = QualityModel(
        None, np.array([[1.0, 0], [1, 0], [0, 1], [0, 1]]), np.array([1.0, 0, 1, 1])
    )
    assert list(model.vote(np.array([[1.0, 0], [0, 1], [-1, 0], [0, 0]]), 1)) == [
        0.5,
        1,
        0.75,
        0.75,
    ]


def reference_term_weights(text):
    """Return log-scaled hashed term counts. Assumes lowercase words, each followed by a space or punctuation."""
    counts = np.zeros(2048)
    prev_word = None
    prev_shape = 0
    for token in re.finditer(r"[a-z]+|[^a-z ]", text):
        word = token[0]
        is_attached = token.start() > 0 and text[token.start() - 1] != " "
        key = int.from_bytes(word[:8].encode(), "little")
        shape = (
            128 + min(len(word), 20) if word.isalpha() else ord(word)
        ) + 256 * is_attached
        if word.isalpha() and word[:8] == prev_word:
            key = shape = ord(" ")
        for offset, term in ((0, key), (1024, prev_shape * 512 + shape)):
            counts[offset + (term * 0x9E3779B97F4A7C15 % 2**64 >> 54)] += 1
        prev_word, prev_shape = word[:8], shape
    return np.log1p(counts)


def test_scores_match_knn_on_exact_svd(spark):
    # Deliberately add punctuation noise to every third text.
    texts = [
        generate_text(seed, 20 + seed).lower().replace("o", "o" if seed % 3 else "#")
        for seed in range(40)
    ]
    labels = np.arange(24) % 3 != 0
    term_weights = np.array([reference_term_weights(text) for text in texts])
    tfidf = term_weights * (
        np.log(25 / (1 + np.count_nonzero(term_weights[:24], axis=0))) + 1
    )
    latent = tfidf @ np.linalg.svd(tfidf[:24], full_matrices=False).Vh.T
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)
    neighbours = [
        (similarities, np.argsort(similarities)[-12:])
        for similarities in latent @ latent[:24].T
    ]
    expected = [
        np.average(labels[top_k], weights=similarities[top_k])
        for similarities, top_k in neighbours
    ]

    docs_df = make_documents_df(spark, enumerate(texts))
    model = train_quality_model(
        docs_df, make_df(spark, SCHEMAS["labels"], enumerate(map(int, labels)))
    )
    actual = rows(score_quality(docs_df, model, 12), "doc_id", "score")
    assert [score for _, score in actual] == pytest.approx(expected, abs=1e-3)


def test_sample_by_hash_matches_order_by_with_limit(spark):
    ids_df = spark.range(5000)
    hash_col = F.xxhash64("id")
    for limit in (1, 70, 6000):
        assert rows(sample_by_hash(ids_df, hash_col, limit)) == rows(
            ids_df.orderBy(hash_col).limit(limit)
        )


def test_predicts_held_out_labels_without_leakage(spark, medium_sample, tmp_path):
    labels = dict(read_sample_rows(medium_sample, "labels", "doc_id", "quality"))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    scored_rows = rows(jobs.quality_scores(spark, medium_sample))
    label_pairs = [
        (labels[doc_id], predicted)
        for doc_id, is_held_out, _, predicted in scored_rows
        if is_held_out and doc_id in labels
    ]
    assert len(label_pairs) == len(held_out_ids)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in label_pairs
                    if true_label == label
                ]
            )
            >= 0.9
        )

    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in labels.items()
    ]
    text_only_docs = read_sample_rows(medium_sample, "documents", "doc_id", "text")
    assert (
        rows(
            jobs.quality_scores(
                spark,
                write_corpus(tmp_path, documents=text_only_docs, labels=flipped_labels),
            )
        )
        == scored_rows
    )


def test_handles_edge_case_documents_and_labels(spark):
    # Synthetic low-quality examples: uppercase text with exclamation marks.
    good_docs = [(n, generate_text(n)) for n in range(12)]
    bad_docs = [
        (n, generate_text(n).upper().replace(" ", "!! ")) for n in range(20, 32)
    ]
    labels = [(n, 1) for n, _ in good_docs[1:]] + [(n, 0) for n, _ in bad_docs[1:]]
    labels += [(1, 1), (0, None), (None, 0), (901, 0), (901, 1), (5000, 0)]
    docs_df = make_documents_df(spark, [*good_docs, *bad_docs, *EDGE_CASE_DOCS])
    model = train_quality_model(
        docs_df, add_clashing_columns(make_df(spark, SCHEMAS["labels"], labels))
    )
    scores = rows(score_quality(docs_df, model), "doc_id", "score")
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [dict(scores)[doc_id] for doc_id in (0, 20, 901, 902, 905)] == [
        1,
        0,
        0.5,
        0.5,
        1,
    ]
    assert values(
        filter_by_quality_score(
            docs_df.where("doc_id IN (0, 20, 902)"), model, threshold=0.5
        ),
        "doc_id",
    ) == [0, 902]
    assert (
        len(
            train_quality_model(
                docs_df, make_df(spark, SCHEMAS["labels"], labels), max_examples=5
            ).labels
        )
        == 5
    )


def test_handles_empty_input(spark):
    untrained_model = train_quality_model(
        make_documents_df(spark, []), make_df(spark, SCHEMAS["labels"], [])
    )
    assert score_quality(make_documents_df(spark, []), untrained_model).isEmpty()
    assert values(
        score_quality(make_documents_df(spark, [(1, "text")]), untrained_model), "score"
    ) == [0.5]
