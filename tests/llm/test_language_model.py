"""Test the GRU against finite differences and a reference forward pass, and corpus statistics against exact counts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from curbsight.llm import jobs
from curbsight.llm.gru import END_TOKEN_ID, GruNetwork, NetworkSettings
from curbsight.llm.language_model import train_language_model
from curbsight.session import spark_settings
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    ascii_lower,
    make_documents_df,
    sort_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import rows

TINY_NETWORK_SETTINGS = NetworkSettings(hidden=4, classes=3, members=4, window=8)


def make_random_network():
    network = GruNetwork(TINY_NETWORK_SETTINGS)
    network.weights[:] = np.random.default_rng(1).normal(0, 0.5, len(network.weights))
    return network


def reference_log_likelihood(network, token_ids):
    state = np.zeros(TINY_NETWORK_SETTINGS.hidden)
    prev_id = END_TOKEN_ID
    total = 0.0
    for token_id in token_ids:
        input_proj = np.split(
            network.from_input @ network.embedding[prev_id] + network.gate_bias[:, 0], 3
        )
        hidden_proj = np.split(network.from_state @ state, 3)
        reset_gate, update_gate = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        prev_id = token_id
        class_id, member_id = divmod(token_id, TINY_NETWORK_SETTINGS.members)
        for layer, target in (
            (network.to_class, class_id),
            (network.to_member[class_id], member_id),
        ):
            logits = layer @ np.append(state, 1)
            total += logits[target] - np.log(np.exp(logits).sum())
    return total


def reference_tokenize(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), None]


def reference_unigram_scores(train_docs, docs):
    counts = Counter(
        token for _, text in train_docs for token in reference_tokenize(text)
    )
    train_tokens = counts.total()
    smoothed_total = train_tokens + 0.5 * (len(counts) + 1)
    for doc_id, text in docs:
        frequencies = [counts[token] for token in reference_tokenize(text)]
        yield doc_id, len(frequencies), sum(map(bool, frequencies)), train_tokens, sum(
            math.log10((n + 0.5) / smoothed_total) for n in frequencies
        )


def assert_unigram_scores(scores, train_docs, docs):
    actual = rows(scores, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
    assert actual == [
        (*row[:-1], pytest.approx(row[-1], rel=1e-9))
        for row in sort_rows(reference_unigram_scores(train_docs, docs))
    ]


def test_hidden_state_persists_within_sequence_and_resets_between_sequences():
    network = make_random_network()
    rng = np.random.default_rng(2)
    sequences = [
        [*rng.integers(1, TINY_NETWORK_SETTINGS.units, length), END_TOKEN_ID]
        for length in (3, 0, 9000, 40, 3)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), np.array([len(sequence) for sequence in sequences])
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, sequence) for sequence in sequences],
        rel=2e-6,
    )


def test_backpropagation_matches_finite_differences():
    network = make_random_network()
    batch = [
        [[5, 2, 11, END_TOKEN_ID], [7, 7, 3, END_TOKEN_ID]],
        [[1, 9, 4, 4, 8, 10, 6, END_TOKEN_ID]],
    ]
    targets = np.array([np.concatenate(sequences) for sequences in batch]).T
    gradient, _ = network.gradient(
        np.roll(targets, 1, axis=0),
        targets,
        np.ones((TINY_NETWORK_SETTINGS.hidden, 2), np.float32),
    )

    def loss(delta):
        perturbed = GruNetwork(TINY_NETWORK_SETTINGS, network.weights + delta)
        return (
            -sum(
                reference_log_likelihood(perturbed, sequence)
                for sequences in batch
                for sequence in sequences
            )
            / targets.size
        )

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 0.02 for delta in 0.01 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_network_learns_long_range_dependency():
    sequences = np.array(
        [
            [first, 5, 5, 5, first + 8, END_TOKEN_ID]
            for first in np.random.default_rng(3).integers(1, 3, 6000)
        ]
    )
    network = GruNetwork.untrained(
        NetworkSettings(hidden=12, classes=3, members=4), np.ones(12)
    )
    network.learn(sequences.ravel())
    valid_score, invalid_score = network.log_likelihoods(
        np.array([1, 5, 5, 5, 9, END_TOKEN_ID, 1, 5, 5, 5, 10, END_TOKEN_ID]),
        np.array([6, 6]),
    )
    assert valid_score > math.log(0.4) and invalid_score < math.log(0.02)


def test_counts_are_exact_for_edge_cases_and_non_broadcast_words(spark):
    train_docs = [*EDGE_CASE_DOCS, (1, generate_text(1, 500))]
    docs = [*train_docs, (2, "unseen Words ÉCOLE")]
    scores_df = train_language_model(
        make_documents_df(spark, train_docs), TINY_NETWORK_SETTINGS, broadcast_words=20
    ).score(make_documents_df(spark, docs))
    assert_unigram_scores(scores_df, train_docs, docs)
    assert all(-math.inf < score < 0 for (score,) in rows(scores_df, "score"))


def test_score_combines_token_id_probability_with_conditional_word_probability(spark):
    # The end token and five words get dedicated token IDs. All other words are hashed into six buckets by their last three bytes.
    vocabulary = [None, "a", "b", "c", "d", "e"]
    train_docs = [
        (1, generate_text(1, 200)),
        (2, "a " * 90 + "b a c " * 50 + "b d " * 40 + "e " * 30),
    ]
    docs = [*train_docs, (3, "unseen École b"), (4, None)]
    counts = Counter(
        token for _, text in train_docs for token in reference_tokenize(text)
    )

    def to_token_id(token):
        if token in vocabulary:
            return vocabulary.index(token)
        return 6 + (int.from_bytes(token.encode()[-3:]) * 0x9E3779B1 % 2**32 >> 12) % 6

    def conditional_probability(token):
        bucket_total = sum(
            n + 0.5
            for word, n in counts.items()
            if to_token_id(word) == to_token_id(token)
        )
        return (counts[token] + 0.5) / (bucket_total + 0.5 * (token not in vocabulary))

    def expected_score(tokens):
        network_score = reference_log_likelihood(
            model.network, map(to_token_id, tokens)
        ) / math.log(10)
        return network_score + sum(
            math.log10(conditional_probability(token)) for token in tokens
        )

    model = train_language_model(
        make_documents_df(spark, train_docs), TINY_NETWORK_SETTINGS, broadcast_words=20
    )
    expected = [
        (doc_id, pytest.approx(expected_score(reference_tokenize(text)), rel=1e-4))
        for doc_id, text in docs
    ]
    assert (
        rows(model.score(make_documents_df(spark, docs)), "doc_id", "score") == expected
    )


def test_training_is_independent_of_partitioning_and_row_order(spark):
    # The duplicated row skews one shard, forcing it to be trained in chunks.
    docs = [
        *EDGE_CASE_DOCS,
        *((doc_id, generate_text(doc_id, 60)) for doc_id in range(60)),
        *[(7, generate_text(7, 60))] * 80,
    ]

    def train_weights(docs_df):
        return train_language_model(
            docs_df, TINY_NETWORK_SETTINGS, warm_up_tokens=900, share_tokens=900
        ).network.weights

    single_partition_weights = train_weights(make_documents_df(spark, docs).coalesce(1))
    config_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with spark_settings(spark, config_overrides):
        assert np.array_equal(
            train_weights(make_documents_df(spark, docs[::-1]).repartition(5)),
            single_partition_weights,
        )


def test_empty_corpus_yields_empty_vocabulary(spark):
    model = train_language_model(make_documents_df(spark, []), TINY_NETWORK_SETTINGS)
    assert_unigram_scores(
        model.score(make_documents_df(spark, [(1, "a b"), (2, None)])),
        [],
        [(1, "a b"), (2, None)],
    )
    assert model.score(make_documents_df(spark, [])).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_sample):
    docs = read_sample_rows(small_sample, "documents", "doc_id", "text")
    train_docs = [doc for doc in docs if zlib.crc32(str(doc[0]).encode()) % 5 != 1]
    scores = jobs.language_model_scores(spark, small_sample).toArrow()
    assert_unigram_scores(scores, train_docs, docs)
    gains = [
        row["score"] - row["base_score"]
        for row in scores.to_pylist()
        if row["held_out"]
    ]
    assert len(gains) == len(docs) - len(train_docs)
    assert sum(gain > 0 for gain in gains) > 0.85 * len(gains)
