"""Test PII patterns against reference regexes and the CRF against brute force. All personal data is synthetic."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from curbsight.llm.crf import SpanTagger
from curbsight.llm.pii import detect_pii, mask_pii, find_pattern_spans, train_tagger
from curbsight.llm.tokens import Tokens
from tests.llm.corpus import EDGE_CASE_DOCS, make_documents_df, generate_text
from tests.support import make_df, rows

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_digits = "".join(
        str(digit * (1 + position % 2))
        for position, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def sentence(seed):
    rng = random.Random(seed)
    name = " ".join(generate_text(seed + offset, 1)[:-1] for offset in (1000, 2000))
    phone_number = f"{rng.randrange(100, 999)}-555-{rng.randrange(1000, 9999)}"
    kind, context, value = rng.choice(
        [("name", "Dr. ", name), ("phone", "", phone_number), (None, "in ", "1987")]
    )
    prefix = f"é😀 {generate_text(seed, 12)[:-1]} {context}"
    return f"{prefix}{value} {generate_text(seed + 1, 12).lower()}", (
        [(kind, len(prefix), len(prefix + value))] if kind else []
    )


@pytest.fixture(scope="module")
def tagger(spark):
    edge_cases = [(None, None), ("", []), ("plain", [None, (None, 0, 2)])]
    return train_tagger(
        make_df(spark, LABELLED_SCHEMA, [*map(sentence, range(300)), *edge_cases])
    )


def test_linear_time_patterns_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"ab_@@...-- +()٣",
        "1",
        "25",
        "255",
        "256",
        "0007",
        "1.2.3",
        "x.org",
        "4111 1111 1111 1111",
        "+1 555 0100",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=12))
        matches = (
            (kind, match)
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
        )
        expected = [
            (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
        ]
        assert find_pattern_spans(text) == expected
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(REFERENCE_PATTERNS)


def test_long_character_runs_are_scanned_in_linear_time():
    assert find_pattern_spans(f"{'a' * 500_000} @ {'0' * 500_000}7.1.1.1") == [
        ("ip", 500_003, 1_000_010)
    ]


def test_viterbi_and_gradients_match_brute_force():
    crf = SpanTagger(["a", "b"], np.empty(0, np.uint64))
    rng = np.random.default_rng(0)
    crf.emission += rng.normal(0, 0.5, crf.emission.shape)
    crf.transition += rng.normal(0, 1, crf.transition.shape)
    traversal, features = crf.features(
        Tokens(pa.array(["One 2\n\nthree-4 X", "", "five"]))
    )
    lines = [[0, 1], [2, 3, 4, 5], [6]]
    true_labels = np.array([1, 2, 0, 3, 4, 1, 3])

    def brute_force_labels_and_loss():
        scores = crf.scores(features)[np.argsort(traversal.order)].astype(float)
        best_labels = []
        loss = 0.0
        for line in lines:
            path_scores = {
                labels: scores[line, labels].sum()
                + crf.transition[(0, *labels[:-1]), labels].sum(dtype=float)
                for labels in itertools.product(range(5), repeat=len(line))
            }
            best_labels += max(path_scores, key=path_scores.get)
            loss += (
                np.logaddexp.reduce(list(path_scores.values()))
                - path_scores[tuple(true_labels[line])]
            )
        return np.array(best_labels), loss

    assert list(crf.viterbi(traversal, crf.scores(features))) == list(
        brute_force_labels_and_loss()[0][traversal.order]
    )
    for weights, gradient in zip(
        (crf.emission, crf.transition),
        crf.gradients(traversal, features, true_labels[traversal.order]),
    ):
        perturbation = rng.normal(0, 1e-3, weights.shape)
        weights += perturbation
        loss_plus = brute_force_labels_and_loss()[1]
        weights -= 2 * perturbation
        assert (loss_plus - brute_force_labels_and_loss()[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=0.01
        )
        weights += perturbation


def test_tie_break_prefers_no_span_then_first_kind():
    crf = SpanTagger(["a", "b"], np.empty(0, np.uint64))
    texts = pa.array(["one two"])
    assert crf.tag(texts) == [[]]
    crf.emission[:, 1:] = 1
    assert crf.tag(texts) == [[("a", 0, 3), ("a", 4, 7)]]


def test_tagger_accuracy_on_held_out_sentences(tagger):
    texts, spans = zip(*map(sentence, range(500, 700)))
    assert (
        sum(
            predicted == expected
            for predicted, expected in zip(tagger.tag(pa.array(texts)), spans)
        )
        >= 194
    )


def test_combines_tagger_and_pattern_spans_and_preserves_edge_case_rows(spark, tagger):
    text = "é😀 ask Dr. Bako Ritu or 216-555-0147 or +1 216-555-0147 via 10.0.0.1@mail.test now"
    docs_df = make_documents_df(spark, [(1, text), *EDGE_CASE_DOCS])
    detected_rows = detect_pii(docs_df, tagger).collect()
    assert len(detected_rows) == len(EDGE_CASE_DOCS) + 1
    assert [
        (row.doc_id, kind, text[start:end], from_pattern)
        for row in detected_rows
        for kind, start, end, from_pattern in row.spans
    ] == [
        (1, "name", "Bako Ritu", False),
        (1, "phone", "216-555-0147", False),
        (1, "phone", "+1 216-555-0147", True),
        (1, "email", "10.0.0.1@mail.test", True),
        (1, "ip", "10.0.0.1", True),
    ]
    expected_df = make_documents_df(
        spark,
        [
            (1, "é😀 ask Dr. [NAME] or [PHONE] or [PHONE] via [EMAIL] now"),
            *EDGE_CASE_DOCS,
        ],
    )
    assert rows(mask_pii(docs_df, tagger)) == rows(expected_df)


def test_handles_empty_input(spark):
    untrained_tagger = train_tagger(make_df(spark, LABELLED_SCHEMA, []))
    assert detect_pii(make_documents_df(spark, []), untrained_tagger).isEmpty()
    assert detect_pii(
        make_documents_df(spark, [(1, "Dr. Ba a@b.test")]), untrained_tagger
    ).first().spans == [("email", 7, 15, True)]
