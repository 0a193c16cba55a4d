"""Test license detection against a brute-force comparison of every text block with every template."""

import random
import re
import textwrap
from fractions import Fraction

import pytest

from curbsight.llm import jobs
from curbsight.llm.license_texts import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseNotice,
)
from curbsight.llm.licenses import CONTAINMENT_THRESHOLD, scan_licenses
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


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_template_matches(text, templates, threshold):
    """Yield ``(start, end, label, containment, is_best)`` for every template match in ``text``."""
    text, start = text or "", 0
    template_sets = {
        (label, frozenset(words(template)))
        for label, template in templates
        if words(template)
    }
    newline_offsets = (pos for pos, char in enumerate(text) if char == "\n")
    block_ends = [
        pos
        for pos in newline_offsets
        if re.search(r"[.!?\n]\r?\Z", text[max(pos - 2, 0) : pos])
    ]
    for end in [*block_ends, len(text)]:
        block_words = set(words(text[start:end]))
        candidates = [
            (
                label,
                block_words & word_set,
                Fraction(len(block_words & word_set), len(word_set)),
            )
            for label, word_set in template_sets
        ]
        matches = [
            match for match in candidates if match[2] >= Fraction(str(threshold))
        ]
        for label, overlap, containment in matches:
            is_dominated = any(
                other_overlap > overlap
                or (other_overlap == overlap and other_containment > containment)
                for _, other_overlap, other_containment in matches
            )
            yield start, end, label, float(containment), not is_dominated
        start = end + 1


def reference_license_findings(docs):
    for doc_id, text in docs:
        doc_words, matches = words(text), list(
            reference_template_matches(text, LICENSE_TEMPLATES, CONTAINMENT_THRESHOLD)
        )
        phrase_hits = [
            (pos, label)
            for label, phrase in (
                (label, words(phrase)) for label, phrase in LICENSE_PHRASES
            )
            for pos in range(len(doc_words))
            if doc_words[pos : pos + len(phrase)] == phrase
        ]
        starts = [pos for pos, _ in phrase_hits]
        phrase_labels = {label for _, label in phrase_hits}
        labels = phrase_labels | {match[2] for match in matches if match[4]}
        score = (
            1.0 if phrase_hits else max((match[3] for match in matches), default=0.0)
        )
        first = min(starts, default=None)
        last = max(starts, default=None)
        yield doc_id, len(doc_words), len(phrase_hits), first, last, ",".join(
            sorted(phrase_labels)
        ), ",".join(sorted(labels)), score


def test_job_matches_reference(spark, medium_sample, tmp_path):
    docs = [
        *read_sample_rows(medium_sample, "documents", "doc_id", "text"),
        *EDGE_CASE_DOCS,
    ]
    docs += [
        (
            None,
            "CC-BY-NC cc by\n\nnc; UNDER the MIT.\nLicense, apache license version 20",
        )
    ] * 2
    docs.append((950, "All rights reserved.\n" * 2000))
    expected = sort_rows(reference_license_findings(docs))
    result_df = jobs.license_findings(spark, write_corpus(tmp_path, documents=docs))
    assert rows(result_df) == expected
    assert {"", "gpl-3", "mit", "apache-2", "cc-by-nc", "all-rights-reserved"} <= {
        row[6] for row in expected
    }
    assert not re.search("Python|Arrow|RDD", get_physical_plan(result_df))


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(25)]

    def random_line(max_words):
        return " ".join(
            rng.choices(vocabulary, range(25, 0, -1), k=rng.randint(0, max_words))
        )

    templates = [LicenseNotice(f"label {i % 9}", random_line(12)) for i in range(20)]
    docs = [
        (
            n,
            "".join(
                random_line(20) + rng.choice([".\n", "\n", "\r\n\r\n"])
                for _ in range(3)
            ),
        )
        for n in range(99)
    ]
    result_df = scan_licenses(make_documents_df(spark, docs), templates, [], threshold)
    expected = [
        (doc_id, sorted(reference_template_matches(text, templates, threshold)))
        for doc_id, text in docs
    ]
    assert [
        (doc_id, list(map(tuple, matches)))
        for doc_id, matches in rows(result_df, "doc_id", "matches")
    ] == expected
    assert sum(len(matches) for _, matches in expected) > 99


def test_wrapped_and_reworded_notice_has_correct_label_and_offsets(spark):
    header = next(
        text
        for label, text in LICENSE_TEMPLATES
        if label == "gpl-2" and "redistribute" in text
    )
    notice = textwrap.indent(
        textwrap.fill(header.replace("program", "library"), 60), " * "
    )
    text = f"😀 {generate_text(1)}\n{notice}\n{generate_text(2)}"
    (result,) = scan_licenses(make_documents_df(spark, [(1, text)])).collect()
    assert result.labels == ["gpl-2"] and 0.9 < result.score < 1
    assert {text[match.start : match.end] for match in result.matches} == {notice}


def test_locates_all_notices_in_long_document(spark):
    notice = "All rights reserved."
    num_copies = 150_000
    matches = (
        scan_licenses(make_documents_df(spark, [(1, f"{notice}\né?\n" * num_copies)]))
        .selectExpr("inline(matches)")
        .toArrow()
    )
    starts = range(0, num_copies * (len(notice) + 4), len(notice) + 4)
    assert matches["start"].to_pylist() == list(starts)
    assert matches["end"].to_pylist() == [start + len(notice) for start in starts]


def test_handles_empty_documents_templates_and_phrases(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    result_df = scan_licenses(
        make_documents_df(spark, [(1, "All rights reserved.")]),
        [LicenseNotice("blank", "...")],
        [],
    )
    assert rows(result_df) == [(1, 3, [], [], [], 0.0)]
