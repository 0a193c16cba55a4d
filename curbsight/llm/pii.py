"""Detect and mask personally identifiable information (PII) with regexes and a conditional random field.

Regexes detect PII with a fixed format: email addresses, IPv4 addresses, card numbers that pass the Luhn
check, and phone numbers with a country code. The CRF tagger (:mod:`curbsight.llm.crf`) adds entity types
learned from labelled data, such as names, postal addresses or local phone numbers. Both run map-side,
without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.llm.batches import map_slices
from curbsight.llm.columns import text_of
from curbsight.llm.crf import Span, SpanTagger

PATTERN_KINDS = ("email", "ip", "card", "phone")
MAX_EXAMPLES = 2000
MAX_EXAMPLE_LENGTH = 2000

# A match only counts if its capture group matched. Consuming failed candidates keeps the search linear-time.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+([0-9][ ().0-9-]+[0-9])"),
}
_DIGIT_PATTERN = re.compile("[0-9]")
_NUMBER_PATTERN = re.compile("[0-9]+")
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)


def train_tagger(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_length: int = MAX_EXAMPLE_LENGTH,
) -> SpanTagger:
    """Train a tagger on sentences with columns ``text`` and ``spans``, an array of (``kind``, ``start``, ``end``).

    Training uses a uniform sample of up to ``max_examples`` distinct rows of at most ``max_example_length``
    code points. Null ``spans`` are treated as empty, and spans with a null field are ignored. A tagger trained
    without any spans predicts none.
    """
    spans = F.transform(
        "spans",
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    examples = labelled_df.select(text_of().alias("text"), spans.alias("spans"))
    examples = examples.where(F.length("text") <= max_example_length).distinct()
    rows = examples.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
    annotations = [
        [tuple(span) for span in row.spans or () if span and None not in tuple(span)]
        for row in rows
    ]
    return SpanTagger.fit([row.text for row in rows], annotations)


def detect_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``by_pattern`` flag of each detection.

    Offsets are in code points and ``end`` is exclusive. Regex matches are leftmost and non-overlapping within
    a kind, and all that pass validation are kept. Tagger spans are added if they overlap no regex match;
    tagged card numbers, phone numbers and IP addresses must pass the same validation. Spans are sorted by
    start, then in ``PATTERN_KINDS`` order. Null or empty text has no spans.
    """

    def detect_slices(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices:
            yield pa.array(
                map(_combine_spans, texts.to_pylist(), tagger.tag(texts)), _SPANS_TYPE
            )

    return docs.withColumn("spans", map_slices(text_of(), detect_slices, _SPANS_TYPE))


def mask_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each span that :func:`detect_pii` finds in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the kind of the first span. Null text stays null.
    """

    def mask_slices(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices:
            yield pa.array(
                map(_mask_text, texts.to_pylist(), tagger.tag(texts)), pa.string()
            )

    return docs.withColumn(
        "text",
        F.when(
            F.col("text").isNotNull(), map_slices(text_of(), mask_slices, pa.string())
        ),
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return the spans of all valid regex matches, grouped by kind."""
    kinds = ["email"] * ("@" in text) + ["ip", "card", "phone"] * bool(
        _DIGIT_PATTERN.search(text)
    )
    return [
        (kind, *match.span())
        for kind in kinds
        for match in _PATTERNS[kind].finditer(text)
        if match[1] and _is_valid_match(kind, match[0])
    ]


def _is_valid_match(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in _NUMBER_PATTERN.findall(value)
        )
    digits = [int(digit) for digit in _DIGIT_PATTERN.findall(value)]
    if kind == "card":
        checksum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and checksum % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def _combine_spans(text: str, tagged: list[Span]) -> list[tuple[str, int, int, bool]]:
    spans = [(*span, True) for span in find_pattern_spans(text)]
    if tagged:
        covered = bytearray(len(text))
        for _, start, end, _ in spans:
            covered[start:end] = b"\1" * (end - start)
        for kind, start, end in tagged:
            if 1 not in covered[start:end] and _is_valid_match(kind, text[start:end]):
                spans.append((kind, start, end, False))
    return sorted(spans, key=lambda span: span[1])


def _mask_text(text: str, tagged: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in _combine_spans(text, tagged):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
