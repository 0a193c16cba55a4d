"""Vectorised tokenization of a batch of texts into words and punctuation, stored as flat arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbsight.llm.batches import flatten_to_bytes

NUM_SHAPES = 512

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_CASELESS = 8
_MARK = 16
_MAX_SHAPE_LENGTH = 20
# Sentinel key and shape for repeated words. A space is never a token, so its code cannot collide.
_ECHO = ord(" ")
_KEY_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)


def _byte_class(byte: int) -> int:
    if byte >= 0x80:
        return _CASELESS
    rules = (
        (bytes.isspace, 0),
        (bytes.islower, _LOWER),
        (bytes.isupper, _UPPER),
        (bytes.isdigit, _DIGIT),
    )
    return next(
        (byte_class for predicate, byte_class in rules if predicate(bytes([byte]))),
        _MARK,
    )


def _classify_word_form(first_class: int, class_mask: int) -> int:
    """Return 0-5 for word, Word, WORD, wOrd, 123 or w0rd, given the first byte's class and the OR of all byte classes."""
    if class_mask & _DIGIT:
        return 4 if class_mask == _DIGIT else 5
    if not class_mask & _UPPER:
        return 0
    if not class_mask & _LOWER:
        return 2
    return 1 if first_class == _UPPER else 3


_BYTE_CLASSES = bytes(map(_byte_class, range(256)))
_WORD_FORMS = np.array(
    [[_classify_word_form(first, mask) for mask in range(32)] for first in range(32)],
    np.int16,
)


class Tokens:
    """Tokens for a batch of non-null texts: alphanumeric runs and individual non-whitespace ASCII symbols.

    Non-ASCII characters are treated as caseless letters. Each attribute has one entry per token:

    * ``text``: the index of the source text;
    * ``start`` and ``end``: byte offsets into the concatenated, newline-terminated texts;
    * ``key``: the first eight bytes, lowercased and packed into an integer;
    * ``shape``: an integer below ``NUM_SHAPES`` that encodes the symbol itself or the word's form and length,
      plus whether the token is preceded by whitespace.

    Words without digits that repeat the previous word all share a sentinel key and shape.
    """

    def __init__(self, texts: pa.Array):
        self._bytes, self._offsets = flatten_to_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        raw = self._bytes.tobytes()
        classes = np.frombuffer(raw.translate(_BYTE_CLASSES), np.uint8)
        in_token = classes != 0
        in_word = in_token & (classes != _MARK)
        is_boundary = np.concatenate([[True], ~(in_word[1:] & in_word[:-1]), [True]])
        self.start = np.flatnonzero(in_token & is_boundary[:-1])
        self.end = np.flatnonzero(in_token & is_boundary[1:]) + 1
        self.text = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(self.start, self._offsets))
        )

        length = self.end - self.start
        first_class = classes[self.start]
        byte_windows = np.ndarray(len(raw), "<u8", raw.lower() + bytes(8), strides=(1,))
        key = byte_windows[self.start] & _KEY_MASKS[np.minimum(length, 8)]

        class_mask = np.bitwise_or.reduceat(classes, self.start)
        word_shape = (
            128
            + _WORD_FORMS[first_class, class_mask] * _MAX_SHAPE_LENGTH
            + np.minimum(length, _MAX_SHAPE_LENGTH)
        )
        shape = (
            np.where(first_class == _MARK, self._bytes[self.start], word_shape)
            + 256 * in_token[self.start - 1]
        )

        repeats = np.flatnonzero(key[1:] == key[:-1]) + 1
        repeats = repeats[
            (self.text[repeats] == self.text[repeats - 1])
            & (class_mask[repeats] & (_DIGIT | _MARK) == 0)
        ]
        key[repeats] = shape[repeats] = _ECHO
        self.key, self.shape = key, shape

    def line_lengths(self) -> np.ndarray:
        """Return the number of tokens in each line, across all texts in order."""
        return np.diff(
            np.searchsorted(self.start, np.flatnonzero(self._bytes == ord("\n"))),
            prepend=0,
        )

    def code_points(self, offsets: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert byte offsets such as ``start`` and ``end`` to code point offsets within their source texts."""
        continuations = np.flatnonzero(self._bytes & 0xC0 == 0x80)
        text_starts = self._offsets[text_indices]
        return (
            offsets
            - text_starts
            - (
                np.searchsorted(continuations, offsets)
                - np.searchsorted(continuations, text_starts)
            )
        )
