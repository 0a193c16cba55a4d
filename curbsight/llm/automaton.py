"""A word-level Aho-Corasick automaton, stored in flat arrays at about 13 bytes per state.

States are numbered breadth-first from the root, 0. An edge is encoded as ``state * len(vocabulary) + word``, and
edge n of the sorted ``edges`` leads to state n + 1. Scanning is vectorized across text segments, one word per step.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbsight.llm.batches import flatten_to_bytes

_SEPARATORS = bytes(byte for byte in range(128) if not bytes([byte]).isalnum())
_IS_LETTER = bytes(byte not in _SEPARATORS for byte in range(256))
# Number of words per scanned segment.
_SEGMENT_LENGTH = 256
_UNKNOWN = -1


class TokenizedWords:
    """Non-null texts tokenized into words: runs of digits, lowercased ASCII letters and non-ASCII characters.

    ``values`` holds the words of all texts in one flat array, and ``text`` holds each word's text index. ``firsts``
    holds the index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array):
        self._bytes, self._origins = flatten_to_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        lowercased = self._bytes.tobytes().lower()
        is_letter = np.frombuffer(lowercased.translate(_IS_LETTER), bool)
        self._starts, self._ends = (
            np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T
        )
        offsets = np.concatenate([[0], np.cumsum(self._ends - self._starts)]).astype(
            np.int32
        )
        buffers = pa.py_buffer(offsets), pa.py_buffer(
            lowercased.translate(None, _SEPARATORS)
        )
        self.values = pa.StringArray.from_buffers(len(self._starts), *buffers)
        self.firsts = np.searchsorted(self._starts, self._origins)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.firsts))

    def code_points(self, first: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
        """Convert word ranges to start and end code point offsets in their original texts."""
        continuations = np.flatnonzero(self._bytes & 0xC0 == 0x80)
        base = self._origins[self.text[first]]
        byte_offsets = self._starts[first], self._ends[end - 1]
        return [
            pos
            - base
            - (
                np.searchsorted(continuations, pos)
                - np.searchsorted(continuations, base)
            )
            for pos in byte_offsets
        ]


class AhoCorasickAutomaton(NamedTuple):
    """Multi-pattern matcher. A state ``accepts`` if a pattern ends there or anywhere along its ``fail`` links.

    ``depths`` holds the first state at each depth. ``ends`` holds the sorted terminal states of the patterns, one
    entry per state and owner, and ``owners`` holds the corresponding owner ids.
    """

    vocabulary: pa.Array
    edges: np.ndarray
    fail: np.ndarray
    accepts: np.ndarray
    depths: np.ndarray
    ends: np.ndarray
    owners: np.ndarray

    @classmethod
    def of_windows(
        cls, texts: pa.Array, owners: np.ndarray, window: int
    ) -> AhoCorasickAutomaton:
        """Build an automaton from all ``window``-word n-grams of each text. A shorter text is a single pattern."""
        words = TokenizedWords(texts)
        encoded = words.values.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        vocab_size = max(len(encoded.dictionary), 1)
        lengths = np.minimum(np.diff(words.firsts), window)[words.text]
        starts = np.flatnonzero(
            np.arange(len(word_ids)) + lengths <= words.firsts[words.text + 1]
        )
        lengths = lengths[starts]
        states = np.zeros(len(starts), np.int64)
        levels = []
        depths = [0, 1]
        for depth in range(window):
            active = np.flatnonzero(lengths > depth)
            level, inverse = np.unique(
                states[active] * vocab_size + word_ids[starts[active] + depth],
                return_inverse=True,
            )
            states[active] = depths[-1] + inverse
            levels.append(level)
            depths.append(depths[-1] + len(level))

        ends, owners = np.divmod(
            np.unique((states << 32) + owners[words.text[starts]]), 1 << 32
        )
        edges = np.concatenate(levels)
        fail = np.zeros(depths[-1], np.int32)
        accepts = np.zeros(depths[-1], bool)
        levels.clear()
        accepts[ends] = True
        automaton = cls(
            encoded.dictionary,
            edges,
            fail,
            accepts,
            *(np.int32(values) for values in (depths, ends, owners)),
        )
        for start, stop in pairwise(depths[2:]):
            parent, word = np.divmod(edges[start - 1 : stop - 1], vocab_size)
            fail[start:stop] = automaton.step(fail[parent], word)
            accepts[start:stop] |= accepts[fail[start:stop]]
        return automaton

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by one word, following failure links until an edge matches or the root has no match."""
        next_states = np.zeros(len(states), np.int32)
        pending = np.flatnonzero(words != _UNKNOWN)
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) * len(self.vocabulary) + words[pending]
            edge_idx = np.searchsorted(self.edges, edge_keys)
            is_found = self.edges.take(edge_idx, mode="clip") == edge_keys
            next_states[pending[is_found]] = edge_idx[is_found] + 1
            needs_fallback = ~is_found & (states != 0)
            pending = pending[needs_fallback]
            states = self.fail[states[needs_fallback]]
        return next_states

    def find(self, words: TokenizedWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, exclusive end word index and owner id of every pattern match."""
        # An unknown word after each text resets the automaton to the root.
        stream = np.full(len(words.values) + len(words.firsts), _UNKNOWN, np.int32)
        positions = np.arange(len(words.values)) + words.text
        stream[positions] = pc.index_in(words.values, self.vocabulary).fill_null(
            _UNKNOWN
        )
        states = self._walk(stream)[positions]
        last_word = np.flatnonzero(self.accepts[states])
        matches = [np.empty((3, 0), np.int64)]
        states = states[last_word]
        while len(last_word):
            low, high = (
                np.searchsorted(self.ends, states, side) for side in ("left", "right")
            )
            match_idx = np.repeat(np.arange(len(last_word)), high - low)
            owner_idx = (
                np.arange(len(match_idx)) + (high - np.cumsum(high - low))[match_idx]
            )
            length = np.searchsorted(self.depths, states[match_idx], "right") - 1
            matches.append(
                np.stack(
                    [
                        last_word[match_idx] + 1 - length,
                        last_word[match_idx] + 1,
                        self.owners[owner_idx],
                    ]
                )
            )
            has_suffix_match = self.accepts[self.fail[states]]
            last_word, states = (
                last_word[has_suffix_match],
                self.fail[states[has_suffix_match]],
            )
        return tuple(np.concatenate(matches, axis=1))

    def _walk(self, stream: np.ndarray) -> np.ndarray:
        """Return the state after each word. Segments overlap by one pattern length, the most a state depends on."""
        overlap = len(self.depths) - 2
        padded = np.pad(
            stream, (overlap, -len(stream) % _SEGMENT_LENGTH), constant_values=_UNKNOWN
        )
        columns = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _SEGMENT_LENGTH
        )[::_SEGMENT_LENGTH].T.copy()
        states = np.zeros(columns.shape[1], np.int32)
        for column in columns:
            column[:] = states = self.step(states, column)
        return columns[overlap:].T.ravel()
