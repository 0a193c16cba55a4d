"""Batched byte-pair encoding (BPE) segmentation by backtracking, with the same output as standard BPE merging.

BPE repeatedly merges the highest-scoring adjacent pair. The result is the only segmentation of a word
in which every adjacent pair is *compatible*: running BPE on its concatenation returns the same two pieces.
A word can therefore be segmented from left to right. Take the longest piece that an Aho-Corasick automaton
matches at the current position, try shorter ones while it is incompatible with the previous piece, and
backtrack when none is valid. A bitset of dead-end positions keeps the running time linear.

Steps are vectorized across words with NumPy. The last few words are finished in a scalar loop, so a very long
word costs about as much per character as any other.
"""

from __future__ import annotations

import sys
from itertools import chain

import ahocorasick
import numpy as np

# Reserved ids for "no piece" and an out-of-vocabulary character. Other piece ids follow in order of length.
NOTHING, FOREIGN = 0, 1

# Size of the pair compatibility cache. A prime size distributes pairs evenly across slots.
PAIR_CACHE_SLOTS = 524_287
# One vectorized step takes about as long as this many scalar steps.
SMALL_BATCH_WORDS = 48
_NO_MERGE = float("-inf")


class BpeSegmenter:
    """Segments words by BPE merge ``scores``. Pieces must have no spaces, and each of their characters must be a piece."""

    def __init__(
        self,
        scores: dict[str, float],
        cache_slots: int = PAIR_CACHE_SLOTS,
        scalar_threshold: int = SMALL_BATCH_WORDS,
    ):
        self.pieces = pieces = ["", " ", *sorted(scores, key=len)]
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        self._length = np.array([len(piece) for piece in pieces])
        self._shorter = np.full(len(pieces), NOTHING)
        self._of_character = np.full(sys.maxunicode + 1, FOREIGN, np.int32)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece in scores:
            if len(piece) == 1:
                self._of_character[ord(piece)] = piece_to_id[piece]
            else:
                self._automaton.add_word(piece, piece_to_id[piece])
                prefixes = (piece[:length] for length in reversed(range(len(piece))))
                self._shorter[piece_to_id[piece]] = piece_to_id[
                    next(filter(piece_to_id.__contains__, prefixes))
                ]
        self._automaton.make_automaton()
        self._scores = scores
        self._few_words = scalar_threshold
        # Direct-mapped cache: each slot holds its most recent pair, with the compatibility flag in the lowest bit.
        self._judged = np.full(cache_slots, -1, np.int64)

    def split(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """Segment non-empty, space-terminated words and return all piece ids and their end offsets."""
        code_points = np.frombuffer(words.encode("utf-32-le"), "<u4")
        is_space = code_points == ord(" ")
        longest = self._longest_matches(words, code_points)
        # Recording the piece that ends at each position is enough to backtrack without a separate stack.
        backpointers = np.full(len(words), NOTHING)
        failed = np.zeros(len(words) // 8 + 1, np.uint8)

        position = np.flatnonzero(np.roll(is_space, 1))
        piece = longest[position]
        while len(position) > self._few_words:
            end = position + self._length[piece]
            is_valid = (failed[end >> 3] >> (end & 7) & 1 == 0) & self._compatible(
                backpointers[position], piece
            )
            backpointers[end[is_valid]] = piece[is_valid]
            position = np.where(is_valid, end, position)
            piece = np.where(is_valid, longest[end], self._shorter[piece])
            exhausted = np.flatnonzero(piece == NOTHING)
            while len(exhausted):
                dead_end = position[exhausted]
                np.bitwise_or.at(
                    failed, dead_end >> 3, (1 << (dead_end & 7)).astype(np.uint8)
                )
                prev_piece, backpointers[dead_end] = backpointers[dead_end], NOTHING
                position[exhausted], piece[exhausted] = (
                    dead_end - self._length[prev_piece],
                    self._shorter[prev_piece],
                )
                exhausted = exhausted[piece[exhausted] == NOTHING]
            unfinished = ~is_space[position]
            position = position[unfinished]
            piece = piece[unfinished]
        for word_state in zip(position.tolist(), piece.tolist()):
            self._finish_word(
                words, *word_state, *map(memoryview, (longest, backpointers, failed))
            )
        ends = np.flatnonzero(backpointers)
        return backpointers[ends], ends

    def _finish_word(
        self,
        words: str,
        position: int,
        piece: int,
        longest: memoryview,
        backpointers: memoryview,
        failed: memoryview,
    ) -> None:
        """Finish segmenting one word in a scalar loop, resuming with candidate ``piece`` at ``position``."""
        length, shorter, cache = map(
            memoryview, (self._length, self._shorter, self._judged)
        )
        while words[position] != " ":
            end = position + length[piece]
            pair = backpointers[position] * len(length) + piece
            slot = pair % len(cache)
            if cache[slot] >> 1 != pair:
                cache[slot] = pair << 1 | self._survives_merging(pair)
            if cache[slot] & 1 and not failed[end >> 3] >> (end & 7) & 1:
                backpointers[end], position, piece = piece, end, longest[end]
            else:
                piece = shorter[piece]
            while piece == NOTHING:
                failed[position >> 3] |= 1 << (position & 7)
                prev_piece, backpointers[position] = backpointers[position], NOTHING
                position = position - length[prev_piece]
                piece = shorter[prev_piece]

    def _longest_matches(self, words: str, code_points: np.ndarray) -> np.ndarray:
        """Return the longest piece starting at each position, which is the match with the highest id."""
        longest = self._of_character[code_points]
        if len(self._automaton):
            last_idx, piece = (
                np.fromiter(chain.from_iterable(self._automaton.iter(words)), np.int32)
                .reshape(-1, 2)
                .T
            )
            np.maximum.at(longest, last_idx + 1 - self._length[piece], piece)
        return longest

    def _compatible(self, prev_piece: np.ndarray, piece: np.ndarray) -> np.ndarray:
        pairs = prev_piece * len(self.pieces) + piece
        entries = self._judged[pairs % len(self._judged)]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            new_entries = new_pairs << 1 | np.fromiter(
                map(self._survives_merging, new_pairs.tolist()), bool
            )
            self._judged[new_pairs % len(self._judged)], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    def _survives_merging(self, pair: int) -> bool:
        left = self.pieces[pair // len(self.pieces)]
        right = self.pieces[pair % len(self.pieces)]
        return merge(left + right, self._scores) == ([left, right] if left else [right])


def merge(text: str, scores: dict[str, float]) -> list[str]:
    """Run standard BPE: merge the highest-scoring adjacent pair, leftmost on ties, until no pair forms a piece."""
    parts = list(text)
    pair_scores = [
        scores.get(left + right, _NO_MERGE) for left, right in zip(text, text[1:])
    ]
    while pair_scores and (best_score := max(pair_scores)) > _NO_MERGE:
        idx = pair_scores.index(best_score)
        parts[idx] += parts.pop(idx + 1)
        del pair_scores[idx]
        if idx > 0:
            pair_scores[idx - 1] = scores.get(parts[idx - 1] + parts[idx], _NO_MERGE)
        if idx < len(pair_scores):
            pair_scores[idx] = scores.get(parts[idx] + parts[idx + 1], _NO_MERGE)
    return parts
