"""A linear-chain conditional random field (CRF) that tags spans using word shapes (Lafferty et al., 2001).

Each line is one sequence, with BIO labels: 0 is outside any span, and span kind ``k`` uses ``2k + 1`` for its
first token and ``2k + 2`` for the rest. A token's features are the word shapes and *cue words* in the five-token
window around it. Cue words are frequent in the training data and occur mostly in or near a span.
Each time step is vectorized with NumPy across all lines in a batch.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbsight.llm.adam import AdamOptimizer
from curbsight.llm.batches import TimeMajorLayout
from curbsight.llm.tokens import NUM_SHAPES, Tokens

Span = tuple[str, int, int]

_CONTEXT_WINDOW = 2
_MIN_FEATURE_COUNT = 5
_FORBIDDEN_SCORE = -1e4


class SpanTagger:
    """CRF tagger with feature-to-label (``emission``) and label-to-label (``transition``) weights."""

    def __init__(self, kinds: Sequence[str], cues: np.ndarray):
        self.kinds, self.cues = list(kinds), cues
        labels = np.arange(2 * len(kinds) + 1)
        # Each window position has one row per shape and per cue word, plus one for other words and one for padding.
        self._rows_per_place = NUM_SHAPES + len(cues) + 2
        self.emission = np.zeros(
            ((2 * _CONTEXT_WINDOW + 1) * self._rows_per_place, len(labels)), np.float32
        )
        is_inside = (labels > 0) & (labels % 2 == 0)
        kind = (labels + 1) // 2
        self.transition = np.where(
            is_inside & (kind[:, None] != kind), _FORBIDDEN_SCORE, 0
        ).astype(np.float32)

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        spans: Sequence[Sequence[Span]],
        num_steps: int = 60,
        l2_penalty: float = 0.3,
    ) -> SpanTagger:
        """Train by L2-regularized maximum likelihood on each text's spans (kind, start, end in code points)."""
        kinds = sorted({kind for text_spans in spans for kind, _, _ in text_spans})
        if not kinds:
            return cls(kinds, np.empty(0, np.uint64))
        tokens = Tokens(pa.array(texts, pa.string()))
        labels = _spans_to_labels(tokens, spans, kinds)
        near_span = (
            np.convolve(np.append(labels > 0, False), np.ones(2 * _CONTEXT_WINDOW + 1))[
                _CONTEXT_WINDOW : -_CONTEXT_WINDOW - 1
            ]
            > 0
        )
        vocabulary, word_ids, counts = np.unique(
            tokens.key, return_inverse=True, return_counts=True
        )
        near_counts = np.bincount(word_ids, near_span)
        tagger = cls(
            kinds,
            vocabulary[
                (near_counts >= _MIN_FEATURE_COUNT) & (2 * near_counts >= counts)
            ],
        )

        layout, features = tagger.features(tokens)
        optimizers = AdamOptimizer(tagger.emission, floor=0.1), AdamOptimizer(
            tagger.transition, floor=0.1
        )
        for _ in range(num_steps):
            for optimizer, gradient in zip(
                optimizers, tagger.gradients(layout, features, labels[layout.order])
            ):
                optimizer.descend(gradient + l2_penalty * optimizer.weights, rate=0.25)
        return tagger

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans of each text under its most likely label sequence."""
        tokens = Tokens(texts)
        layout, features = self.features(tokens)
        labels = np.zeros(len(layout.order) + 1, np.intp)
        labels[layout.order] = self.viterbi(layout, self.scores(features))
        first = np.flatnonzero(labels % 2)
        last = np.flatnonzero(
            (labels[:-1] > 0) & ((labels[1:] == 0) | (labels[1:] % 2 == 1))
        )
        text_ids = tokens.text[first]
        starts = tokens.code_points(tokens.start[first], text_ids)
        ends = tokens.code_points(tokens.end[last], text_ids)
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for text_id, label, start, end in zip(
            text_ids.tolist(), labels[first].tolist(), starts.tolist(), ends.tolist()
        ):
            spans[text_id].append((self.kinds[label // 2], start, end))
        return spans

    def features(self, tokens: Tokens) -> tuple[TimeMajorLayout, list[np.ndarray]]:
        """Return the time-major layout and, per feature template, each token's ``emission`` row index in that order."""
        lengths = tokens.line_lengths()
        layout = TimeMajorLayout(lengths)
        # Pad between lines so that context windows never cross a line boundary.
        positions = np.arange(len(tokens.key)) + _CONTEXT_WINDOW * np.repeat(
            np.arange(1, len(lengths) + 1), lengths
        )
        cue_ids = (
            pc.index_in(pa.array(tokens.key), pa.array(self.cues))
            .fill_null(len(self.cues))
            .to_numpy()
        )
        features = []
        window_starts = positions[layout.order] - _CONTEXT_WINDOW
        for values in (tokens.shape, NUM_SHAPES + cue_ids):
            padded = np.full(
                len(positions) + _CONTEXT_WINDOW * (len(lengths) + 1),
                self._rows_per_place - 1,
                np.int32,
            )
            padded[positions] = values
            for offset in range(2 * _CONTEXT_WINDOW + 1):
                features.append(
                    padded[offset:][window_starts] + offset * self._rows_per_place
                )
        return layout, features

    def scores(self, features: list[np.ndarray], block_size: int = 4096) -> np.ndarray:
        """Compute the emission score of each token and label, in blocks that fit in the CPU cache."""
        scores = np.zeros((len(features[0]), len(self.transition)), np.float32)
        for start in range(0, len(scores), block_size):
            for rows in features:
                scores[start : start + block_size] += self.emission.take(
                    rows[start : start + block_size], axis=0
                )
        return scores

    def viterbi(self, layout: TimeMajorLayout, scores: np.ndarray) -> np.ndarray:
        """Decode the best label for each token, in time-major order. Each line starts from an implicit label 0.

        Ties go to the lowest labels, compared backwards from the end of the line: outside is preferred to any span,
        then kinds in alphabetical order. Lines are decoded together, with one NumPy step per token of the longest
        line, so a single long line costs more per word than many short ones.
        """
        trellis: list[np.ndarray] = []
        for start, stop in layout.steps:
            if trellis:
                prev_scores = trellis[-1][:, : stop - start]
                # Only score differences matter, and keeping scores near zero preserves precision on long lines.
                path_scores = (
                    (prev_scores - prev_scores[0])[:, None]
                    + self.transition[:, :, None]
                ).max(axis=0)
            else:
                path_scores = np.repeat(
                    self.transition[0][:, None], stop - start, axis=1
                )
            path_scores += scores[start:stop].T
            trellis.append(path_scores)
        labels = np.empty(len(scores), np.intp)
        next_labels = np.empty(0, np.intp)
        for (start, stop), step_scores in zip(
            reversed(layout.steps), reversed(trellis)
        ):
            step_scores[:, : len(next_labels)] += self.transition.take(
                next_labels, axis=1
            )
            labels[start:stop] = next_labels = step_scores.argmax(axis=0)
        return labels

    def gradients(
        self, layout: TimeMajorLayout, features: list[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return negative log-likelihood gradients for ``emission`` and ``transition``: expected minus observed counts."""
        scores = self.scores(features).astype(np.float64)
        exp_emission = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transition = np.exp(self.transition, dtype=np.float64)
        targets = np.eye(len(exp_transition))[labels]
        initial = np.zeros_like(targets)
        initial[:, 0] = 1

        # Scaled forward-backward: ``forward`` is each token's forward message, ``prev_forward`` the previous token's.
        forward = np.empty_like(targets)
        prev_forward = initial
        prev_targets = initial.copy()
        normalizers = np.empty((len(targets), 1))
        prev_start = None
        for start, stop in layout.steps:
            if prev_start is not None:
                prev_forward[start:stop] = forward[
                    prev_start : prev_start + stop - start
                ]
                prev_targets[start:stop] = targets[
                    prev_start : prev_start + stop - start
                ]
            unnormalized = (
                prev_forward[start:stop] @ exp_transition * exp_emission[start:stop]
            )
            normalizers[start:stop] = unnormalized.sum(axis=1, keepdims=True)
            forward[start:stop], prev_start = (
                unnormalized / normalizers[start:stop],
                start,
            )
        backward = np.ones_like(targets)
        next_message = targets[:0]
        for start, stop in reversed(layout.steps):
            backward[start : start + len(next_message)] = (
                next_message @ exp_transition.T
            )
            next_message = (
                backward[start:stop]
                * exp_emission[start:stop]
                / normalizers[start:stop]
            )

        rows = np.concatenate(features).astype(np.intp)
        errors = (forward * backward - targets).T
        label_grads = [
            np.bincount(rows, np.tile(error, len(features)), len(self.emission))
            for error in errors
        ]
        return (
            np.stack(label_grads, axis=1),
            exp_transition * (prev_forward.T @ (backward * exp_emission / normalizers))
            - prev_targets.T @ targets,
        )


def _spans_to_labels(
    tokens: Tokens, spans: Sequence[Sequence[Span]], kinds: list[str]
) -> np.ndarray:
    """Assign BIO labels to tokens that start inside a span. If spans overlap, only the first listed is used."""
    labels = np.zeros(len(tokens.text), np.intp)
    starts = tokens.code_points(tokens.start, tokens.text)
    bounds = np.searchsorted(tokens.text, np.arange(len(spans) + 1))
    for text_spans, low, high in zip(spans, bounds, bounds[1:]):
        for kind, start, end in text_spans:
            first, stop = low + np.searchsorted(starts[low:high], [start, end])
            if first < stop and not labels[first:stop].any():
                labels[first:stop] = 2 * kinds.index(kind) + 2
                labels[first] -= 1
    return labels
