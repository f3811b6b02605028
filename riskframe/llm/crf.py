"""A linear-chain conditional random field (CRF) that tags text spans using word-shape features.

Labels use BIO encoding: 0 is outside any span, and span kind ``k`` has begin label ``2k + 1`` and inside label
``2k + 2``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.texts import (
    GAP,
    MARK,
    WORD,
    CodePoints,
    Tokens,
    offsets_to_group_ids,
)

CONTEXT_RADIUS = 3
_OFFSETS = range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
_MAX_SHAPE_LENGTH = 8
_MIN_FEATURE_COUNT = 5
_TRAINING_BATCH_SIZE = 32
_MARGIN = 4.0
_REPEATED_CHAR_RE = re.compile(r"(.)\1+")
# Reserved feature IDs: 0 is an unknown feature and has no weight, 1 marks a text boundary, and 2-5 encode whether a
# token is directly adjacent to its left and right neighbours.
_BOUNDARY_FEATURES = (1, 0, 0, 0, 0)
_ADJACENCY_FEATURES = np.arange(2, 6)
_FIRST_FEATURE_ID = 6


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def token_kind(character: str) -> int:
    return (
        WORD
        if character.isalnum() or character == "_"
        else GAP if character.isspace() else MARK
    )


def extract_shape_features(shape: str) -> tuple[str, ...]:
    """Return the features of a shape like ``Xxx99``: prefix, collapsed shape, and character set with length bucket."""
    length = min(len(shape), 20) if shape.isdigit() else min(len(shape) // 4, 5)
    return (
        f"start {shape[:_MAX_SHAPE_LENGTH]}",
        f"outline {_REPEATED_CHAR_RE.sub(lambda match: match[1], shape)[:4]}",
        f"make-up {''.join(sorted(set(shape)))} {length}",
    )


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the most likely labels for a batch of equal-length sequences, assuming outside labels before and after.

    ``emissions`` is indexed by (sequence, step, label), and ``transitions`` by (previous label, next label).
    """
    n_sequences, n_steps, _ = emissions.shape
    scores = transitions[0] + emissions[:, 0]
    backpointers = np.zeros(emissions.shape, np.uint8)
    for step in range(1, n_steps):
        path_scores = scores[:, None, :] + transitions.T
        backpointers[:, step], scores = (
            path_scores.argmax(axis=2),
            path_scores.max(axis=2) + emissions[:, step],
        )
    labels = np.zeros((n_sequences, n_steps), np.uint8)
    labels[:, -1] = (scores + transitions[:, 0]).argmax(axis=1)
    for step in range(n_steps - 1, 0, -1):
        labels[:, step - 1] = backpointers[
            np.arange(n_sequences), step, labels[:, step]
        ]
    return labels


def decode(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the most likely labels for concatenated texts, given one row of ``emissions`` per token.

    If a token's outside score leads by more than the maximum transition gain, the best path labels it outside. These
    tokens split even very long texts into short independent segments, and Viterbi runs only on those segments.
    """
    max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
        transitions - transitions[:1]
    ).max(axis=1)
    ambiguous = np.flatnonzero(
        (emissions + max_gain.astype(emissions.dtype) > emissions[:, :1]).any(axis=1)
    )
    text_ids = bounds.searchsorted(ambiguous, "right")
    segment_starts = np.flatnonzero(np.diff(ambiguous + text_ids, prepend=-1) != 1)
    labels = np.zeros(len(emissions), np.uint8)
    for positions in _batch_by_length(
        ambiguous[segment_starts], np.diff(segment_starts, append=len(ambiguous))
    ):
        labels[positions] = viterbi(emissions[positions], transitions)
    return labels


class CrfTagger:
    """A CRF span tagger. ``weights`` is indexed by (context offset, feature, label)."""

    def __init__(self, kinds: Sequence[str], features: Sequence[str]):
        self.kinds = tuple(kinds)
        self.features = pa.array(features, pa.string())
        n_labels = 2 * len(kinds) + 1
        self.weights = np.zeros(
            (len(_OFFSETS), _FIRST_FEATURE_ID + len(features), n_labels), np.float32
        )
        self.transitions = np.zeros((n_labels, n_labels), np.float32)

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        spans: Sequence[Sequence[Span]],
        epochs: int = 8,
        lr: float = 0.3,
        l2: float = 0.1,
    ) -> CrfTagger:
        """Train a tagger by maximising the L2-regularised likelihood with AdaGrad on batches of equal-length texts.

        Features are the word shapes and lowercased words that meet the minimum count. A token belongs to a span if it
        starts within it.
        """
        tokenized = _TokenizedTexts.of(pa.array(texts, pa.string()))
        tokens = tokenized.tokens
        starts = tokenized.starts
        vocab_features = [
            (word, *extract_shape_features(shape))
            for word, shape in zip(tokenized.words.tolist(), tokenized.shapes.tolist())
        ]
        feature_counts = Counter(
            name for code in tokens.codes for name in vocab_features[code]
        )
        kinds = sorted({span.kind for text_spans in spans for span in text_spans})
        tagger = cls(
            kinds,
            sorted(
                name
                for name, count in feature_counts.items()
                if count >= _MIN_FEATURE_COUNT
            ),
        )

        targets = np.zeros(len(tokens.codes), np.intp)
        for text_start, text_end, text_spans in zip(
            tokens.bounds, tokens.bounds[1:], spans
        ):
            for span in text_spans:
                positions = np.arange(
                    *(
                        text_start
                        + starts[text_start:text_end].searchsorted(
                            [span.start, span.end]
                        )
                    )
                )
                targets[positions] = 2 * kinds.index(span.kind) + 2
                targets[positions[:1]] -= 1

        feature_sets, context_ids = tagger._neighbourhoods(tokenized)
        batches = list(
            _batch_by_length(
                tokens.bounds[:-1], np.diff(tokens.bounds), _TRAINING_BATCH_SIZE
            )
        )
        parameters = (tagger.weights, tagger.transitions)
        rng = np.random.default_rng(0)
        squared_grad_sums = [np.full(param.shape, 1.0) for param in parameters]
        for batch in (
            batches[i] for _ in range(epochs) for i in rng.permutation(len(batches))
        ):
            grads = tagger._loss_slopes(
                feature_sets[np.array([ids[batch] for ids in context_ids])],
                targets[batch],
            )
            for param, grad, squared_grad_sum in zip(
                parameters, grads, squared_grad_sums
            ):
                grad += l2 / len(batches) * param
                squared_grad_sum += grad**2
                param -= lr * grad / np.sqrt(squared_grad_sum)
        return tagger

    def tag(self, texts: pa.StringArray) -> list[list[Span]]:
        """Return the ordered, non-overlapping spans of each text."""
        tokenized = _TokenizedTexts.of(texts)
        tokens = tokenized.tokens
        starts = tokenized.starts
        ends = tokenized.ends
        labels = decode(
            self._emissions(*self._neighbourhoods(tokenized)),
            self.transitions,
            tokens.bounds,
        )
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        tagged = np.flatnonzero(labels)
        for pos, text_id in zip(
            tagged, tokens.bounds.searchsorted(tagged, "right") - 1
        ):
            text_spans = spans[text_id]
            kind = self.kinds[(labels[pos] - 1) // 2]
            continues_span = (
                labels[pos] % 2 == 0
                and text_spans
                and labels[pos - 1]
                and text_spans[-1].kind == kind
            )
            text_spans.append(
                Span(
                    kind,
                    text_spans.pop().start if continues_span else int(starts[pos]),
                    int(ends[pos]),
                )
            )
        return spans

    def _numbers(self, names: pa.Array) -> np.ndarray:
        return (
            pc.add(pc.index_in(names, self.features), _FIRST_FEATURE_ID)
            .fill_null(0)
            .to_numpy()
        )

    def _neighbourhoods(
        self, tokenized: _TokenizedTexts
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the distinct feature sets and, per context offset, the feature set ID of each token's neighbour."""
        shapes, (_, codes, bounds) = (
            tokenized.shapes.dictionary_encode(),
            tokenized.tokens,
        )
        names = pa.array(
            [
                name
                for shape in shapes.dictionary.tolist()
                for name in extract_shape_features(shape)
            ],
            pa.string(),
        )
        shape_features = self._numbers(names).reshape(-1, 3)
        n_features = self.weights.shape[1]
        pairs, pair_ids = np.unique(
            shapes.indices.to_numpy() * n_features + self._numbers(tokenized.words),
            return_inverse=True,
        )
        lexical_features = np.column_stack(
            [shape_features[pairs // n_features], pairs % n_features]
        ).repeat(len(_ADJACENCY_FEATURES), axis=0)
        feature_sets = np.vstack(
            [
                np.column_stack(
                    [lexical_features, np.tile(_ADJACENCY_FEATURES, len(pairs))]
                ),
                _BOUNDARY_FEATURES,
            ]
        )

        is_adjacent = np.zeros(len(codes) + 1, np.uint8)
        is_adjacent[1:-1] = tokenized.ends[:-1] == tokenized.starts[1:]
        is_adjacent[bounds] = 0
        positions = np.arange(len(codes)) + CONTEXT_RADIUS * (
            offsets_to_group_ids(bounds) + 1
        )
        padded = np.full(
            len(codes) + CONTEXT_RADIUS * len(bounds), len(feature_sets) - 1
        )
        padded[positions] = pair_ids[codes] * len(_ADJACENCY_FEATURES) + (
            2 * is_adjacent[:-1] + is_adjacent[1:]
        )
        return feature_sets, [padded[positions + offset] for offset in _OFFSETS]

    def _emissions(
        self, feature_sets: np.ndarray, context_ids: list[np.ndarray]
    ) -> np.ndarray:
        emissions = np.zeros((len(context_ids[0]), len(self.transitions)), np.float32)
        for weights, ids in zip(self.weights, context_ids):
            emissions += weights[feature_sets].sum(axis=1).take(ids, axis=0)
        return emissions

    def _loss_slopes(
        self, features: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and transition gradients, computed as expected minus observed counts.

        ``features`` is indexed by (offset, text, step, feature type). False positives get a score advantage of
        ``_MARGIN`` (softmax-margin loss), so the model learns to reject them by that margin.
        """
        n_labels = len(self.transitions)
        weight_ids = (
            np.moveaxis(features, 0, -1)
            + np.arange(len(_OFFSETS)) * self.weights.shape[1]
        )
        weight_ids = weight_ids.reshape(*targets.shape, -1)
        emissions = self.weights.reshape(-1, n_labels)[weight_ids].sum(axis=2)
        emissions[targets == 0, 0] -= _MARGIN
        emission_grads, transition_grads = _compute_marginals(
            emissions, self.transitions
        )
        emission_grads -= np.eye(n_labels)[targets]
        path = np.pad(targets, ((0, 0), (1, 1)))
        np.subtract.at(transition_grads, (path[:, :-1], path[:, 1:]), 1)
        grads_by_label = (
            column.repeat(weight_ids.shape[2])
            for column in emission_grads.reshape(-1, n_labels).T
        )
        weight_grads = np.column_stack(
            [
                np.bincount(weight_ids.ravel(), grad, self.weights.size // n_labels)
                for grad in grads_by_label
            ]
        )
        return weight_grads.reshape(self.weights.shape), transition_grads


class _TokenizedTexts(NamedTuple):
    """Tokens, their offsets within each text, and the lowercase form and word shape of each vocabulary entry."""

    tokens: Tokens
    starts: np.ndarray
    ends: np.ndarray
    words: pa.Array
    shapes: pa.Array

    @classmethod
    def of(cls, texts: pa.StringArray) -> _TokenizedTexts:
        characters = CodePoints(texts)
        starts, ends = characters.spans(token_kind)
        tokens = characters.tokens(starts, ends)
        text_starts = np.repeat(characters.bounds[:-1], np.diff(tokens.bounds))
        joined = " ".join(tokens.vocabulary)
        shape_map = {
            ord(c): (
                "9"
                if c.isdigit()
                else "X" if c.isupper() else "x" if c.isalpha() else c
            )
            for c in set(joined)
        }
        words, shapes = (
            pa.array(text.split(), pa.string())
            for text in (joined.lower(), joined.translate(shape_map))
        )
        return cls(tokens, starts - text_starts, ends - text_starts, words, shapes)


def _batch_by_length(
    starts: np.ndarray, lengths: np.ndarray, batch_size: int = 4096
) -> Iterator[np.ndarray]:
    """Yield matrices of token positions, each holding at most ``batch_size`` segments of equal length."""
    for length in np.unique(lengths[lengths > 0]):
        bucket_starts = starts[lengths == length]
        yield from (
            bucket_starts[i : i + batch_size, None] + np.arange(length)
            for i in range(0, len(bucket_starts), batch_size)
        )


def _compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-step label marginals and expected transition counts with the forward-backward algorithm."""
    exp_emissions = np.exp(
        emissions - emissions.max(axis=2, keepdims=True), dtype=float
    )
    exp_transitions = np.exp(transitions)
    forward = np.empty(exp_emissions.shape)
    backward = np.empty(exp_emissions.shape)
    forward_msg = exp_transitions[0]
    backward_msg = np.broadcast_to(exp_transitions[:, 0], exp_emissions[:, 0].shape)
    n_steps = exp_emissions.shape[1]
    for step, reverse_step in zip(range(n_steps), reversed(range(n_steps))):
        forward[:, step], backward[:, reverse_step] = _normalise_probabilities(
            forward_msg * exp_emissions[:, step]
        ), _normalise_probabilities(backward_msg)
        forward_msg = forward[:, step] @ exp_transitions
        backward_msg = (
            backward[:, reverse_step] * exp_emissions[:, reverse_step]
        ) @ exp_transitions.T
    marginals = _normalise_probabilities(forward * backward)
    prev_scores, next_scores = (
        scores.reshape(-1, len(exp_transitions))
        for scores in (forward[:, :-1], (backward * exp_emissions)[:, 1:])
    )
    expected_counts = exp_transitions * (
        prev_scores.T
        @ (
            next_scores
            / (prev_scores @ exp_transitions * next_scores).sum(axis=1, keepdims=True)
        )
    )
    expected_counts[0] += marginals[:, 0].sum(axis=0)
    expected_counts[:, 0] += marginals[:, -1].sum(axis=0)
    return marginals, expected_counts


def _normalise_probabilities(scores: np.ndarray) -> np.ndarray:
    return scores / scores.sum(axis=-1, keepdims=True)
