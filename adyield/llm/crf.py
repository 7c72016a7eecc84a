"""A linear-chain conditional random field (CRF) for binary word tagging.

With two labels, a label sequence's score is the sum of the feature weights of its positive words,
plus a transition weight (``coupling``) for each pair of adjacent positive words (Lafferty, McCallum
and Pereira 2001). A word's features are the word itself, its prefixes, the previous and next words,
and a bias.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from adyield.llm.arrays import BYTE_MASKS, GOLDEN_RATIO_64

_PREFIX_BYTES = range(3, 9)
_SLOT_BITS = 22
_MAX_SCORE = 30.0


def word_feature_keys(hashes: np.ndarray, prefixes: np.ndarray) -> list[np.ndarray]:
    """Return feature keys for each word and its prefixes, which inflected forms share."""
    return [hashes, *(prefixes & BYTE_MASKS[size] for size in _PREFIX_BYTES)]


def _feature_indices(
    hashes: np.ndarray, prefixes: np.ndarray, has_prev: np.ndarray
) -> list[np.ndarray]:
    prev_word_keys = np.roll(hashes, 1) * has_prev + np.uint64(1)
    next_word_keys = np.roll(hashes * has_prev, -1) + np.uint64(2)
    keys = [*word_feature_keys(hashes, prefixes), prev_word_keys, next_word_keys]
    return [
        ((key * GOLDEN_RATIO_64) >> (64 - _SLOT_BITS)).view(np.int64) for key in keys
    ]


def _has_previous_word(offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the words that have a predecessor in the same sequence."""
    has_prev = np.ones(offsets[-1] + 1, bool)
    has_prev[offsets] = False
    return has_prev[:-1]


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t-1] + b[t]) / (c[t] * x[t-1] + 1)``, starting from zero.

    Two steps compose into one of the same form, so recursive halving avoids a loop over words.
    """
    if len(b) < 2:
        return b
    (a0, b0, c0), (a1, b1, c1) = (
        [v[i : len(v) & ~1 : 2] for v in (a, b, c)] for i in (0, 1)
    )
    scale = 1 / (c1 * b0 + 1)
    x = np.empty_like(b)
    x[1::2] = _solve_recurrence(
        (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
    )
    x_prev = x[1:-1:2]
    x[0], x[2::2] = b[0], (a[2::2] * x_prev + b[2::2]) / (c[2::2] * x_prev + 1)
    return x


def forward_backward(
    scores: np.ndarray, coupling: float, has_prev: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals ``P(y[t] = 1)`` and pairwise marginals ``P(y[t-1] = y[t] = 1)``."""
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE), dtype=np.float64)
    transition = np.where(has_prev, np.exp(coupling), 1.0)
    ones = np.ones(len(odds))
    forward = _solve_recurrence(odds * transition, odds, ones)
    backward = _solve_recurrence(
        (odds * np.roll(transition, -1))[::-1], odds[::-1], ones
    )[::-1]
    odds_product = forward * backward
    marginals = odds_product / (odds_product + odds)
    prev_odds = np.roll(forward, 1) * transition
    return marginals, marginals * has_prev * prev_odds / (1 + prev_odds)


@dataclass(frozen=True)
class Tagger:
    """A binary CRF with hashed feature weights, a bias and a transition weight (``coupling``)."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(
        self, hashes: np.ndarray, prefixes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each word's probability of a positive label, given its whole sequence."""
        has_prev = _has_previous_word(offsets)
        scores = sum(
            self.weights[slots]
            for slots in _feature_indices(hashes, prefixes, has_prev)
        )
        return forward_backward(scores + self.bias, self.coupling, has_prev)[0]

    @classmethod
    def fit(
        cls,
        hashes: np.ndarray,
        prefixes: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float = 0.3,
        n_iterations: int = 60,
    ) -> Tagger:
        """Maximise the L2-penalised conditional log-likelihood by resilient propagation (Rprop)."""
        has_prev = _has_previous_word(offsets)
        slots = np.array(_feature_indices(hashes, prefixes, has_prev))
        is_used = np.zeros(2**_SLOT_BITS, bool)
        is_used[slots] = True
        features = (np.cumsum(is_used, dtype=np.int32) - 1)[slots]
        n_features = int(is_used.sum())
        n_positive_pairs = np.sum(labels & np.roll(labels, 1) & has_prev)

        params = np.zeros(n_features + 2)
        params[-2] = np.log((labels.sum() + 0.01) / (len(labels) + 1))
        step_sizes = np.full(len(params), 0.05)
        prev_grad = np.zeros(len(params))
        for _ in range(n_iterations):
            scores = sum(params.take(feature) for feature in features) + params[-2]
            probs, pair_probs = forward_backward(scores, params[-1], has_prev)
            residuals = labels - probs
            feature_grad = sum(
                np.bincount(feature, residuals, n_features) for feature in features
            )
            grad = np.append(
                feature_grad, [residuals.sum(), n_positive_pairs - pair_probs.sum()]
            )
            grad -= l2_penalty * params
            grad[-2] += l2_penalty * params[-2]
            grad_product = grad * prev_grad
            step_sizes *= np.select([grad_product > 0, grad_product < 0], [1.2, 0.5], 1)
            prev_grad = np.where(grad_product < 0, 0, grad)
            params += np.sign(prev_grad) * np.minimum(step_sizes, 1, out=step_sizes)

        weights = np.zeros(2**_SLOT_BITS, np.float32)
        weights[is_used] = params[:-2]
        return cls(weights, float(params[-2]), float(params[-1]))
