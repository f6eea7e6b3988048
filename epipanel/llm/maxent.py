"""Per-batch numerical routines for a hashed maximum-entropy language model.

P(word | history) = P(class | history) * P(slot | class, history) * P(word | class, slot)

Words are binned by frequency into WEIGHT_ROW_WIDTH classes of WEIGHT_ROW_WIDTH slots each; the most
frequent words get their own bins. The first two factors are softmaxes. Their logits are the log of
the unigram mass plus one row of a hashed weight table for each n-gram or skip-gram feature of the
history. Words in the same bin split its probability in proportion to their smoothed counts. With
all weights set to 0, this reduces to the unigram model.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from epipanel.llm.ragged import sizes_to_offsets, concat_ranges
from epipanel.llm.words import Words, hash_strings, splitmix64

WEIGHT_ROW_WIDTH = 16
# Additive smoothing applied to every count, including that of the out-of-vocabulary token.
SMOOTHING = 0.1

# Reserved start and end tokens. All other tokens are word fingerprints.
_START, _END = 0, 1
# Number of tokens per logit computation, small enough to fit in the CPU cache.
_BATCH_SIZE = 8_192


@dataclass(frozen=True)
class Tokens:
    """Lowercased word tokens for a batch of texts, with an end token after each text."""

    prints: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = Words.of(pc.ascii_lower(texts))
        fingerprints = hash_strings(words.strings).view(np.int64)
        return cls(np.insert(fingerprints, words.offsets[1:], _END), words.sizes + 1)

    @property
    def offsets(self) -> np.ndarray:
        return sizes_to_offsets(self.sizes)

    def features(self, contexts: tuple[tuple[int, ...], ...]) -> np.ndarray:
        """For each context and token, hash the preceding tokens at the context's lags."""
        positions = concat_ranges(np.zeros_like(self.sizes), self.sizes)
        hashes = np.zeros((len(contexts), len(self.prints)), np.int64)
        for context_hashes, lags in zip(hashes, contexts):
            for lag in lags:
                lagged_tokens = np.where(
                    positions >= lag, np.roll(self.prints, lag), _START
                )
                context_hashes[:] = splitmix64(
                    context_hashes + lagged_tokens + lag
                ).view(np.int64)
        return hashes


def bin_by_frequency(
    counts: np.ndarray, total_mass: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's bin index and each bin's fraction of ``total_mass``.

    ``counts`` must be in descending order. Each bin gets an equal share of the remaining mass and
    at least one word. The last bin is reserved for words that are not in ``counts``.
    """
    cum_mass = np.concatenate(
        [[0], np.cumsum(counts) + SMOOTHING * np.arange(1, len(counts) + 1)]
    )
    bounds = [0]
    for n_remaining in range(WEIGHT_ROW_WIDTH**2 - 1, 1, -1):
        target_mass = (
            cum_mass[bounds[-1]] + (cum_mass[-1] - cum_mass[bounds[-1]]) / n_remaining
        )
        bounds.append(
            min(
                max(np.searchsorted(cum_mass, target_mass), bounds[-1] + 1), len(counts)
            )
        )
    bounds.append(len(counts))
    bins = np.repeat(
        np.arange(WEIGHT_ROW_WIDTH**2 - 1, dtype=np.int16), np.diff(bounds)
    )
    return bins, np.diff(cum_mass[bounds], append=total_mass) / total_mass


class MaxentModel:
    """Task-local model state: the frequent ``words``, their ``counts``, and the weights."""

    def __init__(
        self,
        words: np.ndarray,
        counts: np.ndarray,
        total_mass: float,
        weights: np.ndarray,
        contexts: tuple[tuple[int, ...], ...],
    ):
        bins, self._bin_mass = bin_by_frequency(counts, total_mass)
        # Words missing from the index map to -1, which selects the appended default value.
        self._words = pd.Index(words)
        self._bins = np.append(bins, WEIGHT_ROW_WIDTH**2 - 1)
        self._counts = np.append(counts, 0)
        self._weights, self._contexts = weights, contexts

        # Softmax 0 predicts the class; softmax 1 + c predicts the slot within class c.
        mass_by_class = self._bin_mass.reshape(WEIGHT_ROW_WIDTH, WEIGHT_ROW_WIDTH)
        self._masses = np.vstack([mass_by_class.sum(axis=1), mass_by_class]).astype(
            np.float32
        )
        self._salts = splitmix64(np.arange(WEIGHT_ROW_WIDTH + 1)).view(np.int64)

    def counts_of(self, tokens: Tokens) -> np.ndarray:
        """Return each token's training count, or 0 if it is not among the frequent words."""
        return self._counts[self._words.get_indexer(tokens.prints)]

    def log10_lifts(self, tokens: Tokens) -> np.ndarray:
        """Return log10(model probability / unigram probability) for each token."""
        bins = self._bins[self._words.get_indexer(tokens.prints)]
        lifts = 1 / self._bin_mass[bins]
        for batch, _, probs, labels in self._softmaxes(tokens, bins):
            lifts[batch] *= probs[np.arange(len(labels)), labels]
        return np.log10(lifts)

    def tally(self, tokens: Tokens, observed: np.ndarray, expected: np.ndarray) -> None:
        """Accumulate the observed and expected counts for each weight in place.

        Their difference is the gradient of the log-likelihood.
        """
        bins = self._bins[self._words.get_indexer(tokens.prints)]
        for _, feature_rows, probs, labels in self._softmaxes(tokens, bins):
            probs = probs.astype(expected.dtype).ravel()
            for offsets in feature_rows * WEIGHT_ROW_WIDTH:
                np.add.at(observed.reshape(-1), offsets + labels, 1.0)
                np.add.at(
                    expected.reshape(-1),
                    (offsets[:, None] + np.arange(WEIGHT_ROW_WIDTH)).ravel(),
                    probs,
                )

    def _softmaxes(self, tokens: Tokens, bins: np.ndarray) -> Iterator[tuple]:
        """Yield the slice, weight rows, probabilities and labels per token batch and softmax."""
        features = tokens.features(self._contexts)
        for start in range(0, len(bins), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            classes, slots = np.divmod(bins[batch], WEIGHT_ROW_WIDTH)
            for softmax_ids, labels in (
                (np.zeros_like(classes), classes),
                (classes + 1, slots),
            ):
                feature_rows = (features[:, batch] + self._salts[softmax_ids]) & (
                    len(self._weights) - 1
                )
                probs = np.exp(self._weights.take(feature_rows, axis=0).sum(axis=0))
                probs *= self._masses.take(softmax_ids, axis=0)
                probs /= (probs @ np.ones(WEIGHT_ROW_WIDTH, np.float32))[:, None]
                yield batch, feature_rows, probs, labels


def newton_step(
    weights: np.ndarray,
    curvature: np.ndarray,
    observed: np.ndarray,
    expected: np.ndarray,
) -> None:
    """Update each weight in place by its gradient divided by its accumulated curvature.

    The step size shrinks as evidence accumulates and never exceeds 1.
    """
    curvature += np.maximum(observed, expected)
    weights += (observed - expected) / curvature
