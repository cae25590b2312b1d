"""Weighted shingling, ProbMinHash signatures (Ertl, 2020) and exact probability Jaccard similarity.

Shingles are weighted by frequency. If no shingle repeats, the similarity equals the standard Jaccard index
(Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of probability distributions", 2018).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kerbstone.llm.words import (
    split_lowercase_words,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    mix64,
)

# Target number of draws per iteration. When few shingles remain active, each draws several arrivals at once.
_DRAWS_PER_STEP = 1 << 15
_MAX_DRAWS_PER_SHINGLE = 64
_STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)


class Shingles(NamedTuple):
    """Text i has the distinct shingles `hashes[codes[offsets[i]:offsets[i + 1]]]`, with `weights` that sum to 1."""

    hashes: np.ndarray
    codes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of_text(self, text_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one text's shingle codes, in ascending order, and their weights."""
        text_slice = slice(self.offsets[text_id], self.offsets[text_id + 1])
        return self.codes[text_slice], self.weights[text_slice]


def build_weighted_shingles(texts: pa.Array, n_words: int) -> Shingles:
    """Build shingles of `n_words` lower-cased words. A shorter text yields one shingle, or none if it has no words."""
    text_ids, _, hashes = split_lowercase_words(texts).windows(n_words, pad=True)
    distinct_hashes, codes = np.unique(hashes, return_inverse=True)
    pair_keys, counts = np.unique(
        text_ids * len(distinct_hashes) + codes, return_counts=True
    )
    pair_text_ids, codes = np.divmod(pair_keys, max(len(distinct_hashes), 1))
    weights = counts / np.bincount(text_ids)[pair_text_ids]
    return Shingles(
        distinct_hashes,
        codes,
        weights,
        np.searchsorted(pair_text_ids, np.arange(len(texts) + 1)),
    )


def compute_signatures(shingles: Shingles, n_slots: int) -> np.ndarray:
    """Return `n_slots` shingle hashes per text. Two texts match in a slot with probability equal to their similarity.

    Each shingle drives a Poisson process with its weight as the rate and its hash as the seed. Every arrival is
    assigned to a random slot, and each slot keeps the shingle that arrives first. A shingle stops drawing once its
    arrival time passes the latest time held in its text's slots, so most shingles in a long text draw only once.
    """
    n_texts = len(shingles.offsets) - 1
    min_times = np.full(n_texts * n_slots, np.inf)
    signatures = np.zeros(n_texts * n_slots, np.uint64)
    text_ids = counts_to_group_ids(np.diff(shingles.offsets))
    hashes = shingles.hashes[shingles.codes]
    rates = shingles.weights
    last_times, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        n_draws = min(max(_DRAWS_PER_STEP // len(hashes), 1), _MAX_DRAWS_PER_SHINGLE)
        draws = mix64(
            hashes
            + _STREAM_STEP
            * np.arange(n_drawn, n_drawn + n_draws, dtype=np.uint64)[:, None]
        )
        interarrival_times = (
            -np.log(((draws >> np.uint64(24)).view(np.int64) + 0.5) / (1 << 40)) / rates
        )
        arrival_times = last_times + np.cumsum(interarrival_times, axis=0)
        slots = text_ids * n_slots + ((draws.view(np.int64) & 0xFFFFFF) * n_slots >> 24)
        np.minimum.at(min_times, slots.ravel(), arrival_times.ravel())
        is_earliest = arrival_times == min_times[slots]
        signatures[slots[is_earliest]] = np.broadcast_to(hashes, arrival_times.shape)[
            is_earliest
        ]

        active = np.flatnonzero(
            arrival_times[-1]
            < min_times.reshape(n_texts, n_slots).max(axis=1)[text_ids]
        )
        text_ids = text_ids[active]
        hashes = hashes[active]
        rates = rates[active]
        last_times = arrival_times[-1, active]
        n_drawn += n_draws
    return signatures.reshape(n_texts, n_slots)


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one hash per LSH band of each signature. Equal keys indicate the same band index and values."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = mix64(keys * _STREAM_STEP + values)
    return keys.view(np.int64)


def probability_jaccard(shingles: Shingles, left_id: int, right_id: int) -> float:
    """Compute the exact similarity of two texts: the sum over shared shingles i of 1 / Σ_j max(x_j / x_i, y_j / y_i).

    When sorted by x_j / y_j, the maximum switches from the y term to the x term at i, so prefix sums give all denominators.
    """
    (codes_x, x), (codes_y, y) = shingles.of_text(left_id), shingles.of_text(right_id)
    _, indices_x, indices_y = np.intersect1d(
        codes_x, codes_y, assume_unique=True, return_indices=True
    )
    order = np.argsort(x[indices_x] / y[indices_y])
    x, y = x[indices_x[order]], y[indices_y[order]]
    x_suffix_sum = 1 - np.cumsum(x)
    y_prefix_sum = 1 - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def similarity_upper_bounds(
    shingles: Shingles,
    text_id: int,
    candidate_ids: np.ndarray,
    weight_buffer: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on a text's similarity to each candidate, based on the weight of their shared shingles.

    If those have total weights a and b in the two texts, the bound is 1 / (1/a + 1/b - 1), which is exact if no
    shingle repeats. `weight_buffer` must hold one zero per distinct shingle, and is reset before returning.
    """
    codes, weights = shingles.of_text(text_id)
    sizes = shingles.offsets[candidate_ids + 1] - shingles.offsets[candidate_ids]
    shingle_indices = concat_ranges(shingles.offsets[candidate_ids], sizes)
    starts = counts_to_offsets(sizes)[:-1]
    weight_buffer[codes] = weights
    matched_weights = weight_buffer[shingles.codes[shingle_indices]]
    weight_buffer[codes] = 0
    a = np.add.reduceat(matched_weights, starts)
    b = np.add.reduceat(
        shingles.weights[shingle_indices] * (matched_weights > 0), starts
    )
    return np.divide(
        a * b, a + b - a * b, out=np.zeros(len(candidate_ids)), where=a > 0
    )
