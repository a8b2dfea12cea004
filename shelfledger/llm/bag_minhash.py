"""Bags of word shingles, their weighted Jaccard similarity, and BagMinHash signatures that estimate it.

See Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (2018). Weights are integer counts here, so
each weight level has unit width. Each (shingle, level) pair has its own Poisson process, whose points are assigned
to random signature components, and each component keeps its minimum arrival time. The probability that two bags
match in a component is then exactly their weighted Jaccard similarity.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfledger.llm import arrays


class ShingleBags(NamedTuple):
    """The distinct shingles and their counts for a batch of texts, with per-text offsets in ``bounds``."""

    shingles: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand the bags into sets with one element per shingle occurrence, and return the elements and offsets."""
        shingle_idx, occurrence = arrays.expand_groups(self.counts)
        return (
            self.shingles[shingle_idx] + occurrence.astype(np.uint64),
            arrays.counts_to_offsets(self.counts)[self.bounds],
        )


def build_shingle_bags(texts: pa.Array, size: int) -> ShingleBags:
    """Build each text's bag of lowercase ``size``-word shingles. Shorter texts yield one, or none if they have no words."""
    words = arrays.split_words(texts)
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - size + 1, np.minimum(n_words, 1))
    text_idx, start = arrays.expand_groups(n_shingles)
    shingles = arrays.ngram_hashes(words.hashes(), words.bounds, size)[
        words.bounds[text_idx] + start
    ]
    return ShingleBags(
        *arrays.count_distinct(shingles, arrays.counts_to_offsets(n_shingles))
    )


def weighted_jaccard(left: ShingleBags, right: ShingleBags) -> np.ndarray:
    """Compute the exact row-wise weighted Jaccard similarity between ``left`` and ``right``."""
    (left_elements, left_offsets), (right_elements, right_offsets) = (
        left.units(),
        right.units(),
    )
    pairs = zip(
        np.split(left_elements, left_offsets[1:-1]),
        np.split(right_elements, right_offsets[1:-1]),
    )
    intersection_sizes = np.array(
        [
            len(np.intersect1d(left_set, right_set, assume_unique=True))
            for left_set, right_set in pairs
        ]
    )
    return intersection_sizes / np.maximum(
        np.diff(left_offsets) + np.diff(right_offsets) - intersection_sizes, 1
    )


def compute_signatures(bags: ShingleBags, length: int) -> np.ndarray:
    """Compute a signature of ``length`` minimum arrival times per bag. All components are infinite for an empty bag.

    Weight levels are grouped into tiers 1, 2, 3-4, 5-8 and so on. Each tier has one process with a rate equal to its
    width, so a count of n needs only log n processes. Each point is assigned uniformly to a level in its tier and is
    accepted if the shingle's count is at least that level. A process stops once it passes the maximum of its
    bag's signature, which for most processes happens at the first point.
    """
    shingle_idx, tier = arrays.expand_groups(np.frexp(bags.counts - 1)[1] + 1)
    tier_offset = (1 << tier) >> 1
    width = np.maximum(tier_offset, 1)
    level_limit = bags.counts[shingle_idx] - tier_offset
    seed = arrays.mix64(bags.shingles[shingle_idx] + tier.astype(np.uint64))
    bag_idx, last_times = arrays.group_indices(bags.bounds)[shingle_idx], np.zeros(
        len(shingle_idx)
    )

    signatures = np.full((len(bags.bounds) - 1, length), np.inf)
    n_draws = 0
    while len(bag_idx):
        draw_idx = np.arange(n_draws, n_draws + 1 + n_draws // 4, dtype=np.uint64)[
            :, None
        ]
        time_bits = arrays.mix64(seed + draw_idx * arrays.GOLDEN_GAMMA)
        assignment_bits = (arrays.mix64(time_bits) >> 1).view(np.int64)
        times = (
            last_times
            - np.cumsum(
                np.log(((time_bits >> 11).view(np.int64) + 1) * 2.0**-53), axis=0
            )
            / width
        )
        component = ((assignment_bits >> 32) * length) >> 31
        accepted_times = np.where(
            (assignment_bits & (width - 1)) < level_limit, times, np.inf
        )
        np.minimum.at(
            signatures.reshape(-1),
            (bag_idx * length + component).ravel(),
            accepted_times.ravel(),
        )
        n_draws += len(draw_idx)
        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[bag_idx])
        bag_idx, seed, width, level_limit, last_times = (
            column[active] for column in (bag_idx, seed, width, level_limit, times[-1])
        )
    return signatures


def compute_band_keys(bags: ShingleBags, n_bands: int, rows_per_band: int) -> pa.Array:
    """Compute each bag's LSH keys by hashing each band of its signature. An empty bag has no keys."""
    is_nonempty = np.diff(bags.bounds) > 0
    signatures = compute_signatures(bags, n_bands * rows_per_band)[is_nonempty].view(
        np.uint64
    )
    keys = arrays.mix64(signatures).reshape(-1, rows_per_band).sum(axis=1)
    return arrays.to_list_array(
        keys.view(np.int64), arrays.counts_to_offsets(is_nonempty * n_bands)
    )
