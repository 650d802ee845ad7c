"""Word shingling and PartEnum set signatures (Arasu, Ganti and Kaushik, 2006).

Sets with a Jaccard similarity of at least `t` have similar sizes and differ in few features. Each
size band partitions the feature domain into groups of `parts` parts. For every group and every
subset that omits `tolerance` parts, a set's features within the subset form one signature.
Changing all signatures of a group requires more than `tolerance` differences, so similar sets must
share a signature in the smaller set's band.

Two refinements preserve that guarantee while avoiding skewed buckets:

- A signature is eligible only if it has at least `min_features` features not marked as common.
  A set emits eligible signatures, group by group, until changing them all would exceed the maximum
  Hamming distance to a similar set. The first eligible signature that two similar sets share is
  therefore emitted by both.
- If similar sets share no eligible signature, both have exhausted their groups. Such sets fall back
  to prefix filtering: they also emit their first few features, rare ones first, and must share one.
"""

import math
from bisect import bisect_right
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations

import numpy as np
from xxhash import xxh3_64_intdigest

COMMON_TABLE_BITS = 24
# Odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct `width`-word shingles.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words
    yields a single shingle, and one with no words yields an empty set.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(len(words) - width + 1, 1)
    shingles = hashes[:count]
    for shift in range(1, min(width, len(words))):
        shingles = shingles * _GOLDEN_RATIO_64 + hashes[shift : shift + count]
    shingles = np.sort((shingles ^ (shingles >> np.uint64(32))) * _MIX_MULTIPLIER)
    duplicate_idx = np.flatnonzero(shingles[1:] == shingles[:-1])
    return np.delete(shingles, duplicate_idx) if len(duplicate_idx) else shingles


def build_common_feature_table(features: np.ndarray) -> np.ndarray:
    """Build a fixed-size lookup table marking `features` as common. False positives may occur."""
    table = np.zeros(2**COMMON_TABLE_BITS, bool)
    table[_hash_slot(features)] = True
    return table


@dataclass(frozen=True)
class PartEnum:
    """The signature scheme for one similarity threshold."""

    threshold: Fraction
    parts: int = 3
    tolerance: int = 1
    min_features: int = 2
    band_ratio: float = 2.0
    # Overprovisioning factor for the groups per band, since some signatures will be ineligible.
    spare: float = 1.25

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {self.threshold}."
            )
        if not 0 <= self.tolerance < self.parts <= 5:
            raise ValueError("Use at most 5 parts, and a tolerance below their number.")

    def signatures(self, features: np.ndarray, common_table: np.ndarray) -> np.ndarray:
        """Return a sorted set's signatures. Any set meeting the similarity threshold shares one."""
        size = len(features)
        if not size:
            return features
        numerator, denominator = self.threshold.as_integer_ratio()
        min_match_size = -(-size * numerator // denominator)
        is_rare = ~common_table[_hash_slot(features)]
        emitted, groups_exhausted = [], False
        for band in range(self._band(min_match_size), self._band(size) + 1):
            # The smaller set of a pair is in this band, and its size bounds their Hamming distance.
            smaller_size = min(size, self._band_starts[band + 1] - 1)
            max_distance = smaller_size * (denominator - numerator) // numerator
            hashes, is_eligible = self._enumerate(features, is_rare, band)
            cost = self._spoiling_cost[is_eligible @ self._subset_bits].cumsum()
            groups_needed = np.searchsorted(cost, max_distance, side="right") + 1
            emitted.append(hashes[:groups_needed][is_eligible[:groups_needed]])
            groups_exhausted |= groups_needed > len(cost)
        if groups_exhausted:
            rare_first = features[np.argsort(~is_rare, kind="stable")]
            emitted.append(rare_first[: size - min_match_size + 1])
        return np.concatenate(emitted)

    def _enumerate(self, features: np.ndarray, is_rare: np.ndarray, band: int) -> tuple:
        """Return the signature and its eligibility flag for each group and subset."""
        max_distance = self._band_starts[band + 1] * (1 / float(self.threshold) - 1)
        group_cnt = math.ceil(self.spare * (max_distance + 1) / (self.tolerance + 1))
        part_idx = (features % np.uint64(group_cnt * self.parts)).astype(np.intp)
        # Seed with the part index and band so equal features in different subsets do not collide.
        sums = (
            np.arange(group_cnt * self.parts, dtype=np.uint64) + np.uint64(band << 40)
        ) * _GOLDEN_RATIO_64
        np.add.at(sums, part_idx, features)
        rare_counts = np.bincount(part_idx, is_rare, len(sums))
        return (
            sums.reshape(group_cnt, -1) @ self._subsets,
            rare_counts.reshape(group_cnt, -1) @ self._subsets >= self.min_features,
        )

    def _band(self, size: int) -> int:
        return bisect_right(self._band_starts, size) - 1

    @cached_property
    def _band_starts(self) -> list[int]:
        starts = [1]
        while starts[-1] < 2**32:
            starts.append(max(starts[-1] + 1, int(starts[-1] * self.band_ratio)))
        return starts

    @cached_property
    def _subsets(self) -> np.ndarray:
        """Membership matrix of parts (rows) in subsets (columns)."""
        subsets = list(combinations(range(self.parts), self.parts - self.tolerance))
        return np.array(
            [[part in s for s in subsets] for part in range(self.parts)], np.uint64
        )

    @cached_property
    def _subset_bits(self) -> np.ndarray:
        return 1 << np.arange(self._subsets.shape[1])

    @cached_property
    def _spoiling_cost(self) -> np.ndarray:
        """Minimum number of differing parts that changes every signature, per subset bitmask."""
        masks = np.arange(2 * self._subset_bits[-1])
        cost = np.full(len(masks), self.tolerance + 1)
        for count in range(self.tolerance, -1, -1):
            for changed_parts in combinations(range(self.parts), count):
                changed_mask = (
                    self._subsets[list(changed_parts)].any(axis=0) @ self._subset_bits
                )
                cost[masks & ~changed_mask == 0] = count
        return cost


def _hash_slot(features: np.ndarray) -> np.ndarray:
    return (features >> np.uint64(64 - COMMON_TABLE_BITS)).astype(np.intp)
