"""Weighted shingle sets with exact Jaccard similarity and DartMinHash signatures (Christiani, 2020).

An element of weight w is modelled as a column of height w, split into regions of unit height. Each
region receives random points ("darts") from a hash-seeded Poisson process, so all sets share the same
darts. Each dart is assigned to a signature coordinate, and the signature stores the earliest hit time
per coordinate. The probability that two sets agree on a coordinate equals their weighted Jaccard
similarity. The cost is about one dart per element plus k log k, for k coordinates.
"""

from dataclasses import dataclass

import numpy as np
import xxhash

from emberlog.llm.words import (
    GOLDEN_RATIO,
    TERM_BITS,
    Words,
    count_terms,
    expand_counts,
    mix64,
)

# Quantise times to integer ticks so rounding differences in log() do not change results across machines.
_TICKS = 2.0**32
_NEVER = np.iinfo(np.int64).max


@dataclass(frozen=True)
class WeightedSets:
    """A batch of `count` non-empty sets, as parallel arrays sorted by set index (`owners`), then element."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    count: int

    @classmethod
    def of_shingles(cls, texts: list[bytes], size: int) -> "WeightedSets":
        """Build a set of `size`-word shingles per text. A shingle that occurs n times has weight 1 + ln n.

        A shorter text yields one shingle of all its words. A text with no words is hashed as raw bytes.
        """
        words = Words.normalised(texts)
        starts, hashes = words.shingles(size)
        short_ids = np.flatnonzero(words.counts < size)
        short_texts = [
            b" ".join(words.spell(*words.first_words[i : i + 2])) or texts[i]
            for i in short_ids
        ]
        short_hashes = np.array(
            [xxhash.xxh64_intdigest(text) for text in short_texts], np.uint64
        )
        set_ids, terms, freqs = count_terms(
            np.append(words.owners[starts], short_ids), np.append(hashes, short_hashes)
        )
        return cls(set_ids, terms, 1 + np.log(freqs), len(texts))

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(self.owners, self.weights, self.count)

    def similarities(self, other: "WeightedSets") -> np.ndarray:
        """Return the weighted Jaccard similarity of each set to the set at the same index in `other`."""
        keys, other_keys = (
            sets.owners << TERM_BITS | sets.elements for sets in (self, other)
        )
        indices = np.searchsorted(other_keys, keys).clip(max=len(other_keys) - 1)
        min_weights = np.minimum(self.weights, other.weights[indices]) * (
            other_keys[indices] == keys
        )
        intersections = np.bincount(self.owners, min_weights, self.count)
        return intersections / (self.totals() + other.totals() - intersections)

    def signatures(self, n_hashes: int) -> np.ndarray:
        """Return the DartMinHash signatures, one row of `n_hashes` coordinates per set."""
        entry_indices, levels = expand_counts(np.ceil(self.weights).astype(np.int64))
        seeds = mix64(
            ((levels << TERM_BITS) | self.elements[entry_indices]).view(np.uint64)
        )
        set_ids = self.owners[entry_indices]
        heights = (self.weights[entry_indices] - levels) * 0x10000
        last_times = np.zeros(len(seeds), np.int64)
        min_times = np.full((self.count, n_hashes), _NEVER)
        n_darts = 0
        while len(seeds):
            dart_indices = np.arange(
                n_darts, n_darts + max(1, n_darts // 2), dtype=np.uint64
            )
            darts = mix64(seeds + dart_indices[:, None] * GOLDEN_RATIO)
            interarrival_times = -_TICKS * np.log(
                ((darts >> 32).view(np.int64) + 0.5) / 2**32
            )
            times = last_times + interarrival_times.astype(np.int64).cumsum(axis=0)
            bits = darts.view(np.int64)
            flat_indices = set_ids * n_hashes + ((bits >> 16 & 0xFFFF) * n_hashes >> 16)
            hit_times = np.where((bits & 0xFFFF) < heights, times, _NEVER)
            np.minimum.at(
                min_times.reshape(-1), flat_indices.reshape(-1), hit_times.reshape(-1)
            )
            n_darts += len(dart_indices)
            # Drop a region once its next dart cannot lower the minimum of any coordinate.
            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[set_ids])
            seeds = seeds[active]
            set_ids = set_ids[active]
            heights = heights[active]
            last_times = times[-1, active]
        return min_times

    def band_keys(self, n_bands: int, band_size: int) -> np.ndarray:
        """Return one LSH bucket key per band of each set's signature. Different bands never share a key."""
        signatures = self.signatures(n_bands * band_size).view(np.uint64)
        salted_hashes = mix64(
            signatures + np.arange(n_bands * band_size, dtype=np.uint64) * GOLDEN_RATIO
        )
        return (
            salted_hashes.reshape(self.count, n_bands, band_size)
            .sum(axis=2)
            .view(np.int64)
        )
