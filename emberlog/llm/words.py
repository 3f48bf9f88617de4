"""Vectorised tokenisation and hashing of UTF-8 text batches, without a Python loop over words."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np

WHITE_SPACE = string.whitespace.encode()
# All non-alphanumeric ASCII characters. Non-ASCII characters always count as word characters.
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# `count_terms` packs a text index and a truncated hash into one sortable integer.
MAX_TEXTS = 1 << 11
TERM_BITS = 52
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the final end offset."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs (i, j) with j < counts[i], as two arrays."""
    group_indexes = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indexes,
        np.arange(len(group_indexes)) - lengths_to_offsets(counts)[group_indexes],
    )


def read_integers(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Read up to eight bytes at each offset as a uint64. Offsets may be slightly past the end of `data`."""
    windows = np.ndarray(len(data) + 9, "<u8", data + bytes(16), strides=1)
    return windows[starts] & _BYTE_MASKS.take(lengths, mode="clip")


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of `data`."""
    lengths = ends - starts
    hashes = (
        mix64(read_integers(data, starts, lengths))
        + lengths.view(np.uint64) * GOLDEN_RATIO
    )
    long_spans = np.flatnonzero(lengths > 8)
    group_indexes, block_indexes = expand_counts((lengths[long_spans] - 1) // 8)
    span_indexes = long_spans[group_indexes]
    offsets = 8 * (block_indexes + 1)
    tail_blocks = read_integers(
        data, starts[span_indexes] + offsets, lengths[span_indexes] - offsets
    )
    np.add.at(hashes, span_indexes, mix64(mix64(tail_blocks) + offsets.view(np.uint64)))
    return hashes


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, with words in their original order.

    Attributes:
        data: The concatenated texts, each preceded by a newline, plus a trailing newline.
        text_starts: The offset of each text in `data`, followed by the length of `data`.
        starts, ends: The start and end offsets of each word in `data`.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: list[bytes], separators: bytes) -> "Words":
        """Split texts on any byte in `separators`, which must include the newline."""
        data = b"\n".join([b"", *texts, b""])
        in_word = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))), bool
        )
        bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
        return cls(
            data,
            lengths_to_offsets([len(text) + 1 for text in texts]) + 1,
            bounds[::2] + 1,
            bounds[1::2] + 1,
        )

    @classmethod
    def normalised(cls, texts: list[bytes]) -> "Words":
        """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
        return cls.split([text.lower() for text in texts], NOT_ALPHANUMERIC)

    @cached_property
    def first_words(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first_words)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def spell(self, first: int, stop: int) -> list[bytes]:
        """Return the words from index `first` (inclusive) to `stop` (exclusive)."""
        spans = zip(
            self.starts[first:stop].tolist(),
            self.ends[first:stop].tolist(),
            strict=True,
        )
        return [self.data[start:end] for start, end in spans]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every shingle of `size` words within a single text."""
        count = max(len(self.starts) - size + 1, 0)
        hashes = self.hashes[:count].copy()
        for offset in range(1, size):
            hashes *= GOLDEN_RATIO
            hashes += self.hashes[offset : offset + count]
        shingle_starts = np.flatnonzero(self.owners[:count] == self.owners[size - 1 :])
        return shingle_starts, mix64(hashes[shingle_starts])

    def covered(self, shingle_starts: np.ndarray, size: int) -> np.ndarray:
        """Return a mask of the words covered by the shingles that begin at `shingle_starts`."""
        mask = np.zeros(len(self.starts), bool)
        for offset in range(size):
            mask[shingle_starts + offset] = True
        return mask


def term_ids(hashes: np.ndarray) -> np.ndarray:
    """Truncate hashes to the non-negative term ids used by `count_terms`."""
    return (hashes >> (64 - TERM_BITS)).view(np.int64)


def count_terms(
    text_indexes: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term frequencies as (text indexes, term ids, counts), sorted by text and then by term."""
    pairs, counts = np.unique(
        text_indexes << TERM_BITS | term_ids(hashes), return_counts=True
    )
    return pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1), counts


def find_hashes(
    hashes: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `hashes` in the sorted `targets` and return the indexes of the matches in both arrays."""
    mask = (1 << 18) - 1
    prefilter = np.zeros(mask + 1, bool)
    prefilter[targets.view(np.int64) & mask] = True
    candidates = np.flatnonzero(prefilter[hashes.view(np.int64) & mask])
    positions = np.searchsorted(targets, hashes[candidates]).clip(max=len(targets) - 1)
    is_match = targets[positions] == hashes[candidates]
    return candidates[is_match], positions[is_match]
