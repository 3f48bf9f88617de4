"""Tests for the vectorised word functions against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from emberlog.llm.batches import slices
from emberlog.llm.words import MAX_TEXTS, Words, count_terms, find_hashes
from tests.llm.plain import normalised_words, ngrams

TEXTS = st.lists(st.text("aA é\n.\x00", max_size=60), max_size=5)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_and_shingle_hashes_are_consistent_and_collision_free(texts):
    words = Words.normalised([text.encode() for text in texts])
    expected = [normalised_words(text) for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    for size in (1, 3):
        shingles = [
            ngram for doc_words in expected for ngram in ngrams(doc_words, size)
        ]
        pairs = set(zip(shingles, words.shingles(size)[1].tolist(), strict=True))
        assert (
            len(pairs)
            == len(set(shingles))
            == len({shingle_hash for _, shingle_hash in pairs})
        )


def test_long_word_hashes_depend_on_length_content_and_chunk_order():
    texts = [
        b"a" * 40,
        b"a" * 41,
        b"a" * 39 + b"b",
        b"a" * 8 + b"b" * 8 + b"c" * 8,
        b"a" * 8 + b"c" * 8 + b"b" * 8,
    ]
    assert len(set(Words.normalised(texts).hashes)) == len(texts)


def test_count_terms_handles_max_batch_size():
    words = Words.normalised([b"b a b"] * MAX_TEXTS)
    text_indices, _, counts = count_terms(words.owners, words.hashes)
    assert text_indices.tolist() == sorted([*range(MAX_TEXTS)] * 2)
    assert sorted(counts[-2:]) == [1, 2]


def test_find_hashes_handles_empty_and_nonempty_lookups():
    hashes = np.array([5, 7, 5 + 2**40, 2**63 + 5], np.uint64)
    assert find_hashes(hashes, hashes[:0])[0].tolist() == []
    assert [indices.tolist() for indices in find_hashes(hashes, hashes[1:3])] == [
        [1, 2],
        [0, 1],
    ]


def test_slices_respect_size_limits_and_preserve_all_rows():
    batch = pa.record_batch(
        {"text": [b"abc", b"de", b"x" * 9, b"f", *[b""] * MAX_TEXTS]}
    )
    assert [len(batch_slice) for batch_slice in slices(batch, 5)] == [
        2,
        1,
        MAX_TEXTS,
        1,
    ]
