"""Test DartMinHash against exact similarities, and near-duplicate classes against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from emberlog.llm import near_duplicates
from emberlog.llm.darts import WeightedSets
from emberlog.llm.near_duplicates import find_near_duplicates
from emberlog.llm.queries import near_duplicate_classes
from tests.llm.corpora import (
    make_document,
    documents,
    frame,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.plain import shingle_weights, weighted_jaccard
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_dicts,
    collect_tuples,
)


def reference_classes(rows):
    weights, labels = [shingle_weights(row["text"]) for row in rows], list(
        range(len(rows))
    )
    for left, right in combinations(range(len(rows)), 2):
        if (
            labels[left] != labels[right]
            and weighted_jaccard(weights[left], weights[right]) >= 0.8
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    min_doc_ids, class_sizes = {}, Counter(labels)
    for doc_id, label in sorted(
        (row["doc_id"], label)
        for row, label in zip(rows, labels)
        if row["doc_id"] is not None
    ):
        min_doc_ids.setdefault(label, doc_id)
    return [
        {
            "doc_id": row["doc_id"],
            "class_id": min_doc_ids.get(label),
            "class_size": class_sizes[label],
        }
        for row, label in zip(rows, labels)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = [f"edit{rng.randrange(3)}"]
    return " ".join(words)


def near_duplicate_texts():
    """Generate variants of one text, a chain of cumulative edits, and texts that are mostly shared boilerplate."""
    rng = random.Random(0)
    base_text = generate_text("base", 150)
    boilerplate = generate_text("boilerplate", 100)
    edit_chain = [generate_text("chain", 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, rng))
    variants = [
        apply_random_edits(base_text, rng.randint(1, 6), rng) for _ in range(120)
    ]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(seed, rng.randint(8, 40))}" for seed in range(60)
    ]
    return [
        *edit_chain,
        *variants,
        *boilerplate_texts,
        *[
            apply_random_edits(text, 2, rng)
            for text in variants[:30] + boilerplate_texts[:30]
        ],
    ]


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1, 1, 1, 1, 0], [0, 1, 1, 1, 1]),
        ([0.2, 3.5, 1, 0, 0], [0.4, 1.25, 1, 2, 0]),
        ([9, 0], [4.5, 0]),
    ],
)
def test_signature_collision_rate_approximates_weighted_jaccard(left, right):
    weights = np.array([left, right], float)
    sets = WeightedSets(*weights.nonzero(), weights[weights > 0], 2)
    left_signature, right_signature = sets.signatures(8192)
    assert np.mean(left_signature == right_signature) == pytest.approx(
        weights.min(0).sum() / weights.max(0).sum(), abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [
        b"",
        b"one",
        generate_text(1, 3000).encode(),
        (generate_text(2, 20) * 30).encode(),
    ]
    batch_signatures = WeightedSets.of_shingles(texts, 5).signatures(160)
    assert all(
        (WeightedSets.of_shingles([text], 5).signatures(160) == signature).all()
        for text, signature in zip(texts, batch_signatures)
    )


def test_pairs_at_threshold_share_lsh_band_and_have_exact_similarity():
    full_texts = [generate_text(seed, 54) for seed in range(1000)]
    truncated_texts = [" ".join(text.split()[:44]) for text in full_texts]
    left, right = (
        WeightedSets.of_shingles([text.encode() for text in texts], 5)
        for texts in (full_texts, truncated_texts)
    )
    assert (left.similarities(right) == 0.8).all()
    assert (left.band_keys(32, 5) == right.band_keys(32, 5)).any(axis=1).all()


def test_classes_match_all_pairs_reference(session, small_dir, tmp_path):
    words = generate_text("threshold", 54).split()
    texts = [
        *near_duplicate_texts(),
        " ".join(words),
        " ".join(words[:44]),
        " ".join(words[11:]),
        "ONE!",
        "??",
    ]
    rows = (
        read_rows(small_dir, "documents")
        + documents(texts, 1000)
        + edge_case_documents()
    )
    classes_df = near_duplicate_classes(session, write_corpus(tmp_path, documents=rows))
    assert_same_rows(collect_dicts(classes_df), reference_classes(rows))


def test_exact_join_alone_finds_matches_in_large_buckets(spread, monkeypatch):
    original_pairs_with_centres = near_duplicates._pairs_with_centres
    monkeypatch.setattr(
        near_duplicates,
        "_pairs_with_centres",
        lambda members_df: original_pairs_with_centres(members_df.filter("size = 2")),
    )
    rows = documents(near_duplicate_texts())
    assert_same_rows(
        collect_dicts(find_near_duplicates(frame(spread, rows)).membership()),
        reference_classes(rows),
    )


def test_deduplication_keeps_exactly_one_row_per_class(session):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    long_text = generate_text(3, 90_000)
    rows = [
        *[
            make_document(5, text),
            make_document(5, text),
            make_document(5, text, lang=None),
            make_document(5, f"{text} more"),
        ],
        *[
            make_document(None, text),
            make_document(9, text),
            make_document(5, other_text),
        ],
        *[make_document(None, None), make_document(None, "")],
        *[make_document(21, long_text), make_document(20, f"first {long_text}")],
    ]
    docs_df = with_conflicting_columns(
        frame(session, rows), "fingerprint", "class_id", "class_size", "node", "buckets"
    )
    deduplicated_df = find_near_duplicates(docs_df).survivors()
    assert deduplicated_df.columns == docs_df.columns
    actual = Counter(
        (doc_id, (doc_text or "")[:30])
        for doc_id, doc_text in collect_tuples(deduplicated_df, "doc_id", "text")
    )
    assert actual == Counter(
        [
            (5, text[:30]),
            (5, other_text[:30]),
            (None, ""),
            (20, f"first {long_text}"[:30]),
        ]
    )
