"""Test source mixing against a reference that redistributes excess budget and allocates in key order."""

from collections import Counter

import pytest

from emberlog.llm.mixing import fixed_weights, mix_sources
from emberlog.llm.queries import source_mix, build_training_mix
from tests.llm.corpora import (
    make_document,
    documents,
    frame,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.plain import split_on_whitespace
from tests.support.tables import collect_dicts, collect_tuples


def reference_targets(sizes, weights, budget):
    targets = {}
    while remaining_sources := sizes.keys() - targets.keys():
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        shares = {
            source: budget_per_weight * weights[source] for source in remaining_sources
        }
        targets |= {
            source: 2 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        } or shares
    return targets


@pytest.fixture(scope="module")
def rows():
    doc_counts = {
        "Z": 3,
        "a": 400,
        "b": 90,
        "c": 40,
        "é": 60,
        "～": 70,
        "😀": 100,
        None: 30,
    }
    generated_rows = [
        make_document(
            1000 * source_index + i,
            generate_text(f"{source}{i}", 5 + i % 50),
            source=source,
        )
        for source_index, (source, count) in enumerate(doc_counts.items())
        for i in range(count)
    ]
    edge_case_rows = [
        row for row in edge_case_documents() if len(row["text"] or "") < 50_000
    ]
    return [*generated_rows, *edge_case_rows, make_document(1, None, source="blank")]


@pytest.fixture(scope="module")
def mix(spread, rows):
    return build_training_mix(
        with_conflicting_columns(
            frame(spread, rows), "size", "epoch", "epochs", "target", "_copy"
        )
    )


def test_allocation_meets_each_source_target_in_key_order(mix, rows):
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_on_whitespace(row["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, dict(zip(sorted_sources, [3, 1, 2] * 9)), 1.5 * sizes.total()
    )
    assert {target > sizes[source] for source, target in targets.items()} == {
        True,
        False,
    }

    allocation = collect_dicts(mix.allocation())
    allocated_counts = Counter()
    for row in allocation:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert 0 <= row["taken"] <= 2 * row["size"]
        allocated_counts[row["source"]] += row["taken"]
    assert len(allocation) == len(rows)
    assert all(
        abs(allocated_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )

    remaining = allocated_counts["a"]
    expected = Counter()
    for _, doc_id, size in 2 * collect_tuples(
        mix.sizes.filter("source = 'a'"), "key", "doc_id", "size"
    ):
        expected[doc_id] += min(size, remaining)
        remaining -= min(size, remaining)
    assert {
        row["doc_id"]: row["taken"] for row in allocation if row["source"] == "a"
    } == dict(expected)


def test_mixed_document_word_counts_match_allocation(mix, rows):
    mixed_rows = collect_dicts(mix.documents())
    word_counts = Counter()
    allocated_counts = Counter()
    for row in mixed_rows:
        word_counts[row["source"], row["doc_id"]] += len(
            split_on_whitespace(row["text"])
        )
        assert (
            row["epoch"] in (0, 1)
            and row["size"] == row["key"] == row["_copy"] == "kept"
        )
        original_texts = [
            doc["text"] or "" for doc in rows if doc["doc_id"] == row["doc_id"]
        ]
        assert any(text.startswith(row["text"] or "") for text in original_texts)
        assert row["is_cut"] == ((row["text"] or "") not in original_texts)
    for source, doc_id, count in collect_tuples(
        mix.allocation(), "source", "doc_id", "taken"
    ):
        allocated_counts[source, doc_id] += count
    assert word_counts == allocated_counts


def test_allocation_is_independent_of_row_order_and_partitioning(
    session, mix, rows, tmp_path
):
    allocation_df = source_mix(session, write_corpus(tmp_path, documents=rows[::-1]))
    assert collect_tuples(allocation_df) == collect_tuples(mix.allocation())


def test_truncates_duplicate_rows_equally_and_long_text_to_exact_word_count(session):
    rows = [make_document(1, generate_text(1, 1000), source="same")] * 50 + documents(
        [generate_text(2, 50_000)], source="long"
    )
    weights = fixed_weights({"same": 1, "long": 3})
    mixed_df = mix_sources(
        frame(session, [*rows, make_document(2, "", source="unnamed")]),
        weights,
        scale=0.2,
    ).documents()
    length_counts = Counter(
        (source, len(split_on_whitespace(text)))
        for source, text in collect_tuples(mixed_df, "source", "text")
    )
    assert length_counts == {("same", 100): 50, ("long", 15_000): 1}
