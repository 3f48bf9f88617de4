"""Test the byte-level CNN's numerical correctness, input coverage and accuracy on held-out documents."""

import zlib

import numpy as np
import pytest

from emberlog.llm.labelled import sigmoid, sample_training_data, with_scores
from emberlog.llm.quality_model import (
    CHUNK_BYTES,
    ByteConvNet,
    split_into_chunks,
    fit_quality_model,
)
from emberlog.llm.queries import quality_scores
from tests.llm.corpora import (
    make_document,
    documents,
    frame,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import read_rows, collect_dicts, collect_tuples


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    return ByteConvNet(
        *(rng.normal(0, 0.2, shape) for shape in [(4, 256, 32), (32, 32), 32, 32, ()])
    )


def reference_probability(network, chunks):
    logits = []
    for chunk in chunks:
        activations = [
            network.filters[range(4), chunk[start : start + 4]].sum(0)
            for start in range(CHUNK_BYTES - 3)
        ]
        logits.append(
            np.maximum(np.max(activations, 0) @ network.hidden + network.hidden_bias, 0)
            @ network.output
        )
    return sigmoid(np.mean(logits) + network.output_bias)


@pytest.mark.parametrize("size", [4, 127, 128, 129, 248, 249, 5000])
def test_chunks_cover_every_convolution_window(size):
    text = np.random.default_rng(size).bytes(size)
    chunks = [chunk.tobytes() for chunk in split_into_chunks([text])[0]]
    assert all(
        any(text[start : start + 4] in chunk for chunk in chunks)
        for start in range(size - 3)
    )


def test_scores_match_reference_convolution(network):
    texts = [
        b"",
        b"a",
        generate_text(1, 30).encode(),
        generate_text(2, 20_000).encode(),
    ]
    expected = [
        reference_probability(network, split_into_chunks([text])[0]) for text in texts
    ]
    assert network.probabilities(texts) == pytest.approx(expected, abs=1e-8)


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    chunks = rng.integers(256, size=(2, 3, CHUNK_BYTES), dtype=np.uint8)
    labels = np.array([0, 1])

    def compute_loss():
        return -np.log(
            abs(
                1
                - labels
                - [reference_probability(network, doc_chunks) for doc_chunks in chunks]
            )
        ).mean()

    for weights, gradient in zip(
        network.weights, network.gradients(chunks, labels), strict=True
    ):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        initial_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - initial_loss == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-2
        )


def test_classifies_held_out_documents_without_label_leakage(
    session, medium_dir, tmp_path
):
    labels = read_rows(medium_dir, "labels")
    held_out_labels = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    scored_rows = collect_dicts(quality_scores(session, medium_dir).orderBy("doc_id"))
    held_out_rows = [row for row in scored_rows if row["doc_id"] in held_out_labels]
    assert all(row["held_out"] for row in held_out_rows)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in held_out_rows
                    if held_out_labels[row["doc_id"]] == label
                ]
            )
            >= 0.9
        )

    flipped_labels = [
        (
            row | {"quality": 1 - row["quality"]}
            if row["doc_id"] in held_out_labels
            else row
        )
        for row in labels
    ]
    modified_docs = [
        row | {"lang": None, "source": "other"}
        for row in read_rows(medium_dir, "documents")
    ]
    rescored_df = quality_scores(
        session, write_corpus(tmp_path, documents=modified_docs, labels=flipped_labels)
    )
    assert collect_dicts(rescored_df.orderBy("doc_id")) == scored_rows


def test_trains_on_and_scores_edge_case_rows(session):
    rows = edge_case_documents()
    docs_df = with_conflicting_columns(
        frame(session, rows), "score", "label", "chunks", "quality"
    )
    labels = [{"doc_id": row["doc_id"], "quality": i % 2} for i, row in enumerate(rows)]
    model = fit_quality_model(docs_df, frame(session, labels, "labels"), steps=5)
    scored_rows = collect_tuples(with_scores(docs_df, model), "text", "score")
    assert len(scored_rows) == len(rows) and all(
        0 < score < 1 for _, score in scored_rows
    )
    assert (
        len(dict(scored_rows)) == len(set(scored_rows))
        and dict(scored_rows)[None] == dict(scored_rows)[""]
    )


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0.5), ([{"doc_id": 0, "quality": 1}], 2 / 3)]
)
def test_predicts_smoothed_prior_when_a_class_is_missing(session, labels, share):
    docs_df = frame(session, documents(["a", None]))
    model = fit_quality_model(docs_df, frame(session, labels, "labels"))
    assert model.probabilities([b"", b"any text"]) == pytest.approx([share, share])


def test_training_sample_respects_size_limit_and_resolves_conflicts(session):
    docs_df = frame(
        session, [*documents("abcd"), make_document(0, "z"), make_document(None, "n")]
    )
    doc_labels = [(0, 0), (0, 1), (1, 0), (1, 0), (2, None), (None, 1)]
    labels_df = frame(
        session,
        [{"doc_id": doc_id, "quality": label} for doc_id, label in doc_labels],
        "labels",
    )
    assert collect_tuples(
        sample_training_data(docs_df, labels_df, "quality", 9), "text", "label"
    ) == [("a", 1), ("b", 0)]
    assert sample_training_data(docs_df, labels_df, "quality", 1).count() == 1
