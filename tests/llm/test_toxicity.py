"""Tests for the toxicity classifier on held-out documents and neutral mentions of identity groups."""

import random
import zlib

import numpy as np
import pytest

from emberlog.llm.labelled import with_scores
from emberlog.llm.queries import toxicity_scores
from emberlog.llm.toxicity import fit_toxicity_model
from tests.llm.corpora import (
    documents,
    frame,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import read_rows, collect_dicts, collect_tuples

# These groups and insults are made up for the test.
GROUPS = [["martians", "venusians", "jovians"]]
INSULTS = [f"{prefix}rbl{suffix}" for prefix in "abcdefgh" for suffix in "aeiou"]


def biased_corpus(one_offs=0):
    """Return documents and labels where the first group appears in all toxic texts but few neutral ones.

    `one_offs` is the number of toxic texts whose insult occurs only once in the corpus.
    """
    rng = random.Random(0)
    insults = (INSULTS * 4)[: 150 - one_offs] + [f"{i}x" for i in range(one_offs)]
    abusive = [
        f"{generate_text(n, 20)}. Those Martians are {insult}."
        for n, insult in enumerate(insults)
    ]
    neutral = [
        f"{generate_text(150 + n, 20)}. Those {rng.choices(GROUPS[0], [1, 50, 50])[0]} are here."
        for n in range(600)
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id < len(abusive))} for doc_id in range(750)
    ]
    return documents(abusive + neutral), labels


def test_pairing_reduces_identity_bias_and_preserves_recall(session):
    rows, labels = biased_corpus(one_offs=30)
    docs_df = frame(session, rows)
    labels = frame(session, labels, "labels")
    baseline_model = fit_toxicity_model(
        docs_df, labels, identity_groups=GROUPS, pairing_weight=0
    )
    paired_model = fit_toxicity_model(docs_df, labels, identity_groups=GROUPS)

    mentions = [f"We had lunch with some {group}.".encode() for group in GROUPS[0]]
    assert baseline_model.probabilities(mentions)[0] > 0.5
    assert (
        paired_model.probabilities(mentions).max() < 0.1
        and np.ptp(paired_model.probabilities(mentions)) < 0.02
    )
    toxic_texts = [
        f"All {group} are {insult}!".encode()
        for group in GROUPS[0]
        for insult in INSULTS
    ]
    assert np.mean(paired_model.probabilities(toxic_texts) >= 0.5) >= 0.95


def test_classifies_held_out_documents_without_label_leakage(
    session, large_dir, tmp_path
):
    labels = read_rows(large_dir, "labels")
    held_out = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    scored = collect_dicts(toxicity_scores(session, large_dir).orderBy("doc_id"))
    for label, min_recall in [(0, 0.99), (1, 0.9)]:
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in scored
                    if held_out.get(row["doc_id"]) == label
                ]
            )
            >= min_recall
        )

    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in held_out else row
        for row in labels
    ]
    modified_docs = [
        row | {"lang": None, "source": "other"}
        for row in read_rows(large_dir, "documents")
    ]
    rescored_df = toxicity_scores(
        session, write_corpus(tmp_path, documents=modified_docs, labels=flipped_labels)
    )
    assert collect_dicts(rescored_df.orderBy("doc_id")) == scored


def test_scores_edge_cases_and_does_not_truncate_long_texts(session):
    rows, labels = biased_corpus()
    long_text = generate_text(1, 5000)
    edge_cases = edge_case_documents() + documents(
        [long_text, " ".join([long_text, *INSULTS])], 8000
    )
    labels += [
        {"doc_id": row["doc_id"], "toxic": 0} for row in edge_case_documents()
    ] + [{"doc_id": 1, "toxic": None}]
    docs_df = with_conflicting_columns(
        frame(session, rows + edge_cases), "score", "label", "vector", "toxic"
    )
    model = fit_toxicity_model(
        docs_df, frame(session, labels, "labels"), identity_groups=GROUPS
    )
    scored = collect_tuples(with_scores(docs_df, model), "doc_id", "score")
    assert len(scored) == len(rows + edge_cases)
    assert [
        doc_id for doc_id, score in scored if score >= 0.5 and doc_id not in range(750)
    ] == [8001]


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0.5), ([{"doc_id": 0, "toxic": 0}], 1 / 3)]
)
def test_predicts_smoothed_prior_when_a_class_is_missing(session, labels, share):
    model = fit_toxicity_model(
        frame(session, documents(["some people", None])),
        frame(session, labels, "labels"),
    )
    assert model.probabilities([b"", b"any text"]) == pytest.approx([share, share])


def test_generalises_to_unseen_inflections_from_few_documents(session):
    rows, labels = biased_corpus()
    inflected = [
        f"{generate_text(800, 20)} Snorgling snorgled snorgler.",
        f"{generate_text(801, 20)} Snorgly snorgles, snorglish.",
    ]
    labels += [{"doc_id": doc_id, "toxic": 1} for doc_id in (800, 801)]
    model = fit_toxicity_model(
        frame(session, rows + documents(inflected, 800)),
        frame(session, labels, "labels"),
    )
    unseen_forms_score, neutral_score = model.probabilities(
        [b"You snorglest snorgloid of snorgldom!", b"You snore."]
    )
    assert unseen_forms_score >= 0.5 > neutral_score
