"""Tests for PII sanitisation against reference regexes and hand-computed disclosure scores.

All addresses, numbers and names in this module are synthetic.
"""

import hashlib
import math
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberlog.llm.identifiers import find_identifiers
from emberlog.llm.queries import personal_data_findings
from emberlog.llm.sanitisation import sanitise
from tests.llm.corpora import (
    documents,
    frame,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.plain import normalised_words
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_dicts,
    collect_tuples,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(text):
    weighted_digits = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return sum(value - 9 if value > 9 else value for value in weighted_digits) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_identifiers(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def reference_findings(row):
    spans = sorted(reference_identifiers(row["text"] or ""), key=lambda span: span[1])
    serialised = ",".join(":".join(map(str, span)) for span in spans)
    counts = {f"n_{kind}": sum(span[0] == kind for span in spans) for kind in PATTERNS}
    return {
        "doc_id": row["doc_id"],
        **counts,
        "base_sha256": hashlib.sha256(serialised.encode()).hexdigest(),
    }


@given(
    st.lists(
        st.sampled_from(
            [*"a@._+- (0", "b.c", "@d.e", "1.", "255.", "256", "0000", "+1", "42 "]
        ),
        max_size=30,
    )
)
@settings(deadline=None, database=None, max_examples=1000)
def test_identifiers_match_reference_regexes(parts):
    assert find_identifiers("".join(parts).encode()) == reference_identifiers(
        "".join(parts)
    )


def test_find_identifiers_avoids_quadratic_backtracking():
    start_time = time.process_time()
    for text in (
        b"a" * 300_000 + b" @x.y",
        b"1" * 300_000,
        b" @a.b" * 60_000,
        b"+1" + b" " * 300_000,
    ):
        assert find_identifiers(text) == []
    assert time.process_time() - start_time < 10


def test_identifier_offsets_are_in_code_points(session, small_dir, tmp_path):
    texts = [
        "é😀 a@b.example_c@d.example, 10.0.0.256 and 010.0.0.1.5",
        "+4222222222222 is both; 4111-1111 1111 1111 passes, 4111 1111 1111 1112 does not",
        "192.0.2.1@host.example",
        generate_text(1, 50_000) + " +1 (555) 010-0199",
    ]
    rows = (
        read_rows(small_dir, "documents")
        + documents(texts, 1000)
        + edge_case_documents()
    )
    findings = collect_dicts(
        personal_data_findings(session, write_corpus(tmp_path, documents=rows))
    )
    assert_same_rows(
        findings, [reference_findings(row) for row in rows], other_columns=["spans"]
    )
    for row in findings:
        identifier_spans = ",".join(
            span for span in row["spans"].split(",") if not span.startswith("term")
        )
        assert (
            hashlib.sha256(identifier_spans.encode()).hexdigest() == row["base_sha256"]
        )


def test_terms_are_generalised_or_redacted_by_disclosure_score(spread):
    texts = [
        "the Quillon of Yarrow: ann@mail.example, a b c d e f g h i j k quillon",
        "é the quillon at Yarrow is ANN@mail.example",
        "the Yarrow",
        *["the copied oddity bob@mail.example"] * 2,
        "the note on Ada Vance, not Ada Vancey",
        *[f"the of at is {i}x" for i in range(14)],
    ]
    docs_df = with_conflicting_columns(
        frame(spread, documents(texts)),
        "spans",
        "sanitised",
        "terms",
        "_terms",
        "fingerprint",
    )
    rows = collect_dicts(sanitise(docs_df, ["ada vance"]).orderBy("doc_id"))
    assert [row["sanitised"] for row in rows] == [
        "the  of [NAME]: [EMAIL]," + " " * 12,
        " the  at [NAME] is [EMAIL]",
        "the Yarrow",
        *["the   [EMAIL]"] * 2,
        "the   [NAME],   ",
        *texts[6:],
    ]
    yarrow_disclosure = math.log(20 * 2 / (2 * 3)) / math.log(20 / 2)
    assert [tuple(span.values()) for span in rows[1]["spans"]] == [
        ("term", 0, 1, 1),
        ("term", 6, 13, 1),
        ("term", 17, 23, pytest.approx(yarrow_disclosure)),
        ("email", 27, 43, 1),
    ]
    assert rows[0]["terms"] == rows[0]["_terms"] == rows[0]["fingerprint"] == "kept"


@pytest.mark.parametrize("copies", [1, 5])
def test_redacts_surname_unique_to_one_distinct_text(session, copies):
    texts = ["ask Quillon at ann@mail.example"] * copies + ["ask at the desk"] * 20
    rows = collect_dicts(sanitise(frame(session, documents(texts))).orderBy("doc_id"))
    assert [row["sanitised"] for row in rows] == ["ask  at [EMAIL]"] * copies + texts[
        copies:
    ]
    assert [tuple(span.values()) for span in rows[0]["spans"]] == [
        ("term", 4, 11, 1),
        ("email", 15, 31, 1),
    ]


def test_redacts_name_cooccurring_with_distant_email(session):
    body = "and so on " * 500
    texts = [f"Quillon {body * repeats}ann@mail.example" for repeats in (1, 2, 3)] + [
        body
    ] * 20
    rows = collect_dicts(sanitise(frame(session, documents(texts))).orderBy("doc_id"))
    assert [row["sanitised"] for row in rows] == [
        f" {body * repeats}[EMAIL]" for repeats in (1, 2, 3)
    ] + texts[3:]
    assert [tuple(row["spans"][0].values()) for row in rows[:3]] == [
        ("term", 0, 7, 1)
    ] * 3


def test_disclosure_scores_match_document_level_reference(spread):
    rng, texts = random.Random(1), []
    for seed in range(60):
        people = rng.sample(range(15), rng.randint(0, 2))
        heading = [f"p{person}" for person in people if rng.random() < 0.5]
        signature = [
            f"p{person}@{host}.example"
            for person in people
            for host in "abc"[: rng.randint(2, 3)]
        ]
        texts += [
            " ".join([*heading, generate_text(seed, 30), *signature])
        ] * rng.randint(1, 3)
    entities_by_doc = [
        {text[start:end] for _, start, end in reference_identifiers(text)}
        for text in texts
    ]
    items_by_doc = [
        entities | set(normalised_words(text))
        for text, entities in zip(texts, entities_by_doc, strict=True)
    ]

    def probability(*items):
        return sum(doc_items.issuperset(items) for doc_items in items_by_doc) / len(
            texts
        )

    def compute_disclosure(entity, term):
        return math.log(
            probability(entity, term) / probability(entity) / probability(term)
        ) / -math.log(probability(entity))

    rows = collect_dicts(sanitise(frame(spread, documents(texts))).orderBy("doc_id"))
    for row, text, entities in zip(rows, texts, entities_by_doc, strict=True):
        terms = normalised_words(re.sub(PATTERNS["email"][0], "", text))
        max_scores = {
            term: max(
                (compute_disclosure(entity, term) for entity in entities), default=0
            )
            for term in terms
        }
        spans = [span for span in row["spans"] if span["kind"] == "term"]
        actual = {
            text[span["start"] : span["end"]].lower(): span["disclosure"]
            for span in spans
        }
        assert actual == pytest.approx(
            {term: score for term, score in max_scores.items() if score >= 2 / 3}
        )


def test_entity_in_every_document_is_masked_without_redacting_terms(session):
    docs_df = frame(
        session,
        documents(["ask 192.0.2.1@host.example now", "ask 192.0.2.1@host.example"]),
    )
    assert collect_tuples(sanitise(docs_df), "doc_id", "sanitised") == [
        (0, "ask [EMAIL] now"),
        (1, "ask [EMAIL]"),
    ]
