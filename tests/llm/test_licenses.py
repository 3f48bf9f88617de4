"""Test the license scanner against brute-force search and on modified notices."""

from hypothesis import given, settings
from hypothesis import strategies as st

from emberlog.llm.license_texts import PHRASES, TEMPLATES
from emberlog.llm.licenses import scan_licenses
from emberlog.llm.queries import license_findings
from emberlog.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    documents,
    frame,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.plain import normalised_words, ngrams
from tests.support.tables import assert_same_rows, read_rows, collect_dicts


def reference_findings(row):
    words = normalised_words(row["text"])
    matches = [
        (start, label)
        for label, phrase in PHRASES
        for phrase_words in [tuple(normalised_words(phrase))]
        for start, ngram in enumerate(ngrams(words, len(phrase_words)))
        if ngram == phrase_words
    ]
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches)[0] if matches else None,
        "last_word": max(matches)[0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=25))
@settings(deadline=None, database=None, max_examples=300)
def test_matching_statistics_and_positions_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        match_lengths = [
            size
            for size in range(end + 1)
            if any(text[end - size : end] in sequence for sequence in sequences)
        ]
        assert length == max(match_lengths, default=0)
        assert sorted(automaton.places[state]) == [
            (sequence_index, stop)
            for sequence_index, sequence in enumerate(sequences)
            for stop in range(1, len(sequence) + 1)
            if length and sequence[:stop].endswith(text[end - length : end])
        ]


def test_reports_every_phrase_occurrence(session, small_dir, tmp_path):
    texts = [
        "CC BY-NC cc_by_nc, cc by cc by nc",
        "under the\nMIT license; Apache License, Version 2.0; under the MIT licenses",
        "this one ends under the",
        "MIT license, and the next begins",
        "under the MİT license",
        generate_text(1, 50_000) + " UNDER THE MIT LICENSE",
    ]
    rows = (
        read_rows(small_dir, "documents")
        + documents(texts, 1000)
        + edge_case_documents()
    )
    findings = collect_dicts(
        license_findings(session, write_corpus(tmp_path, documents=rows))
    )
    assert_same_rows(
        findings,
        [reference_findings(row) for row in rows],
        other_columns=["labels", "score"],
    )
    for row in findings:
        assert (
            set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
            and 0 <= row["score"] <= 1
        )


def test_chains_matches_in_modified_notices_and_distinguishes_similar_licenses(session):
    mit_text = TEMPLATES[1][1]
    modified_text = mit_text.replace("this software", "the Example Toolkit").replace(
        "merge, ", ""
    )
    halves = mit_text.split("to deal")
    texts = [
        f"{generate_text(1, 100)} {modified_text} {generate_text(2, 100)}",
        f"{halves[0]} {generate_text(3, 40)} {halves[1]}",
        f"{halves[1]} {halves[0]}",
        *[
            f"{generate_text(4, 10)} {text} {generate_text(5, 10)} {text}"
            for _, text in TEMPLATES
        ],
    ]
    docs_df = with_conflicting_columns(
        frame(session, documents(texts)), "Score", "labels"
    )
    modified_row, split_row, reordered_row, *exact_rows = collect_dicts(
        scan_licenses(docs_df).orderBy("doc_id")
    )

    (notice,) = modified_row["notices"]
    assert (notice["label"], notice["start"], notice["end"]) == (
        "mit",
        100,
        100 + len(normalised_words(modified_text)),
    )
    assert (
        0.9 < modified_row["score"] == notice["coverage"] < 1
        and modified_row["a.b `c"] == modified_row["_fields"] == "kept"
    )
    assert (
        split_row["labels"] == reordered_row["labels"] == []
        and 0.4 < split_row["score"] < 0.75
    )
    for row, (label, _) in zip(exact_rows, TEMPLATES, strict=True):
        assert (row["labels"], len(row["notices"]), row["score"]) == ([label], 2, 1)


def test_detects_license_from_full_text_prefix_or_suffix(session):
    grant = f"""{TEMPLATES[1][1]}, and to permit persons to whom the Software is furnished to do so, subject to
        the following conditions:"""
    terms = """The above copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
        LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    excerpts = [f"{grant} {terms}", terms, grant]
    docs_df = frame(
        session,
        documents(
            f"{generate_text(1, 30)} {excerpt} {generate_text(2, 30)}"
            for excerpt in excerpts
        ),
    )
    actual = [
        [
            (notice["label"], notice["start"], notice["end"], notice["coverage"])
            for notice in row["notices"]
        ]
        for row in collect_dicts(scan_licenses(docs_df).orderBy("doc_id"))
    ]
    assert actual == [
        [("mit", 30, 30 + len(normalised_words(excerpt)), 1)]
        for excerpt in (*excerpts[:2], TEMPLATES[1][1])
    ]


def test_repeated_license_phrases_do_not_break_match_chain(session):
    bsd_text = max((text for label, text in TEMPLATES if label == "bsd"), key=len)
    modified_text = bsd_text.replace("COPYRIGHT HOLDER", "REGENT").replace(
        "Redistributions", "1. Redistributions"
    )
    (row,) = collect_dicts(scan_licenses(frame(session, documents([modified_text]))))
    (notice,) = row["notices"]
    assert (notice["label"], notice["start"], notice["end"]) == (
        "bsd",
        0,
        row["n_words"],
    )
