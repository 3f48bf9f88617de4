"""Tests for quality metrics against a reference implementation, and for per-group thresholds."""

from collections import Counter

import numpy as np
import pytest

from emberlog.llm.quality_rules import (
    apply_quality_rules,
    measure_texts,
    sketch_measures,
    sketch_quartiles,
)
from emberlog.llm.queries import quality_verdicts
from tests.llm.corpora import (
    documents,
    frame,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.plain import ngrams, split_on_whitespace
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_dicts,
    collect_tuples,
)


def reference_metrics(row):
    text = row["text"] or ""
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(ngrams(words, 8))
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams(words, 8))
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_metrics_match_reference_and_verdicts_match_labels(
    session, medium_dir, tmp_path
):
    nine_words = "a b c d e f g h i"
    texts = [
        "a\n\n \n \na\na \na\r\n#*$%&|<>",
        "x " * 9,
        generate_text(1, 19),
        generate_text(1, 20),
        f"{nine_words} {generate_text(2, 42)} {nine_words}",
        f"{nine_words} {generate_text(2, 41)} {nine_words}",
    ]
    rows = (
        read_rows(medium_dir, "documents")
        + documents(texts, 5000)
        + edge_case_documents()
    )
    verdicts = collect_dicts(
        quality_verdicts(session, write_corpus(tmp_path, documents=rows))
    )
    assert_same_rows(
        verdicts,
        [reference_metrics(row) for row in rows],
        other_columns=["kept", "broken_rules"],
    )
    assert not any(row["kept"] and row["base_failed"] for row in verdicts)

    kept_by_doc_id = {
        row["doc_id"]: row["kept"] for row in verdicts if not row["base_failed"]
    }
    labels = [
        row
        for row in read_rows(medium_dir, "labels")
        if row["doc_id"] in kept_by_doc_id
    ]
    assert all(kept_by_doc_id[row["doc_id"]] for row in labels if row["quality"] == 1)
    assert (
        np.mean(
            [kept_by_doc_id[row["doc_id"]] for row in labels if row["quality"] == 0]
        )
        <= 0.05
    )


def test_quality_thresholds_are_computed_per_group(spread):
    def generate_tabular_text(seed):
        return generate_text(seed, 40).replace(" ", "| ")

    rows = [
        *documents(
            [generate_text(seed, 40) for seed in range(200)],
            100,
            lang="en",
            source=None,
        ),
        *documents(
            map(generate_tabular_text, range(30)), 400, lang="en", source="tables"
        ),
        *documents(
            map(generate_tabular_text, range(30)), 500, lang=None, source="tables"
        ),
    ]
    groups = [
        ("en", None),
        ("en", "tables"),
        ("en", "rare"),
        (None, "rare"),
        ("rare", "tables"),
    ]
    for doc_id, (lang, source) in enumerate(groups):
        rows += documents(
            [generate_tabular_text("probe")], doc_id, lang=lang, source=source
        )
    rows += documents(
        [generate_text(1, 40).upper(), "w" * 900 + generate_text(1, 30)],
        10,
        lang="en",
        source=None,
    )

    docs_df = with_conflicting_columns(
        frame(spread, rows),
        "kept",
        "n_words",
        "group",
        "_quartiles",
        "rule",
        "documents",
    )
    verdicts_df = apply_quality_rules(measure_texts(docs_df), min_group_documents=20)
    assert collect_tuples(
        verdicts_df.filter("NOT kept"), "doc_id", "broken_rules", "_quartiles"
    ) == [
        *[(doc_id, ["symbols"], "kept") for doc_id in (0, 2, 4)],
        (10, ["capitals"], "kept"),
        (11, ["word_length"], "kept"),
    ]


def test_merged_sketches_approximate_overall_quartiles(session):
    metrics_df = measure_texts(
        frame(session, documents("w" * size for size in range(1, 401)))
    )
    sketches = [
        sketch_measures(metrics_df.filter(f"doc_id {op} 150")) for op in ("<", ">=")
    ]
    (merged,) = sketch_quartiles(sketches[0].union(sketches[1]), []).collect()
    assert merged.documents == 400
    assert tuple(merged.quartiles["word_length"]) == pytest.approx((100, 300), rel=0.01)
