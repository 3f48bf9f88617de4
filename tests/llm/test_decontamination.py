"""Test the prefix-filtered join against brute-force SQL that compares every window at every position."""

import random

import duckdb

from emberlog.llm.decontamination import find_contamination
from emberlog.llm.queries import benchmark_contamination, load_sql_definition
from tests.llm.corpora import (
    documents,
    frame,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    collect_dicts,
    collect_tuples,
)


def assert_equals_sql(spark, data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet/*.parquet").create_view(name)
        expected = (
            conn.sql(load_sql_definition("benchmark_contamination"))
            .to_arrow_table()
            .to_pylist()
        )
    assert {row["contaminated"] for row in expected} == {True, False}
    assert_same_rows(collect_dicts(benchmark_contamination(spark, data_dir)), expected)


def test_matches_sql_on_typical_and_edge_case_rows(session, small_dir, tmp_path):
    item_text = generate_text("item", 30)
    ngram_13, ngram_12 = (
        " ".join(item_text.split()[3 : 3 + size]) for size in (13, 12)
    )
    items = [
        (900, item_text),
        (1000, item_text),
        (900, "ΟΔΟΣ Β straße"),
        (None, "no id here"),
        (7, None),
        (8, "?!"),
        (9, "One"),
    ]
    texts = [
        item_text.replace("a", "A").replace(" ", " -\n"),
        item_text.replace("é", "É").replace("ü", "Ü"),
        f"{ngram_13} {generate_text(1, 247)}",
        f"{generate_text(1, 248)} {ngram_13}",
        f"{ngram_12} other {ngram_12}",
        f"{item_text} {item_text} no id here",
        "οδος β STRASSE",
    ]
    rows = read_rows(small_dir, "documents") + 2 * documents(texts, 1000)
    rows += [row for row in edge_case_documents() if len(row["text"] or "") < 50_000]
    benchmark = read_rows(small_dir, "benchmark") + [
        {"item_id": item_id, "text": text} for item_id, text in items
    ]
    assert_equals_sql(
        session, write_corpus(tmp_path, documents=rows, benchmark=benchmark)
    )


def test_matches_sql_on_small_vocabulary_with_no_rare_shingles(spread, tmp_path):
    rng = random.Random(0)

    def make_random_text(size):
        return " ".join(rng.choices("ab", k=size))

    benchmark = [
        {"item_id": item_id, "text": make_random_text(size)}
        for item_id, size in enumerate([6, 9, 13, 14, 40])
    ]
    rows = documents(make_random_text(rng.randrange(80)) for _ in range(150))
    assert_equals_sql(
        spread, write_corpus(tmp_path, documents=rows, benchmark=benchmark)
    )


def test_locates_hits_at_end_of_long_text_and_preserves_other_columns(session):
    item_text = generate_text("item", 14)
    docs_df = frame(
        session, documents([f"{generate_text(1, 90_000)} {item_text}", None])
    )
    docs_df = with_conflicting_columns(
        docs_df, "hits", "N_HIT", "fingerprint", "words", "position", "item_id"
    )
    benchmark_df = with_conflicting_columns(
        frame(session, [{"item_id": 5, "text": item_text}], "benchmark"),
        "doc_id",
        "words",
    )
    assert collect_tuples(
        find_contamination(docs_df, benchmark_df),
        "n_hit",
        "hits",
        "item_ids",
        "contaminated",
        "words",
    ) == [
        (0, [], [], False, "kept"),
        (
            14,
            [{"start": 90_000, "length": 13}, {"start": 90_001, "length": 13}],
            [5],
            False,
            "kept",
        ),
    ]
    assert collect_tuples(
        find_contamination(docs_df, benchmark_df.limit(0)), "n_words", "n_hit"
    ) == [(0, 0), (90_014, 0)]
