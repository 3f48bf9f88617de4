"""Test the pipeline on a corpus that exercises every stage, and each job on empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from emberlog.llm import queries
from tests.llm.corpora import (
    documents,
    frame,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.plain import split_on_whitespace
from tests.support.sessions import run_selected_cases
from tests.support.tables import collect_dicts, collect_tuples

EDGE_CASE_IDS = [row["doc_id"] for row in edge_case_documents()]
SCORE_COLUMNS = "doc_id bigint, held_out boolean, score double, predicted int"
TOKEN_COLUMNS = (
    "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, file string"
)
COLUMNS = {
    queries.license_findings: (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double"
    ),
    queries.quality_scores: SCORE_COLUMNS,
    queries.toxicity_scores: SCORE_COLUMNS,
    queries.personal_data_findings: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    ),
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, source string",
    queries.token_export: TOKEN_COLUMNS,
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.quality_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean, broken_rules string"
    ),
    queries.benchmark_contamination: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    ),
    queries.near_duplicate_classes: "doc_id bigint, class_id bigint, class_size bigint",
    corpus_pipeline.run: TOKEN_COLUMNS,
}


@pytest.fixture(scope="module")
def on_empty_tables(request, session, tmp_path_factory):
    data_dir = write_corpus(tmp_path_factory.mktemp("empty"))

    def run_job(job):
        result_df = job(session.newSession(), data_dir)
        return ", ".join(map(" ".join, result_df.dtypes)), collect_dicts(result_df)

    with run_selected_cases(request, run_job) as futures:
        yield futures


@pytest.mark.parametrize("job", COLUMNS)
def test_empty_input_returns_expected_schema_and_no_rows(request, on_empty_tables, job):
    assert on_empty_tables[request.node.name].result() == (COLUMNS[job], [])


@pytest.fixture(scope="module")
def on_odd_rows(request, session, tmp_path_factory):
    data_dir = write_corpus(
        tmp_path_factory.mktemp("odd"), benchmark=[{"item_id": 1, "text": "one"}]
    )

    def run_stage(stage, ids):
        docs_df = with_conflicting_columns(
            frame(session, edge_case_documents()),
            "n_words",
            "fingerprint",
            "size",
            "part",
        )
        return [
            row["doc_id"] for row in collect_dicts(stage(session, docs_df, data_dir))
        ]

    with run_selected_cases(request, run_stage) as futures:
        yield futures


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.filter_by_rules, [9007, None, 9100, 9100, -9101, -9101]),
        (
            corpus_pipeline.drop_near_duplicates,
            [9000, *range(9002, 9008), None, 9100, -9101, -9101],
        ),
        (
            corpus_pipeline.drop_contaminated,
            [doc_id for doc_id in EDGE_CASE_IDS if doc_id != 9004],
        ),
        (corpus_pipeline.mix_to_weights, EDGE_CASE_IDS),
        (corpus_pipeline.write_tokens, EDGE_CASE_IDS),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    request, on_odd_rows, stage, ids
):
    allowed_ids = 2 * ids if stage is corpus_pipeline.mix_to_weights else ids
    assert (
        Counter(ids)
        <= Counter(on_odd_rows[request.node.name].result())
        <= Counter(allowed_ids)
    )


def test_pipeline_applies_every_stage_and_rerun_skips_completed_stages(
    session, tmp_path, monkeypatch
):
    item_text = generate_text("item", 20)
    clean_texts = [generate_text(seed, 100) for seed in range(60)]
    rows = [
        *documents(clean_texts[:30], 0, source="a"),
        *documents(clean_texts[30:], 30, source="b"),
        *documents(["spam " * 50, generate_text("junk", 50).replace(" ", "### ")], 100),
        *documents([clean_texts[0], f"{clean_texts[1]} and more"], 200),
        *documents([f"{generate_text('leak', 100)} {item_text}"], 300),
        *edge_case_documents(),
    ]
    data_dir = write_corpus(tmp_path, benchmark=[{"item_id": 1, "text": item_text}])
    work_dir = f"{tmp_path}/work"
    docs_df = with_conflicting_columns(
        frame(session, rows), "kept", "class_id", "contaminated", "epoch", "start"
    )
    docs_df.write.mode("append").parquet(f"{data_dir}/documents.parquet")
    token_offsets = collect_tuples(
        corpus_pipeline.run(session, data_dir, work_dir), "start", "doc_id"
    )

    *stage_outputs, _ = (
        collect_dicts(session.read.parquet(f"{work_dir}/{name}"))
        for name, _ in corpus_pipeline.STAGES
    )
    assert {tuple(output[0]) for output in stage_outputs} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }
    filtered, deduplicated, decontaminated, mixed = (
        Counter(row["doc_id"] for row in output) for output in stage_outputs
    )
    assert decontaminated == Counter([*range(60), 9007, None, 9100, -9101, -9101])
    assert deduplicated == decontaminated + Counter([300])
    assert filtered == deduplicated + Counter([200, 201, 9100])
    words_before_mix, words_after_mix = (
        sum(len(split_on_whitespace(row["text"])) for row in output)
        for output in stage_outputs[2:]
    )
    assert words_after_mix == pytest.approx(1.5 * words_before_mix, abs=3)
    assert Counter(doc_id for _, doc_id in token_offsets) == mixed

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        collect_tuples(
            corpus_pipeline.run(session, data_dir, work_dir), "start", "doc_id"
        )
        == token_offsets
    )
