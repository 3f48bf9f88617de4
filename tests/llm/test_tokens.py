"""Tests for token counts and token files, using full-text tokenizer output as the reference."""

import io
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from emberlog.llm import pretokens
from emberlog.llm.pretokens import PieceEncoder, broadcast_encoder, get_tokenizer_path
from emberlog.llm.queries import token_counts, token_export
from emberlog.llm.seekable import CorruptFile, SeekableReader, SeekableWriter
from emberlog.llm.token_counts import _find_frequent_pieces, count_tokens
from emberlog.llm.token_files import read_token_files, write_token_files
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

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *"aZ1 \n\t.,!'é́ \u0085 　\x00\x1cΣ😀",
    "  ",
    "'s",
    "<|endoftext|>",
    "<|",
    "it",
]
TOKENIZER_EDGE_CASES = [
    "a<|endoftext|>b <|startoftext|> c  \n\n d. ",
    "it's   isn't  x",
    " abcdefghijklmn" * 3 + "o",
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name):
    return PieceEncoder(tokenizer(name).to_str())


def reference_token_ids(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join)
        | st.text(),
        max_size=4,
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_piece_encoding_matches_full_text_encoding(name, texts):
    encoded = encoder(name).encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [
        reference_token_ids(name, text) for text in texts
    ]


def test_text_is_split_only_for_compatible_tokenizers():
    for name in (BYTE_LEVEL, WORD_LEVEL):
        assert encoder(name).cut([b"one, two"]).spelled().to_pylist() == [
            b"one",
            b",",
            b" two",
        ]
    prefix_space_config = (
        tokenizer(BYTE_LEVEL)
        .to_str()
        .replace('"add_prefix_space":false', '"add_prefix_space":true')
    )
    assert PieceEncoder(prefix_space_config).cut(
        [b"one, two"]
    ).spelled().to_pylist() == [b"one, two"]


def test_full_cache_stays_bounded_and_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(pretokens, "_CACHE_ENTRIES", 1200)
    small_cache_encoder = PieceEncoder(tokenizer(WORD_LEVEL).to_str())
    for text in (generate_text(1, 5000), generate_text(2, 5000)):
        assert small_cache_encoder.encode([text.encode()])[
            0
        ].tolist() == reference_token_ids(WORD_LEVEL, text)
    assert len(small_cache_encoder._cache) <= 1200


def test_token_counts_match_reference_tokenizer(session, small_dir, tmp_path):
    texts = [*TOKENIZER_EDGE_CASES, " a" * 1024, " a" * 1025]
    rows = (
        read_rows(small_dir, "documents")
        + documents(texts, 1000)
        + edge_case_documents()
    )
    counts_df = token_counts(session, write_corpus(tmp_path, documents=rows))
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len((row["text"] or "").encode()),
            "n_tokens": n,
            "over_limit": n > 1024,
        }
        for row in rows
        for n in [len(reference_token_ids(BYTE_LEVEL, row["text"]))]
    ]
    assert_same_rows(collect_dicts(counts_df), expected)


def test_frequent_pretokens_are_selected_regardless_of_position(session):
    texts = [generate_text(seed, 100) + " everywhere" * 9 for seed in range(30)] + [
        " at-the-end" * 500
    ]
    frequent_pieces = _find_frequent_pieces(
        frame(session, documents(texts)),
        broadcast_encoder(session, get_tokenizer_path(BYTE_LEVEL)),
        256,
    )
    assert {b" everywhere", b" at-the-end"} <= set(
        frequent_pieces.spell(np.flatnonzero(frequent_pieces.tails)).to_pylist()
    )


def test_count_tokens_works_with_small_lookup_table_and_no_shuffle(session, capsys):
    docs_df = with_conflicting_columns(
        frame(session, documents(TOKENIZER_EDGE_CASES)), "n_tokens"
    )
    counts_df = count_tokens(docs_df, get_tokenizer_path(WORD_LEVEL), table_bits=2)
    assert collect_tuples(counts_df, "doc_id", "n_tokens") == [
        *enumerate(
            len(reference_token_ids(WORD_LEVEL, t)) for t in TOKENIZER_EDGE_CASES
        )
    ]
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_token_export_round_trips_in_doc_id_order(spread, small_dir, tmp_path):
    rows = (
        read_rows(small_dir, "documents")
        + documents(TOKENIZER_EDGE_CASES, 1000)
        + edge_case_documents()
    )
    exported = collect_dicts(
        token_export(spread, write_corpus(tmp_path, documents=rows[::-1])).orderBy(
            "start"
        )
    )
    expected = [
        (row["doc_id"], [*reference_token_ids(WORD_LEVEL, row["text"]), 1])
        for row in rows
    ]
    assert Counter(
        (row["doc_id"], row["n_tokens"], row["ids_crc32"]) for row in exported
    ) == Counter(
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))) for doc_id, ids in expected
    )
    doc_ids = [row["doc_id"] for row in exported]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row["start"] for row in exported] == [
        0,
        *np.cumsum([row["n_tokens"] for row in exported])[:-1],
    ]
    assert len({row["file"] for row in exported}) == 3


def test_reader_reads_only_requested_documents(session, tmp_path):
    output_dir = f"{tmp_path}/token files"
    texts = [generate_text(seed, 50) for seed in range(12)]
    docs_df = with_conflicting_columns(
        frame(session, documents(texts)), "part", "start", "ids"
    )
    manifest = collect_dicts(
        write_token_files(
            docs_df,
            output_dir,
            get_tokenizer_path(BYTE_LEVEL),
            70_000,
            shard_tokens=500,
        )
    )
    assert len(manifest) > 2 and {shard["id_type"] for shard in manifest} == {"<u4"}
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, get_tokenizer_path(BYTE_LEVEL), 0)

    # Corrupt the first document, and add an orphaned file to simulate a failed task.
    first_shard = Path(
        output_dir, "shards", min(manifest, key=lambda shard: shard["start"])["file"]
    )
    first_shard.write_bytes(
        first_shard.read_bytes()[:40] + b"????" + first_shard.read_bytes()[44:]
    )
    Path(output_dir, "shards", "000000-0000-lost.zst").write_bytes(b"half a file")
    actual = collect_tuples(
        read_token_files(session, output_dir, [1, 11, 99]), "doc_id", "ids"
    )
    assert actual == [
        (doc_id, [*reference_token_ids(BYTE_LEVEL, texts[doc_id]), 70_000])
        for doc_id in (1, 11)
    ]
    with pytest.raises(Exception, match="CorruptFile"):
        read_token_files(session, output_dir).collect()


def test_seekable_file_is_valid_zstandard_and_corruption_is_detected():
    stream = io.BytesIO()
    payloads = [b"first", b"", b"third" * 99]
    writer = SeekableWriter(stream, 3)
    for payload in payloads:
        writer.add(payload)
    writer.finish(b"note")
    data = stream.getvalue()
    assert zstandard.ZstdDecompressor().stream_reader(
        data, read_across_frames=True
    ).read() == b"".join(payloads)

    reader = SeekableReader(io.BytesIO(data.replace(b"first", b"fir5t")))
    assert (reader.frame(2), reader.frame(1), reader.note()) == (
        payloads[2],
        b"",
        b"note",
    )
    with pytest.raises(CorruptFile, match="checksum"):
        reader.frame(0)
    for truncated in (data[:-1], data[:3]):
        with pytest.raises(CorruptFile):
            SeekableReader(io.BytesIO(truncated))
