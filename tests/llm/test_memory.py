"""Check that per-task memory usage outside the JVM heap stays small regardless of input size."""

import sys

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, repeat

from emberlog.llm import batches, token_counts, token_files
from emberlog.llm.batches import slices, with_text_columns
from emberlog.llm.pretokens import broadcast_encoder, get_tokenizer_path
from tests.support.tables import collect_tuples

WORD_LEVEL_TOKENIZER = "word_bpe_49k.json"


@pytest.fixture
def long_texts(spark, monkeypatch):
    """Return 12 MB of text in a single partition and patch `slices` to fail on batches over 4 MB."""

    def checked_slices(batch, *max_bytes):
        if batch.nbytes > 4_000_000:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return slices(batch, *max_bytes)

    for module in (batches, token_counts, token_files):
        monkeypatch.setattr(module, "slices", checked_slices)
    ids_df = spark.newSession().range(120, numPartitions=1)
    return ids_df.select(
        col("id").alias("doc_id"), repeat(lit("word "), 20_000).alias("text")
    )


def test_with_text_columns_limits_batch_size(long_texts):
    sizes_df = with_text_columns(
        long_texts, lambda texts: {"size": list(map(len, texts))}, "size bigint"
    )
    assert collect_tuples(sizes_df, "doc_id", "size") == [
        (doc_id, 100_000) for doc_id in range(120)
    ]


def test_write_token_files_limits_batch_size(long_texts, tmp_path):
    long_texts.sparkSession.conf.set("spark.sql.shuffle.partitions", "1")
    manifest_df = token_files.write_token_files(
        long_texts, str(tmp_path), get_tokenizer_path(WORD_LEVEL_TOKENIZER), 1
    )
    assert collect_tuples(manifest_df, "n_documents", "n_tokens") == [
        (120, 120 * 20_001)
    ]


def test_count_tokens_limits_batch_size(long_texts):
    counts_df = token_counts.count_tokens(
        long_texts, get_tokenizer_path(WORD_LEVEL_TOKENIZER)
    )
    assert collect_tuples(counts_df, "doc_id", "n_tokens") == [
        (doc_id, 20_000) for doc_id in range(120)
    ]


def test_limit_batch_bytes_preserves_explicit_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "12345")
    batches.limit_batch_bytes(session)
    assert session.conf.get(config_key) == "12345"


def test_encoder_caches_pretokens_without_per_entry_python_objects(spark):
    encoder = broadcast_encoder(spark, get_tokenizer_path(WORD_LEVEL_TOKENIZER))()
    text = "".join(f" w{i}" for i in range(30_000)).encode()
    initial_blocks = sys.getallocatedblocks()
    token_ids = encoder.encode([text])[0]
    assert sys.getallocatedblocks() - initial_blocks < 3_000
    assert encoder._cache.get(encoder.cut([text]).spelled()).null_count < 600
    assert (
        encoder._cache.get(pa.array([b" w30000", b""], pa.large_binary())).null_count
        == 2
    )
    assert encoder.encode([text])[0].tolist() == token_ids.tolist()
