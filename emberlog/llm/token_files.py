"""Write a corpus as token IDs in seekable Zstandard shards, and read selected documents back.

The output directory contains `shards/` and the Parquet table `manifest`. Each document is one frame of
little-endian token IDs, and the shard metadata lists each frame's document ID. Every task attempt uses
unique file names, and only files from attempts that Spark commits are added to the manifest, so a lost
executor or a speculative task can at worst leave orphan files.
"""

import json
import uuid
import zlib
from collections.abc import Collection, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    from_json,
    lit,
    spark_partition_id,
    xxhash64,
)

from emberlog import storage
from emberlog.llm.batches import arrow_schema, limit_batch_bytes, slices, text_bytes
from emberlog.llm.prefix_sums import with_prefix_sums
from emberlog.llm.pretokens import broadcast_encoder
from emberlog.llm.seekable import SeekableReader, SeekableWriter
from emberlog.plans.lineage import materialize
from emberlog.plans.shipping import ship_library

_SHARD_SCHEMA = (
    "part int, number int, file string, id_type string, "
    "min_doc_id bigint, max_doc_id bigint, n_documents bigint, n_tokens bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, file string, ids array<int>"
_TOKENS_PER_BATCH = 1 << 20
_MAX_SHARD_DOCUMENTS = 1 << 18


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    shard_tokens: int = 1 << 27,
    compression_level: int = 1,
) -> DataFrame:
    """Encode texts with a `tokenizers` JSON file, write shards to a new `folder`, and return the manifest.

    `end_id` is appended to each document, and no other special tokens are added. Documents are sorted by
    `doc_id`, nulls first; documents with duplicate IDs are all written, ordered by text hash.
    A shard is closed once it reaches `shard_tokens` tokens, and a document is never split across
    shards. Token IDs are stored as uint16 if the vocabulary fits, otherwise as uint32.

    A null or empty text is encoded as just `end_id`. Empty input gives an empty manifest. Columns
    other than `doc_id` and `text` are ignored. Executors access `folder` through `pyarrow.fs`.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 1 << 31:
        raise ValueError("end_id must be a non-negative 32-bit integer")
    if storage.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    storage.make_folder(spark, f"{folder}/shards")
    shards_uri = _shard_folder_uri(spark, folder)
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    id_type = "<u2" if max(get_encoder().highest_id, end_id) < 1 << 16 else "<u4"
    end_id_bytes = np.array([end_id], id_type).tobytes()
    shard_schema = arrow_schema(_SHARD_SCHEMA)

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in chain.from_iterable(map(slices, batches)):
            partition_ids, doc_ids, texts = (
                batch[name].to_pylist() for name in ("part", "doc_id", "text")
            )
            yield from zip(
                partition_ids, doc_ids, get_encoder().encode(texts), strict=True
            )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(shards_uri)
        encoded_docs = encode_documents(batches)
        for shard_index, first_doc in enumerate(encoded_docs):
            file_name = f"{first_doc[0]:06}-{shard_index:04}-{uuid.uuid4().hex}.zst"
            doc_ids, n_tokens = [], 0
            with fs.open_output_stream(
                f"{path}/{file_name}", compression=None, buffer_size=1 << 20
            ) as stream:
                writer = SeekableWriter(stream, compression_level)
                for _, doc_id, token_ids in chain([first_doc], encoded_docs):
                    writer.add(token_ids.astype(id_type).tobytes() + end_id_bytes)
                    doc_ids.append(doc_id)
                    n_tokens += len(token_ids) + 1
                    if n_tokens >= shard_tokens or len(doc_ids) == _MAX_SHARD_DOCUMENTS:
                        break
                writer.finish(
                    json.dumps({"id_type": id_type, "doc_ids": doc_ids}).encode()
                )
            row = (
                first_doc[0],
                shard_index,
                file_name,
                id_type,
                doc_ids[0],
                doc_ids[-1],
                len(doc_ids),
                n_tokens,
            )
            yield pa.record_batch([[value] for value in row], shard_schema)

    # Salt with the input partition ID to avoid skew from identical rows; it is stable across retries.
    keys = ["doc_id", xxhash64("text"), "part"]
    salted = docs.select(
        col("doc_id").cast("bigint"), text_bytes(), spark_partition_id().alias("part")
    )
    ordered = (
        salted.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("part", spark_partition_id())
    )
    ship_library()
    limit_batch_bytes(spark)
    shards = materialize(ordered.mapInArrow(write_shards, _SHARD_SCHEMA))
    manifest = with_prefix_sums(shards, [], ["part", "number"], start=col("n_tokens"))
    storage.write_rows(manifest, f"{folder}/manifest")
    return _read_manifest(spark, folder)


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: Collection[int] | None = None,
    *,
    with_ids: bool = True,
) -> DataFrame:
    """Read all documents from the token files in `folder`, or decompress only those in `doc_ids`.

    Each row has `doc_id`, `start` (the global token offset), `n_tokens`, `ids_crc32` (computed over
    the token IDs as little-endian int32, regardless of storage type), `file` and, if `with_ids` is set,
    `ids`. The end-of-document token is included throughout. A frame checksum mismatch fails the read.
    """
    shards_uri = _shard_folder_uri(spark, folder)
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    schema = arrow_schema(_DOCUMENT_SCHEMA)

    def read_shard(
        reader: SeekableReader, file_uri: str, shard_offset: int
    ) -> Iterator[pa.RecordBatch]:
        metadata = json.loads(reader.note())
        id_type = np.dtype(metadata["id_type"])
        offsets = (shard_offset + reader.content_offsets() // id_type.itemsize).tolist()
        rows, buffered_tokens = [], 0
        for index, doc_id in enumerate(metadata["doc_ids"]):
            if requested_ids is None or doc_id in requested_ids:
                ids = np.frombuffer(reader.frame(index), id_type).astype("<i4")
                rows.append(
                    (
                        doc_id,
                        offsets[index],
                        len(ids),
                        zlib.crc32(ids),
                        file_uri,
                        ids if with_ids else None,
                    )
                )
                buffered_tokens += len(ids)
            if rows and (
                buffered_tokens >= _TOKENS_PER_BATCH
                or index == len(metadata["doc_ids"]) - 1
            ):
                yield pa.record_batch(list(zip(*rows, strict=True)), schema)
                rows, buffered_tokens = [], 0

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(shards_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{shard['file']}") as stream:
                yield from read_shard(
                    SeekableReader(stream),
                    f"{shards_uri}/{shard['file']}",
                    shard["start"],
                )

    shards = _read_manifest(spark, folder)
    if requested_ids is not None:
        requested_ids_col = from_json(
            lit(json.dumps(sorted(requested_ids))), "array<bigint>"
        )
        shards = shards.filter(
            exists(
                requested_ids_col,
                lambda x: x.between(coalesce("min_doc_id", x), col("max_doc_id")),
            )
        )
    # Manifest rows are tiny but each represents a whole file, so Spark must not coalesce their partitions.
    n_partitions = max(
        1, min(shards.count(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    ship_library()
    partitioned_shards = shards.select("file", "start").repartitionByRange(
        n_partitions, "start"
    )
    docs = partitioned_shards.mapInArrow(read_shards, _DOCUMENT_SCHEMA)
    return docs if with_ids else docs.drop("ids")


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def _shard_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the shard directory URI, replacing `s3a://` with `s3://` for PyArrow."""
    return storage.qualified_uri(spark, f"{folder}/shards").replace(
        "s3a://", "s3://", 1
    )
