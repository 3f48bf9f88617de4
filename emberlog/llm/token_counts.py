"""Count tokens per document on the map side using a two-tier cache.

The first tier is a broadcast hash table of token counts for frequent pre-tokens, probed one batch
of texts at a time. Misses fall back to the worker's cache and then to the tokenizer.

The table is populated by a Boyer-Moore-style majority vote per slot over all pre-tokens in the corpus.
Each task produces one fixed-size sketch, and sketches merge slot by slot, so no pre-token rows are shuffled.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberlog.llm.batches import (
    limit_batch_bytes,
    slices,
    text_bytes,
    with_text_columns,
)
from emberlog.llm.pretokens import (
    ENCODING_SLICE_BYTES,
    EncoderProvider,
    Pieces,
    broadcast_encoder,
)
from emberlog.llm.words import GOLDEN_RATIO, mix64, lengths_to_offsets, read_integers
from emberlog.plans.shipping import ship_library

# A key is two integers: the head holds a pre-token's first eight bytes, the tail its size and next seven bytes.
_KEY_BYTES = 15
_MERGE_FAN_IN = 16


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, table_bits: int = 17
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` columns for the full text, using a `tokenizers` JSON file.

    No special tokens are added; special-token strings in a text are counted as the tokenizer counts them.
    The broadcast table has 2^`table_bits` slots of 17 bytes. It stores full pre-tokens as keys, so there
    are no false hits, and neither the table size nor a tie for a slot affects the counts.

    Null and empty texts have zero bytes and tokens, duplicate rows are counted individually, and invalid
    UTF-8 is encoded as the replacement character. Existing columns with these two names are
    replaced and all others are preserved. Empty input gives empty output.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    sketch = _find_frequent_pieces(docs, get_encoder, 1 << table_bits)
    occupied_slots = np.flatnonzero(sketch.tails)
    table_lengths = np.zeros(1 << table_bits, np.uint8)
    table_lengths[occupied_slots] = get_encoder().lengths(sketch.spell(occupied_slots))
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        (sketch.heads, sketch.tails, table_lengths)
    )

    def count_batch(texts: list[bytes]) -> dict:
        cached_heads, cached_tails, cached_lengths = broadcast_table.value
        pieces = get_encoder().cut(texts)
        heads, tails, slots = _compute_keys_and_slots(pieces, len(cached_lengths))
        misses = np.flatnonzero(
            (cached_heads[slots] != heads) | (cached_tails[slots] != tails)
        )
        lengths = cached_lengths[slots].astype(np.int64)
        lengths[misses] = get_encoder().lengths(pieces.spelled().take(misses))
        return {
            "n_bytes": list(map(len, texts)),
            "n_tokens": np.diff(lengths_to_offsets(lengths)[pieces.first_pieces]),
        }

    return with_text_columns(
        docs,
        count_batch,
        "n_bytes bigint, n_tokens bigint",
        slice_bytes=ENCODING_SLICE_BYTES,
    )


def _compute_keys_and_slots(
    pieces: Pieces, n_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pre-token's key and slot. Oversized pre-tokens get a sentinel size that matches no stored key."""
    starts = pieces.bounds[:-1]
    sizes = np.diff(pieces.bounds).clip(max=_KEY_BYTES + 1)
    heads = read_integers(pieces.data, starts, sizes)
    tails = read_integers(pieces.data, starts + 8, sizes - 8) << 8 | sizes.view(
        np.uint64
    )
    return (
        heads.view(np.int64),
        tails.view(np.int64),
        _hash_keys(heads, tails) & (n_slots - 1),
    )


def _hash_keys(heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
    return mix64(heads.view(np.uint64) + tails.view(np.uint64) * GOLDEN_RATIO).view(
        np.int64
    )


class _Ballot:
    """Majority-vote sketch with one candidate pre-token key and net count per slot. Empty slots are zero."""

    def __init__(self, n_slots: int):
        self.state = np.zeros((3, n_slots), np.int64)
        self.heads, self.tails, self.leads = self.state

    def add(self, pieces: Pieces) -> None:
        """Add a batch of pre-tokens. A slot whose count goes negative takes its most frequent non-matching key."""
        heads, tails, slots = _compute_keys_and_slots(pieces, len(self.leads))
        is_hit = (self.heads[slots] == heads) & (self.tails[slots] == tails)
        misses = np.flatnonzero(~is_hit & ((tails & 0xFF) <= _KEY_BYTES))
        np.add.at(self.leads, slots[is_hit], 1)
        np.add.at(self.leads, slots[misses], -1)

        eligible = misses[self.leads[slots[misses]] < 0]
        _, first_indices, counts = np.unique(
            _hash_keys(heads[eligible], tails[eligible]),
            return_index=True,
            return_counts=True,
        )
        ranking = np.argsort(-counts)
        replaced_slots, top_ranks = np.unique(
            slots[eligible[first_indices[ranking]]], return_index=True
        )
        replacements = eligible[first_indices[ranking[top_ranks]]]
        self.state[:, replaced_slots] = (
            heads[replacements],
            tails[replacements],
            counts[ranking[top_ranks]],
        )

    def merge(self, sketches: Iterable[bytes]) -> "_Ballot":
        for packed in sketches:
            other = np.frombuffer(packed, np.int64).reshape(self.state.shape)
            self.leads += np.where(
                (self.state[:2] == other[:2]).all(axis=0), other[2], -other[2]
            )
            np.copyto(self.state[:2], other[:2], where=self.leads < 0)
            np.abs(self.leads, out=self.leads)
        return self

    def as_row(self) -> pa.RecordBatch:
        """Serialise the sketch as one row, zeroing slots with a net count of at most 1 to improve compression."""
        return pa.record_batch({"ballot": [(self.state * (self.leads > 1)).tobytes()]})

    def spell(self, slots: np.ndarray) -> pa.Array:
        keys = (
            key.tobytes() for key in self.state[:2, slots].T.astype("<i8", order="C")
        )
        return pa.array(
            [(key[:8] + key[9:])[: key[8]] for key in keys], pa.large_binary()
        )


def _find_frequent_pieces(
    docs: DataFrame, get_encoder: EncoderProvider, n_slots: int
) -> _Ballot:
    """Build a sketch per partition, tree-reduce the sketches, and merge the remaining few on the driver."""

    def build_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = _Ballot(n_slots)
        for batch in chain.from_iterable(map(slices, batches)):
            sketch.add(get_encoder().cut(batch["text"].to_pylist()))
        yield sketch.as_row()

    def merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _Ballot(n_slots).merge(
            packed.as_py() for batch in batches for packed in batch["ballot"]
        ).as_row()

    ship_library()
    limit_batch_bytes(docs.sparkSession)
    sketches = docs.select(text_bytes()).mapInArrow(build_sketch, "ballot binary")
    n_partitions = max(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MERGE_FAN_IN
    )
    while n_partitions := n_partitions // _MERGE_FAN_IN:
        sketches = sketches.repartition(n_partitions).mapInArrow(
            merge_sketches, sketches.schema
        )
    return _Ballot(n_slots).merge(row.ballot for row in sketches.collect())
