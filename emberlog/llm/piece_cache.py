"""A bounded cache from pre-tokens to packed token ids, backed by flat arrays.

Each Python worker has its own cache outside the executor heap. A dictionary of `bytes` would use
several times the memory, mostly for object headers.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberlog.llm.words import hash_spans, mix64, lengths_to_offsets

_MAX_PIECE_BYTES = 32
_MAX_IDS_BYTES = 4 * _MAX_PIECE_BYTES
_SLOTS_PER_ENTRY = 3


def flatten_strings(strings: pa.LargeBinaryArray) -> tuple[bytes, np.ndarray]:
    """Concatenate byte strings and return the data and offsets. The array must not contain nulls."""
    list_array = pa.LargeListArray.from_arrays([0, len(strings)], strings)
    return pc.binary_join(list_array, pa.scalar(b"", strings.type))[
        0
    ].as_py(), lengths_to_offsets(_byte_lengths(strings))


def _byte_lengths(strings: pa.LargeBinaryArray) -> np.ndarray:
    return pc.binary_length(strings).to_numpy()


class _StringBuffer:
    """A preallocated buffer for `capacity` byte strings. Only the written part uses physical memory."""

    def __init__(self, capacity: int, max_length: int):
        self._bounds = np.zeros(capacity + 1, np.int32)
        self._data = np.zeros(capacity * max_length, np.uint8)

    def write(self, start_index: int, strings: pa.LargeBinaryArray) -> None:
        data, offsets = flatten_strings(strings)
        offsets += self._bounds[start_index]
        self._bounds[start_index : start_index + len(offsets)] = offsets
        self._data[offsets[0] : offsets[-1]] = np.frombuffer(data, np.uint8)

    def take(self, indices: pa.Array) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        count = (pc.max(indices).as_py() or 0) + 1
        return (
            pa.Array.from_buffers(pa.binary(), count, buffers)
            .take(indices)
            .cast(pa.large_binary())
        )


class PieceCache:
    """Caches up to `capacity` short pieces. Keys are compared in full, so hash collisions never cause false hits."""

    def __init__(self, capacity: int):
        self._capacity, self._count = capacity, 0
        self._slots = np.full(_SLOTS_PER_ENTRY * capacity, -1, np.int32)
        self._pieces = _StringBuffer(capacity, _MAX_PIECE_BYTES)
        self._ids = _StringBuffer(capacity, _MAX_IDS_BYTES)

    def __len__(self) -> int:
        return self._count

    def get(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the packed token ids of each piece, or null on a cache miss."""
        matches = []
        for indices in self._slots[self._slots_of(pieces)]:
            entries = pa.array(indices, mask=indices < 0)
            matches.append(
                pc.if_else(pc.equal(self._pieces.take(entries), pieces), entries, None)
            )
        return self._ids.take(pc.coalesce(*matches))

    def put(self, pieces: pa.LargeBinaryArray, ids: pa.LargeBinaryArray) -> None:
        """Insert new pieces. A full cache evicts its newest entries, since frequent pieces tend to appear early."""
        if self._count == self._capacity:
            self._count -= self._capacity // 4
            self._slots[self._slots >= self._count] = -1
        primary_slots, secondary_slots = self._slots_of(pieces)
        slots = np.where(self._slots[primary_slots] < 0, primary_slots, secondary_slots)
        fits = (
            (self._slots[slots] < 0)
            & (_byte_lengths(pieces) <= _MAX_PIECE_BYTES)
            & (_byte_lengths(ids) <= _MAX_IDS_BYTES)
        )
        _, first_per_slot = np.unique(slots[fits], return_index=True)
        insert_indices = np.flatnonzero(fits)[first_per_slot][
            : self._capacity - self._count
        ]
        self._pieces.write(self._count, pieces.take(insert_indices))
        self._ids.write(self._count, ids.take(insert_indices))
        self._slots[slots[insert_indices]] = self._count + np.arange(
            len(insert_indices)
        )
        self._count += len(insert_indices)

    def _slots_of(self, pieces: pa.LargeBinaryArray) -> np.ndarray:
        """Return the two candidate hash slots of each piece, with shape `(2, len(pieces))`."""
        data, offsets = flatten_strings(pieces)
        hashes = mix64(hash_spans(data, offsets[:-1], offsets[1:]))
        return hashes.view(np.uint32).reshape(-1, 2).T % len(self._slots)
