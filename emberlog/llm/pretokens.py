"""Encode texts by pre-token, so that each distinct pre-token is tokenized only once.

A tokenizer never merges across its pre-tokenizer's boundaries. This module splits texts at a subset of
those boundaries: before whitespace and between a letter and a punctuation mark. The pieces go through
the full tokenizer pipeline, so the token ids match those of the unsplit text.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from emberlog.llm.piece_cache import PieceCache, flatten_strings
from emberlog.llm.words import WHITE_SPACE, lengths_to_offsets

# Larger slices contain more duplicate pre-tokens, which saves cache lookups.
ENCODING_SLICE_BYTES = 2 * 1024 * 1024
_CACHE_ENTRIES = 600_000
_PIECES_PER_CALL = 256
_PUNCTUATION = b".,;:!?)#$%&*"
# Covers every kind of split point. If splitting changes its token ids, the tokenizer gets unsplit texts.
_PROBE_TEXT = "One two,  three.\n\nFour:\tit's 12 345!? (x)\u00a0 \u00e9t\u00e9. \u0301a;\n b#c$d%e&f*g \n"


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Pieces:
    """Texts split into pre-tokens: piece i is `data[bounds[i]:bounds[i + 1]]`.

    `first_pieces` holds the index of each text's first piece, followed by the total piece count.
    """

    data: bytes
    bounds: np.ndarray
    first_pieces: np.ndarray

    def spelled(self) -> pa.Array:
        """Return the pieces as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)


class PieceEncoder:
    """A tokenizer with a bounded pre-token cache. It does not add special tokens, pad or truncate."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = PieceCache(_CACHE_ENTRIES)

        added_tokens = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ).encode()
        self._is_space = bytes(code in WHITE_SPACE for code in range(256))
        self._is_letter = bytes(bytes([code]).isalpha() for code in range(256))
        self._is_mark = bytes(
            code in _PUNCTUATION and code not in added_tokens for code in range(256)
        )
        multibyte_spaces = [
            chr(code).encode() for code in range(128, 0x3001) if chr(code).isspace()
        ]
        self._ends_wide_space = np.zeros((256, 256), bool)
        for space in multibyte_spaces:
            self._ends_wide_space[space[-2], space[-1]] = True

        self._may_cut = not set(added_tokens) & set(WHITE_SPACE)
        probe = f"{_PROBE_TEXT}a {added_tokens.decode()} b."
        if (
            self.encode([probe.encode()])[0].tolist()
            != self._tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            self._may_cut = False

    @property
    def highest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def cut(self, texts: list[bytes]) -> Pieces:
        """Split UTF-8 texts into pieces that can be encoded independently."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            tables = (self._is_space, self._is_letter, self._is_mark)
            is_space, is_letter, is_punctuation = (
                np.frombuffer(data.translate(table), bool) for table in tables
            )
            is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
                is_punctuation[1:] & is_letter[:-1]
            )
            codes = np.frombuffer(data, np.uint8)
            multibyte_pos = np.flatnonzero(is_boundary[2:] & (codes[1:] >= 128))
            is_boundary[multibyte_pos + 2] = ~self._ends_wide_space[
                codes[multibyte_pos], codes[multibyte_pos + 1]
            ]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return Pieces(data, offsets, np.searchsorted(offsets, text_offsets))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        pieces = self.cut(texts)
        distinct_encodings, indices = self._encode_distinct(pieces.spelled())
        encoded = distinct_encodings.take(indices)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[pieces.first_pieces]
        return [ids[start:end] for start, end in pairwise(offsets)]

    def lengths(self, pieces: pa.Array) -> np.ndarray:
        """Return the token count of each piece."""
        distinct_encodings, indices = self._encode_distinct(pieces)
        return distinct_encodings.value_lengths().take(indices).to_numpy()

    def _encode_distinct(self, pieces: pa.Array) -> tuple[pa.LargeListArray, pa.Array]:
        """Return the token ids of the distinct pieces, and each input piece's index into them."""
        dict_array = pieces.dictionary_encode()
        cached_ids = self._cache.get(dict_array.dictionary)
        misses = dict_array.dictionary.filter(cached_ids.is_null())
        batches = (
            misses[start : start + _PIECES_PER_CALL]
            for start in range(0, len(misses), _PIECES_PER_CALL)
        )
        tokenized = [
            ids
            for batch in batches
            for ids in self._tokenize(batch.to_numpy(zero_copy_only=False).tolist())
        ]
        new_ids = pa.array(tokenized, cached_ids.type)
        self._cache.put(misses, new_ids)
        packed, offsets = flatten_strings(
            pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)
        )
        return (
            pa.LargeListArray.from_arrays(
                offsets // 4, np.frombuffer(packed, np.uint32)
            ),
            dict_array.indices,
        )

    def _tokenize(self, raw_pieces: list[bytes]) -> list[bytes]:
        pieces = [raw_piece.decode(errors="replace") for raw_piece in raw_pieces]
        encoding = self._tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        packed = np.array(encoding.ids, np.uint32).tobytes()
        offsets = 4 * np.searchsorted(encoding.word_ids, np.arange(len(pieces) + 1))
        return [packed[start:end] for start, end in pairwise(offsets.tolist())]


EncoderProvider = Callable[[], PieceEncoder]


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> EncoderProvider:
    """Broadcast a `tokenizers` JSON file and return a function that lazily creates one encoder per process.

    A Python worker keeps broadcast values between tasks, so the encoder is stored alongside the
    definition and its cache stays warm. A replacement worker simply starts with a cold cache.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> PieceEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = PieceEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder
