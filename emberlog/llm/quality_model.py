"""A byte-level quality classifier that is language-agnostic and needs no tokenizer.

Each text is split into overlapping chunks, which go through a 1D convolution and max pooling. A hidden
layer turns the pooled activations into chunk features, whose mean over the text gives one logit.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from emberlog.llm.batches import with_text_columns
from emberlog.llm.labelled import sigmoid, smoothed_log_odds, sample_training_data
from emberlog.llm.words import expand_counts, lengths_to_offsets

CHUNK_BYTES = 128
_OVERLAP_BYTES = 8
_FILTER_BYTES = 4
_FILTERS = 32
_HIDDEN_UNITS = 32
# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"

_CHUNKS_PER_BLOCK = 1024
_SAMPLED_CHUNKS = 8
_STEP_DOCUMENTS = 48
_STEP_CHUNKS = 4
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.05


def split_into_chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per chunk, and the chunk count of each text.

    The last chunk is aligned to the end of its text, so only texts shorter than a chunk are padded.
    """
    padded = [text.ljust(CHUNK_BYTES, _PADDING) for text in texts]
    sizes = np.array([len(text) for text in padded])
    stride = CHUNK_BYTES - _OVERLAP_BYTES
    counts = 1 + (sizes - CHUNK_BYTES + stride - 1) // stride
    doc_idx, chunk_idx = expand_counts(counts)
    starts = lengths_to_offsets(sizes)[doc_idx] + np.minimum(
        chunk_idx * stride, sizes[doc_idx] - CHUNK_BYTES
    )
    return (
        sliding_window_view(np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES)[
            starts
        ],
        counts,
    )


@dataclass(frozen=True)
class ByteConvNet:
    """The network's weights. `filters[i, b]` is the contribution of byte b at offset i to each filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        """All parameter arrays, in the same order as `gradients`."""
        return [
            self.filters,
            self.hidden,
            self.hidden_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each UTF-8 text, using all of its bytes.

        An empty text is scored as one chunk of padding.
        """
        chunks, counts = split_into_chunks(texts)
        blocks = np.split(
            chunks, range(_CHUNKS_PER_BLOCK, len(chunks), _CHUNKS_PER_BLOCK)
        )
        # Double precision and rounding keep a score independent of the text's position in its block.
        logits = np.concatenate(
            [
                self._features(self._pool(block).astype(float)) @ self.output
                for block in blocks
            ]
        )
        return sigmoid(
            np.add.reduceat(logits, lengths_to_offsets(counts)[:-1]) / counts
            + self.output_bias
        ).round(9)

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean log loss, given the same number of `chunks` per document."""
        num_docs, chunks_per_doc, _ = chunks.shape
        flat_chunks = chunks.reshape(-1, CHUNK_BYTES)
        windows = sliding_window_view(flat_chunks, _FILTER_BYTES, axis=1)
        activations = sum(
            self.filters[offset].take(windows[..., offset], axis=0)
            for offset in range(_FILTER_BYTES)
        )
        max_positions = activations.argmax(axis=1)
        pooled = np.take_along_axis(activations, max_positions[:, None], axis=1)[:, 0]
        features = self._features(pooled)
        logits = (features @ self.output).reshape(num_docs, chunks_per_doc).mean(
            axis=1
        ) + self.output_bias

        d_logits = np.repeat(
            (sigmoid(logits) - labels) / len(flat_chunks), chunks_per_doc
        )
        d_hidden = np.outer(d_logits, self.output) * (features > 0)
        d_filters = np.zeros_like(self.filters)
        max_windows = windows[np.arange(len(flat_chunks))[:, None], max_positions]
        for offset in range(_FILTER_BYTES):
            np.add.at(
                d_filters[offset],
                (max_windows[..., offset], np.arange(_FILTERS)),
                d_hidden @ self.hidden.T,
            )
        return [
            d_filters,
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ features,
            d_logits.sum(),
        ]

    @cached_property
    def _pair_responses(self) -> np.ndarray:
        """Precomputed activations for every byte pair, for the first and second half of each filter."""
        return (self.filters[::2, :, None] + self.filters[1::2, None, :]).reshape(
            2, 256 * 256, _FILTERS
        )

    def _pool(self, chunks: np.ndarray) -> np.ndarray:
        columns = chunks.T.astype(np.intp, order="C")
        byte_pairs = columns[:-1] << 8 | columns[1:]
        first_half, second_half = self._pair_responses
        pooled = np.full((len(chunks), _FILTERS), -np.inf, self.filters.dtype)
        for position in range(CHUNK_BYTES - _FILTER_BYTES + 1):
            activations = first_half.take(byte_pairs[position], axis=0)
            activations += second_half.take(byte_pairs[position + 2], axis=0)
            np.maximum(pooled, activations, out=pooled)
        return pooled

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_documents: int = 10_000,
    steps: int = 400,
    seed: int = 0,
) -> ByteConvNet:
    """Train a network on the documents labelled 0 or 1 in the `label` column of `labels`.

    Apply the model with `with_scores`.

    Training samples at most `max_documents` documents, each as eight evenly spaced chunks from its
    first byte to its last (1 KB per document). See `sample_training_data` for how null and duplicate
    labels are handled. Unless both classes are present, training is skipped and every text gets the
    smoothed positive rate, which is 0.5 if there are no labels.
    """

    def sample_chunks(texts: list[bytes]) -> dict:
        chunks, counts = split_into_chunks(texts)
        chunk_idx = (
            np.linspace(0, counts - 1, _SAMPLED_CHUNKS).round().astype(int)
            + lengths_to_offsets(counts)[:-1]
        )
        return {"chunks": [chunks[indices].tobytes() for indices in chunk_idx.T]}

    sample = with_text_columns(
        sample_training_data(docs, labels, label, max_documents),
        sample_chunks,
        "chunks binary",
    )
    table = (
        sample.select("chunks", "label")
        .toArrow()
        .sort_by([("chunks", "ascending"), ("label", "ascending")])
    )
    chunks = np.frombuffer(b"".join(table["chunks"].to_pylist()), np.uint8)
    return train_network(
        chunks.reshape(-1, _SAMPLED_CHUNKS, CHUNK_BYTES),
        table["label"].to_numpy(),
        steps,
        seed,
    )


def train_network(
    chunks: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteConvNet:
    """Fit all layers with AdamW. `chunks` has shape (documents, chunks, bytes)."""
    rng = np.random.default_rng(seed)
    hidden = rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN_UNITS))
    network = ByteConvNet(
        # The negative mean puts the max-pooled activation of a chunk of varied text near zero.
        rng.normal(-0.3, 0.25, (_FILTER_BYTES, 256, _FILTERS)).astype(np.float32),
        hidden,
        np.full(_HIDDEN_UNITS, 0.1),
        np.zeros(_HIDDEN_UNITS),
        np.array(smoothed_log_odds(labels)),
    )
    if len(np.unique(labels)) < 2:
        return network

    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(weights) for weights in network.weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        doc_idx = rng.integers(len(labels), size=_STEP_DOCUMENTS)
        chunk_idx = rng.integers(chunks.shape[1], size=(_STEP_DOCUMENTS, _STEP_CHUNKS))
        grads = network.gradients(chunks[doc_idx[:, None], chunk_idx], labels[doc_idx])
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for weights, grad, exp_avg, exp_avg_sq in zip(
            network.weights, grads, exp_avgs, exp_avg_sqs, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network
