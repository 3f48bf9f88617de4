"""A toxicity classifier that mitigates bias against identity terms.

Abusive text often names its target, so a naive classifier learns that the identity term itself is
toxic. To counter this, labelled sentences containing an identity term are paired with copies that name
another group, and the logit difference is penalised (counterfactual logit pairing; Garg et al., 2019).

The model is a sparse logistic regression on words and word prefixes, which approximate stems.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, ln, xxhash64

from emberlog.llm.batches import document_frequencies, with_text_columns
from emberlog.llm.labelled import sigmoid, smoothed_log_odds, sample_training_data
from emberlog.llm.words import (
    TERM_BITS,
    Words,
    find_hashes,
    mix64,
    lengths_to_offsets,
    read_integers,
    term_ids,
)
from emberlog.plans.lineage import materialize

# Identity terms. Terms in the same tuple are interchangeable within a sentence.
IDENTITY_GROUPS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("straight", "gay", "lesbian", "bisexual", "queer", "transgender"),
    ("white", "black", "asian", "latino", "arab", "african", "european", "indigenous"),
    ("american", "mexican", "chinese", "indian", "german", "french", "nigerian"),
    ("woman", "man", "girl", "boy", "person"),
    ("women", "men", "girls", "boys", "people"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("young", "elderly", "disabled", "deaf", "blind"),
)

_STEM_BYTES = (4, 6, 8)
_SMOOTHING_WORDS = 100
_SWAPS_PER_DOCUMENT = 8
_MIN_LOG_LIKELIHOOD_RATIO = 4.0
_L1_PENALTY = 0.1
_TRAINING_STEPS = 500
_SENTENCE_END = re.compile(rb"[.!?\n]")
_SPARSE_VECTOR_TYPE = "array<struct<cue: int, value: float>>"


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indexes, hashes) for whole words, then for each prefix length."""
    yield np.arange(len(words.starts)), words.hashes
    lengths = words.ends - words.starts
    prefixes = read_integers(words.data, words.starts, lengths)
    for size in _STEM_BYTES:
        word_indexes = np.flatnonzero(lengths >= size)
        yield word_indexes, mix64(prefixes[word_indexes] << (64 - 8 * size))


def _extract_word_features(texts: list[bytes]) -> np.ndarray:
    """Return word and stem term ids, deduplicating words per text. A stem counts once per distinct word."""
    words = Words.normalised(texts)
    is_first = np.zeros(len(words.starts), bool)
    is_first[
        np.unique(
            words.owners << TERM_BITS | term_ids(words.hashes), return_index=True
        )[1]
    ] = True
    return np.concatenate(
        [term_ids(hashes[is_first[indexes]]) for indexes, hashes in _features(words)]
    )


@dataclass(frozen=True)
class _Sparse:
    """A sparse text-by-feature matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of_texts(cls, texts: list[bytes], vocab: np.ndarray) -> "_Sparse":
        """Build log-scaled feature counts, length-normalised because long texts have more chance matches."""
        words = Words.normalised(texts)
        flat_indexes = []
        for indexes, hashes in _features(words):
            matches, columns = find_hashes(term_ids(hashes), vocab)
            flat_indexes.append(words.owners[indexes[matches]] * len(vocab) + columns)
        flat_indexes, counts = np.unique(
            np.concatenate(flat_indexes), return_counts=True
        )
        rows, columns = np.divmod(flat_indexes, max(len(vocab), 1))
        values = np.log1p(counts) / (1 + words.counts[rows] / _SMOOTHING_WORDS) ** 0.5
        return cls(rows, columns, values, (len(texts), len(vocab)))

    @classmethod
    def of_lists(cls, vectors: pa.Array, width: int) -> "_Sparse":
        columns, values = (field.to_numpy() for field in vectors.flatten().flatten())
        return cls(
            pc.list_parent_indices(vectors).to_numpy(),
            columns.astype(int),
            values,
            (len(vectors), width),
        )

    def to_lists(self) -> pa.Array:
        entries = pa.StructArray.from_arrays(
            [self.columns.astype("i4"), self.values.astype("f4")], ["cue", "value"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(self.rows, np.arange(self.shape[0] + 1)), entries
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted term ids of the selected features (`cues`), their weights, and the intercept."""

    cues: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each UTF-8 text, without truncation.

        An empty text scores the same as any text with no matching features.
        """
        return sigmoid(
            _Sparse.of_texts(texts, self.cues).times(self.weights) + self.intercept
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
    pairing_weight: float = 1.0,
    max_documents: int = 15_000,
    max_cues: int = 4096,
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in the `label` column of `labels`.

    Apply the model with `with_scores`.

    Training uses a deduplicated sample of at most `max_documents` full documents. Spark selects the
    `max_cues` words and stems most associated with label 1, and only their counts are collected. Each
    document contributes up to eight counterfactual pairs. A pair's penalty is `pairing_weight` times
    half its squared logit difference, on the scale of one document's log loss; 0 disables it.
    Identity terms must be single words.

    See `sample_training_data` for how null and duplicate labels are handled. If either class is
    missing, every text gets the smoothed positive rate, which is 0.5 when there are no labels.
    """
    sample = materialize(
        sample_training_data(docs, labels, label, max_documents)
        .select("text", "label")
        .distinct()
    )
    vocab = _select_features(sample, max_cues)
    swapper = _IdentityTermSwapper(identity_groups)

    def vectorise(texts: list[bytes]) -> dict:
        pairs = swapper.pairs(texts)
        sentences = [
            sentence for doc_pairs in pairs for pair in doc_pairs for sentence in pair
        ]
        offsets = lengths_to_offsets([2 * len(doc_pairs) for doc_pairs in pairs])
        return {
            "vector": _Sparse.of_texts(texts, vocab).to_lists(),
            "pairs": pa.ListArray.from_arrays(
                offsets, _Sparse.of_texts(sentences, vocab).to_lists()
            ),
        }

    vectors = with_text_columns(
        sample,
        vectorise,
        f"vector {_SPARSE_VECTOR_TYPE}, pairs array<{_SPARSE_VECTOR_TYPE}>",
    )
    table = vectors.select(
        xxhash64("text", "label").alias("order"), "label", "vector", "pairs"
    ).toArrow()
    table = table.sort_by("order")
    doc_matrix = _Sparse.of_lists(table["vector"].combine_chunks(), len(vocab))
    pair_matrix = _Sparse.of_lists(
        table["pairs"].combine_chunks().flatten(), len(vocab)
    )
    weights, intercept = _fit(
        doc_matrix,
        table["label"].to_numpy(),
        _paired_differences(pair_matrix),
        pairing_weight,
    )
    return ToxicityModel(vocab[weights > 0], weights[weights > 0], intercept)


class _IdentityTermSwapper:
    def __init__(self, groups: Sequence[Sequence[str]]):
        encoded = [
            [term.encode().lower() for term in group]
            for group in groups
            if len(set(group)) > 1
        ]
        self.others = {
            term: [other for other in group if other != term]
            for group in encoded
            for term in group
        }
        self.hashes = np.unique(Words.normalised(list(self.others)).hashes)

    def pairs(self, texts: list[bytes]) -> list[list[tuple[bytes, bytes]]]:
        """Sample (original, counterfactual) pairs from each text's sentences that contain identity terms."""
        words = Words.normalised(texts)
        matched_texts = set(
            words.owners[find_hashes(words.hashes, self.hashes)[0]].tolist()
        )
        return [
            list(self._swapped(text)) if index in matched_texts else []
            for index, text in enumerate(texts)
        ]

    def _swapped(self, text: bytes) -> Iterator[tuple[bytes, bytes]]:
        words = Words.normalised(_SENTENCE_END.split(text))
        rng = np.random.default_rng(zlib.crc32(text))
        matched_sentences = np.unique(
            words.owners[find_hashes(words.hashes, self.hashes)[0]]
        )
        for index in rng.permutation(matched_sentences)[:_SWAPS_PER_DOCUMENT]:
            sentence = words.spell(*words.first_words[index : index + 2])
            swapped = [
                rng.choice(self.others[word]) if word in self.others else word
                for word in sentence
            ]
            yield b" ".join(sentence), b" ".join(swapped)


def _select_features(sample: DataFrame, max_cues: int) -> np.ndarray:
    """Select the features most associated with label 1, by log-likelihood ratio against all features."""
    toxic, clean = (
        materialize(
            document_frequencies(
                sample.filter(col("label") == label), _extract_word_features
            )
        )
        for label in (1, 0)
    )
    toxic_total, clean_total = (
        counts.agg(F.sum("documents")).first()[0] for counts in (toxic, clean)
    )
    if not toxic_total or not clean_total:
        return np.zeros(0, np.int64)
    prior = toxic_total / (toxic_total + clean_total)
    counts = (
        toxic.toDF("term", "toxic")
        .join(clean.toDF("term", "clean"), "term", "left")
        .fillna(0)
    )
    n_pos = col("toxic")
    n_neg = col("clean")
    total = col("toxic") + col("clean")
    llr = n_pos * ln(n_pos / total / prior) + n_neg * ln(
        greatest(n_neg, lit(1)) / total / (1 - prior)
    )
    candidates = counts.filter(
        (n_pos > prior * total) & (llr >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    return np.sort(
        candidates.orderBy(llr.desc(), "term")
        .limit(max_cues)
        .toArrow()["term"]
        .to_numpy()
    )


def _paired_differences(matrix: _Sparse) -> _Sparse:
    """Return each even-indexed row minus the row that follows it."""
    num_pairs = matrix.shape[0] // 2
    width = matrix.shape[1]
    flat_indexes, inverse = np.unique(
        matrix.rows // 2 * width + matrix.columns, return_inverse=True
    )
    values = np.bincount(
        inverse, matrix.values * (1 - 2 * (matrix.rows % 2)), len(flat_indexes)
    )
    return _Sparse(*np.divmod(flat_indexes, max(width, 1)), values, (num_pairs, width))


def _fit(
    features: _Sparse, labels: np.ndarray, pair_diffs: _Sparse, pairing_weight: float
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus the pairing and L1 penalties using accelerated projected gradient descent.

    Weights are constrained to be non-negative, so benign terms cannot cancel out toxic ones.
    """
    params = np.append(np.zeros(features.shape[1]), smoothed_log_odds(labels))
    if not features.shape[1]:
        return params[:-1], float(params[-1])

    # Absolute row sums of the Hessian's upper bound give a safe step size for each coordinate.
    ones = np.ones(features.shape[1])
    row_bounds = (features.times(ones) + 1) / 4
    abs_diffs = _Sparse(
        pair_diffs.rows, pair_diffs.columns, np.abs(pair_diffs.values), pair_diffs.shape
    )
    pairing = pairing_weight * abs_diffs.transposed_times(abs_diffs.times(ones))
    curvature = np.append(
        features.transposed_times(row_bounds) + pairing, row_bounds.sum()
    )

    lookahead = params
    for step in range(_TRAINING_STEPS):
        errors = sigmoid(features.times(lookahead[:-1]) + lookahead[-1]) - labels
        pairing = pairing_weight * pair_diffs.transposed_times(
            pair_diffs.times(lookahead[:-1])
        )
        updated = (
            lookahead
            - np.append(
                features.transposed_times(errors) + pairing + _L1_PENALTY, errors.sum()
            )
            / curvature
        )
        updated[:-1] = updated[:-1].clip(min=0)
        params, lookahead = updated, updated + step / (step + 3) * (updated - params)
    return params[:-1], float(params[-1])
