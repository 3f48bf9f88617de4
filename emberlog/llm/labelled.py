"""Shared classifier utilities for training data selection and scoring."""

from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, equal_null, lit, xxhash64

from emberlog.llm.batches import with_text_columns
from emberlog.llm.columns import lookup, text_or_empty


class Classifier(Protocol):
    """A fitted model that is small enough to serialise with every task."""

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each UTF-8 text."""


def with_scores(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add a `score` column computed solely from each document's full text, without a shuffle.

    Null text is scored as an empty string, and identical texts get identical scores. An existing `score`
    column is overwritten; others are preserved. Empty input gives empty output.
    """
    return with_text_columns(
        docs, lambda texts: {"score": model.probabilities(texts)}, "score double"
    )


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold used for evaluation. False for null IDs."""
    return equal_null(crc32(col("doc_id").cast("string")) % n_folds, lit(0))


def sample_training_data(
    docs: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Sample up to `max_documents` labelled IDs by hash, returning their `text` and binary `label`.

    Null IDs and labels are dropped, and conflicting labels for an ID resolve to 1. If an ID has
    multiple texts, one is chosen deterministically.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label_col).isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max((col(label_col).cast("int") != 0).cast("int")).alias("label")
    )
    sampled_labels = lookup(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents), "doc_id"
    )
    labelled_docs = sampled_labels.join(
        docs.select("doc_id", text_or_empty().alias("text"))
    )
    return labelled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def smoothed_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of label 1 with Laplace (add-one) smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
