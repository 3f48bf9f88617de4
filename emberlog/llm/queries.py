"""Corpus processing jobs that run the operators with production settings on tables in a data directory."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    sha2,
    size,
    sort_array,
    transform,
)

from emberlog.llm.decontamination import find_contamination
from emberlog.llm.identifiers import IDENTIFIER_KINDS
from emberlog.llm.labelled import is_held_out, with_scores
from emberlog.llm.licenses import scan_licenses
from emberlog.llm.mixing import Mix, cyclic_weights, mix_sources
from emberlog.llm.near_duplicates import find_near_duplicates
from emberlog.llm.pretokens import get_tokenizer_path
from emberlog.llm.quality_model import fit_quality_model
from emberlog.llm.quality_rules import apply_quality_rules, measure_texts
from emberlog.llm.sanitisation import sanitise
from emberlog.llm.token_counts import count_tokens
from emberlog.llm.token_files import read_token_files, write_token_files
from emberlog.llm.toxicity import fit_toxicity_model
from emberlog.plans.lineage import materialize, scratch_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
CONTEXT_TOKENS = 1024
END_OF_DOCUMENT_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_sql_definition(job_name: str) -> str:
    """Load the DuckDB query that defines a job's expected result from this module's directory."""
    return Path(__file__).with_name(f"{job_name}.sql").read_text(encoding="utf-8")


def _concat_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values.cast("array<string>"))), ",")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence mention positions and the labels of its mentions and notices."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        _concat_distinct(col("mentions.label")).alias("base_labels"),
        _concat_distinct(col("labels")).alias("labels"),
        "score",
    )


def _classify_documents(
    spark: SparkSession, data_dir: str, fit_model: Callable, threshold: float
) -> DataFrame:
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_docs = with_scores(docs, fit_model(docs, labels.filter(~is_held_out())))
    prediction = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", prediction
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. Training excludes the 20% holdout set."""
    return _classify_documents(spark, data_dir, fit_quality_model, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. Training excludes the 20% holdout set."""
    return _classify_documents(spark, data_dir, fit_toxicity_model, TOXICITY_THRESHOLD)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a hash of the identifier spans, and all spans to mask."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return sanitise(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def build_training_mix(docs: DataFrame) -> Mix:
    """Build a mix 1.5 times the corpus size, with cyclic weights 3, 1, 2 and at most two epochs per source."""
    return mix_sources(docs, cyclic_weights([3, 1, 2]), scale=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).allocation()


def export_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write token files, by default to the checkpoint directory, and read back the document metadata."""
    spark = docs.sparkSession
    folder = folder or scratch_path(spark)
    write_token_files(
        docs, folder, get_tokenizer_path("word_bpe_49k.json"), END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, folder, with_ids=False)


def token_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the corpus as token files and return each document's location and checksum."""
    return export_tokens(read_corpus_table(spark, data_dir, "documents"), folder)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        get_tokenizer_path("byte_bpe_50k.json"),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rule-based filter."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    metrics = materialize(measure_texts(docs).drop("text"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rule_violations = _concat_distinct(col("broken_rules")).alias("broken_rules")
    return apply_quality_rules(metrics).select(
        "doc_id", *count_cols, "base_failed", "kept", rule_violations
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and hash of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(_concat_distinct(col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).membership()
