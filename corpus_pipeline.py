"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the
last return the columns of `documents` and drop any extra columns, regardless of name. Texts are
read in full regardless of length, and every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from emberlog import storage
from emberlog.llm.decontamination import find_contamination
from emberlog.llm.near_duplicates import find_near_duplicates
from emberlog.llm.quality_rules import apply_quality_rules, measure_texts
from emberlog.llm.queries import export_tokens, read_corpus_table, build_training_mix
from emberlog.plans.lineage import scratch_path, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Null and empty texts are dropped. Other columns may be null. Duplicate rows are all kept or all dropped.
    """
    return (
        apply_quality_rules(measure_texts(docs))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Null IDs rank last, and only one row is kept on a tie.
    """
    return find_near_duplicates(docs.select(*DOCUMENT_COLUMNS)).survivors()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose content overlaps the `benchmark` table by 5% or more.

    Null and empty texts are kept. Other columns may be null. Duplicate rows are all kept or all dropped.
    """
    flagged_df = find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its budget, truncating its last document to fit.

    Null and empty texts use no budget. A null source is its own group, and duplicate rows count separately.
    """
    mixed_df = build_training_mix(docs.select(*DOCUMENT_COLUMNS)).documents()
    n_chars = when(col("is_cut"), length("text")).otherwise(col("n_chars"))
    return mixed_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the checkpoint directory and return each document's file, position and checksum.

    A null or empty text yields only the end token. Null IDs sort first, and duplicate rows are all written.
    """
    return export_tokens(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage's output is written as Parquet under `work_dir`, which defaults to a new subdirectory of
    the checkpoint directory. Pass the `work_dir` of an interrupted run to skip its completed stages.
    """
    work_dir = work_dir or scratch_path(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{work_dir}/{name}"
        if not storage.exists(spark, path):
            with scratch_scope(spark):
                storage.write_rows(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs
