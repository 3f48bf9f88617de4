"""Rule-based quality filtering with thresholds that adapt to each language and source.

Each metric is summarised in a logarithmic histogram (the DDSketch of Masson et al., 2019). These
sketches merge by adding counts: across tasks, across the sources of a language, and across corpora.
Their quantiles have at most 1% relative error and do not depend on row order.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    lit,
    ln,
    map_from_entries,
    percentile,
    size,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from emberlog.functions import zero_if_null
from emberlog.llm.batches import with_text_columns
from emberlog.llm.columns import join_lookup, lookup, unique_column_name
from emberlog.llm.words import GOLDEN_RATIO, WHITE_SPACE, Words, find_hashes
from emberlog.plans.lineage import materialize

_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 8
_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
_BUCKET_RATIO = 1.02
_SMALLEST_VALUE = 1e-4


@dataclass(frozen=True)
class Rule:
    """Rejects documents whose `count` / `per` ratio is an outlier relative to their group's quartiles.

    Attributes:
        min_spread: Lower bound on the interquartile range, e.g. for groups where nearly all values are 0.
        two_sided: Whether to reject low outliers as well as high ones.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the rule's ratio for a document, or 0 if the denominator is 0."""
        return zero_if_null(try_divide(self.count, self.per))


RULES = (
    Rule("word_length", "word_chars", "n_words", 1.25, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", 0.04),
    Rule("capitals", "n_capitals", "word_chars", 0.07),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.2),
    Rule("repetition", "n_repeat_words", "n_words", 0.1),
)


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the quality rules. Words are delimited by ASCII whitespace.

    - `n_words`, and `word_chars`: the code points in those words;
    - `n_symbols` (any of `#*$%&|<>`) and `n_capitals` (A to Z);
    - `n_lines`: non-blank lines, and `n_dup_lines`: those that duplicate an earlier line;
    - `n_repeat_words`: words covered by an 8-gram that occurs more than once in the text.

    All counts are 0 for a null or empty text. Existing columns with these names are overwritten.
    """
    return with_text_columns(
        docs, _compute_text_counts, ", ".join(f"{name} bigint" for name in _COUNTS)
    )


def _compute_text_counts(texts: list[bytes]) -> dict:
    def count_bytes_excluding(excluded: bytes) -> np.ndarray:
        return np.array([len(text.translate(None, excluded)) for text in texts])

    words = Words.split(texts, WHITE_SPACE)
    shingle_starts, hashes = words.shingles(_REPEAT_WINDOW)
    hashes += words.owners[shingle_starts].view(np.uint64) * GOLDEN_RATIO
    sorted_hashes = np.sort(hashes)
    repeats, _ = find_hashes(
        hashes, sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    repeat_doc_idx = words.owners[
        words.covered(shingle_starts[repeats], _REPEAT_WINDOW)
    ]
    lines_per_text = [list(filter(bytes.strip, text.split(b"\n"))) for text in texts]
    sizes = np.array([len(text) for text in texts])
    return {
        "n_words": words.counts,
        "word_chars": count_bytes_excluding(WHITE_SPACE + _UTF8_CONTINUATIONS),
        "n_symbols": sizes - count_bytes_excluding(_SYMBOLS),
        "n_capitals": sizes - count_bytes_excluding(ascii_uppercase.encode()),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": np.bincount(repeat_doc_idx, minlength=len(texts)),
    }


def sketch_measures(doc_stats: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Count the `documents` per `lang`, `source`, `rule` and `bucket`. Sketches can be merged with a union."""

    def build_entry(rule: Rule) -> Column:
        bucket = ceil(
            ln(greatest(rule.value(), lit(_SMALLEST_VALUE))) / math.log(_BUCKET_RATIO)
        )
        return struct(lit(rule.name).alias("rule"), bucket.alias("bucket"))

    entries = doc_stats.select(
        "lang", "source", inline(array(*map(build_entry, rules)))
    )
    return entries.groupBy(*entries.columns).agg(F.count("*").alias("documents"))


def sketch_quartiles(sketches: DataFrame, *grouping_sets: Sequence[str]) -> DataFrame:
    """Merge sketches by each grouping set and return the `documents` count and per-rule `quartiles` of each `group`."""
    grouped = sketches.withColumn(
        "group", explode(array(*map(_group_key, grouping_sets)))
    )
    merged = grouped.groupBy("group", "rule").agg(
        percentile("bucket", [0.25, 0.75], col("documents")).alias("buckets"),
        F.sum("documents").alias("count"),
    )
    values = transform(
        "buckets",
        lambda bucket: F.pow(_BUCKET_RATIO, floor(bucket)) * 2 / (_BUCKET_RATIO + 1),
    )
    quartiles = struct(values[0].alias("lower"), values[1].alias("upper"))
    quartiles_by_rule = map_from_entries(collect_list(struct("rule", quartiles)))
    return merged.groupBy("group").agg(
        F.max("count").alias("documents"), quartiles_by_rule.alias("quartiles")
    )


def apply_quality_rules(
    doc_stats: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    fence: float = 3.0,
    min_group_documents: int = 100,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Evaluate the output of `measure_texts` against per-group thresholds. The input is scanned twice.

    Adds `base_failed` (under `min_words`, or over `max_repeat_percent` repeated words), `broken_rules`
    (the names of violated rules), and `kept` (neither applies). A value violates a rule if it is more
    than `fence` interquartile ranges outside the quartiles of the document's language and source, so
    a clean group has no rejections. Quartiles are computed over all documents that pass the base
    checks. A group with fewer than `min_group_documents` of them falls back to its language's
    quartiles, then to those of the whole corpus.

    Null and empty texts fail the base checks. A null language or source forms its own group,
    duplicate rows are each counted, and a value exactly at a threshold passes. Existing columns
    with the output names are overwritten and all others preserved. Empty input produces empty output.
    """
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    sketches = materialize(sketch_measures(doc_stats.filter(~base_failed), rules))
    quartiles_col = unique_column_name(doc_stats, "_quartiles")
    groups = _resolve_group_quartiles(sketches, min_group_documents).withColumnRenamed(
        "quartiles", quartiles_col
    )

    def flag_violation(rule: Rule) -> Column:
        lower = col(quartiles_col)[rule.name]["lower"]
        upper = col(quartiles_col)[rule.name]["upper"]
        margin = fence * greatest(upper - lower, lit(rule.min_spread))
        too_low = lit(rule.two_sided) & (rule.value() < lower - margin)
        return when(too_low | (rule.value() > upper + margin), rule.name)

    violations = array_compact(array(*map(flag_violation, rules)))
    return (
        join_lookup(doc_stats, _group_key(["lang", "source"]), groups, "group")
        .withColumns({"base_failed": base_failed, "broken_rules": violations})
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
        .drop(quartiles_col)
    )


def _group_key(keys: Sequence[str]) -> Column:
    """Build a null-safe composite join key from string columns."""
    return to_json(array(*keys).cast("array<string>"))


def _resolve_group_quartiles(sketches: DataFrame, min_documents: int) -> DataFrame:
    """For each language and source, return the `quartiles` of the most specific level with enough documents."""
    levels = {"own": ["lang", "source"], "language": ["lang"], "corpus": []}
    is_eligible = (col("documents") >= min_documents) | (col("group") == _group_key([]))
    quartiles = lookup(
        sketch_quartiles(sketches, *levels.values())
        .filter(is_eligible)
        .drop("documents"),
        "group",
    )
    groups = sketches.select("lang", "source").distinct()
    for level, keys in levels.items():
        groups = quartiles.join(
            groups.withColumn("group", _group_key(keys)), "left"
        ).withColumnRenamed("quartiles", level)
    return groups.select(
        _group_key(levels["own"]).alias("group"), coalesce(*levels).alias("quartiles")
    )
