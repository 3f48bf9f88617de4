"""Helpers for running NumPy code over DataFrame text in size-limited Arrow batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberlog.llm.columns import lookup, sparse_join, text_or_empty, with_struct_fields
from emberlog.llm.words import MAX_TEXTS, lengths_to_offsets
from emberlog.plans.shipping import ship_library

# Sized so that the arrays built from one slice fit in the CPU cache.
SLICE_BYTES = 512 * 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A batch includes the row that crosses this limit, so leave headroom to usually fit a 2 MiB buffer.
_BATCH_BYTES = 2_000_000
_SLICES_PER_COUNT = 40


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about 2 MB, unless the session already sets a limit.

    Spark's default is 10,000 rows or 64 MB. Each task holds several copies of a batch off-heap,
    where nothing spills and freed memory is rarely returned to the OS. The setting is not restored
    afterwards, because Spark only reads it at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes for transfer to Python workers."""
    return text_or_empty().cast("binary").alias("text")


def arrow_schema(columns: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(columns))


def slices(
    rows: pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most `max_bytes` of text. An oversized row gets its own slice."""
    text_columns = [
        column
        for column in rows.columns
        if column.type in (pa.binary(), pa.large_binary())
    ]
    offsets = lengths_to_offsets(
        sum(pc.binary_length(column).to_numpy() for column in text_columns)
    )
    start = 0
    while start < len(rows):
        max_rows = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1 - start
        )
        n_rows = min(max(int(max_rows), 1), MAX_TEXTS)
        yield rows.slice(start, n_rows)
        start += n_rows


def with_text_columns(
    docs: DataFrame,
    compute_fn: Callable[..., Mapping[str, Sequence]],
    schema: str,
    input_columns: Sequence[Column] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_fn` to lists of UTF-8 texts in an Arrow UDF.

    If given, `input_columns` must include the binary text, and `compute_fn` receives one list per column.
    """
    fields = list(arrow_schema(schema))

    def compute_batch(batch: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(fields))]
        for rows in slices(pa.RecordBatch.from_struct_array(batch), slice_bytes):
            columns = compute_fn(*(column.to_pylist() for column in rows.columns))
            arrays = [pa.array(columns[field.name], field.type) for field in fields]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(results)

    ship_library()
    limit_batch_bytes(docs.sparkSession)
    # Mark the UDF nondeterministic so the optimizer does not duplicate it in each filter on its output.
    udf = arrow_udf(compute_batch, StructType.fromDDL(schema)).asNondeterministic()
    return with_struct_fields(
        docs,
        udf(struct(*(input_columns or [text_bytes()]))),
        [field.name for field in fields],
    )


def document_frequencies(
    docs: DataFrame,
    extract_terms: Callable[[list[bytes]], np.ndarray],
    only: DataFrame | None = None,
) -> DataFrame:
    """Count `documents` per `term`. A document counts each time `extract_terms` emits the term for it.

    Counts are pre-aggregated across many slices, so Python emits a common term once per group of slices.
    `only` is an optional table of distinct terms to restrict the result to.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_arrays = (
            extract_terms(rows["text"].to_pylist())
            for rows in chain.from_iterable(map(slices, batches))
        )
        while terms := list(islice(term_arrays, _SLICES_PER_COUNT)):
            yield pa.record_batch(
                pc.value_counts(pa.chunked_array(terms)).flatten(),
                names=["term", "documents"],
            )

    ship_library()
    limit_batch_bytes(docs.sparkSession)
    partial_counts = docs.select(text_bytes()).mapInArrow(
        count_terms, "term bigint, documents bigint"
    )
    if only is not None:
        partial_counts = sparse_join(partial_counts, lookup(only, "term"))
    return partial_counts.groupBy("term").agg(F.sum("documents").alias("documents"))
