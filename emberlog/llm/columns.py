"""Column expressions and join helpers shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    equal_null,
    lit,
    pmod,
    sha2,
    shiftright,
    substring,
    unhex,
    xxhash64,
)

from emberlog.operators.joins import LookupTable
from emberlog.plans.lineage import materialize

# Tasks that hold batches of long texts have less memory for broadcasts than tasks that read logs.
_BROADCAST_BYTES = 16 * 1024 * 1024
_MAX_BLOOM_BLOCKS = 1 << 21
# The Bloom filter's false positive rate is about 1% at the target load and about 50% at the maximum.
_KEYS_PER_BLOCK = 4
_MAX_KEYS_PER_BLOCK = 32


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def fingerprint() -> Column:
    """Return a 16-byte hash of `text` for use as a shuffle or join key. Exact duplicates share a hash."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    rows: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, overwriting columns of the same name."""
    temp_name = unique_column_name(rows, "_fields")
    fields = {name: col(temp_name)[name] for name in names}
    return rows.withColumn(temp_name, struct).withColumns(fields).drop(temp_name)


def lookup(df: DataFrame, *keys: str) -> LookupTable:
    """Build a lookup table from rows with unique keys. Joins are broadcast if it is small, otherwise salted."""
    return LookupTable(df, keys, _BROADCAST_BYTES)


def sparse_join(rows: DataFrame, entries: LookupTable, how: str = "inner") -> DataFrame:
    """Run an inner or left join that minimises shuffling when most `rows` have no match.

    If `entries` is too large to broadcast, a blocked Bloom filter of its keys is broadcast instead.
    The filter has at most `_MAX_BLOOM_BLOCKS` 64-bit blocks, and each key sets three bits in one block.
    Only rows that pass the filter are shuffled; a left join reads the rest in a second scan. The
    filter is skipped if there are enough keys to saturate it.
    """
    if (
        entries.is_small
        or (n_keys := entries.table.count()) > _MAX_KEYS_PER_BLOCK * _MAX_BLOOM_BLOCKS
    ):
        return entries.join(rows, how)
    key_hash = xxhash64(
        *[col(key).try_cast(entries.table.schema[key].dataType) for key in entries.keys]
    )
    block_id = pmod(
        key_hash, lit(min(1 + n_keys // _KEYS_PER_BLOCK, _MAX_BLOOM_BLOCKS))
    ).alias("_block")
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 40, 48)
    ]
    key_mask = reduce(
        lambda acc, mask: acc.bitwiseOR(mask), map(_bit_mask, bit_positions)
    )
    bloom_filter = materialize(
        entries.table.groupBy(block_id).agg(bit_or(key_mask).alias("_bits"))
    )

    probed_df = rows.select("*", block_id).join(
        broadcast(bloom_filter), "_block", "left"
    )
    might_match = equal_null(col("_bits").bitwiseAND(key_mask), key_mask)
    candidates, unmatched = (
        probed_df.filter(cond).drop("_block", "_bits")
        for cond in (might_match, ~might_match)
    )
    if how == "inner":
        return entries.join(materialize(candidates))
    joined = entries.join(candidates, how)
    return joined.union(
        unmatched.select(
            *[name if name in rows.columns else lit(None) for name in joined.columns]
        )
    )


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), place)


def join_lookup(
    rows: DataFrame, key: Column, lookup_df: DataFrame, lookup_key: str
) -> DataFrame:
    """Left join `rows` to `lookup_df` on `key` = `lookup_key`, adding the lookup's non-key columns.

    `lookup_key` must be unique. Unmatched rows get nulls. Input columns may have any names and types.
    """
    names = [name for name in lookup_df.columns if name != lookup_key]
    entries = lookup(
        lookup_df.select(col(lookup_key).alias("key"), F.struct(*names).alias("entry")),
        "key",
    )
    joined = sparse_join(
        rows.select(key.alias("key"), F.struct("*").alias("row")), entries, "left"
    )
    alias = unique_column_name(rows, "_entry")
    return with_struct_fields(
        joined.select("row.*", col("entry").alias(alias)), col(alias), names
    ).drop(alias)


def with_defaults(rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill nulls, such as those left by `join_lookup`, with per-column defaults."""
    return rows.withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )
