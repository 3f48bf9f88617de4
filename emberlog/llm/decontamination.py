"""Benchmark contamination detection using a prefix-filtered set join.

Each benchmark item is split into sliding windows of words, and each window is a set of shingles at
fixed offsets. A text that contains a window contains all of its shingles, so the prefix filter only
needs to join the rarest one to the corpus. Each match gives a candidate start position for the
window. Candidates that fit within the text are then verified by comparing the actual words.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    upper,
    xxhash64,
)

from emberlog.llm.columns import (
    join_lookup,
    fingerprint,
    lookup,
    sparse_join,
    text_or_empty,
    with_defaults,
)
from emberlog.llm.words import NOT_ALPHANUMERIC
from emberlog.plans.lineage import materialize

# List characters individually: Java's regex engine checks them in a bit set, much faster than ranges.
_WORD = "[^" + "".join(rf"\x{code:02X}" for code in NOT_ALPHANUMERIC) + "]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    min_percent: float = 5,
    shingle_words: int = 3,
) -> DataFrame:
    """Measure each document's n-gram overlap with the items (`item_id`, `text`) of a benchmark.

    Words are sequences of letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is `window_words` consecutive words of an item, or the whole item if it is shorter. Adds:

    - `n_words` and `n_hit`: the total word count and the number of words covered by matched windows;
    - `hits`: the matched spans as zero-based `start` and `length`, in words;
    - `item_ids`: the distinct, sorted IDs of the matched items;
    - `contaminated`: whether `n_hit` is nonzero and at least `min_percent` percent of `n_words`.

    `shingle_words` only affects performance. Null or empty texts and items have no words and never
    match. Items with a null ID count towards hits but are omitted from `item_ids`. Duplicate texts
    are verified once and share the result. An empty benchmark flags no documents.
    Input columns with these names are overwritten; others are preserved. Empty input gives empty output.
    """
    if min(window_words, shingle_words) < 1:
        raise ValueError("windows and shingles need at least one word")
    windows = materialize(_build_windows(benchmark, window_words))
    shingles = materialize(_build_window_shingles(windows, shingle_words))
    occurrences = materialize(_find_shingle_occurrences(docs, shingles))
    candidates = _find_candidate_spans(occurrences, _prefixes(shingles, occurrences))
    joined = join_lookup(
        docs,
        fingerprint(),
        _verify_candidates(docs, candidates, windows),
        "fingerprint",
    )

    n_words = F.size(_split_words(text_or_empty())).cast("bigint")
    result = with_defaults(
        joined,
        {"n_words": n_words, "n_hit": lit(0), "hits": array(), "item_ids": array()},
    )
    n_hit = col("n_hit")
    return result.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    )


def _split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _passage(start: Column, length: Column) -> Column:
    """Join a slice of `words` with spaces and lowercase A-Z, for exact comparison with a window."""
    joined = array_join(F.slice("words", start + 1, length), " ")
    return translate(joined, string.ascii_uppercase, string.ascii_lowercase)


def _case_folded_words(text: Column) -> Column:
    """Tokenise text for hashing. `upper` also folds non-ASCII letters; verification drops any false matches."""
    return _split_words(upper(text))


def _shingle_hash(position: Column, size: int) -> Column:
    """Hash up to `size` elements of `words`, starting at `position`."""
    return xxhash64(*[get("words", position + offset) for offset in range(size)])


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split benchmark items into sliding windows, with one row per distinct `item_id` and `passage`."""
    items = benchmark.select(
        "item_id", _split_words(text_or_empty()).alias("words")
    ).filter(F.size("words") > 0)
    starts = sequence(lit(0), greatest(F.size("words") - window_words, lit(0)))
    passages = transform(starts, lambda start: _passage(start, lit(window_words)))
    return items.select("item_id", explode(passages).alias("passage")).distinct()


def _build_window_shingles(windows: DataFrame, size: int) -> DataFrame:
    """Explode distinct windows into one row per `shingle`, with its `offset`, `size` and window `length`."""
    passages = (
        windows.select("passage")
        .distinct()
        .withColumn("words", _case_folded_words(col("passage")))
    )
    length = F.size("words")
    offsets = explode(sequence(lit(0), greatest(length - size, lit(0))))
    return passages.withColumn("offset", offsets).select(
        "passage",
        "offset",
        length.alias("length"),
        least(length, lit(size)).alias("size"),
        _shingle_hash(col("offset"), size).alias("shingle"),
    )


def _find_shingle_occurrences(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Find every `position` in the corpus where a benchmark shingle occurs."""
    sizes = [size for (size,) in shingles.select("size").distinct().collect()] or [1]
    hashes = [_shingle_hash(col("position"), size) for size in sizes]
    words_df = docs.select(
        fingerprint().alias("fingerprint"),
        _case_folded_words(text_or_empty()).alias("words"),
    )
    # With an inner explode, the optimizer would tokenise each text a second time to filter out empty ones.
    exploded_df = words_df.select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    doc_shingles = exploded_df.select(
        "fingerprint",
        "position",
        F.size("words").alias("n_words"),
        (hashes[0] if len(hashes) == 1 else explode(array(*hashes))).alias("shingle"),
    )
    return sparse_join(
        doc_shingles, lookup(shingles.select("shingle").distinct(), "shingle")
    )


def _prefixes(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Select each window's rarest shingle and collect its (offset, window length) pairs as `places`."""
    frequencies = occurrences.groupBy("shingle").agg(count("*").alias("frequency"))
    joined = (
        lookup(frequencies, "shingle").join(shingles, "left").fillna({"frequency": 0})
    )
    rarest = joined.groupBy("passage").agg(
        F.min(struct("frequency", "shingle", "offset", "length")).alias("one")
    )
    matched_prefixes = rarest.select("one.*").filter(col("frequency") > 0)
    return matched_prefixes.groupBy("shingle").agg(
        collect_set(struct("offset", "length")).alias("places")
    )


def _find_candidate_spans(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect each text's in-bounds `spans` that contain a window's prefix shingle at the expected offset."""
    joined = lookup(prefixes, "shingle").join(occurrences).select("*", inline("places"))
    start = col("position") - col("offset")
    length = col("length")
    n_words = col("n_words")
    in_bounds_df = joined.filter(
        (length <= n_words) & start.between(0, n_words - length)
    )
    return in_bounds_df.groupBy("fingerprint").agg(
        collect_set(struct(start.alias("start"), length)).alias("spans")
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return `n_words`, `n_hit`, `hits` and `item_ids` for each text with an exact window match."""
    span_lookup = lookup(candidates, "fingerprint")
    texts = docs.select(fingerprint().alias("fingerprint"), "text")
    pruned = sparse_join(
        texts, lookup(span_lookup.table.select("fingerprint"), "fingerprint")
    )
    words_df = span_lookup.join(pruned.dropDuplicates(["fingerprint"])).withColumn(
        "words", _split_words(col("text"))
    )

    def to_passage(span: Column) -> Column:
        return struct(
            span.alias("hit"), _passage(span["start"], span["length"]).alias("passage")
        )

    df = words_df.select(
        "fingerprint",
        F.size("words").alias("n_words"),
        transform("spans", to_passage).alias("all"),
    )
    matches = df.select("fingerprint", "n_words", inline_outer("all")).join(
        windows, "passage"
    )
    hits_df = matches.groupBy("fingerprint").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        sort_array(collect_set("hit")).alias("hits"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    hit_positions = transform(
        "hits", lambda hit: sequence(hit["start"], hit["start"] + hit["length"] - 1)
    )
    return hits_df.withColumn(
        "n_hit", F.size(array_distinct(flatten(hit_positions))).cast("bigint")
    )
