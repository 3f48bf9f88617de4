"""Redact personal data (PII) and the correlated terms that could re-identify it.

Masking an address is not enough if a rare word in the same text identifies the person. Following Sánchez
and Batet's C-sanitisation (2016), the disclosure score of an entity-term pair is their pointwise mutual
information divided by the entity's information content. It is 0 for a term that is independent of the
entity and 1 for a term that only occurs with it. All probabilities are computed over the whole corpus.
"""

import re
from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    inline,
    least,
    lit,
    ln,
    map_from_entries,
    size,
    struct,
    try_divide,
    xxhash64,
)

from emberlog.llm.batches import document_frequencies, text_bytes, with_text_columns
from emberlog.llm.columns import join_lookup, fingerprint, lookup, unique_column_name
from emberlog.llm.identifiers import (
    IDENTIFIER_KINDS,
    canonicalise_identifier,
    find_identifiers,
)
from emberlog.llm.words import Words, count_terms, term_ids
from emberlog.plans.lineage import materialize

_KINDS = (*IDENTIFIER_KINDS, "name", "term")
_CONTENTS_SCHEMA = "entities array<bigint>, terms array<bigint>"
_RESULT_SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint, disclosure: double>>, sanitised binary"


def sanitise(
    docs: DataFrame,
    names: Sequence[str] = (),
    *,
    generalisation_threshold: float = 2 / 3,
    removal_threshold: float = 0.9,
) -> DataFrame:
    """Mask email and IP addresses, card and phone numbers, any `names`, and terms that disclose them.

    A term and an entity co-occur when they appear in the same document, at any distance. Every
    pair is scored, even if it occurs only once. At a score of `generalisation_threshold` or above,
    the term is replaced throughout those documents with a placeholder such as `[NUMBER]`. At
    `removal_threshold` or above, it is removed instead. Adds these columns:

    - `spans`: structs of `kind`, `start`, exclusive `end` (both in code points) and `disclosure`,
      sorted by start, with ties broken by kind in the order email, ip, card, phone, name, term;
    - `sanitised`: the redacted text. Overlapping spans produce a single replacement.

    Texts without entities, including null and empty texts, have no spans and are unchanged. Every
    duplicate counts towards the probabilities. An entity that appears in every document has zero
    information content, so it is masked but causes no terms to be masked.
    Existing columns with these names are replaced and all others are preserved. Empty input gives empty output.
    """
    finder = _EntityFinder(names)
    terms_col = unique_column_name(docs, "_terms")
    risky_terms = _revealing_terms(docs, finder, generalisation_threshold)
    joined = join_lookup(
        docs,
        fingerprint(),
        risky_terms.withColumnRenamed("terms", terms_col),
        "fingerprint",
    )

    def redact_batch(texts: list[bytes], disclosures: list) -> dict:
        batch_spans = [
            finder.spans(text, dict(scores or ()))
            for text, scores in zip(texts, disclosures, strict=True)
        ]
        rows = list(zip(texts, batch_spans, strict=True))
        return {
            "spans": [
                _to_code_point_spans(text, spans) if spans else []
                for text, spans in rows
            ],
            "sanitised": [
                _redact_spans(text, spans, removal_threshold) if spans else None
                for text, spans in rows
            ],
        }

    redacted = with_text_columns(
        joined, redact_batch, _RESULT_SCHEMA, [text_bytes(), col(terms_col)]
    ).drop(terms_col)
    return redacted.withColumn(
        "sanitised", coalesce(col("sanitised").cast("string"), "text")
    )


class _EntityFinder:
    def __init__(self, names: Sequence[str]):
        pattern = b"|".join(
            re.escape(name.encode())
            for name in sorted(filter(None, names), key=len, reverse=True)
        )
        self.names = pattern and re.compile(
            rb"(?i)(?<![a-z0-9\x80-\xff])(?:%b)(?![a-z0-9\x80-\xff])" % pattern
        )

    def entities(self, text: bytes) -> list[tuple[str, int, int]]:
        name_spans = (
            [("name", *match.span()) for match in self.names.finditer(text)]
            if self.names
            else []
        )
        return find_identifiers(text) + name_spans

    def entity_ids(self, text: bytes) -> list[int]:
        """Return the sorted hashes of the distinct entities in a text."""
        entity_keys = {
            kind.encode() + canonicalise_identifier(kind, text[start:end])
            for kind, start, end in self.entities(text)
        }
        return sorted(xxhash.xxh64_intdigest(key) >> 1 for key in entity_keys)

    def spans(
        self, text: bytes, disclosures: dict[int, float]
    ) -> list[tuple[str, int, int, float]]:
        """Return the sorted byte spans of a text's entities and the terms that disclose them."""
        entities = self.entities(text)
        spans = [(*entity, 1.0) for entity in entities]
        if disclosures:
            for term, start, end in zip(
                *(array.tolist() for array in _non_entity_words(text, entities)),
                strict=True,
            ):
                if term in disclosures:
                    spans.append(("term", start, end, disclosures[term]))
        return sorted(spans, key=lambda span: (span[1], _KINDS.index(span[0])))


def _non_entity_words(
    text: bytes, entities: list[tuple[str, int, int]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term IDs, start offsets and end offsets of words that do not overlap an entity."""
    words = Words.normalised([text])
    starts = words.starts - words.text_starts[0]
    ends = words.ends - words.text_starts[0]
    non_entity_mask = np.ones(len(starts), bool)
    for _, start, end in entities:
        non_entity_mask[
            np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)
        ] = False
    return (
        term_ids(words.hashes[non_entity_mask]),
        starts[non_entity_mask],
        ends[non_entity_mask],
    )


def _distinct_terms(texts: list[bytes]) -> np.ndarray:
    words = Words.normalised(texts)
    return count_terms(words.owners, words.hashes)[1]


def _texts_with_entities(docs: DataFrame, finder: _EntityFinder) -> DataFrame:
    """Deduplicate texts with entities by `fingerprint`, returning `copies` and distinct `entities` and `terms`."""

    def extract_features(texts: list[bytes]) -> dict:
        entities = [finder.entity_ids(text) for text in texts]
        terms = [
            _distinct_terms([text]) if ids else None
            for text, ids in zip(texts, entities, strict=True)
        ]
        return {"entities": entities, "terms": terms}

    features = with_text_columns(
        docs.select("text"), extract_features, _CONTENTS_SCHEMA
    ).filter(size("entities") > 0)
    return features.groupBy(fingerprint().alias("fingerprint")).agg(
        count("*").alias("copies"),
        first("entities").alias("entities"),
        first("terms").alias("terms"),
    )


def _entity_groups(texts: DataFrame) -> DataFrame:
    """Return the entity `groups` for each `fingerprint`, with their document frequencies in `with_entity`.

    Entities that occur in exactly the same texts have the same disclosure score for every term, so
    they are scored as one `group`. A long list of addresses then costs no more than a single address.
    """
    mentions = texts.select(
        "fingerprint", "copies", explode("entities").alias("entity")
    )
    entities = mentions.groupBy("entity").agg(
        bit_xor(xxhash64("fingerprint")).alias("group"),
        F.sum("copies").alias("with_entity"),
    )
    grouped_mentions = lookup(entities, "entity").join(mentions)
    return grouped_mentions.groupBy("fingerprint").agg(
        collect_set(struct("group", "with_entity")).alias("groups")
    )


def _revealing_terms(
    docs: DataFrame, finder: _EntityFinder, threshold: float
) -> DataFrame:
    """Return a `terms` map per `fingerprint` of term IDs to maximum disclosure scores at or above `threshold`."""
    information_content = ln(lit(docs.count()) / col("with_entity"))

    def compute_disclosure(cooccurrences: Column) -> Column:
        return try_divide(
            information_content + ln(cooccurrences / col("documents")),
            information_content,
        )

    texts = materialize(_texts_with_entities(docs, finder))
    term_col = explode("terms").alias("term")
    doc_freqs = lookup(
        document_frequencies(
            docs, _distinct_terms, only=texts.select(term_col).distinct()
        ),
        "term",
    )
    text_groups = lookup(_entity_groups(texts), "fingerprint").join(
        texts.drop("entities")
    )
    pairs = text_groups.select("*", inline("groups")).select(
        "fingerprint", "copies", "group", "with_entity", term_col
    )

    # Co-occurrences cannot exceed the smaller document frequency, so pruning on this bound drops no qualifying pair.
    upper_bound = compute_disclosure(least("with_entity", "documents"))
    candidates = materialize(doc_freqs.join(pairs).filter(upper_bound >= threshold))
    pair_counts = candidates.groupBy("group", "term", "with_entity", "documents").agg(
        F.sum("copies").alias("both")
    )
    pair_scores = pair_counts.select(
        "group", "term", compute_disclosure(col("both")).alias("disclosure")
    )

    risky_pairs = lookup(
        pair_scores.filter(col("disclosure") >= threshold), "group", "term"
    ).join(candidates.select("fingerprint", "group", "term"))
    max_scores = risky_pairs.groupBy("fingerprint", "term").agg(
        F.max("disclosure").alias("disclosure")
    )
    return max_scores.groupBy("fingerprint").agg(
        map_from_entries(collect_list(struct("term", "disclosure"))).alias("terms")
    )


def _to_code_point_spans(text: bytes, spans: list[tuple]) -> list[tuple]:
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    byte_offsets = np.array([span[1:3] for span in spans])
    code_point_offsets = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
    ).tolist()
    return [
        (span[0], start, end, span[3])
        for span, (start, end) in zip(spans, code_point_offsets, strict=True)
    ]


def _redact_spans(text: bytes, spans: list[tuple], removal_threshold: float) -> bytes:
    parts, cursor = [], 0
    for kind, start, end, disclosure in spans:
        if start >= cursor:
            parts.append(text[cursor:start])
            if kind != "term":
                parts.append(f"[{kind.upper()}]".encode())
            elif disclosure < removal_threshold:
                parts.append(
                    _word_placeholder(text[start:end].decode(errors="replace"))
                )
        cursor = max(cursor, end)
    return b"".join([*parts, text[cursor:]])


def _word_placeholder(word: str) -> bytes:
    if word.isdigit():
        return b"[NUMBER]"
    if any(map(str.isdigit, word)):
        return b"[CODE]"
    return b"[NAME]" if word[0].isupper() else b"[WORD]"
