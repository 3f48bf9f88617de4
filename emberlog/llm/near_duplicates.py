"""Cluster near-duplicate documents with locality-sensitive hashing (LSH) on DartMinHash signatures.

Exact duplicates are first collapsed into one node. Nodes with a matching signature band share a bucket.
Buckets are never capped or expanded into all pairs. Instead, edges are found in two steps:

1. Compare each member with the bucket's most central node. This connects a large cluster of near
   duplicates with one comparison per member.
2. If a bucket still spans several clusters, edges between its other members may be missing. Run the
   members of all such buckets through an exact prefix-filtered similarity join across clusters. Texts
   that share only boilerplate are pruned before pairing, since too much of their weight is unique.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    equal_null,
    explode,
    first,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from emberlog.llm.batches import text_bytes, with_text_columns
from emberlog.llm.columns import (
    join_lookup,
    fingerprint,
    lookup,
    sparse_join,
    text_or_empty,
)
from emberlog.llm.darts import WeightedSets
from emberlog.operators.components import connected_components
from emberlog.operators.joins import LookupTable, salted_join
from emberlog.plans.lineage import materialize

# Tolerance so that rounding in weight sums does not drop a pair that is exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class NearDuplicates:
    """The clusters returned by `find_near_duplicates`.

    Attributes:
        docs: The input documents.
        fingerprints: The `doc_id` and `fingerprint` of each document.
        classes: For each `fingerprint` in a multi-document cluster, the `class_id`, the
            `class_size`, and whether this text is the cluster's representative (`represents`).
    """

    docs: DataFrame
    fingerprints: DataFrame
    classes: DataFrame

    def membership(self) -> DataFrame:
        """Return each document's `doc_id`, `class_id` (the lowest id in its cluster) and `class_size`."""
        return join_lookup(
            self.fingerprints, col("fingerprint"), self.classes, "fingerprint"
        ).select(
            "doc_id",
            coalesce("class_id", "doc_id").alias("class_id"),
            coalesce("class_size", lit(1)).alias("class_size"),
        )

    def survivors(self) -> DataFrame:
        """Deduplicate `docs` to exactly one row per cluster, keeping the row with the lowest id."""
        keyed = self.docs.select(
            "doc_id", fingerprint().alias("fingerprint"), struct("*").alias("row")
        )
        clustered = join_lookup(keyed, col("fingerprint"), self.classes, "fingerprint")
        is_unique = col("class_size").isNull()
        is_canonical = col("represents") & equal_null("doc_id", "class_id")
        if (
            self.fingerprints.groupBy("doc_id", "fingerprint")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            return clustered.filter(is_unique | is_canonical).select("row.*")
        # A filter cannot distinguish rows with the same id and text, so deduplicating them needs a second scan.
        min_hash_row = min_by("row", xxhash64(to_json("row"))).alias("row")
        canonical_rows = (
            clustered.filter(is_canonical).groupBy("fingerprint").agg(min_hash_row)
        )
        return (
            clustered.filter(is_unique)
            .select("row.*")
            .union(canonical_rows.select("row.*"))
        )


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 32,
    band_size: int = 5
) -> NearDuplicates:
    """Cluster documents into the connected components of pairs with similarity of at least `threshold`.

    Similarity is the weighted Jaccard over shingles of `shingle_words` words, where a shingle that
    occurs n times has weight 1 + ln n; without repeats it is the plain Jaccard. Words are runs of
    letters, digits and non-ASCII characters, with A to Z lowercased. Every edge is verified exactly.
    A pair is missed only if it shares no band. With the defaults, the false negative rate is 3 in a
    million at the threshold and lower above it.

    A text shorter than one shingle matches texts with the same words. A text with no words matches
    its exact duplicates, so null and empty texts form one cluster. Repeated rows count as duplicates.
    A null id is the lowest only in a cluster with no other ids. Clusters with the same lowest id
    share a `class_id`, but each keeps its own representative. Columns other than `doc_id` and `text`
    only break ties. Empty input produces no clusters.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")

    def compute_band_keys(texts: list[bytes]) -> dict:
        return {
            "buckets": list(
                WeightedSets.of_shingles(texts, shingle_words).band_keys(
                    bands, band_size
                )
            )
        }

    signatures = with_text_columns(
        docs.select("doc_id", "text"), compute_band_keys, "buckets array<bigint>"
    )
    signatures = materialize(
        signatures.select("doc_id", fingerprint().alias("fingerprint"), "buckets")
    )
    deduplicated = signatures.groupBy("fingerprint").agg(
        first("buckets").alias("buckets"),
        F.min("doc_id").alias("lowest_id"),
        count("*").alias("copies"),
    )
    nodes = materialize(deduplicated.withColumn("node", monotonically_increasing_id()))

    members = materialize(_find_shared_buckets(nodes))
    verifier = _Verifier(
        _build_text_lookup(docs, nodes, members), shingle_words, threshold - _EPSILON
    )
    roots = lookup(
        connected_components(verifier.links(_pairs_with_centres(members))), "node"
    )
    missing_edges = verifier.links(
        verifier.pairs_across_classes(_find_unresolved_members(members, roots))
    )
    if not missing_edges.isEmpty():
        roots = lookup(connected_components(roots.table.union(missing_edges)), "node")
    return NearDuplicates(
        docs, signatures.drop("buckets"), _build_classes(_with_root(nodes, roots))
    )


def _with_root(rows: DataFrame, roots: LookupTable) -> DataFrame:
    return roots.join(rows, "left").withColumn("root", coalesce("root", "node"))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per `bucket` and member `node`, for buckets with a `size` of at least 2."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("size"))
    return lookup(bucket_sizes.filter(col("size") > 1), "bucket").join(members)


def _build_text_lookup(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> LookupTable:
    """Build a `node` to `text` lookup for nodes that share a bucket. No other texts are compared."""
    candidate_nodes = nodes.select("node", "fingerprint").join(
        members.select("node").distinct(), "node"
    )
    texts = docs.select(
        fingerprint().alias("fingerprint"), text_or_empty().alias("text")
    )
    candidate_texts = sparse_join(texts, lookup(candidate_nodes, "fingerprint"))
    return lookup(
        candidate_texts.select("node", "text").dropDuplicates(["node"]), "node"
    )


def _pairs_with_centres(members: DataFrame) -> DataFrame:
    """Pair each bucket member with the bucket's centre, the node with the largest sum of bucket sizes."""
    scored = members.withColumn(
        "centrality", F.sum("size").over(Window.partitionBy("node"))
    )
    centres = scored.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("other")
    )
    pairs = lookup(centres, "bucket").join(members)
    return pairs.filter(col("node") != col("other")).select("node", "other")


def _find_unresolved_members(members: DataFrame, roots: LookupTable) -> DataFrame:
    """Return the `node` and `root` of the members of buckets that may contain an undiscovered edge."""
    clustered = _with_root(members.filter(col("size") > 2), roots)
    spanning_buckets = (
        clustered.groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("spans"))
        .filter("spans")
    )
    return (
        lookup(spanning_buckets, "bucket")
        .join(clustered)
        .select("node", "root")
        .distinct()
    )


@dataclass(frozen=True)
class _Verifier:
    """Candidate generation and verification steps that need the document text."""

    texts: LookupTable
    shingle_words: int
    threshold: float

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the (`node`, `other`) pairs whose exact similarity meets the threshold."""
        size = self.shingle_words

        def score_pairs(texts: list[bytes], other_texts: list[bytes]) -> dict:
            sets = WeightedSets.of_shingles(texts, size)
            other_sets = WeightedSets.of_shingles(other_texts, size)
            return {"similarity": sets.similarities(other_sets)}

        with_text = self.texts.join(materialize(pairs.distinct()))
        swapped = with_text.select("node", "other", col("text").cast("binary")).toDF(
            "other", "node", "other_text"
        )
        inputs = [text_bytes(), col("other_text")]
        scored = with_text_columns(
            self.texts.join(swapped), score_pairs, "similarity double", inputs
        )
        return materialize(
            scored.filter(col("similarity") >= self.threshold).select("node", "other")
        )

    def pairs_across_classes(self, nodes: DataFrame) -> DataFrame:
        """Return candidate pairs of nodes with different roots that pass the overlap bounds.

        For each shingle, the cluster with the most prefix entries is joined only to the other
        clusters. The join is salted to spread skewed shingles across tasks.
        """
        prefixes = materialize(self._prefixes(nodes))
        cluster_stats = prefixes.groupBy("shingle", "root").agg(
            count("*").alias("count"),
            F.min("total").alias("total"),
            F.max("reach").alias("reach"),
        )
        shingle_stats = cluster_stats.groupBy("shingle").agg(
            count("*").alias("classes"),
            F.max(struct("count", "root"))["root"].alias("main"),
            F.min("total").alias("least_total"),
            F.max("reach").alias("most_reach"),
        )
        shared_prefixes = lookup(
            shingle_stats.filter(col("classes") > 1), "shingle"
        ).join(prefixes)
        candidates = materialize(
            shared_prefixes.filter("total <= most_reach AND least_total <= reach")
        )
        other_node = struct("node", "root", "total", "reach").alias("outsider")
        pairs = salted_join(
            candidates,
            candidates.filter("root != main").select("shingle", other_node),
            ["shingle"],
        )
        may_match = "(root = main OR outsider.root < root) AND outsider.total <= reach AND total <= outsider.reach"
        return pairs.filter(may_match).select(
            "outsider.node", col("node").alias("other")
        )

    def _prefixes(self, nodes: DataFrame) -> DataFrame:
        """Return each `shingle` that could be the rarest one a node shares with a match in another cluster.

        Their overlap is at most the weight of that shingle and the node's more frequent ones. This
        gives `reach`, an upper bound on the matching node's `total` weight.
        """
        size = self.shingle_words
        threshold = self.threshold

        def extract_shingles(texts: list[bytes]) -> dict:
            sets = WeightedSets.of_shingles(texts, size)
            entries = pa.StructArray.from_arrays(
                [sets.elements, sets.weights], ["shingle", "weight"]
            )
            offsets = np.searchsorted(sets.owners, np.arange(sets.count + 1))
            return {
                "entries": pa.ListArray.from_arrays(offsets, entries),
                "total": sets.totals(),
            }

        schema = "entries array<struct<shingle: bigint, weight: double>>, total double"
        shingled = with_text_columns(
            lookup(nodes, "node").join(self.texts.table), extract_shingles, schema
        )
        entries = materialize(shingled.drop("text")).select(
            "node", "root", "total", inline("entries")
        )
        shingle_stats = entries.groupBy("shingle").agg(
            count("*").alias("frequency"),
            (F.min("root") < F.max("root")).alias("crosses"),
        )
        frequency_window = Window.partitionBy("node").orderBy(
            desc("frequency"), "shingle"
        )
        shared_shingles = lookup(shingle_stats.filter("crosses"), "shingle").join(
            entries
        )
        overlap_bounds = shared_shingles.withColumn(
            "overlap", F.sum("weight").over(frequency_window)
        )
        max_match_weight = col("overlap") * (1 + threshold) / threshold - col("total")
        prefixes = overlap_bounds.filter(col("overlap") >= threshold * col("total"))
        return prefixes.select(
            "shingle", "node", "root", "total", max_match_weight.alias("reach")
        )


def _build_classes(nodes: DataFrame) -> DataFrame:
    sort_key = struct(col("lowest_id").isNull(), "lowest_id", "fingerprint")
    clusters = nodes.groupBy("root").agg(
        F.min(sort_key).alias("lowest"), F.sum("copies").alias("class_size")
    )
    members = lookup(clusters.filter(col("class_size") > 1), "root").join(
        nodes.select("root", "fingerprint")
    )
    return members.select(
        "fingerprint",
        col("lowest.lowest_id").alias("class_id"),
        "class_size",
        (col("fingerprint") == col("lowest.fingerprint")).alias("represents"),
    )
