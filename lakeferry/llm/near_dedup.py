"""Near-duplicate document clustering using BagMinHash LSH with exact shingle verification.

Two texts share an edge if the weighted Jaccard similarity of their bags of word shingles meets a
threshold. Clusters are the connected components of this graph. Buckets are never expanded into
all pairs or truncated:

1. Collapse documents with identical bags into one node.
2. Bucket nodes whose signatures match in a band. Verify each against the bucket's most central
   node, which resolves a bucket of near duplicates regardless of its size.
3. Buckets whose remaining nodes still span multiple clusters, e.g. due to a common passage, may
   contain more edges. Find all of these with an exact prefix filter over the nodes' shingles.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.llm.bag_minhash import (
    hash_bands,
    hash_shingle_occurrences,
    build_shingle_bags,
    compute_signatures,
)
from lakeferry.llm.chunks import Columns, map_chunks
from lakeferry.llm.corpus import (
    KEY_SCHEMA,
    corpus_join,
    corpus_settings,
    document_key,
    select_documents_by_key,
    hint_shuffle_hash,
    text_bytes,
)
from lakeferry.operators.graph import connected_components
from lakeferry.plans.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters.

    A pair with similarity ``s`` shares no bucket with probability
    ``(1 - s ** band_slots) ** bands``: one in twenty million at the threshold with these defaults.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_slots) < 1
        ):
            raise ValueError(
                "the threshold must lie in (0, 1] and all sizes must be positive"
            )

    @property
    def overlap_share(self) -> float:
        """Minimum ratio of overlap to combined bag size for a match, with a rounding tolerance."""
        return self.threshold / (1 + self.threshold) * (1 - 1e-12)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``key`` and ``doc_id``, with ``class_id``, ``class_size`` and ``kept``.

    A cluster is identified by its lowest id, and that document is kept. Duplicate input rows
    produce duplicate output rows. A text shorter than a shingle only matches texts with the same
    words, so null, empty and blank texts form one cluster.
    """
    texts = docs.select(document_key(), text_bytes())
    with corpus_settings(docs.sparkSession):
        signatures = materialize(_signed(texts, similarity))
        distinct_bags = signatures.groupBy("bag").agg(
            F.min("key").alias("key"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
        # These ids are stable once materialized, and are cheaper to shuffle than document keys.
        nodes = materialize(
            distinct_bags.withColumn("node", F.monotonically_increasing_id())
        )
        roots = _find_cluster_roots(nodes, texts, similarity)
        nodes = materialize(_with_cluster_root(nodes.drop("buckets"), roots))
        clusters = nodes.groupBy("leader").agg(
            F.min("key").alias("least"), F.sum("copies").alias("class_size")
        )
        bag_clusters = corpus_join(nodes.select("bag", "leader"), clusters, ["leader"])
        rows = corpus_join(signatures.drop("buckets"), bag_clusters, ["bag"])
    return rows.select(
        "key.doc_id",
        F.col("least.doc_id").alias("class_id"),
        "class_size",
        (F.col("key") == F.col("least")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, choosing the lowest id and preserving all columns."""
    return select_documents_by_key(
        docs, find_near_duplicates(docs, similarity).filter("kept")
    )


def _signed(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's ``key``, shingle ``bag`` hash and LSH ``buckets``."""
    shingle_words = similarity.shingle_words
    bands = similarity.bands
    seed = similarity.seed
    num_slots = bands * similarity.band_slots

    def hash_chunk(chunk: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_bags(chunk["text"], shingle_words)
        buckets = hash_bands(
            compute_signatures(shingles, offsets, num_slots, seed), bands
        ).view(np.int64)
        bags = (shingles[start:stop] for start, stop in pairwise(offsets.tolist()))
        return {
            "key": chunk["key"],
            "bag": [xxhash.xxh3_128_digest(bag) for bag in bags],
            "buckets": pa.FixedSizeListArray.from_arrays(buckets.ravel(), bands),
        }

    return map_chunks(
        texts, hash_chunk, f"{KEY_SCHEMA}, bag binary, buckets array<bigint>"
    )


def _build_token_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``node`` with its shingle bag encoded as a set of ``tokens``."""

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_bags(chunk["text"], shingle_words)
        tokens = hash_shingle_occurrences(shingles, offsets).view(np.int64)
        return {
            "node": chunk["node"],
            "tokens": pa.ListArray.from_arrays(offsets, tokens),
        }

    return map_chunks(
        texts.select("node", "text"), tokenize_chunk, "node long, tokens array<long>"
    )


def _find_cluster_roots(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cluster root (``leader``) of each ``node`` connected to a lower node id."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    members = materialize(corpus_join(members, shared_buckets, ["bucket"]))
    # Rank by bucket collisions, since an original shares the most buckets with its near duplicates.
    centrality = members.groupBy("node").agg(F.sum("count").alias("company"))
    central_node = F.max(F.struct("company", "node"))["node"].alias("other")
    centres = members.join(centrality, "node").groupBy("bucket").agg(central_node)
    non_central = materialize(
        corpus_join(members, centres, ["bucket"]).filter("node != other")
    )

    candidates = nodes.select("node", "key").join(centrality, "node", "left_semi")
    texts = texts.join(hint_shuffle_hash(candidates), "key").dropDuplicates(["key"])
    bags = materialize(_build_token_sets(texts, similarity.shingle_words))
    roots = connected_components(
        _verified(non_central.select("node", "other"), bags, similarity)
    )

    non_central = _with_cluster_root(
        non_central.filter("count > 2").select("bucket", "node"), roots
    )
    bucket_flags = non_central.groupBy("bucket").agg(
        (F.min("leader") != F.max("leader")).alias("mixed")
    )
    unresolved = corpus_join(
        non_central, bucket_flags.filter("mixed"), ["bucket"], "left_semi"
    )
    unresolved = unresolved.select("node", "leader").distinct()
    bags = materialize(bags.join(hint_shuffle_hash(unresolved), "node"))
    pairs = materialize(_prefix_filter_candidates(bags, similarity))
    return connected_components(
        roots.union(_verified(pairs, bags.drop("leader"), similarity))
    )


def _with_cluster_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "leader", F.coalesce("leader", "node")
    )


def _verified(
    pairs: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges for the (``node``, ``other``) pairs that meet the similarity threshold."""
    pairs = corpus_join(pairs.distinct(), bags.toDF("other", "other_tokens"), ["other"])
    overlap = F.size(F.array_intersect("tokens", "other_tokens"))
    min_overlap = similarity.overlap_share * (F.size("tokens") + F.size("other_tokens"))
    edges = pairs.join(bags.hint("merge"), "node").filter(overlap >= min_overlap)
    return edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("leader"),
    )


def _prefix_filter_candidates(
    bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate candidate (``node``, ``other``) pairs that include every cross-cluster edge.

    See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With tokens
    sorted by ascending frequency, two matching bags must share a token early enough for both to
    still achieve the required overlap. A token's ``reach`` is the largest size of the other bag
    for which that holds. Tokens confined to one cluster are discarded, so a text that shares only
    a passage with others is left with no prefix tokens.
    """
    tokens = bags.select(
        "node",
        "leader",
        F.size("tokens").alias("size"),
        F.explode("tokens").alias("token"),
    )
    token_stats = tokens.groupBy("token").agg(
        F.count("*").alias("holders"),
        (F.min("leader") != F.max("leader")).alias("crossing"),
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "token")
    max_other_size = F.row_number().over(
        frequency_window
    ) / similarity.overlap_share - F.col("size")
    prefixes = materialize(
        corpus_join(tokens, token_stats.filter("crossing"), ["token"])
        .select("token", "leader", "node", "size", max_other_size.alias("reach"))
        .filter(F.col("reach") >= similarity.threshold * F.col("size"))
    )
    # For the smaller bag in a pair, `reach` must be at least its own size.
    index_prefixes = prefixes.filter("reach >= size").toDF(
        "token", "other_leader", "other", "other_size", "other_reach"
    )
    size_filter = "other_size <= least(size, reach) AND size <= other_reach"
    # Join at the cluster level first to avoid generating pairs within a cluster.
    cluster_bounds = index_prefixes.groupBy("token", "other_leader").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    probes = (
        corpus_join(prefixes, cluster_bounds, ["token"])
        .filter(f"leader != other_leader AND {size_filter}")
        .drop("other_size", "other_reach")
    )
    pairs = corpus_join(index_prefixes, probes, ["token", "other_leader"])
    return pairs.filter(size_filter).select(
        F.col("other").alias("node"), F.col("node").alias("other")
    )
