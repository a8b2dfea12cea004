"""Cluster near-duplicate documents using BagMinHash LSH banding and exact multiset overlap.

Identical texts are first deduplicated into one node. Nodes that share a band are candidates, but the pairs in
a bucket are never enumerated, because one bucket may hold a third of the corpus. Instead:

1. Verify each node against one pivot, the most central node of its buckets. This clusters most duplicates.
2. Where a pivot's buckets still span several clusters, prune nodes that share too few shingles with other
   clusters to match even their best candidate there. This removes documents that only share a passage.
3. Compare the remaining nodes exactly, in tiles of bounded size that emit only edges that merge clusters.

No step loses connectivity between matching candidates.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from shelfledger.llm import arrays
from shelfledger.llm.bag_minhash import (
    compute_band_keys,
    build_shingle_bags,
    weighted_jaccard,
)
from shelfledger.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    map_texts,
    clean_text,
)
from shelfledger.operators.components import connected_components
from shelfledger.operators.skew import (
    salted_lookup_join,
    salted_summary_join,
    repartition_by_keys,
)
from shelfledger.sources.scratch import materialize_as_parquet

_CHUNK_BYTES = 1 << 17
_LINKS_PER_TASK = 1_000_000
_NODE_WEIGHT = 500
_COLUMNS_PER_BATCH = 512
_ROWS_PER_BATCH = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their bags of ``shingle_words``-word shingles have a weighted Jaccard of at least ``threshold``.

    A matching pair shares none of the ``bands`` with probability at most (1 - threshold ** rows) ** bands: three
    in a million with the defaults. ``tile_shingles`` bounds per-task memory and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    tile_shingles: int = 500_000


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id`` and its cluster's ``class_id`` and ``class_size`` (row count) for each row of ``docs``.

    A cluster is a connected component of matching documents, identified by its smallest ``doc_id``. Words
    are compared in lower case and without punctuation, and the similarity threshold is inclusive.

    A text shorter than a shingle counts as one shingle. Texts without words match only identical texts, with
    null treated as empty. Long texts are never truncated. Null ids are kept, but ``class_id`` is null only if
    all ids in the cluster are null. Duplicate rows are preserved, other columns are ignored, and empty input
    returns an empty result.
    """
    return _assign_clusters(docs, similarity).select("doc_id", "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row of ``docs``, with all its columns, per cluster from :func:`cluster_near_duplicates`.

    The row whose id equals ``class_id`` is kept. Ties are broken by text hash, and duplicate rows are reduced to one.
    """
    key_col = f"row_{uuid.uuid4().hex}"
    row_key = struct(
        col("doc_id").cast("long").alias("doc_id"), _fingerprint().alias("fingerprint")
    )
    duplicate_keys = materialize_as_parquet(
        _assign_clusters(docs, similarity)
        .filter("class_size > 1")
        .groupBy(struct("doc_id", "fingerprint").alias(key_col), "stays")
        .count()
        .filter("count > 1 OR NOT stays")
    )
    unique_docs = docs.join(
        broadcast_if_small(duplicate_keys.select(key_col)),
        row_key == col(key_col),
        "left_anti",
    )
    repeated_canonical_keys = duplicate_keys.filter("stays").select(key_col)
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    canonical_copies = docs.join(
        broadcast_if_small(repeated_canonical_keys),
        row_key == col(key_col),
        "left_semi",
    )
    return unique_docs.union(
        canonical_copies.withColumn(key_col, row_key)
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _fingerprint() -> Column:
    return unhex(md5(clean_text()))


def _salted_lookup(
    nodes: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Salt the join to handle skew: one bucket, shingle, candidate group or cluster may hold a third of all nodes."""
    return salted_summary_join(nodes, summary, [key], "node", how)


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_buckets(texts: pa.Array) -> pa.Array:
        return compute_band_keys(
            build_shingle_bags(texts, similarity.shingle_words),
            similarity.bands,
            similarity.rows,
        )

    docs = select_id_and_text(docs).withColumn("fingerprint", _fingerprint())
    buckets = map_texts("text", compute_buckets, "array<long>", _CHUNK_BYTES)
    hashed_docs = materialize_as_parquet(
        docs.select("doc_id", "fingerprint", buckets.alias("buckets"))
    )
    nodes = materialize_as_parquet(
        hashed_docs.groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )

    node_pivots = _assign_pivots(nodes)
    texts = _get_node_texts(nodes.join(node_pivots, "node", "left_semi"), docs)
    clusters = _connected_components(_build_pivot_edges(node_pivots, texts, similarity))
    unresolved = _find_unresolved_nodes(node_pivots, clusters)
    if not unresolved.isEmpty():
        candidates = _contenders(
            unresolved,
            _count_cross_cluster_shingles(unresolved, texts, similarity),
            similarity.threshold,
        )
        clusters = _connected_components(
            clusters.union(_links_in_tiles(candidates, texts, similarity))
        )
    return _label_rows(hashed_docs, nodes, clusters)


def _assign_pivots(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` of each bucket it shares, and that pivot's centrality score, ``pull``."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    candidates = materialize_as_parquet(
        _salted_lookup(members, shared_buckets, "bucket")
        .groupBy("node")
        .agg(F.sum("count").alias("pull"), collect_list("bucket").alias("buckets"))
    )
    scored_members = candidates.select(
        "node", "pull", explode("buckets").alias("bucket")
    )
    pivots = scored_members.groupBy("bucket").agg(
        F.max(struct("pull", col("node").alias("pivot"))).alias("best")
    )
    return materialize_as_parquet(
        _salted_lookup(scored_members, pivots, "bucket")
        .select("node", "best.*")
        .distinct()
    )


def _get_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the ``text`` of each ``node``, read from its first document to avoid shuffling all copies together."""
    doc_keys = materialize_as_parquet(
        nodes.select("node", struct("doc_id", "fingerprint").alias("first"))
    )
    matched_docs = docs.join(
        broadcast_if_small(doc_keys), struct("doc_id", "fingerprint") == col("first")
    )
    return materialize_as_parquet(
        matched_docs.select("node", "text").dropDuplicates(["node"])
    )


def _build_pivot_edges(
    node_pivots: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    @arrow_udf("double")
    def compute_jaccard(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        sizes = (
            pc.binary_length(left_texts).to_numpy()
            + pc.binary_length(right_texts).to_numpy()
        )
        bags = (
            [
                build_shingle_bags(side[chunk], similarity.shingle_words)
                for side in (left_texts, right_texts)
            ]
            for chunk in arrays.chunk_slices(sizes, _CHUNK_BYTES)
        )
        return pa.array(np.concatenate([weighted_jaccard(*pair) for pair in bags]))

    pairs = (
        node_pivots.groupBy("node")
        .agg(F.max(struct("pull", "pivot"))["pivot"].alias("pivot"))
        .filter("node != pivot")
    )
    pairs = salted_lookup_join(
        pairs.join(texts, "node"),
        texts.toDF("pivot", "pivot_text"),
        ["pivot"],
        "node",
        "inner",
    )
    return pairs.filter(
        compute_jaccard("text", "pivot_text") >= similarity.threshold
    ).select("node", "pivot")


def _find_unresolved_nodes(node_pivots: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return ``circle``, ``node`` and ``class`` for candidate groups that span multiple clusters.

    A candidate group (``circle``) combines the buckets whose pivots are in one cluster, and uses that cluster's id.
    """
    assignments = materialize_as_parquet(
        salted_lookup_join(
            node_pivots, clusters.toDF("pivot", "circle"), ["pivot"], salt_by="node"
        )
        .join(clusters, "node", "left")
        .select(
            coalesce("circle", "pivot").alias("circle"),
            "node",
            coalesce("class", "node").alias("class"),
        )
        .distinct()
    )
    mixed_groups = assignments.filter("class != circle").select("circle").distinct()
    return materialize_as_parquet(
        _salted_lookup(assignments, mixed_groups, "circle", "left_semi")
    )


def _count_cross_cluster_shingles(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count each unresolved node's total shingles (``size``) and those also found in another cluster (``crossing``)."""
    shingle_hashes = map_texts(
        "text",
        lambda batch: _shingle_occurrence_hashes(batch, similarity),
        "array<long>",
        _CHUNK_BYTES,
    )
    members = unresolved.select("node", "class").distinct().join(texts, "node")
    bags = materialize_as_parquet(
        members.select("node", "class", shingle_hashes.alias("units"))
    )
    node_shingles = bags.select(
        "node", "class", F.size("units").alias("size"), explode("units").alias("unit")
    )
    cross_cluster_shingles = (
        node_shingles.groupBy("unit")
        .agg((F.min("class") < F.max("class")).alias("crosses"))
        .filter("crosses")
    )
    matched_shingles = _salted_lookup(
        node_shingles, cross_cluster_shingles.select("unit"), "unit", "left_semi"
    )
    return matched_shingles.groupBy("node", "size").agg(count("*").alias("crossing"))


def _contenders(
    unresolved: DataFrame, counts: DataFrame, threshold: float
) -> DataFrame:
    """Return the unresolved rows whose node could still match another cluster, with the node's ``weight``.

    Nodes in different clusters share only cross-cluster shingles, and their other shingles only enlarge the
    union. The partner with the fewest other shingles therefore gives an upper bound on similarity. For a node
    in the group's pivot cluster, that partner must be outside the cluster. At threshold t, the smaller node of
    a matching pair shares at least 2t / (1 + t) of its shingles; nodes that can meet this bound are ``strong``.
    """
    size = col("size")
    n_cross_cluster = col("crossing")
    is_outside = col("class") != col("circle")

    def meets_bound(min_ratio: float, union_size: Column) -> Column:
        return n_cross_cluster / union_size + 1e-9 >= min_ratio

    candidates = materialize_as_parquet(
        unresolved.join(counts.filter(meets_bound(threshold, size)), "node")
    )
    group_minimums = candidates.groupBy("circle").agg(
        F.min(size - n_cross_cluster).alias("fewest"),
        F.min(when(is_outside, size - n_cross_cluster)).alias("fewest_outside"),
    )
    min_union_size = size + when(is_outside, col("fewest")).otherwise(
        col("fewest_outside")
    )
    has_high_overlap = meets_bound(2 * threshold / (1 + threshold), size)
    return materialize_as_parquet(
        _salted_lookup(candidates, group_minimums, "circle")
        .filter(meets_bound(threshold, min_union_size))
        .select(
            "circle",
            "node",
            "class",
            (size + _NODE_WEIGHT).alias("weight"),
            has_high_overlap.alias("strong"),
        )
    )


def _links_in_tiles(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the remaining edges by comparing blocks of nodes within each candidate group.

    Every missing edge has an endpoint outside the group's pivot cluster and a high-overlap (``strong``) endpoint.
    Whichever of those two sets has the lower total weight is the probe side: each of its blocks is compared
    once with every block in the group.
    """
    is_outside = col("class") != col("circle")
    has_high_overlap = col("strong")
    outside_weight, high_overlap_weight = (
        F.sum(col("weight") * flag.cast("int"))
        for flag in (is_outside, has_high_overlap)
    )
    tile_plans = candidates.groupBy("circle").agg(
        (outside_weight <= high_overlap_weight).alias("outside_leads"),
        ceil(
            least(outside_weight, high_overlap_weight) / similarity.tile_shingles
        ).alias("leading"),
        ceil(
            (F.sum("weight") - least(outside_weight, high_overlap_weight))
            / similarity.tile_shingles
        ).alias("following"),
        (F.min("class") < F.max("class")).alias("is_mixed"),
    )
    is_probe = when(col("outside_leads"), is_outside).otherwise(has_high_overlap)
    salt = xxhash64("node")
    n_probe_blocks, n_other_blocks, block, paired_block = map(
        col, ("leading", "following", "block", "other")
    )
    tiled = (
        _salted_lookup(
            candidates, tile_plans.filter("is_mixed AND leading > 0"), "circle"
        )
        .join(texts, "node")
        .withColumn(
            "block",
            when(is_probe, pmod(salt, n_probe_blocks)).otherwise(
                n_probe_blocks + pmod(salt, n_other_blocks)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0),
                    n_probe_blocks - 1 + when(is_probe, n_other_blocks).otherwise(0),
                )
            ),
        )
        .withColumns(
            {"low": least(block, paired_block), "high": greatest(block, paired_block)}
        )
        .select("circle", "low", "high", "block", "class", "text")
    )
    tiles = repartition_by_keys(tiled, "circle", "low", "high").groupBy(
        "circle", "low", "high"
    )
    return tiles.applyInArrow(
        lambda tile: _compare_tile(tile, similarity), "node long, parent long"
    )


def _shingle_occurrence_hashes(
    texts: pa.Array, similarity: SimilarityConfig
) -> pa.Array:
    hashes, offsets = build_shingle_bags(texts, similarity.shingle_words).units()
    return arrays.to_list_array(hashes.view(np.int64), offsets)


def _compare_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return cluster edges for two blocks, counting overlaps by matrix multiplication over cross-cluster shingles."""
    clusters = tile["class"].to_numpy()
    left_rows, right_rows = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side].to_numpy())
        for side in ("low", "high")
    )
    row_indices, col_indices, sizes = _find_cross_cluster_shingles(
        tile["text"].combine_chunks(), clusters, similarity
    )

    overlaps = np.zeros((len(left_rows), len(right_rows)))
    for start in range(0, col_indices.max(initial=-1) + 1, _COLUMNS_PER_BATCH):
        chunk = slice(
            *np.searchsorted(col_indices, [start, start + _COLUMNS_PER_BATCH])
        )
        incidence = np.zeros(
            (len(tile), col_indices[chunk][-1] - start + 1), np.float32
        )
        incidence[row_indices[chunk], col_indices[chunk] - start] = 1
        overlaps += incidence[left_rows] @ incidence[right_rows].T

    # In a tile of near-duplicates almost every pair matches, so contract the edges in small row batches.
    edges = []
    for batch in np.array_split(
        np.arange(len(left_rows)), len(left_rows) // _ROWS_PER_BATCH + 1
    ):
        union_sizes = (
            sizes[left_rows[batch], None] + sizes[right_rows] - overlaps[batch]
        )
        left, right = np.nonzero(overlaps[batch] / union_sizes >= similarity.threshold)
        edges.append(
            _build_star_edges(
                clusters[left_rows[batch[left]]], clusters[right_rows[right]]
            )
        )
    return _build_star_edges(
        *(endpoints.to_numpy() for endpoints in pa.concat_tables(edges).columns)
    )


def _find_cross_cluster_shingles(
    texts: pa.Array, clusters: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, ...]:
    """Return text and shingle indices of cross-cluster shingles, sorted by shingle, and each text's shingle count."""
    hash_chunks = [
        _shingle_occurrence_hashes(texts[chunk], similarity)
        for chunk in arrays.text_slices(texts, _CHUNK_BYTES)
    ]
    hashes, offsets = arrays.flatten_list_array(pa.chunked_array(hash_chunks))
    order = np.argsort(hashes)
    row_indices = arrays.group_indices(offsets)[order]
    is_run_start = arrays.run_starts(hashes[order])
    run_offsets = np.flatnonzero(is_run_start)
    is_cross_cluster = np.logical_or.reduceat(
        arrays.run_starts(clusters[row_indices]) & ~is_run_start, run_offsets
    )
    is_cross_cluster = np.repeat(
        is_cross_cluster, np.diff(run_offsets, append=len(row_indices))
    )
    return (
        row_indices[is_cross_cluster],
        np.cumsum(is_run_start[is_cross_cluster]) - 1,
        np.diff(offsets),
    )


def _build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Reduce each component to a star: one edge from every other ``node`` to its smallest node, ``parent``."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        edges = parents[edges]
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.table({"node": nodes[non_roots], "parent": nodes[parents[non_roots]]})


def _connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``class`` for all but each component's smallest node. Edges are contracted locally first."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield from _build_star_edges(
                *(
                    endpoints.to_numpy()
                    for endpoints in pa.Table.from_batches(buffered).columns
                )
            ).to_batches()

    edges = materialize_as_parquet(edges)
    partitioned = edges.repartition(max(math.ceil(edges.count() / _LINKS_PER_TASK), 1))
    return materialize_as_parquet(
        connected_components(
            partitioned.mapInArrow(contract_partition, "node long, parent long")
        ).toDF("node", "class")
    )


def _label_rows(
    hashed_docs: DataFrame, nodes: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Label each row with ``class_id``, ``class_size`` and whether it is the cluster's canonical row (``stays``)."""
    members = (
        nodes.drop("buckets")
        .join(clusters, "node", "left")
        .withColumn("class", coalesce("class", "node"))
    )
    sort_key = struct(
        isnull("doc_id"), col("doc_id").alias("id"), col("fingerprint").alias("text")
    )
    cluster_summary = (
        members.groupBy("class")
        .agg(F.min(sort_key).alias("head"), F.sum("copies").alias("size"))
        .filter("size > 1")
    )
    cluster_lookup = materialize_as_parquet(
        _salted_lookup(members, cluster_summary, "class").select(
            "fingerprint", "head", "size"
        )
    )
    canonical = col("head")
    is_singleton = isnull("size")
    return salted_lookup_join(
        hashed_docs, cluster_lookup, ["fingerprint"], salt_by="doc_id"
    ).select(
        "doc_id",
        "fingerprint",
        when(is_singleton, col("doc_id")).otherwise(canonical["id"]).alias("class_id"),
        coalesce("size", lit(1)).alias("class_size"),
        (
            is_singleton
            | (
                canonical["id"].eqNullSafe(col("doc_id"))
                & (canonical["text"] == col("fingerprint"))
            )
        ).alias("stays"),
    )
