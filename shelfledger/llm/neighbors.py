"""Approximate nearest neighbour search by cosine similarity, using balanced posting lists.

See Chen et al., "SPANN: Highly-efficient Billion-scale Approximate Nearest Neighbor Search" (2021). Centroids
are fitted to a bounded sample. Each vector is assigned to its nearest list, and boundary vectors are replicated
to several. A query traverses the centroid graph, prunes lists that are much farther than the nearest one, and
scans the rest. Small lists are packed into blocks and oversized ones are split across blocks to bound task size.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    inline_outer,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from shelfledger.llm import arrays
from shelfledger.llm.centroids import (
    CentroidGraph,
    ProbeConfig,
    fit_balanced_centroids,
    assign_to_lists,
)
from shelfledger.llm.corpus import broadcast_model, hash_sample
from shelfledger.operators.skew import shuffle_partitions
from shelfledger.sources.scratch import materialize_as_parquet

BLOCK_ROWS = 4096
QUERIES_PER_TASK = 16_384

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_ROUTES_TYPE = "array<struct<block: long, lists: array<int>>>"
_MIN_SAMPLE_PER_LIST = 8
_QUERIES_PER_BATCH = 256
_ROUNDING_TOLERANCE = 1e-9


class VectorIndex(NamedTuple):
    """Posting-list index. ``entries`` has ``vec_id``, ``embedding`` and ``lists``. An empty index has no graph."""

    entries: DataFrame
    graph: CentroidGraph | None
    list_sizes: np.ndarray


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by ``vec_id``, keeping the ``embedding`` that sorts first.

    A row is invalid if its id is null, or its vector is null, empty or zero, or has a null or non-finite component.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_df = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"), vector
    ).filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min(vector).alias("embedding"))


def build_index(
    embeddings: DataFrame,
    list_size: int = 32,
    replicas: int = 4,
    max_ratio: float = 1.5,
    sample_size: int = 32_768,
) -> VectorIndex:
    """Index each vector from :func:`get_valid_vectors` in up to ``replicas`` lists (see :func:`assign_to_lists`).

    Creates one posting list per ``list_size`` vectors, capped by how many centroids a sample of ``sample_size``
    vectors can support. Shorter vectors are treated as zero-padded. Other columns are ignored.
    """
    vectors = materialize_as_parquet(get_valid_vectors(embeddings))
    n_vectors, dim = vectors.agg(count("*"), F.max(F.size("embedding"))).first()
    if not n_vectors:
        return VectorIndex(
            vectors.withColumn("lists", array().cast("array<int>")),
            None,
            np.empty(0, np.int64),
        )

    sample = np.unique(
        _to_unit_vectors(
            _sample_vectors(vectors, sample_size, seed=1)["embedding"], dim
        ),
        axis=0,
    )
    n_lists = max(min(n_vectors // list_size, len(sample) // _MIN_SAMPLE_PER_LIST), 1)
    centroids = fit_balanced_centroids(sample, n_lists)
    centroids_bc = broadcast_model(embeddings.sparkSession, centroids)

    @arrow_udf("array<int>")
    def assign_lists(embedding: pa.Array) -> pa.Array:
        lists, is_assigned = assign_to_lists(
            _to_unit_vectors(embedding, dim), centroids_bc.value, replicas, max_ratio
        )
        return arrays.to_list_array(
            lists[is_assigned].astype(np.int32),
            arrays.counts_to_offsets(is_assigned.sum(axis=1)),
        )

    entries = materialize_as_parquet(
        vectors.withColumn("lists", assign_lists("embedding"))
    )
    postings = entries.select(posexplode("lists").alias("choice", "list_id"))
    list_stats = (
        postings.groupBy("list_id")
        .agg(count("*"), F.min("choice"))
        .toArrow()
        .sort_by("list_id")
    )
    list_ids, sizes, min_rank = (column.to_numpy() for column in list_stats.columns)
    primary_ids = list_ids[min_rank == 0]
    return VectorIndex(
        entries,
        CentroidGraph.of(primary_ids, centroids[primary_ids]),
        np.bincount(list_ids, sizes).astype(int),
    )


def tune_probe(
    index: VectorIndex, k: int, target_recall: float = 0.98, n_queries: int = 200
) -> tuple[ProbeConfig, float]:
    """Return the narrowest probe that reaches ``target_recall`` against brute force, and its measured recall.

    Ground truth comes from comparing a hash sample of ``n_queries`` indexed vectors with all others in one scan.
    """
    if index.graph is None:
        return ProbeConfig(1, math.inf), 1.0
    graph = index.graph
    queries = _sample_vectors(index.entries, n_queries, seed=2)
    vectors = dict(
        zip(
            queries["vec_id"].to_pylist(),
            _to_unit_vectors(queries["embedding"], graph.centroids.shape[1]),
        )
    )
    ground_truth = _exact_neighbors(index, queries, k).collect()

    max_lists = k + 1
    while True:
        list_ratios = {
            query_id: dict(zip(*graph.walk(vector, max_lists)))
            for query_id, vector in vectors.items()
        }
        # Smallest distance ratio that retrieves each true neighbour. Pruning may use a tenth of the allowed misses.
        ratios = np.sort(
            [
                min(
                    list_ratios[row.query_id].get(list_id, math.inf)
                    for list_id in row.lists
                )
                for row in ground_truth
            ]
            or [1.0]
        )
        n_found = int((ratios < math.inf).sum()) - int(
            (1 - target_recall) * len(ratios) / 10
        )
        if n_found >= target_recall * len(ratios):
            return ProbeConfig(max_lists, float(ratios[n_found - 1])), n_found / len(
                ratios
            )
        max_lists = math.ceil(1.5 * max_lists)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    probe: ProbeConfig | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's k approximate nearest neighbours.

    Queries are filtered by :func:`get_valid_vectors` and never match their own id. Scores are exact cosine
    similarities in double precision, with ties broken by smaller id. A query returns fewer than k rows only if
    the index has too few vectors. If ``probe`` is omitted, :func:`tune_probe` selects one. The result is empty
    if the index or ``queries`` is empty.
    """
    spark = queries.sparkSession
    if index.graph is None:
        return spark.createDataFrame([], _RESULT_SCHEMA)
    probe, dim = probe or tune_probe(index, k)[0], index.graph.centroids.shape[1]
    graph_bc = broadcast_model(spark, index.graph)
    layout = _Layout.of(index.list_sizes, block_rows)

    @arrow_udf(_ROUTES_TYPE)
    def route_entry(vec_id: pa.Array, lists: pa.Array) -> pa.Array:
        return layout.routes(
            *arrays.flatten_list_array(lists),
            salts=arrays.mix64(vec_id.to_numpy().view(np.uint64)),
        )

    @arrow_udf(_ROUTES_TYPE)
    def route_query(embedding: pa.Array) -> pa.Array:
        # Every list is some vector's primary list, so k + 1 lists hold at least k vectors besides the query itself.
        lists = [
            graph_bc.value.select(vector, probe, k + 1)
            for vector in _to_unit_vectors(embedding, dim)
        ]
        return layout.routes(
            np.concatenate(lists),
            arrays.counts_to_offsets([len(list_ids) for list_ids in lists]),
        )

    def explode_routes(vectors: DataFrame, routes: Column) -> DataFrame:
        with_routes = vectors.select("vec_id", "embedding", routes.alias("routes"))
        return with_routes.select("vec_id", "embedding", inline_outer("routes"))

    probes = materialize_as_parquet(
        explode_routes(get_valid_vectors(queries), route_query("embedding"))
    )
    task_counts = materialize_as_parquet(
        probes.groupBy("block").agg(ceil(count("*") / QUERIES_PER_TASK).alias("turns"))
    )
    probes = probes.join(task_counts, "block").withColumn(
        "turn", pmod(xxhash64("vec_id"), "turns")
    )
    postings = explode_routes(index.entries, route_entry("vec_id", "lists")).join(
        task_counts.toDF("block", "visits"), "block"
    )
    postings = postings.withColumn("turn", explode(sequence(lit(0), col("visits") - 1)))
    left, right = (
        df.repartition(shuffle_partitions(df), "block", "turn").groupBy("block", "turn")
        for df in (probes, postings)
    )
    candidates = left.cogroup(right).applyInArrow(
        lambda block_queries, entries: _search_block(block_queries, entries, k),
        "query_id long, vec_id long, score double",
    )
    return _rank_neighbors(candidates, k).select("query_id", "rank", "vec_id", "score")


class _Layout(NamedTuple):
    """Contiguous packing of posting lists into blocks, stored as each list's first block and block count."""

    first_block: np.ndarray
    n_blocks: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, block_rows: int) -> "_Layout":
        return cls(
            arrays.counts_to_offsets(sizes)[:-1] // block_rows,
            np.maximum(sizes // block_rows, 1),
        )

    def routes(
        self, lists: np.ndarray, offsets: np.ndarray, salts: np.ndarray | None = None
    ) -> pa.Array:
        """Group each row's lists by block. A list maps to all its blocks, or to one chosen by the row's salt."""
        row = arrays.group_indices(offsets)
        if salts is None:
            entry_idx, block_offset = arrays.expand_groups(self.n_blocks[lists])
            row, lists = row[entry_idx], lists[entry_idx]
        else:
            block_offset = (salts[row] >> 1).astype(np.int64) % self.n_blocks[lists]
        block = self.first_block[lists] + block_offset
        order = np.lexsort((block, row))
        group_starts = np.flatnonzero(arrays.run_starts(row, block[order]))
        grouped = arrays.to_list_array(
            lists[order].astype(np.int32), np.append(group_starts, len(row))
        )
        routes = pa.StructArray.from_arrays(
            [block[order][group_starts], grouped], ["block", "lists"]
        )
        return arrays.to_list_array(
            routes, np.searchsorted(row[group_starts], np.arange(len(offsets)))
        )


def _sample_vectors(vectors: DataFrame, size: int, seed: int) -> pa.Table:
    return hash_sample(
        vectors.select("vec_id", "embedding"), xxhash64("vec_id", lit(seed)), size
    ).toArrow()


def _to_matrix(embeddings: pa.Array, min_dim: int = 0) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix. Scaling each row by a power of two preserves cosines."""
    values, offsets = arrays.flatten_list_array(embeddings)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=max(min_dim, 1))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )


def _to_unit_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    matrix = _to_matrix(embeddings, dim).astype(np.float32)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dim]


def _rank_neighbors(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top k per query. A vector found in several blocks has the same score in each and is deduplicated."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k).distinct()


def _exact_neighbors(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    """Return the exact neighbours of a small query set, with their posting lists, by brute-force search."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = pa.Table.from_batches([batch]).sort_by("vec_id")
            query_idx, entry_idx, score = _top_k_pairs(
                queries,
                entries,
                [(np.arange(len(queries)), np.arange(len(entries)))],
                k,
            )
            candidates = (
                entries.select(["vec_id", "lists"])
                .take(entry_idx)
                .append_column("score", pa.array(score))
            )
            yield from candidates.append_column(
                "query_id", queries["vec_id"].take(query_idx)
            ).to_batches()

    return _rank_neighbors(
        index.entries.mapInArrow(
            scan_batches, "vec_id long, lists array<int>, score double, query_id long"
        ),
        k,
    )


def _search_block(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    entries = entries.sort_by("vec_id")
    query_rows = _rows_by_list(queries)
    entry_rows = _rows_by_list(entries)
    candidate_groups = [
        (query_rows[list_id], entry_rows[list_id])
        for list_id in query_rows.keys() & entry_rows
    ]
    query_idx, entry_idx, score = _top_k_pairs(queries, entries, candidate_groups, k)
    return pa.table(
        {
            "query_id": queries["vec_id"].take(query_idx),
            "vec_id": entries["vec_id"].take(entry_idx),
            "score": score,
        }
    )


def _rows_by_list(table: pa.Table) -> dict[int, np.ndarray]:
    lists, offsets = arrays.flatten_list_array(table["lists"])
    order = np.argsort(lists, kind="stable")
    group_starts = np.flatnonzero(arrays.run_starts(lists[order]))
    return dict(
        zip(
            lists[order][group_starts].tolist(),
            np.split(arrays.group_indices(offsets)[order], group_starts[1:]),
        )
    )


def _top_k_pairs(
    queries: pa.Table, entries: pa.Table, candidate_groups: list[tuple], k: int
) -> tuple[np.ndarray, ...]:
    """Return the query row index, entry row index and cosine similarity of each query's top k candidates.

    Each candidate group is a pair of query rows and entry rows to compare. ``entries`` must be sorted by id.
    Matrix products produce a shortlist, which is rescored pair by pair so that equal vectors tie exactly.
    """
    entry_matrix = _to_matrix(entries["embedding"])
    query_matrix = _to_matrix(queries["embedding"], entry_matrix.shape[1])
    query_norms, entry_norms = (
        np.sqrt(_rowwise_dot(matrix, matrix)) for matrix in (query_matrix, entry_matrix)
    )
    query_matrix = query_matrix[:, : entry_matrix.shape[1]]
    query_ids = queries["vec_id"].to_numpy()
    entry_ids = entries["vec_id"].to_numpy()
    vector_codes = np.unique(
        entry_matrix.view(f"V{entry_matrix.strides[0]}").ravel(), return_inverse=True
    )[1]

    shortlist = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for query_rows, entry_rows in candidate_groups:
        # Only the first k + 1 copies of a vector can appear in any query's top k.
        entry_rows = entry_rows[np.argsort(vector_codes[entry_rows], kind="stable")]
        entry_rows = entry_rows[arrays.run_positions(vector_codes[entry_rows]) <= k]
        for batch in np.array_split(
            query_rows, len(query_rows) // _QUERIES_PER_BATCH + 1
        ):
            approx_score = (
                query_matrix[batch]
                @ entry_matrix[entry_rows].T
                / np.outer(query_norms[batch], entry_norms[entry_rows])
            )
            cutoff = np.partition(
                approx_score, kth := max(len(entry_rows) - k - 1, 0), axis=1
            )[:, kth, None]
            left, right = np.nonzero(
                (approx_score >= cutoff - _ROUNDING_TOLERANCE)
                & (query_ids[batch, None] != entry_ids[entry_rows])
            )
            shortlist.append(
                (batch[left], entry_rows[right], approx_score[left, right])
            )

    query_idx, entry_idx, approx_score = map(np.concatenate, zip(*shortlist))
    unique_idx = np.unique(
        query_idx * len(entry_matrix) + entry_idx, return_index=True
    )[1]
    unique_idx = unique_idx[
        np.lexsort((-approx_score[unique_idx], query_idx[unique_idx]))
    ]
    query_idx, entry_idx, approx_score = (
        query_idx[unique_idx],
        entry_idx[unique_idx],
        approx_score[unique_idx],
    )
    needs_rescore = (
        approx_score
        >= approx_score[
            np.arange(len(query_idx))
            - np.maximum(arrays.run_positions(query_idx) - k + 1, 0)
        ]
        - _ROUNDING_TOLERANCE
    )
    query_idx, entry_idx = query_idx[needs_rescore], entry_idx[needs_rescore]
    chunks = np.array_split(np.arange(len(query_idx)), len(query_idx) // BLOCK_ROWS + 1)
    score = np.concatenate(
        [
            _rowwise_dot(query_matrix[query_idx[chunk]], entry_matrix[entry_idx[chunk]])
            for chunk in chunks
        ]
    )
    score /= query_norms[query_idx] * entry_norms[entry_idx]
    top_k = np.lexsort((entry_idx, -score, query_idx))[
        arrays.run_positions(query_idx) < k
    ]
    return query_idx[top_k], entry_idx[top_k], score[top_k]


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing left to right so that padding and other rows do not affect rounding."""
    return np.cumsum(left * right, axis=1)[:, -1]
