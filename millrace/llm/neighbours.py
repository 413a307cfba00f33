"""Approximate nearest neighbour search by cosine similarity, with a robust-pruned graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so a cluster of duplicates is spread across all shards.
Each shard builds its own graph. Blocks of queries run a beam search on every shard, the candidates are scored exactly
in double precision, and the top results from all shards are merged.

Rows whose id is null, or whose vector is null, empty, zero or has a null or non-finite component, are ignored. Rows are
deduplicated by id, keeping the greatest vector. Vectors are only compared with vectors of the same dimension.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.hashing import hash_bucket
from millrace.llm.arrays import lengths_to_offsets, concat_ranges
from millrace.llm.frames import materialize
from millrace.llm.graph import BATCH_SIZE, beam_search, build_graph
from millrace.session import shuffle_partitions

# Maps a shard's unit vectors, its graph and a batch of unit query vectors to the candidate nodes for each query.
_CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_NODE_SCHEMA = "length int, shard int, node int, ids array<long>, vector array<double>, neighbours array<int>"
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class GraphSettings:
    """Each node keeps up to ``degree`` edges, pruned with ``alpha`` from a beam search of width ``build_width``."""

    shard_size: int = 4096
    degree: int = 32
    build_width: int = 48
    alpha: float = 1.2


@dataclass(frozen=True)
class VectorIndex:
    """Sharded graph index. Identical vectors in a shard share one row of ``nodes``, which lists all their ids."""

    nodes: DataFrame
    shards: int

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        key: str = "vec_id",
        vector: str = "embedding",
        beam_width: int = 96,
        block_size: int = 2**16,
    ) -> DataFrame:
        """Return ``query_id, rank, <key>, score`` for each query's approximate top ``k``, excluding its own id.

        Ties go to the smaller id. A wider beam improves recall but is slower. A task holds one shard and one query block.
        """
        effective_width = max(beam_width, k + 1)
        return self._nearest(
            queries,
            k,
            key,
            vector,
            block_size,
            lambda *args: beam_search(*args, effective_width)[0],
        )

    def search_exactly(
        self,
        queries: DataFrame,
        k: int = 5,
        key: str = "vec_id",
        vector: str = "embedding",
        block_size: int = 2**16,
    ) -> DataFrame:
        """Run a brute-force version of ``search``, as ground truth for ``compute_recall``."""

        def brute_force_search(
            points: np.ndarray, _: np.ndarray, batch: np.ndarray
        ) -> np.ndarray:
            # Fetch extra candidates to allow for single-precision rounding error.
            return np.argsort(-batch @ points.T, axis=1)[:, : k + 64]

        return self._nearest(queries, k, key, vector, block_size, brute_force_search)

    def _nearest(
        self,
        queries: DataFrame,
        k: int,
        key: str,
        vector: str,
        block_size: int,
        generate_candidates: _CandidateGenerator,
    ) -> DataFrame:
        num_blocks = max(math.ceil(queries.count() / block_size), 1)
        valid_queries = _select_valid_vectors(queries, key, vector).withColumn(
            "block", hash_bucket(F.col("id"), num_blocks)
        )
        group_keys = ("length", "shard", "block")
        num_partitions = _num_partitions(queries, self.shards * num_blocks)
        replicated_dfs = (
            _replicate_rows(self.nodes, "block", num_blocks),
            _replicate_rows(valid_queries, "shard", self.shards),
        )
        grouped_nodes, grouped_queries = (
            df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
            for df in replicated_dfs
        )
        hits = grouped_nodes.cogroup(grouped_queries).applyInArrow(
            lambda nodes, query_block: _search_shard(
                nodes, query_block, k, generate_candidates
            ),
            "query_id long, id long, score double",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        return hits.select(
            "query_id", rank.alias("rank"), F.col("id").alias(key), "score"
        ).filter(F.col("rank") <= k)


def build_index(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    settings: GraphSettings = GraphSettings(),
) -> VectorIndex:
    """Index all valid rows. The index is materialized in shared storage so it can be reused across searches."""
    num_shards = max(math.ceil(vectors.count() / settings.shard_size), 1)
    sort_hash = F.xxhash64(F.lit("order"), "id")
    sharded = _select_valid_vectors(vectors, key, vector).withColumns(
        {"shard": hash_bucket(F.col("id"), num_shards), "chance": sort_hash}
    )
    grouped = sharded.repartition(
        _num_partitions(vectors, num_shards), "length", "shard"
    ).groupBy("length", "shard")
    return VectorIndex(
        materialize(
            grouped.applyInArrow(
                lambda rows: _index_shard(rows, settings), _NODE_SCHEMA
            ),
            "graph",
        ),
        num_shards,
    )


def compute_recall(
    results: DataFrame, ground_truth: DataFrame, key: str = "vec_id"
) -> float:
    """Return the fraction of ground-truth neighbours present in ``results``, or 1 if ``ground_truth`` is empty."""
    hits = results.select("query_id", key, F.lit(1).alias("hit"))
    recall = (
        ground_truth.join(hits, ["query_id", key], "left")
        .agg(F.avg(F.coalesce("hit", F.lit(0))))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Return ``id, vector, length`` for the valid rows, deduplicated by id."""
    rows = df.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_rows = rows.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return (
        valid_rows.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", F.size("vector"))
    )


def _num_partitions(df: DataFrame, num_groups: int) -> int:
    """Return an explicit partition count, so small but compute-heavy groups are not coalesced by size."""
    return min(4 * num_groups, shuffle_partitions(df.sparkSession))


def _replicate_rows(df: DataFrame, index_col: str, num_copies: int) -> DataFrame:
    return df.withColumn(
        index_col, F.explode(F.sequence(F.lit(0), F.lit(num_copies - 1)))
    )


def _to_matrix(rows: pa.ChunkedArray) -> np.ndarray:
    return rows.combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which preserves cosine similarity and prevents overflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _norms(vectors)[:, None]).astype(np.float32)


def _index_shard(rows: pa.Table, settings: GraphSettings) -> pa.Table:
    rows = rows.sort_by([("chance", "ascending"), ("id", "ascending")])
    ids = rows["id"].to_numpy()
    vectors = _to_matrix(rows["vector"])
    _, first_indices, inverse = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    unique_indices, counts = np.unique(first_indices[inverse], return_counts=True)
    graph = build_graph(
        _normalize_vectors(_rescale_vectors(vectors[unique_indices])),
        settings.degree,
        settings.build_width,
        settings.alpha,
    )
    return pa.table(
        {
            **{
                name: rows[name].take(unique_indices)
                for name in ("length", "shard", "vector")
            },
            "node": np.arange(len(unique_indices), dtype=np.int32),
            "ids": pa.ListArray.from_arrays(
                lengths_to_offsets(counts),
                ids[np.lexsort((ids, first_indices[inverse]))],
            ),
            "neighbours": pa.array(list(graph), pa.list_(pa.int32())),
        }
    )


def _search_shard(
    nodes: pa.Table,
    query_block: pa.Table,
    k: int,
    generate_candidates: _CandidateGenerator,
) -> pa.Table:
    if not len(nodes) or not len(query_block):
        return _HIT_SCHEMA.empty_table()
    # Rounding may depend on batch composition, so sort the queries too for deterministic results.
    nodes = nodes.sort_by("node")
    query_block = query_block.sort_by("id")
    vectors = _rescale_vectors(_to_matrix(nodes["vector"]))
    query_vectors = _rescale_vectors(_to_matrix(query_block["vector"]))
    points = _normalize_vectors(vectors)
    graph = _to_matrix(nodes["neighbours"])
    ids_by_node = nodes["ids"].combine_chunks()
    norms = _norms(vectors)
    query_norms = _norms(query_vectors)
    query_ids = query_block["id"].to_numpy()
    hits = []
    for start in range(0, len(query_vectors), BATCH_SIZE):
        candidates = generate_candidates(
            points, graph, _normalize_vectors(query_vectors[start : start + BATCH_SIZE])
        )
        row, column = np.nonzero(candidates < len(points))
        query_idx = start + row
        node_idx = candidates[row, column]
        scores = (query_vectors[query_idx] * vectors[node_idx]).sum(axis=1) / (
            query_norms[query_idx] * norms[node_idx]
        )
        hits.append(_top_k_ids(query_ids[query_idx], node_idx, scores, ids_by_node, k))
    return pa.concat_tables(hits)


def _top_k_ids(
    query_ids: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    ids_by_node: pa.ListArray,
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` ids. Only a node's ``k + 1`` smallest ids are needed, allowing for a self-match."""
    id_counts = np.minimum(ids_by_node.value_lengths().to_numpy()[nodes], k + 1)
    ids = ids_by_node.values.to_numpy()[
        concat_ranges(ids_by_node.offsets.to_numpy()[nodes], id_counts)
    ]
    query_ids = np.repeat(query_ids, id_counts)
    scores = np.repeat(scores, id_counts)
    order = np.lexsort((ids, -scores, query_ids))
    order = order[ids[order] != query_ids[order]]
    top_k = order[
        np.arange(len(order)) - query_ids[order].searchsorted(query_ids[order]) < k
    ]
    return pa.table([query_ids[top_k], ids[top_k], scores[top_k]], schema=_HIT_SCHEMA)
