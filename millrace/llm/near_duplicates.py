"""Group near-duplicate documents with MinHash LSH.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further cost.
2. Nodes whose signatures match in a band share a bucket. Each is paired only with a hub, the smallest node in its
   buckets, so a bucket of n nodes yields n candidate edges instead of n squared. These star graphs are verified
   against the full shingle sets.
3. A star misses the edges of a node that is dissimilar to its hub. Buckets that still span several groups are therefore
   resolved exactly: nodes with too many unique shingles to match any other are pruned, and the remaining nodes outside
   the first group become the centres of further stars.

Full shingle sets are built and shuffled only for nodes that share a bucket, and tasks compare blocks of bounded size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from millrace.llm.frames import (
    row_key,
    materialize,
    temp_column_name,
    with_group_aggregates,
)
from millrace.llm.minhash import OnePermutationHasher, merge_similar, shingle_sets
from millrace.llm.slabs import with_text_columns
from millrace.operators.joins import broadcast_join, salted_join
from millrace.operators.linking import connected_components
from millrace.sources.workspace import ScratchSpace, scratch

# Minimum size of a tile column, in shingles, that justifies the overhead of a Python call.
_MIN_TILE_COLUMN_SIZE = 2**13

# Below this many centres, comparing a pool directly is cheaper than counting its shingles to prune it.
_LARGE_POOL_THRESHOLD = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    A pair with similarity s shares no bucket with probability ``(1 - s ** rows) ** bands``. With the defaults that is
    two in a million at 75% and five in a billion at 80%. The last two settings only affect performance: a task compares
    up to two blocks of ``block_shingles``, and lookup tables of at most ``max_broadcast_bytes`` are broadcast.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    rows: int = 5
    block_shingles: int = 2**18
    max_broadcast_bytes: int = 16 * 2**20


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return each document's key, ``n_shingles``, ``component_id`` (the smallest key in its group) and ``kept`` flag.

    A group is a connected component, and its first document is the one kept. A text that is null or has no words forms
    its own group. Rows with the same key and text count as one document. Null keys are allowed and sort last.
    """
    groups = _compute_groups(docs, key, text, similarity)
    return groups.select(
        F.col("key.id").alias(key),
        "n_shingles",
        F.col("leader.id").alias("component_id"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep one unmodified row from each group found by ``find_near_duplicate_groups``."""
    join_key = temp_column_name(docs, "key")
    canonical_keys = (
        _compute_groups(docs, key, text, similarity)
        .filter("kept")
        .select(F.col("key").alias(join_key))
    )
    return (
        docs.withColumn(join_key, row_key(key, text))
        .dropDuplicates([join_key])
        .join(canonical_keys, join_key, "semi")
        .drop(join_key)
    )


def _compute_groups(
    docs: DataFrame, key: str, text: str, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``key, n_shingles, leader, kept`` for each document, materialized in shared storage."""
    texts = docs.select(row_key(key, text).alias("key"), F.col(text).alias("text"))
    with scratch(docs.sparkSession, "near-duplicates") as scratch_space:
        sketches = scratch_space.store(_compute_sketches(texts, similarity))
        nodes = scratch_space.store(_deduplicate_shingle_sets(sketches))
        members = scratch_space.store(_bucket_members(nodes, similarity, scratch_space))
        candidates = scratch_space.store(
            _candidate_sets(texts, nodes, members, similarity, scratch_space)
        )

        star_components = _find_components(
            _build_star_pools(candidates), candidates, similarity, scratch_space
        )
        unresolved_pools = scratch_space.store(
            _build_unresolved_pools(
                members,
                _relabel(
                    candidates.withColumn("label", F.col("node")), star_components
                ),
            )
        )
        pruned_pools = scratch_space.store(
            _prune_unlinkable_nodes(
                unresolved_pools, candidates, similarity, scratch_space
            )
        )
        remaining_components = _find_components(
            pruned_pools, candidates, similarity, scratch_space
        )

        labelled_nodes = _relabel(
            _relabel(nodes.withColumn("label", F.col("node")), star_components),
            remaining_components,
        )
        canonical_keys = with_group_aggregates(
            labelled_nodes, "label", "node", leader=(F.min, "key")
        ).select("digest", "leader")
        documents = salted_join(
            sketches.drop("buckets"),
            scratch_space.store(canonical_keys),
            "digest",
            "left",
        )
        groups = documents.select(
            "key", "n_shingles", F.coalesce("leader", "key").alias("leader")
        ).distinct()
        return materialize(
            groups.withColumn("kept", F.col("key") == F.col("leader")),
            "near-duplicates",
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, shingle set ``digest`` (null for an empty set) and LSH ``buckets``."""
    hasher = OnePermutationHasher(similarity.bands, similarity.rows)

    def sketch_batch(batch: pa.Array) -> list[list]:
        sets = list(shingle_sets(batch, similarity.shingle_words))
        digests = [
            xxh3_128_digest(shingles) if len(shingles) else None for shingles in sets
        ]
        return [list(map(len, sets)), digests, list(hasher.buckets(sets))]

    return with_text_columns(
        texts,
        "text",
        sketch_batch,
        "n_shingles long, digest binary, buckets array<long>",
    ).drop("text")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` id per distinct set, with its smallest document key. Ids are stable only once materialized."""
    shared_cols = (F.any_value(name).alias(name) for name in ("n_shingles", "buckets"))
    distinct_sets = (
        sketches.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("key").alias("key"), *shared_cols)
    )
    return distinct_sets.withColumn("node", F.monotonically_increasing_id())


def _bucket_members(
    nodes: DataFrame, similarity: SimilarityConfig, scratch_space: ScratchSpace
) -> DataFrame:
    """Return ``bucket, node, hub`` for buckets that contain more than one node."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("members")
    )
    shared_buckets = scratch_space.store(
        bucket_stats.filter(F.col("members") > 1).drop("members")
    )
    return broadcast_join(
        entries, shared_buckets, "bucket", max_bytes=similarity.max_broadcast_bytes
    )


def _candidate_sets(
    texts: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    scratch_space: ScratchSpace,
) -> DataFrame:
    """Return ``node, hub, n_shingles, shingles`` for every node that shares a bucket."""
    hubs = members.groupBy("node").agg(F.min("hub").alias("hub"))
    candidate_nodes = scratch_space.store(
        nodes.select("node", "key", "n_shingles").join(hubs, "node")
    )
    candidate_texts = broadcast_join(
        texts, candidate_nodes, "key", max_bytes=similarity.max_broadcast_bytes
    ).drop("key")

    def compute_shingles(batch: pa.Array) -> list[list[np.ndarray]]:
        return [
            [
                shingles.view(np.int64)
                for shingles in shingle_sets(batch, similarity.shingle_words)
            ]
        ]

    return with_text_columns(
        candidate_texts.dropDuplicates(["node"]),
        "text",
        compute_shingles,
        "shingles array<long>",
    ).drop("text")


def _build_star_pools(candidates: DataFrame) -> DataFrame:
    """Build one candidate pool per hub, with the hub as its only centre. For tiling, it gets its largest spoke's size."""
    spokes = candidates.filter(F.col("node") != F.col("hub")).select(
        F.col("hub").alias("pool"), "node", "n_shingles"
    )
    hubs = (
        spokes.groupBy("pool")
        .agg(F.max("n_shingles").alias("n_shingles"))
        .withColumn("node", F.col("pool"))
    )
    return spokes.unionByName(hubs).withColumns(
        {"label": F.col("node"), "centre": F.col("node") == F.col("pool")}
    )


def _build_unresolved_pools(members: DataFrame, labelled_nodes: DataFrame) -> DataFrame:
    """Pool buckets with multiple labels by their smallest label, to avoid repeating comparisons across bands."""
    entries = members.drop("hub").join(
        labelled_nodes.select("node", "n_shingles", "label"), "node"
    )
    label_ranges = with_group_aggregates(
        entries, "bucket", "node", pool=(F.min, "label"), last=(F.max, "label")
    )
    pools = (
        label_ranges.filter(F.col("pool") != F.col("last"))
        .select("pool", "node", "n_shingles", "label")
        .distinct()
    )
    return pools.withColumn("centre", F.col("label") != F.col("pool"))


def _prune_unlinkable_nodes(
    pools: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    scratch_space: ScratchSpace,
) -> DataFrame:
    """Drop nodes that cannot reach the similarity threshold with any other node in their pool.

    At best, a node shares all its non-unique shingles with a set as small as any in the pool. This upper bound costs
    one aggregation and avoids most pairwise comparisons within a large pool of heavily edited copies.
    """
    centre_flag = F.col("centre").cast("long")
    with_stats = with_group_aggregates(
        pools,
        "pool",
        "node",
        smallest=(F.min, "n_shingles"),
        centres=(F.sum, centre_flag),
    )
    large_pools = _with_shingles(
        with_stats.filter(F.col("centres") >= _LARGE_POOL_THRESHOLD).select(
            "pool", "node"
        ),
        candidates,
        similarity,
        scratch_space,
    )
    node_shingles = large_pools.select(
        "pool", "node", F.explode("shingles").alias("shingle")
    )
    shingle_counts = node_shingles.groupBy("pool", "shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unique_counts = (
        shingle_counts.filter(F.col("holders") == 1)
        .groupBy("pool", "node")
        .agg(F.count("*").alias("unshared"))
    )

    max_overlap = F.col("n_shingles") - F.coalesce("unshared", F.lit(0))
    min_union = F.col("n_shingles") + F.greatest("smallest", max_overlap) - max_overlap
    with_counts = with_stats.join(unique_counts, ["pool", "node"], "left")
    return with_counts.filter(
        100 * max_overlap >= similarity.min_percent * min_union
    ).select(*pools.columns)


def _find_components(
    pools: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    scratch_space: ScratchSpace,
) -> DataFrame:
    """Compare each pool's centres with all its nodes and return the connected components as ``label, merged``."""

    def verify_candidates(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        merged = merge_similar(
            tile["shingles"].combine_chunks(), labels, similarity.min_percent
        )
        return pa.table(
            {"node": labels[labels != merged], "neighbour": merged[labels != merged]}
        )

    tiles = _with_shingles(
        _split_into_tiles(pools, similarity.block_shingles),
        candidates,
        similarity,
        scratch_space,
    )
    edges = tiles.groupBy("pool", "tile").applyInArrow(
        verify_candidates, "node long, neighbour long"
    )
    return scratch_space.store(
        connected_components(edges).select("node", "group_id").toDF("label", "merged")
    )


def _split_into_tiles(pools: DataFrame, block_shingles: int) -> DataFrame:
    """Partition each pool into a grid of tiles, with a row per block of centres and a column per block of nodes.

    Centres are replicated to every column. When there are few, a column is only twice their size, which spreads a
    large group of near-duplicates over many tasks and increases its shuffle size by at most 50%. Most pools fit in one
    tile, and a pool without centres produces none.
    """
    centre_size = F.when(F.col("centre"), F.col("n_shingles"))
    sum_exprs = {
        "height": centre_size,
        "width": "n_shingles",
        "centres": F.col("centre").cast("long"),
    }
    with_stats = with_group_aggregates(
        pools,
        "pool",
        "node",
        **{name: (F.sum, expr) for name, expr in sum_exprs.items()}
    )
    column_shingles = F.least(
        F.greatest(2 * F.col("height"), F.lit(_MIN_TILE_COLUMN_SIZE)),
        F.lit(block_shingles),
    )
    num_rows = F.least(F.ceil(F.col("height") / block_shingles), "centres")
    num_columns = F.ceil(F.col("width") / column_shingles)
    row, column = (
        F.pmod(F.xxhash64("node"), num_blocks) for num_blocks in (num_rows, num_columns)
    )
    column_tiles = F.transform(
        _index_range(num_rows), lambda i: i * num_columns + column
    )
    row_tiles = F.transform(_index_range(num_columns), lambda j: row * num_columns + j)
    tiles = F.when(F.col("centre"), F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return with_stats.filter(F.col("centres") > 0).select(
        "pool", F.explode(tiles).alias("tile"), "node", "label"
    )


def _with_shingles(
    df: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    scratch_space: ScratchSpace,
) -> DataFrame:
    """Add each node's ``shingles``, broadcasting ``df`` when possible to avoid shuffling the large arrays."""
    shingles = candidates.select("node", "shingles")
    return broadcast_join(
        shingles,
        scratch_space.store(df),
        "node",
        max_bytes=similarity.max_broadcast_bytes,
    )


def _index_range(limit: Column) -> Column:
    return F.sequence(F.lit(0), limit - 1)


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    return (
        df.join(components, "label", "left")
        .withColumn("label", F.coalesce("merged", "label"))
        .drop("merged")
    )
