"""Record linkage: group IDs that are connected, directly or transitively, by shared values.

The groups are the connected components of a graph, found by randomised contraction (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020). Each iteration merges every node into its highest-priority
neighbour, which shrinks the graph by a constant factor. A chain of n IDs therefore takes about log n iterations, and
the total cost is a small multiple of the first iteration.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import join_in_slices, salted_join
from millrace.operators.skew import compute_salt_buckets
from millrace.sources.workspace import ScratchSpace, checkpoint, scratch


def find_linked_groups(df: DataFrame, key: str, link_col: str) -> DataFrame:
    """Return one row per non-null key with its ``group_id`` (the smallest key in the group) and ``group_size``.

    Two keys are linked if they share a non-null ``link_col`` value. Each key gets an edge only to the smallest key with
    that value, so a value shared by n keys adds n edges rather than n squared. Keys with no shared values are excluded
    from the graph and form singleton groups.
    """
    node_links = df.select(
        F.col(key).alias("node"), F.col(link_col).alias("link")
    ).filter(F.col("node").isNotNull())
    non_null_links = node_links.filter(F.col("link").isNotNull())
    shared_links = (
        non_null_links.groupBy("link")
        .agg(F.min("node").alias("neighbour"), F.max("node").alias("largest"))
        .filter(F.col("neighbour") != F.col("largest"))
    )
    components = connected_components(
        salted_join(non_null_links, shared_links, "link").select("node", "neighbour")
    )
    return (
        node_links.select("node")
        .distinct()
        .join(components, "node", "left")
        .select(
            F.col("node").alias(key),
            F.coalesce("group_id", "node").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, group_id, group_size`` for each node connected to another in ``edges`` (``node, neighbour``)."""
    with scratch(edges.sparkSession, "components") as scratch_space:
        roots = checkpoint(_find_roots(edges, scratch_space))
    components = roots.groupBy("root").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_join(roots, components, "root").drop("root")


def _find_roots(edges: DataFrame, scratch_space: ScratchSpace) -> DataFrame:
    """Return ``node, root`` pairs, where the root is the node that remains once its component is fully contracted."""
    contractions = []
    for iteration in count():
        edges = scratch_space.store(_symmetrize_edges(edges))
        edge_count = edges.count()
        if not edge_count:
            break
        salt_buckets = compute_salt_buckets(edges, "node", edge_count)
        best_candidate = F.least(
            F.min(_priority("neighbour", iteration)), _priority("node", iteration)
        )
        parents = scratch_space.store(
            edges.groupBy("node").agg(best_candidate["id"].alias("parent"))
        )
        contractions.append((parents, salt_buckets))
        edges = _to_parent_and_flip(
            _to_parent_and_flip(edges, parents, salt_buckets), parents, salt_buckets
        )

    roots = edges.select("node", F.col("neighbour").alias("root")).limit(0)
    for parents, salt_buckets in reversed(contractions):
        parent_roots = join_in_slices(
            parents,
            roots.withColumnRenamed("node", "parent"),
            "parent",
            salt_buckets,
            "left",
        )
        roots = parent_roots.select("node", F.coalesce("root", "parent").alias("root"))
    return roots


def _priority(col_name: str, iteration: int) -> Column:
    """Rank a node, lowest first. Iteration 0 ranks by ID, so a star centred on its smallest ID contracts in one step."""
    rank = F.xxhash64(F.lit(iteration), col_name) if iteration else F.lit(0)
    return F.struct(rank.alias("rank"), F.col(col_name).alias("id"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and return each distinct edge in both directions."""
    reversed_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    non_loop_edges = edges.filter(F.col("node") != F.col("neighbour"))
    return non_loop_edges.select(
        F.inline(F.array(F.struct("node", "neighbour"), reversed_edge))
    ).distinct()


def _to_parent_and_flip(
    edges: DataFrame, parents: DataFrame, salt_buckets: DataFrame | None
) -> DataFrame:
    """Replace each edge's source node with its parent and reverse the edge. Apply twice to replace both endpoints."""
    joined_df = join_in_slices(edges, parents, "node", salt_buckets)
    return joined_df.select(
        F.col("neighbour").alias("node"), F.col("parent").alias("neighbour")
    )
