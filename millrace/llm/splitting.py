"""Allocate exact quotas to shards with a multivariate hypergeometric splitting tree, using only built-in functions.

The root holds every source's block quota. Each node samples an exact proportional share of its blocks, without
replacement, for the first half of its shards and assigns the rest to the second half. Per-shard counts are distributed
as in a uniform shuffle of all blocks, but only counts are moved, and nodes at the same level split independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.hashing import hash_uniform
from millrace.llm.frames import make_struct
from millrace.session import shuffle_partitions

# Number of tree levels between repartitions, which spread the growing set of nodes across the cluster.
_LEVELS_PER_STAGE = 6


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split ``source, blocks`` quotas across shards, returning ``shard, source, first, blocks``.

    A shard is assigned draws ``first`` through ``first + blocks - 1`` of that source. Every draw belongs to exactly one
    shard, and shard totals differ by at most one.
    """
    quota = make_struct(
        source=F.col("source"),
        first=F.lit(0).cast("long"),
        blocks=F.col("blocks").cast("long"),
    )
    root = quotas.filter(F.col("blocks") > 0).agg(
        F.sort_array(F.collect_list(quota)).alias("quotas")
    )
    nodes = root.select(
        F.lit(0).alias("shard"), F.lit(n_shards).alias("shards"), "quotas"
    )
    children = F.inline(_split_node(seed))
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(2**level, shuffle_partitions(quotas.sparkSession)), "shard"
            )
        nodes = nodes.select(children).filter(F.size("quotas") > 0)
    return nodes.select("shard", F.inline("quotas"))


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes among ``draws`` items taken without replacement, deterministically for ``seed``.

    Uses weighted reservoir sampling: each outcome replaces the current choice with probability equal to its weight over
    the cumulative weight. Tail outcomes with a total probability below 1e-21, by Hoeffding's bound, are skipped.
    """
    failures = population - successes
    mean = successes.cast("double") * draws / population
    radius = 5 * F.sqrt(F.least(successes, failures, draws, population - draws))
    lower_bound = F.greatest(F.lit(0), draws - failures, F.floor(mean - radius))
    upper_bound = F.least(successes, draws, F.ceil(mean + radius))

    def update_reservoir(state: Column, outcome: Column) -> Column:
        total = state["total"] + state["weight"]
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (failures - draws + outcome + 1)
        )
        choice = F.when(
            hash_uniform(seed, outcome) * total <= state["weight"], outcome
        ).otherwise(state["choice"])
        return make_struct(
            weight=state["weight"] * pmf_ratio, total=total, choice=choice
        )

    initial_state = make_struct(weight=F.lit(1.0), total=F.lit(0.0), choice=lower_bound)
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_reservoir
    )["choice"]


def _split_node(seed: int) -> Column:
    """Split a node into two children, sampling each source's count conditional on the preceding sources."""
    shard = F.col("shard")
    n_shards = F.col("shards")
    quotas = F.col("quotas")
    n_left_shards = F.shiftright(n_shards, 1)
    total_blocks = F.aggregate(
        quotas, F.lit(0).cast("long"), lambda total, quota: total + quota["blocks"]
    )

    def sample_source(state: Column, quota: Column) -> Column:
        def update_state(drawn: Column) -> Column:
            remaining_blocks = state["rest"] - quota["blocks"]
            remaining_draws = state["wanted"] - drawn
            return make_struct(
                rest=remaining_blocks,
                wanted=remaining_draws,
                drawn=F.concat(state["drawn"], F.array(drawn)),
            )

        draw_seed = F.xxhash64(F.lit(seed), shard, n_shards, F.size(state["drawn"]))
        return F.transform(
            F.array(
                hypergeometric(
                    state["rest"], quota["blocks"], state["wanted"], draw_seed
                )
            ),
            update_state,
        )[0]

    def build_child(
        first_shard: Column, n_child_shards: Column, child_quotas: Column
    ) -> Column:
        return make_struct(
            shard=first_shard,
            shards=n_child_shards,
            quotas=F.filter(child_quotas, lambda quota: quota["blocks"] > 0),
        )

    def build_children(state: Column) -> Column:
        left = F.zip_with(
            quotas,
            state["drawn"],
            lambda quota, drawn: quota.withField("blocks", drawn),
        )
        right = F.zip_with(quotas, state["drawn"], _remaining_quota)
        return F.array(
            build_child(shard, n_left_shards, left),
            build_child(shard + n_left_shards, n_shards - n_left_shards, right),
        )

    left_blocks = F.call_function("div", total_blocks * n_left_shards, n_shards)
    return F.aggregate(
        quotas,
        make_struct(
            rest=total_blocks, wanted=left_blocks, drawn=F.array().cast("array<long>")
        ),
        sample_source,
        build_children,
    )


def _remaining_quota(quota: Column, drawn: Column) -> Column:
    return make_struct(
        source=quota["source"],
        first=quota["first"] + drawn,
        blocks=quota["blocks"] - drawn,
    )
