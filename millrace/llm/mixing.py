"""Mix data sources to target weights using only built-in Spark functions.

Each source's documents are concatenated in random order and read, over multiple epochs if needed, until the source's
target is met. The result is split into fixed-size blocks, which gives each source an exact quota. A splitting tree
distributes the quotas across shards. Each shard takes its own range of a permutation of each source's blocks, then
orders its rows randomly. No step sorts or ranks an entire source in a single task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import total
from millrace.llm.frames import (
    join_and_replace_columns,
    make_struct,
    repeat_rows,
    row_key,
    materialize,
)
from millrace.llm.splitting import split_quotas

WORD = r"[^\x20\x09-\x0D]+"

# A prime larger than any quota, so multiplying by it modulo the quota is a permutation.
_HASH_STRIDE = 2**61 - 1

# Sources are sorted within hash buckets ("pile"): one for a small source, about sqrt(n) for a large one of n documents.
_MIN_BUCKET_SIZE = 256

# Fraction of a document allowed to overshoot the target in each pass that fills the final, partial epoch.
_OVERSHOOT_FRACTIONS = (0.0, 0.0, 0.0, 0.5)


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``scale`` times the corpus word count, with at most ``max_epochs`` passes over any source.

    Blocks of ``block_words`` are assigned to shards of about ``shard_words``, with a minimum of ``min_shards`` shards.
    """

    scale: float = 1.0
    max_epochs: int = 3
    block_words: int = 4096
    shard_words: int = 2**24
    min_shards: int = 64
    seed: int = 0


@dataclass(frozen=True)
class _MixPlan:
    """``documents`` has ``key, source, size, rows``; ``placements`` has one ``key, epoch, shard`` row per copy."""

    documents: DataFrame
    sources: DataFrame
    placements: DataFrame
    shards: int


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3), source: str = "source"
) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin to the sources sorted by code point, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = docs.select(F.col(source).alias("source")).distinct()
    return sources.withColumn(
        "weight", F.lit([float(weight) for weight in cycle])[source_index % len(cycle)]
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return one row per sampled copy, with its ``epoch``, ``shard`` and ``position`` within the shard.

    Each shard is a partition, sorted by position and ready to be written. ``weights`` has columns ``source, weight``.
    Null is treated as a regular source. Sources without a positive weight and texts with no words are excluded.
    Documents are never split. Duplicate rows are counted individually and sampled together.
    """
    plan = _build_mix_plan(docs, weights, config, key, source, text)
    positioned = plan.placements.withColumn(
        "position", F.xxhash64(F.lit(config.seed), "epoch", "key")
    )
    mixed = join_and_replace_columns(docs, row_key(key, source, text), positioned)
    return mixed.repartitionById(plan.shards, "shard").sortWithinPartitions(
        "shard", "position"
    )


def build_mix_report(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Report how ``mix_sources`` samples each row, without shuffling any text.

    Each row has its key, its ``size`` in words, its source's ``source_size`` and ``target``, the number of words
    sampled from it (``taken``), its ``source`` and the ``shards`` its copies are assigned to.
    """
    plan = _build_mix_plan(docs, weights, config, key, source, text)
    shards_by_key = plan.placements.groupBy("key").agg(
        F.sort_array(F.collect_list("shard")).alias("shards")
    )
    report = plan.documents.join(shards_by_key, "key", "left").join(
        plan.sources, "source"
    )
    shards = F.coalesce("shards", F.array().cast("array<int>"))
    return repeat_rows(report, "rows").select(
        F.col("key.id").alias(key),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size(shards)).alias("taken"),
        F.col("source.name").alias("source"),
        shards.alias("shards"),
    )


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig,
    key: str,
    source: str,
    text: str,
) -> _MixPlan:
    """Compute the source targets, sample the documents and assign each copy to a shard.

    Documents and sources are materialized so Spark knows their sizes and can broadcast sources or split skewed ones.
    """
    word_count = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    doc_sizes = docs.select(
        row_key(key, source, text).alias("key"),
        _source_key(source),
        word_count.alias("size"),
    )
    documents = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows")),
        "mix-documents",
    )
    doc_totals = documents.withColumn("words", F.col("size") * F.col("rows"))
    sources = materialize(
        _compute_source_targets(doc_totals, weights, config), "mix-sources"
    )

    num_shards = max(
        config.min_shards,
        math.ceil(sources.agg(total("goal")).first()[0] / config.shard_words),
    )
    copies = _sample_copies(
        doc_totals.filter(F.col("words") > 0).join(sources, "source"), config
    )
    # Force a sort-merge join: the assignments are exploded from one row, so Spark would wrongly broadcast them.
    placements = copies.join(
        _assign_blocks_to_shards(sources, num_shards, config.seed).hint("merge"),
        ["source", "block"],
    )
    return _MixPlan(
        documents, sources, placements.select("key", "epoch", "shard"), num_shards
    )


def _source_key(name: str) -> Column:
    """Wrap the source column in a struct to make it a null-safe join key."""
    return make_struct(name=F.col(name)).alias("source")


def _compute_source_targets(
    documents: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each source's ``target`` word count, its rounded value (``goal``) and its block ``quota``.

    Uses water-filling: redistributing the excess over each source's cap converges to one level of words per unit of
    weight. With sources sorted by when they reach their cap, that level is the maximum from capping any prefix.
    """
    source_sizes = documents.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.count("*").alias("documents")
    )
    positive_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(_source_key("source"))
        .agg(F.sum("weight").alias("weight"))
    )
    weight = F.col("weight").cast("double")
    cap = F.col("source_size") * float(config.max_epochs)
    cap_window = Window.orderBy((cap / weight).asc_nulls_last(), "source")
    total_words = F.sum("source_size").over(
        cap_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    capped_words = F.sum(cap).over(cap_window) - cap
    uncapped_weight = F.sum(weight).over(
        Window.orderBy((cap / weight).desc_nulls_first(), F.desc("source"))
    )
    levels = source_sizes.join(positive_weights, "source", "left").withColumn(
        "level", (total_words * config.scale - capped_words) / uncapped_weight
    )
    target = F.least(
        cap, F.coalesce(weight * F.max("level").over(Window.partitionBy()), F.lit(0.0))
    )
    return (
        levels.select("source", "source_size", "documents", target.alias("target"))
        .withColumn("goal", F.round("target").cast("long"))
        .withColumn("quota", F.ceil(F.col("goal") / config.block_words))
    )


def _sample_copies(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``key, source, epoch, block`` for each sampled copy. A copy belongs to the block in which it starts."""
    key_hash = F.xxhash64(F.lit(config.seed), "key")
    num_buckets = F.ceil(
        F.least(F.sqrt("documents"), F.col("documents") / _MIN_BUCKET_SIZE)
    )
    bucketed_docs = documents.withColumns(
        {"pile": F.pmod(key_hash, num_buckets), "chance": key_hash}
    )
    bucket_offset = F.sum("words").over(
        Window.partitionBy("source").orderBy("pile")
    ) - F.col("words")
    bucket_sizes = bucketed_docs.groupBy("source", "pile").agg(
        F.sum("words").alias("words")
    )
    with_offsets = bucketed_docs.join(
        bucket_sizes.select("source", "pile", bucket_offset.alias("pile_start")),
        ["source", "pile"],
    )

    full_epochs = F.call_function("div", F.col("goal"), F.col("source_size"))
    flagged_docs = _mark_extra_documents(
        with_offsets, F.col("goal") % F.col("source_size") - F.col("pile_start")
    )
    num_epochs = full_epochs + F.col("extra").cast("long")
    copies = (
        flagged_docs.withColumns(
            {
                "end": _cumulative_words(F.lit(True)),
                "extra_end": _cumulative_words(F.col("extra")),
            }
        )
        .filter(num_epochs > 0)
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), (num_epochs - 1).cast("int")))
        )
    )
    end = F.when(F.col("epoch") < full_epochs, F.col("end")).otherwise(
        F.col("extra_end")
    )
    start = (
        F.col("epoch") * F.col("source_size")
        + F.col("pile_start")
        + end
        - F.col("words")
    )
    block = F.least(F.floor(start / config.block_words), F.col("quota") - 1)
    return copies.select("key", "source", "epoch", block.alias("block"))


def _cumulative_words(condition: Column) -> Column:
    """Return the running word count of a bucket's documents that match ``condition``, including the current row."""
    window = (
        Window.partitionBy("source", "pile")
        .orderBy("chance", "key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(F.when(condition, F.col("words")).otherwise(0)).over(window)


def _mark_extra_documents(bucketed_docs: DataFrame, target_words: Column) -> DataFrame:
    """Flag as ``extra`` the leading documents of each bucket that add up to ``target_words``.

    At most one bucket per source is partially selected. A long document may not fit there, so later passes fill the
    remaining gap with shorter ones.
    """
    words = F.col("words")
    is_extra = F.col("extra")
    gap = F.col("gap")
    bucketed_docs = bucketed_docs.withColumns(
        {"extra": F.lit(False), "gap": target_words}
    )
    for overshoot in _OVERSHOOT_FRACTIONS:
        fits = ~is_extra & ((1 - overshoot) * words <= gap)
        bucketed_docs = bucketed_docs.withColumn(
            "extra",
            is_extra | fits & (_cumulative_words(fits) - overshoot * words <= gap),
        )
        selected_words = F.sum(F.when(is_extra, words).otherwise(0)).over(
            Window.partitionBy("source", "pile")
        )
        bucketed_docs = bucketed_docs.withColumn("gap", target_words - selected_words)
    return bucketed_docs


def _assign_blocks_to_shards(
    sources: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Return ``source, block, shard`` for every block in each source's quota."""
    quotas = sources.select("source", "quota")
    ranges = split_quotas(
        quotas.withColumnRenamed("quota", "blocks"), num_shards, seed
    ).join(quotas, "source")
    block_indices = ranges.withColumn(
        "draw", F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1))
    )
    hashed_index = F.col("draw").cast("decimal(16, 0)") * _HASH_STRIDE + F.xxhash64(
        F.lit(seed), "source"
    )
    return block_indices.select(
        "source",
        F.pmod(hashed_index, F.col("quota")).cast("long").alias("block"),
        "shard",
    )
