"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in random order up to its target word count, over multiple epochs if
the source is upsampled. This sequence is split into blocks with equal word counts, and the number of blocks is
the source's quota. A binary tree then distributes the quotas across the output shards as a global shuffle of
all blocks would. Each shard independently computes its counts along its path from the root, takes its range
of each source's block permutation, and shuffles its documents locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import Batches, split_by_text_size, splitmix64
from shelfcast.llm.frames import (
    select_id_and_text,
    drop_null_ids,
    unused_column_name,
    with_offsets,
)
from shelfcast.session import materialise

MAX_SOURCES = 100_000
BLOCKS_PER_SHARD = 256
# Stay below the population size limit of NumPy's hypergeometric sampler.
MAX_BLOCKS = 900_000_000
FEISTEL_STEPS = 6


@dataclass(frozen=True)
class Mix:
    """A sampling plan for mixing sources.

    `documents` has `doc_id`, `size` in words, and the `source_size` and `target` of the document's source. `draws`
    has one row per sampled copy of a document: `doc_id`, the sampled `size`, a truncation flag `is_cut`, `epoch`,
    `shard`, and the sort key `order` within the shard.
    """

    documents: DataFrame
    draws: DataFrame
    shards: int

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of `docs`, including repeats, with one shuffled partition per shard."""
        draw_col = unused_column_name(docs, "draw")
        draws = self.draws.select(
            F.struct("doc_id", "size", "is_cut", "shard", "order").alias(draw_col)
        )
        sampled = docs.dropDuplicates(["doc_id"]).join(
            draws, F.col("doc_id") == F.col(draw_col).doc_id
        )
        text = F.when(
            F.col(draw_col).is_cut,
            _truncate_to_words(F.col("text"), F.col(draw_col).size),
        ).otherwise(F.col("text"))
        sampled = sampled.withColumn("text", text)
        return (
            sampled.repartitionById(self.shards, F.col(draw_col).shard)
            .sortWithinPartitions(F.col(draw_col).order)
            .drop(draw_col)
        )


def list_sources(docs: DataFrame) -> list[str | None]:
    """Return the distinct sources sorted by code point, nulls last. Raise if there are more than `MAX_SOURCES`."""
    names = (
        drop_null_ids(docs)
        .select(F.col("source").cast("string"))
        .distinct()
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(names) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them before weighting them"
        )
    return sorted((name for (name,) in names), key=lambda name: (name is None, name))


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[float]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    positive_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight > 0
    }
    targets = [0.0] * len(sizes)
    remaining_total = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            remaining_total * positive_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source], remaining_total, remaining_weight = (
            float(target),
            remaining_total - target,
            remaining_weight - positive_weights[source],
        )
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    share: float = 1.0,
    max_epochs: int = 3,
    shard_words: int = 1 << 22,
    min_shards: int = 8,
    seed: int = 0,
    exact: bool = False,
) -> Mix:
    """Plan a mix of `share` times the word count of `docs`, sampling each `source` according to its weight.

    Documents are sampled whole and at most `max_epochs` times, so a source can miss its target by up to half a
    document. This can be significant for a small source with long documents. If `exact` is set, each source's last
    sampled document is truncated to meet the target word count.

    Null is treated as a regular source. Sources with no weight and texts with no words are never sampled. Rows are
    deduplicated by `doc_id`. The result is deterministic for a given seed on any cluster.
    """
    spark, names = docs.sparkSession, list(weights)
    source_ids = spark.createDataFrame(
        pa.table(
            {"name": pa.array(names, pa.string()), "number": np.arange(len(names))}
        )
    )
    texts = select_id_and_text(docs, F.col("source").cast("string"))
    doc_sizes = materialise(
        texts.mapInArrow(_with_word_counts, "doc_id long, source string, size long")
        .join(
            F.broadcast(source_ids), F.col("source").eqNullSafe(F.col("name")), "left"
        )
        .groupBy("doc_id")
        .agg(
            F.coalesce(F.min("number"), F.lit(len(names))).alias("source"),
            F.max("size").alias("size"),
        )
    )
    size_by_source = dict(doc_sizes.groupBy("source").agg(F.sum("size")).collect())
    sizes = [size_by_source.get(source, 0) for source in range(len(names) + 1)]
    targets = capped_targets(
        sizes, [*weights.values(), 0], share * sum(sizes), max_epochs
    )
    n_shards = max(min_shards, math.ceil(sum(targets) / shard_words))
    block_words = max(
        1, math.ceil(sum(targets) / min(n_shards * BLOCKS_PER_SHARD, MAX_BLOCKS))
    )
    quotas = np.array([math.ceil(target / block_words) for target in targets])

    sources = pa.table(
        {"source": np.arange(len(sizes)), "source_size": sizes, "target": targets}
    )
    documents = doc_sizes.join(F.broadcast(spark.createDataFrame(sources)), "source")
    remaining_words = F.round("target").cast("long") - F.col("start")
    sampled_size = (
        F.least("size", remaining_words)
        if exact
        else F.expr("if(start + size / 2 <= target, size, 0)")
    )
    copies = (
        with_offsets(
            documents.filter("size > 0"), "source", F.col("size"), "offset", seed
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("start", F.expr("epoch * source_size + offset"))
        .withColumns({"is_cut": sampled_size < F.col("size"), "size": sampled_size})
        .filter("size > 0")
        .withColumn("block", F.expr(f"start DIV {block_words}"))
    )

    def sample_shard_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                yield _sample_blocks(quotas, n_shards, shard, seed)

    blocks = spark.range(n_shards).mapInArrow(
        sample_shard_blocks, "source long, block long, shard int"
    )
    sort_key = F.xxhash64("doc_id", "epoch", "shard", F.lit(seed)).alias("order")
    draws = copies.join(materialise(blocks), ["source", "block"])
    return Mix(
        documents.drop("source"),
        draws.select("doc_id", "size", "is_cut", "epoch", "shard", sort_key),
        n_shards,
    )


def shard_quotas(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to all preceding shards and to `shard` itself.

    Each tree node seeds its split from its shard range, so all shards below it agree without coordination.
    """
    total = int(quotas.sum())
    offsets = np.zeros_like(quotas)
    low = 0
    high = n_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_capacity = total * middle // n_shards - total * low // n_shards
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, left_capacity)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = middle
    return offsets, quotas


def feistel_permute(indices: np.ndarray, size: int, seed: Sequence[int]) -> np.ndarray:
    """Map `indices` through a seeded permutation of `range(size)`, using a Feistel network with cycle walking."""
    half_bits = (max(size - 1, 1).bit_length() + 1) // 2
    mask = (1 << half_bits) - 1
    round_keys = np.random.SeedSequence(seed).generate_state(FEISTEL_STEPS, np.uint64)
    values = indices.astype(np.uint64)
    is_pending = np.ones(len(indices), bool)
    while is_pending.any():
        left = values[is_pending] >> half_bits
        right = values[is_pending] & mask
        for key in round_keys:
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        values[is_pending] = left << half_bits | right
        is_pending = values >= size
    return values.astype(np.int64)


def _sample_blocks(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> pa.RecordBatch:
    offsets, counts = shard_quotas(quotas, n_shards, shard, seed)
    blocks = [
        feistel_permute(
            offsets[source] + np.arange(counts[source]),
            int(quotas[source]),
            [seed, source],
        )
        for source in np.flatnonzero(counts)
    ]
    return pa.record_batch(
        {
            "source": np.repeat(np.arange(len(counts)), counts),
            "block": np.concatenate([np.empty(0, np.int64), *blocks]),
            "shard": np.full(counts.sum(), shard, np.int32),
        }
    )


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    """Truncate `text` to its first `n_words` words. The text must contain more than `n_words` words."""
    suffix = F.element_at(
        F.split(text, F.lit(r"(?<=\S)(?=\s)"), n_words.cast("int") + 1), -1
    )
    return F.left(text, F.length(text) - F.length(suffix))


def _with_word_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_by_text_size(batches):
        trimmed = pc.ascii_trim_whitespace(batch["text"])
        word_counts = pc.if_else(
            pc.equal(trimmed, ""), 0, pc.ascii_split_whitespace(trimmed).value_lengths()
        )
        yield batch.drop_columns("text").append_column(
            "size", word_counts.cast(pa.int64())
        )
