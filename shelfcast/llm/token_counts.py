"""Count tokens without materialising token ids.

A subword model tokenizes each pre-token independently, so a text's token count is the sum of frequency times
piece count over its distinct pre-tokens. The model runs only once per distinct pre-token in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    Batches,
    to_python_objects,
    split_by_text_size,
    vocabulary_indices,
)
from shelfcast.llm.frames import select_id_and_text
from shelfcast.llm.tokenizing import SPECIAL, TokenizerFile
from shelfcast.session import materialise

# Memory overhead per pre-token in a task, excluding its text: an offset and a piece count.
ENTRY_BYTES = 12


def count_pre_tokens(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return each distinct `pre_token` with its corpus frequency (`occurrences`) and subword count (`pieces`)."""
    if not tokenizer.has_plain_specials:
        raise ValueError(
            "added tokens that strip, normalise or match whole words only are not supported"
        )

    def count_occurrences(batches: Batches) -> Iterator[pa.RecordBatch]:
        pre_tokenize = tokenizer.pre_tokenizer()
        for batch in split_by_text_size(batches):
            pre_tokens = pre_tokenize(batch["text"])
            counts = np.bincount(pre_tokens.codes, minlength=len(pre_tokens.distinct))
            yield pa.record_batch(
                {"pre_token": pre_tokens.distinct, "occurrences": counts}
            )

    def add_piece_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        tokenize = tokenizer.load().model.tokenize
        for batch in batches:
            piece_counts = [
                1 if pre_token == SPECIAL else len(tokenize(pre_token))
                for pre_token in to_python_objects(batch["pre_token"])
            ]
            yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))

    partial_counts = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(count_occurrences, "pre_token string, occurrences long")
    )
    total_counts = partial_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return total_counts.mapInArrow(
        add_piece_counts, "pre_token string, occurrences long, pieces long"
    )


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, max_lookup_bytes: int = 6 << 20
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per document, matching the tokenizer's encoding of the full text.

    No special tokens are added, and one that appears in a text counts as a single token. Null and empty texts
    have zero tokens. Duplicate rows produce one output row.

    Frequencies are joined to piece counts in two parts to avoid shuffling hot keys. The most frequent pre-tokens,
    up to `max_lookup_bytes`, are sent to every task and aggregated map-side. Only the rest are shuffled.
    """
    vocabulary = materialise(count_pre_tokens(docs, tokenizer))
    common_vocabulary = vocabulary.filter(
        F.col("occurrences") > _rarity_cutoff(vocabulary, max_lookup_bytes)
    ).toArrow()
    common_pre_tokens = common_vocabulary["pre_token"].combine_chunks()
    common_piece_counts = common_vocabulary["pieces"].to_numpy()

    def compute_frequencies(batches: Batches) -> Iterator[pa.RecordBatch]:
        pre_tokenize = tokenizer.pre_tokenizer()
        for batch in split_by_text_size(batches):
            pre_tokens = pre_tokenize(batch["text"])
            keys = batch.drop_columns("text")
            rows, codes, counts = pre_tokens.frequencies()
            lookup_indices = vocabulary_indices(pre_tokens.distinct, common_pre_tokens)[
                codes
            ]
            is_common = lookup_indices >= 0
            is_rare = lookup_indices < 0
            subtotals = np.bincount(
                rows[is_common],
                counts[is_common] * common_piece_counts[lookup_indices[is_common]],
                len(batch),
            )
            # Subtotal rows use the document id as their join key so they don't skew the join.
            yield _build_frequency_batch(
                keys, keys["doc_id"].cast(pa.string()), None, subtotals.astype(np.int64)
            )
            yield _build_frequency_batch(
                keys.take(rows[is_rare]),
                pre_tokens.distinct.take(codes[is_rare]),
                counts[is_rare],
                None,
            )

    texts = select_id_and_text(docs).withColumns(
        {"n_bytes": F.octet_length("text"), "text_hash": F.hash("text")}
    )
    frequencies = texts.mapInArrow(
        compute_frequencies,
        "doc_id long, n_bytes int, text_hash int, pre_token string, frequency long, subtotal long",
    )
    token_count = F.sum(F.coalesce("subtotal", F.col("frequency") * F.col("pieces")))
    return (
        frequencies.join(vocabulary.select("pre_token", "pieces"), "pre_token", "left")
        .groupBy("doc_id", "n_bytes", "text_hash")
        .agg(token_count.alias("tokens"), F.count("subtotal").alias("copies"))
        .selectExpr(
            "doc_id",
            "CAST(n_bytes AS long) AS n_bytes",
            "tokens DIV copies AS n_tokens",
        )
    )


def _rarity_cutoff(vocabulary: DataFrame, max_bytes: int) -> int:
    """Return the lowest frequency threshold such that all pre-tokens above it fit in `max_bytes`."""
    sizes = vocabulary.groupBy("occurrences").agg(
        F.sum(F.octet_length("pre_token") + ENTRY_BYTES).alias("bytes")
    )
    histogram = (
        sizes.orderBy(F.desc("occurrences"))
        .limit(max_bytes // ENTRY_BYTES + 1)
        .toArrow()
    )
    excluded_frequencies = histogram["occurrences"].to_numpy()[
        np.cumsum(histogram["bytes"].to_numpy()) > max_bytes
    ]
    return int(excluded_frequencies.max(initial=0))


def _build_frequency_batch(
    keys: pa.RecordBatch,
    pre_tokens: pa.Array,
    frequency: np.ndarray | None,
    subtotal: np.ndarray | None,
) -> pa.RecordBatch:
    count_columns = [
        pa.nulls(len(keys), pa.int64()) if values is None else values
        for values in (frequency, subtotal)
    ]
    names = [*keys.schema.names, "pre_token", "frequency", "subtotal"]
    return pa.record_batch([*keys.columns, pre_tokens, *count_columns], names)
