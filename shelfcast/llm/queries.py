"""Jobs that run each corpus operator on the full tables in a directory, with production parameters."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.batches import Batches, lengths_to_offsets
from shelfcast.llm.decontamination import flag_contaminated
from shelfcast.llm.language import fit_language_model, identify_languages
from shelfcast.llm.mixing import Mix, plan_mix, list_sources
from shelfcast.llm.repeats import deduplicate_passages
from shelfcast.llm.sharding import assign_shards, balance_slots, record_size
from shelfcast.llm.simhash import near_duplicate_groups
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.token_files import read_token_files, write_token_files
from shelfcast.llm.tokenizing import TokenizerFile
from shelfcast.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfcast.llm.vector_search import (
    to_fixed_point,
    top_inner_products,
    write_approximation_file,
)
from shelfcast.session import new_scratch_folder

TOXICITY_THRESHOLD = 0.7
END_ID = 1
TOKEN_LIMIT = 1024
SHARDS = 8
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 2
SOURCE_WEIGHTS, MAX_EPOCHS = (5, 2, 1), 3

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def weighted_mix(docs: DataFrame, exact: bool = False) -> Mix:
    """Plan a mix the same size as `docs`, assigning `SOURCE_WEIGHTS` round-robin to the sorted sources."""
    return plan_mix(
        docs,
        dict(zip(list_sources(docs), cycle(SOURCE_WEIGHTS))),
        max_epochs=MAX_EPOCHS,
        exact=exact,
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(
        docs, read_table(spark, source, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "terms",
        "neighbours",
    )


def token_file_digests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer: str = "word_bpe_49k.json",
) -> DataFrame:
    """Write token ids to `output`, then read them back and return each document's offset, length and CRC-32."""
    output = output or new_scratch_folder(spark)
    write_token_files(
        read_table(spark, source, "documents"), output, TokenizerFile(tokenizer), END_ID
    )
    stored_tokens = read_token_files(spark, output)
    return stored_tokens.mapInArrow(
        _digests, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def shard_assignment(
    spark: SparkSession, source: str, slot_maps: str | None = None
) -> DataFrame:
    """Assign every document to one of eight shards balanced by byte size; `slot` is its position in the shard."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    slot_map = balance_slots(docs, slot_maps or new_scratch_folder(spark), SHARDS)
    digests = {
        "size": record_size(),
        "text_crc32": F.crc32(F.coalesce("text", F.lit("")).cast("binary")),
    }
    return assign_shards(docs.withColumns(digests), slot_map).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
    )


def nearest_embeddings(
    spark: SparkSession, source: str, index: str | None = None
) -> DataFrame:
    """Find the top ten neighbours by inner product for every hundredth embedding, excluding self-matches."""
    vectors = to_fixed_point(read_table(spark, source, "embeddings"))
    index = index or new_scratch_folder(spark)
    write_approximation_file(vectors, index)
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), index)


def document_token_counts(
    spark: SparkSession, source: str, tokenizer: str = "byte_bpe_50k.json"
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    counts = count_tokens(
        read_table(spark, source, "documents"), TokenizerFile(tokenizer)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag the documents that hold a benchmark item, verbatim or with other numbers, names or units."""
    return flag_contaminated(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Mix the sources to their exact weighted word targets and return the number of words sampled per document."""
    mix = weighted_mix(read_table(spark, source, "documents"), exact=True)
    sampled_sizes = mix.draws.groupBy("doc_id").agg(F.sum("size").alias("taken"))
    return mix.documents.join(sampled_sizes, "doc_id", "left").fillna(0, ["taken"])


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate passages of fifty or more words, keeping the first occurrence in the corpus."""
    return deduplicate_passages(read_table(spark, source, "documents"))


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Compute every document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, source, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "n_words",
        "segments",
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _digests(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["ids"].value_lengths().cast(pa.int64())
        ids = batch["ids"].flatten().to_numpy().astype("<i4", copy=False)
        digests = pa.array(
            map(
                zlib.crc32, np.split(ids, lengths_to_offsets(lengths.to_numpy())[1:-1])
            ),
            pa.int64(),
        )
        yield batch.drop_columns("ids").append_column(
            "n_tokens", lengths
        ).append_column("ids_crc32", digests)
