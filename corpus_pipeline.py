"""Pipeline that turns raw documents into balanced training shards.

Each stage consumes the output of the previous one. All stages preserve the input schema except the last,
which adds the shard assignment columns. Any stage drops rows with a null `doc_id`, and every stage accepts
an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.language import fit_language_model, filter_by_language
from shelfcast.llm.queries import (
    MAX_DIFFERING_BITS,
    SHARDS,
    SHINGLE_WORDS,
    read_table,
    weighted_mix,
)
from shelfcast.llm.sharding import assign_shards, balance_slots
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.session import new_scratch_folder
from shelfcast.sources.locations import Location
from shelfcast.sources.tables import Table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are mostly in one language. Documents with no letters are dropped."""
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match each source's weight. Repeated documents keep their id."""
    return weighted_mix(docs).apply(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including repeats, a `virtual_slot`, a `shard` and a `position` within the shard."""
    return assign_shards(docs, balance_slots(docs, new_scratch_folder(spark), SHARDS))


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's result as Parquet under `output`.

    Rerunning with the same `output` resumes an interrupted run after its last completed stage.
    """
    output_root = Location(spark, output or new_scratch_folder(spark))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = Table(output_root / name)
        docs = (
            stage_table.read()
            if stage_table.exists()
            else stage_table.replace(stage(spark, docs, sf_dir))
        )
    return docs
