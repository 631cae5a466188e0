"""Test the pipeline end to end, and every corpus job on tables that are empty or null except for IDs."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfcast.llm import queries
from shelfcast.sources.locations import Location
from shelfcast.sources.tables import Table
from tests.comparing import data_folder
from tests.llm.corpora import CLASHING_NAMES, EDGE_CASE_TEXTS
from tests.stopping import INJECTED_FAILURE_MESSAGE

JOBS = [
    corpus_pipeline.run,
    queries.toxicity_scores,
    queries.token_file_digests,
    queries.shard_assignment,
    queries.nearest_embeddings,
    queries.document_token_counts,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.repeated_passages,
    queries.simhash_groups,
    queries.document_languages,
]


def sample(table_name: str) -> pa.Table:
    return pq.read_table(f"{data_folder('sf0.001')}/{table_name}.parquet")


@pytest.mark.parametrize("n_rows", [0, 2], ids=["empty tables", "nothing but ids"])
def test_all_jobs_handle_empty_and_id_only_tables(spark, tmp_path, n_rows):
    for name in ("documents", "labels", "embeddings", "benchmark"):
        schema = sample(name).schema
        arrow_table = pa.Table.from_pylist(
            [{schema.names[0]: key} for key in range(n_rows)], schema
        )
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        counts = dict(
            zip(
                JOBS,
                pool.map(lambda job: len(job(spark, str(tmp_path)).collect()), JOBS),
            )
        )
    assert counts == {
        **dict.fromkeys(JOBS, n_rows),
        corpus_pipeline.run: 0,
        queries.nearest_embeddings: 0,
    }


def test_pipeline_applies_every_stage_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    docs, items = sample("documents"), sample("benchmark")
    edge_case_rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS, start=1000), (None, "no id")]
    ]
    docs = pa.concat_tables(
        [docs, docs.slice(0, 9), pa.Table.from_pylist(edge_case_rows, docs.schema)]
    )
    for name in CLASHING_NAMES:
        docs = docs.append_column(name, pa.array(["mine"] * len(docs)))
    pq.write_table(docs, tmp_path / "documents.parquet")
    pq.write_table(items, tmp_path / "benchmark.parquet")

    def fail_stage(*_):
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    stages = corpus_pipeline.STAGES
    output = Location(spark, str(tmp_path / "stages"))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], fail_stage)]
    )
    with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
        corpus_pipeline.run(spark, str(tmp_path), output.path)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, fail_stage) for name, _ in stages[:2]), *stages[2:]],
    )
    sharded = corpus_pipeline.run(spark, str(tmp_path), output.path).toPandas()
    filtered, deduped, clean, mixed = (
        Table(output / name).read().toPandas() for name, _ in stages[:4]
    )

    def find_contaminated_ids(pdf) -> set[int]:
        return {
            row.doc_id
            for row in pdf.itertuples()
            for item in items["text"]
            if item.as_py() in row.text
        }

    assert all(
        list(pdf.columns) == docs.schema.names
        for pdf in (filtered, deduped, clean, mixed)
    )
    assert set(range(200)) <= set(filtered.doc_id) and not {
        1000,
        1001,
        1002,
        1005,
    } & set(filtered.doc_id)
    assert (
        set(deduped.doc_id) == set(filtered.groupby("text").doc_id.min())
        and deduped.doc_id.is_unique
    )
    assert find_contaminated_ids(deduped) and set(clean.doc_id) == set(
        deduped.doc_id
    ) - find_contaminated_ids(deduped)
    assert (
        set(mixed.doc_id) < set(clean.doc_id)
        and 1 < mixed.doc_id.value_counts().max() <= 3
    )
    assert Counter(sharded.doc_id) == Counter(mixed.doc_id) and set(
        sharded.shard
    ) == set(range(8))
