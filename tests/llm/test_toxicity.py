from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.batches import lengths_to_offsets
from shelfcast.llm.block_max import BLOCK_VECTORS, BlockMaxIndex
from shelfcast.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.building import make_df
from tests.comparing import data_folder
from tests.llm.corpora import generate_edge_case_rows, generate_text, table

# Synthetic placeholders for offensive words.
TOXIC_WORDS = ["zorp", "quux", "wump", "yrx", "vok"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def texts():
    """Generate 500 texts, with toxic words in every fifth one."""
    rng = random.Random(10)
    return [
        " ".join(
            [
                generate_text(rng, 60),
                *rng.choices(TOXIC_WORDS, k=0 if doc_id % 5 else 3),
            ]
        )
        for doc_id in range(500)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    invalid_labels = [(400, None), (None, 1), (9999, 1)]
    return fit_toxicity_model(
        table(spark, enumerate(texts)),
        make_df(spark, LABELS_SCHEMA, [*labels, *labels[:9], *invalid_labels]),
    )


def test_block_max_index_matches_dense_product_and_prunes_blocks(monkeypatch):
    rng = np.random.default_rng(1)
    dense = rng.integers(1, 4, (6000, 40)) / 4 * (rng.random((6000, 40)) < 0.05)
    dense[np.arange(6000), np.arange(6000) * 40 // 6000] = 3
    vector_ids, term_ids = np.nonzero(dense)
    index = BlockMaxIndex(
        lengths_to_offsets(np.bincount(vector_ids)),
        term_ids,
        dense[vector_ids, term_ids],
        40,
    )
    score_blocks = index.score_blocks
    visited_blocks = []
    monkeypatch.setattr(
        index,
        "score_blocks",
        lambda *args: visited_blocks.extend(args[2]) or score_blocks(*args),
    )
    for query in dense[::100]:
        nearest_ids, scores = index.nearest(np.flatnonzero(query), query[query > 0], 10)
        assert (
            nearest_ids.tolist()
            == np.argsort(-dense @ query, kind="stable")[:10].tolist()
        )
        assert scores == pytest.approx(dense[nearest_ids] @ query)
    assert len(visited_blocks) < 0.2 * 60 * 6000 / BLOCK_VECTORS


def test_neighbours_match_exact_cosine_similarity_with_corpus_wide_idf(
    spark, texts, model
):
    assert sorted(model.vocabulary.to_pylist()) == sorted(TOXIC_WORDS)
    term_counts = [
        Counter(word for word in text.split() if word in TOXIC_WORDS) for text in texts
    ]
    idf = {
        word: 1 + math.log(501 / (1 + sum(word in tf for tf in term_counts)))
        for word in TOXIC_WORDS
    }
    vectors = np.array(
        [
            [(1 + math.log(tf[word])) * idf[word] if tf[word] else 0 for word in idf]
            for tf in term_counts
        ]
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    for row in score_toxicity(
        table(spark, list(enumerate(texts))[400:]), model
    ).collect():
        cosines = vectors[:400] @ vectors[row.doc_id]
        assert [neighbour.cosine for neighbour in row.neighbours] == pytest.approx(
            sorted(cosines[cosines > 0])[::-1][:15]
        )
        assert all(
            neighbour.cosine == pytest.approx(cosines[neighbour.example])
            and neighbour.toxic
            for neighbour in row.neighbours
        )
        assert set(row.terms) == set(term_counts[row.doc_id])
        assert row.score < 0.05 if row.doc_id % 5 else row.score > 0.9


def test_score_uses_full_text_and_ignores_other_columns(spark, texts, model):
    text_with_toxic_suffix = (
        generate_text(random.Random(1), 30_000) + " ZORP, quux!" * 600
    )
    rows = [
        *generate_edge_case_rows(),
        (1000, texts[0], "en", "a"),
        (1000, texts[0]),
        (1001, texts[0], "fr", "b"),
        (1002, text_with_toxic_suffix),
    ]
    results = score_toxicity(table(spark, rows), model).collect()
    assert len(results) == len(rows)
    assert {row.doc_id for row in results if row.score > 0.05} == {1000, 1001, 1002}
    assert len({row.score for row in results if row.doc_id in (1000, 1001)}) == 1


def test_toxic_passage_score_is_independent_of_position_in_long_clean_text(
    spark, texts, model
):
    clean_words = generate_text(random.Random(12), 20_000).split()
    padded_texts = [
        " ".join([*clean_words[:pos], texts[400], *clean_words[pos:]])
        for pos in [*range(0, 400, 2), 10_000, 20_000]
    ]
    scores = [
        row.score
        for row in score_toxicity(
            table(spark, enumerate([texts[400], *padded_texts])), model
        ).collect()
    ]
    assert min(scores) == max(scores) > 0.9


def test_terms_far_apart_or_in_different_documents_are_scored_separately(spark, model):
    sparse_text = f"zorp {generate_text(random.Random(13), 1000)} " * 10
    docs = table(
        spark, enumerate(["zorp", "zorp", sparse_text, "zorp zorp zorp"]), partitions=1
    )
    votes = {row.doc_id: row.vote for row in score_toxicity(docs, model).collect()}
    assert votes[0] == votes[1] == pytest.approx(votes[2]) and votes[2] < votes[3]


def test_term_shared_with_non_toxic_texts_scores_high_only_at_high_density(spark):
    rng = random.Random(11)
    doc_specs = [
        (True, 40, 4),
        (False, 400, 1),
        (False, 400, 1),
        *[(False, 40, 0)] * 7,
    ] * 50
    docs = table(
        spark,
        enumerate(
            generate_text(rng, n_words) + " zorp" * term_count
            for _, n_words, term_count in doc_specs
        ),
    )
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(spec[0])) for doc_id, spec in enumerate(doc_specs[:400])],
    )
    results = score_toxicity(
        docs.where("doc_id >= 400"), fit_toxicity_model(docs, labels_df, min_lift=3)
    ).collect()
    assert all(
        row.score > 0.9 if doc_specs[row.doc_id][0] else row.score < 0.05
        for row in results
    )


@pytest.mark.parametrize(
    "labels, score", [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4), ([(0, 0), (1, 0)], 1 / 4)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs = table(spark, enumerate(["zorp", "fine", None]))
    results = score_toxicity(
        docs, fit_toxicity_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    ).collect()
    assert [row.score for row in results] == pytest.approx([score] * 3)


def test_recall_precision_and_calibration_on_held_out_sample_documents(spark):
    data_dir = data_folder("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out = (
        scored_df.where("held_out").select("score", "predicted", "toxic").toPandas()
    )
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.9
    assert held_out[held_out.predicted == 1].toxic.mean() > 0.95
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.01)
