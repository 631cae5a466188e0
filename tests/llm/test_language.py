from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.crf import forward_backward
from shelfcast.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.comparing import data_folder
from tests.llm.corpora import generate_edge_case_rows, generate_text, table

# Three synthetic languages with largely overlapping alphabets.
ALPHABETS = {"aa": "aeiklmnp", "bb": "aeiklmöß", "cc": "aeikrstñ"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    labels = [*ALPHABETS] * 20 + ["aa"] * 200
    rows = [
        (doc_id, generate_text(rng, 80, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(labels)
    ]
    invalid_rows = [
        (-1, None, "xx"),
        (-2, "123", "xx"),
        (-3, generate_text(rng, 80), None),
        (None, "abc", "xx"),
    ]
    return fit_language_model(
        table(spark, [*rows, *rows[:5], *invalid_rows]), max_examples=60
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 4, 9, 12])
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for positions in map(np.arange, offsets[:-1], offsets[1:]):
        paths = [
            np.array(path, int)
            for path in itertools.product(range(3), repeat=len(positions))
        ]
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(scores, offsets, transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_model_learns_to_favor_same_language_transitions(model):
    assert model.languages == list(ALPHABETS)
    assert model.chain.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_segments_code_switched_text_and_predicts_dominant_language(spark, model):
    rng = random.Random(8)
    segments = [("bb", 30), ("aa", 20), ("bb", 5000), ("cc", 15_000)]
    text = " ".join(
        generate_text(rng, n_words, ALPHABETS[lang]) for lang, n_words in segments
    )
    result = identify_languages(table(spark, [(1, text, "aa")]), model).first()
    assert (result.lang_pred, result.n_words) == (
        "cc",
        20_050,
    ) and result.score == pytest.approx(0.75, abs=0.02)
    labels = [
        segment.lang
        for segment in result.segments
        for _ in range(segment.start, segment.end)
    ]
    is_correct = np.array(labels) == [
        lang for lang, n_words in segments for _ in range(n_words)
    ]
    assert is_correct[:60].mean() > 0.9 and is_correct.mean() > 0.99


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = generate_edge_case_rows()
    results = identify_languages(table(spark, [*rows, rows[4]]), model).collect()
    assert len(results) == len(rows) + 1 and all(0 <= row.score <= 1 for row in results)
    non_alphabetic = {
        (doc_id, 0) for doc_id, text in rows if not any(map(str.isalpha, text or ""))
    }
    assert {
        (row.doc_id, row.score) for row in results if row.lang_pred not in ALPHABETS
    } == non_alphabetic
    assert identify_languages(table(spark, [(1, None)]), model).first().segments == []


def test_language_is_undetermined_without_training_labels(spark):
    docs = table(spark, [(1, "some words")])
    assert identify_languages(docs, fit_language_model(docs)).first()[1:3] == ("und", 0)


def test_filter_keeps_alphabetic_texts_in_unlabeled_corpus(spark):
    docs = table(spark, enumerate(["some words", "42", None]))
    untrained_model = fit_language_model(docs)
    assert [
        row.doc_id for row in filter_by_language(docs, untrained_model).collect()
    ] == [0]
    assert filter_by_language(docs, untrained_model, languages=["aa"]).isEmpty()


def test_filter_drops_non_alphabetic_evenly_mixed_and_other_language_texts(
    spark, model
):
    monolingual_texts = [
        generate_text(random.Random(9), 60, letters) for letters in ALPHABETS.values()
    ]
    docs = table(
        spark, enumerate([*monolingual_texts, " ".join(monolingual_texts), "42", None])
    )
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [0, 1, 2]
    assert [
        row.doc_id
        for row in filter_by_language(docs, model, languages=["bb"]).collect()
    ] == [1]


def test_predicts_language_of_held_out_sample_documents(spark):
    data_dir = data_folder("sf0.01")
    predictions_df = queries.document_languages(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    held_out = predictions_df.where("held_out").select("lang", "lang_pred").toPandas()
    assert len(held_out) > 150 and (held_out.lang == held_out.lang_pred).mean() > 0.98
