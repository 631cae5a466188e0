"""Toxicity scoring by k-nearest neighbours over labelled examples, using TF-IDF cosine similarity.

Abuse is often a few words in a long text, so neighbours over the full vocabulary would only share its topic. The
vectors are therefore restricted to terms associated with the label. The search is exact within that feature
space, and the neighbours' votes are weighted by inverse distance.

Cosine similarity cannot distinguish one isolated term in a long text from many occurrences. A toxic neighbour
therefore gets full weight only if the text's term density is at least its own, and a non-toxic one only if it is
at most its own. Density is the maximum over a sliding window, so surrounding clean text cannot dilute a passage.
Platt scaling fitted on leave-one-out votes converts the vote to a probability, and the neighbours and terms are
returned as evidence.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    Batches,
    Units,
    split_by_text_size,
    extract_letter_words,
    to_list_array,
    parent_indices,
    vocabulary_indices,
    concat_ranges,
    lengths_to_offsets,
)
from shelfcast.llm.block_max import BlockMaxIndex
from shelfcast.llm.frames import N_HASH_BUCKETS, select_id_and_text
from shelfcast.session import materialise

STEM_LETTERS = 5
MAX_TERM_LENGTH = 64
# Critical value of the log-likelihood ratio test at p = 0.001.
MIN_ASSOCIATION = 10.8
# Added to each neighbour's distance, so that an exact match doesn't dominate the vote.
DISTANCE_FLOOR = 0.5
# Prior non-toxic vote weight for every text, so that a few low-similarity neighbours can't decide the result.
NON_TOXIC_PRIOR = 1.0
# About 300 words plus their stems.
DENSITY_WINDOW_TERMS = 400
EVIDENCE_TERMS = 5
_SCORED_SCHEMA = (
    "doc_id long, score double, vote double, terms array<string>, "
    "neighbours array<struct<example: long, cosine: double, toxic: boolean>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """The indexed examples, and the `calibration` (intercept and slope) that maps votes to log-odds.

    An example's `density` is its maximum count of `vocabulary` terms in any window of `DENSITY_WINDOW_TERMS` terms.
    """

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    is_toxic: np.ndarray
    density: np.ndarray
    k: int
    calibration: tuple[float, float] = (0.0, 1.0)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 15,
    max_examples: int = 50_000,
    max_terms: int = 2048,
    max_postings: int = 4_000_000,
    min_lift: float = 30,
) -> ToxicityModel:
    """Fit a model on the documents labelled in `labels` (`doc_id`, `toxic` 0 or 1). Null labels are ignored.

    Training uses a bounded sample: at most `max_examples` labelled documents, selected by hash, with at most
    `max_postings` postings over at most `max_terms` terms. Document frequencies are computed over all `docs`.
    A term must be `min_lift` times as common in toxic examples as in non-toxic ones. Identical texts are
    deduplicated into one example, which is toxic if any duplicate is. Without labels, every text scores 0.5.
    """
    texts = select_id_and_text(docs)
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.max("toxic").cast("int") > 0).alias("toxic"))
    )
    sample = (
        doc_labels.join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    by_text_hash = texts.join(F.broadcast(sample), "doc_id").groupBy(
        F.xxhash64("text").alias("draw")
    )
    examples = materialise(
        by_text_hash.agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    vocabulary = _select_toxic_terms(
        texts.join(F.broadcast(examples), "doc_id"), max_terms, min_lift
    )

    counts = materialise(_term_counts(texts, vocabulary))
    doc_freq = dict(
        counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    )
    idf = 1 + np.log(
        (1 + counts.count())
        / (1 + np.array([doc_freq.get(term, 0) for term in range(len(vocabulary))]))
    )

    vectors = _limit_postings(
        materialise(
            counts.join(F.broadcast(examples), "doc_id").dropDuplicates(["draw"])
        ),
        max_postings,
    )
    model = _index_examples(vectors.toArrow().sort_by("draw"), vocabulary, idf, k)

    def score_leave_one_out(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (_score_batch(batch, model, leave_self_out=True) for batch in batches)

    repartitioned = vectors.repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    votes = repartitioned.mapInArrow(score_leave_one_out, _SCORED_SCHEMA).join(
        F.broadcast(examples), "doc_id"
    )
    votes = votes.select("draw", "vote", "toxic").toArrow().sort_by("draw")
    return dataclasses.replace(
        model,
        calibration=_fit_platt_scaling(
            votes["vote"].to_numpy(), votes["toxic"].to_numpy()
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (the probability of being toxic) and evidence for each row, using only its text.

    `vote` is the toxic share of the weighted vote, `terms` are the text's highest-weighted terms, and `neighbours`
    are the nearest examples, with ties broken deterministically. A text with no vocabulary terms, such as a null
    or empty one, has no neighbours and gets the same score as examples without neighbours.
    """

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            _score_batch(_count_terms(batch, model.vocabulary), model)
            for batch in split_by_text_size(batches)
        )

    return select_id_and_text(docs).mapInArrow(score_batches, _SCORED_SCHEMA)


def extract_terms(texts: pa.Array) -> Units:
    """Extract each word, plus a stem (its prefix and a hyphen) for words longer than `STEM_LETTERS`."""
    words = extract_letter_words(texts)
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words.distinct, 0, STEM_LETTERS), "-", ""
    )
    words_with_stems = pc.binary_join_element_wise(words.distinct, stems, " ")
    has_stem = pc.greater(pc.utf8_length(words.distinct), STEM_LETTERS)
    return words.split(
        pc.split_pattern(pc.if_else(has_stem, words_with_stems, words.distinct), " ")
    )


def _select_toxic_terms(
    examples: DataFrame, max_terms: int, min_lift: float
) -> pa.Array:
    """Select the terms over-represented in toxic examples, ranked by Dunning's log-likelihood ratio."""

    def count_docs_per_term(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches):
            terms = extract_terms(batch["text"])
            rows, codes, _ = terms.frequencies()
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            n_docs, n_toxic = (
                np.bincount(subset, minlength=len(terms.distinct))
                for subset in (codes, codes[is_toxic])
            )
            yield pa.record_batch(
                {"term": terms.distinct, "toxic": n_toxic, "harmless": n_docs - n_toxic}
            )

    def entropy(*counts: Column) -> Column:
        total_xlogx, *count_xlogx = (
            count * F.log(F.greatest(count, F.lit(1)))
            for count in (sum(counts), *counts)
        )
        return total_xlogx - sum(count_xlogx)

    class_counts = dict(examples.groupBy("toxic").count().collect())
    total_toxic = F.lit(class_counts.get(True, 0))
    total_non_toxic = F.lit(class_counts.get(False, 0))
    toxic = F.col("toxic")
    non_toxic = F.col("harmless")
    conditional_entropy = entropy(toxic, non_toxic) + entropy(
        total_toxic - toxic, total_non_toxic - non_toxic
    )
    association = 2 * (entropy(total_toxic, total_non_toxic) - conditional_entropy)
    selected_terms = (
        examples.mapInArrow(
            count_docs_per_term, "term string, toxic long, harmless long"
        )
        .filter(F.length("term") <= MAX_TERM_LENGTH)
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(non_toxic).alias("harmless"))
        .filter(
            (toxic * total_non_toxic > non_toxic * total_toxic * min_lift)
            & (association >= MIN_ASSOCIATION)
        )
        .orderBy(association.desc(), "term")
        .limit(max_terms)
    )
    return selected_terms.toArrow()["term"].combine_chunks()


def _count_terms(batch: pa.RecordBatch, vocabulary: pa.Array) -> pa.RecordBatch:
    """Return each text's vocabulary `terms`, their `counts`, and their maximum `density` over a sliding window."""
    all_terms = extract_terms(batch["text"])
    vocabulary_terms = all_terms.only(vocabulary)
    rows, terms, counts = vocabulary_terms.frequencies()
    offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    density = _max_window_counts(all_terms, vocabulary)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "terms": to_list_array(offsets, terms),
            "counts": to_list_array(offsets, counts),
            "density": density,
        }
    )


def _max_window_counts(terms: Units, vocabulary: pa.Array) -> np.ndarray:
    """Return each text's maximum count of vocabulary terms in a sliding window of `DENSITY_WINDOW_TERMS` terms.

    Shorter texts are not scaled up to the window size, as a passage would then be denser alone than in a longer text.
    """
    positions = np.flatnonzero(
        (vocabulary_indices(terms.distinct, vocabulary) >= 0)[terms.codes]
    )
    rows = parent_indices(np.searchsorted(positions, terms.offsets))
    window_ends = np.minimum(positions + DENSITY_WINDOW_TERMS, terms.offsets[rows + 1])
    max_counts = np.zeros(len(terms.offsets) - 1, np.int64)
    np.maximum.at(
        max_counts,
        rows,
        np.searchsorted(positions, window_ends) - np.arange(len(positions)),
    )
    return max_counts


def _term_counts(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    def count_batch_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            _count_terms(batch, vocabulary) for batch in split_by_text_size(batches)
        )

    return texts.mapInArrow(
        count_batch_terms,
        "doc_id long, terms array<long>, counts array<long>, density long",
    )


def _limit_postings(vectors: DataFrame, max_postings: int) -> DataFrame:
    """Downsample the examples to the leading hash buckets whose total postings fit within `max_postings`."""
    bucket = F.pmod("draw", F.lit(N_HASH_BUCKETS))
    postings = dict(vectors.groupBy(bucket).agg(F.sum(F.size("terms"))).collect())
    cumulative_postings = np.cumsum(
        [postings.get(bucket_id, 0) for bucket_id in range(N_HASH_BUCKETS)]
    )
    return vectors.filter(
        bucket < int(np.searchsorted(cumulative_postings, max_postings, "right"))
    )


def _tfidf_vectors(
    rows: pa.RecordBatch | pa.Table, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse vectors as offsets, terms and L2-normalised `(1 + ln count) * idf` weights."""
    offsets = lengths_to_offsets(pc.list_value_length(rows["terms"]).to_numpy())
    terms, counts = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("terms", "counts")
    )
    weights = (1 + np.log(counts)) * idf[terms]
    row_indices = parent_indices(offsets)
    return (
        offsets,
        terms,
        weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
    )


def _index_examples(
    examples: pa.Table, vocabulary: pa.Array, idf: np.ndarray, k: int
) -> ToxicityModel:
    """Index the examples, sorted by their highest-weighted term to keep the block-max bounds tight."""
    offsets, terms, weights = _tfidf_vectors(examples, idf)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    top_indices = np.lexsort((-weights, parent_indices(offsets)))[
        offsets[non_empty_rows]
    ]
    examples = examples.take(
        non_empty_rows[np.lexsort((weights[top_indices], terms[top_indices]))]
    )
    index = BlockMaxIndex(*_tfidf_vectors(examples, idf), len(vocabulary))
    columns = (examples[name].to_numpy() for name in ("doc_id", "toxic", "density"))
    return ToxicityModel(vocabulary, idf, index, *columns, k)


def _score_batch(
    batch: pa.RecordBatch, model: ToxicityModel, leave_self_out: bool = False
) -> pa.RecordBatch:
    offsets, terms, weights = _tfidf_vectors(batch, model.idf)
    doc_ids = batch["doc_id"].to_numpy()
    n_docs = len(batch)
    n_terms = np.diff(offsets)
    nearest = np.full((n_docs, model.k), -1)
    cosines = np.zeros((n_docs, model.k))
    for row in np.flatnonzero(n_terms):
        row_slice = slice(offsets[row], offsets[row + 1])
        hits, scores = model.index.nearest(
            terms[row_slice], weights[row_slice], model.k + leave_self_out
        )
        if leave_self_out:
            non_self = np.flatnonzero(model.example_ids[hits] != doc_ids[row])[
                : model.k
            ]
            hits, scores = hits[non_self], scores[non_self]
        nearest[row, : len(hits)], cosines[row, : len(hits)] = hits, scores

    rows = np.nonzero(nearest >= 0)[0]
    cosines = cosines[nearest >= 0]
    nearest = nearest[nearest >= 0]
    is_toxic = model.is_toxic[nearest]
    density_ratio = batch["density"].to_numpy()[rows] / model.density[nearest]
    density_weights = (
        np.minimum(np.where(is_toxic, density_ratio, 1 / density_ratio), 1) ** 2
    )
    vote_weights = density_weights * cosines / (1 - cosines + DISTANCE_FLOOR)
    votes = np.bincount(rows, vote_weights * is_toxic, n_docs) / (
        np.bincount(rows, vote_weights, n_docs) + NON_TOXIC_PRIOR
    )
    intercept, slope = model.calibration

    top_indices = np.lexsort((-weights, parent_indices(offsets)))[
        concat_ranges(0, n_terms) < EVIDENCE_TERMS
    ]
    neighbours = pa.record_batch(
        {"example": model.example_ids[nearest], "cosine": cosines, "toxic": is_toxic}
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "score": _logistic(intercept + slope * votes),
            "vote": votes,
            "terms": to_list_array(
                lengths_to_offsets(np.minimum(n_terms, EVIDENCE_TERMS)),
                model.vocabulary.take(terms[top_indices]),
            ),
            "neighbours": to_list_array(
                np.searchsorted(rows, np.arange(n_docs + 1)),
                neighbours.to_struct_array(),
            ),
        }
    )


def _fit_platt_scaling(votes: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling: logistic regression on smoothed labels, using Newton's method with a capped step size."""
    n_toxic = is_toxic.sum()
    n_non_toxic = len(is_toxic) - is_toxic.sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_non_toxic + 2))
    inputs = np.column_stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    for _ in range(100):
        fitted = _logistic(inputs @ coefficients)
        hessian = inputs.T * (fitted * (1 - fitted)) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - fitted))
        coefficients += step / max(1, 2 * np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
