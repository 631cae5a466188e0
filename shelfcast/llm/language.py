"""Word-level language identification with support for code-switched text.

Each document has a single label, so training splices short spans of differently labelled documents into
synthetic code-switched sequences. From these, the conditional random field (CRF) learns both the word features
of each language and how rarely the language changes between adjacent words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    BATCH_BYTES,
    Batches,
    Units,
    split_by_text_size,
    extract_letter_words,
    to_list_array,
    parent_indices,
    concat_ranges,
    lengths_to_offsets,
)
from shelfcast.llm.crf import ChainModel
from shelfcast.llm.frames import select_id_and_text, exclude_docs
from shelfcast.session import materialise

UNDETERMINED = "und"
RANDOM_DRAW_RANGE = 1 << 53
LEXICON_WORDS = 2000
LINES_PER_STEP = 64
SPANS_PER_LINE = 3
LONGEST_SPAN = 40
WEIGHT_RATE, TRANSITION_RATE = 0.1, 0.5
_RESULT_SCHEMA = (
    "doc_id long, lang_pred string, score double, n_words long, "
    "segments array<struct<lang: string, start: long, end: long>>"
)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    chain: ChainModel


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 1000,
    example_chars: int = 4000,
    steps: int = 80,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns of `docs`, ignoring rows with no label or no letters.

    Training uses a stratified sample of at most `max_examples` documents, with an equal quota per language, and a
    random excerpt of at most `example_chars` characters from each. With no usable examples, the model only
    predicts `und`.
    """
    sample = _sample_per_language(docs, max_examples, example_chars, seed)
    words = extract_letter_words(sample["text"].combine_chunks())
    nonempty_indices = np.flatnonzero(np.diff(words.offsets))
    if not len(nonempty_indices):
        return LanguageModel(
            [UNDETERMINED], ChainModel.blank(1, pa.array([], pa.string()))
        )
    words = Units(words.distinct, words.codes, np.unique(words.offsets))
    languages, labels = np.unique(
        sample["lang"].to_numpy()[nonempty_indices], return_inverse=True
    )
    crf = ChainModel.blank(len(languages), _build_lexicon(words, labels))

    rng = np.random.default_rng(seed)
    parameters = (crf.weights, crf.transitions)
    learning_rates = (WEIGHT_RATE, TRANSITION_RATE)
    adagrad_accumulators = [np.ones_like(param) for param in parameters]
    for _ in range(steps):
        gradients = crf.gradients(*_splice_examples(words, labels, rng))
        for param, learning_rate, accumulator, gradient in zip(
            parameters, learning_rates, adagrad_accumulators, gradients
        ):
            accumulator += gradient**2
            param += learning_rate * gradient / np.sqrt(accumulator)
    return LanguageModel(languages.tolist(), crf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score`, `n_words` and `segments` for each row, based only on its full text.

    `lang_pred` is the language with the largest expected fraction of the words, breaking ties by name, and `score`
    is that fraction. `segments` are runs of words with the same most likely language, as half-open ranges of word
    indices. Null texts and texts with no letters are labelled `und` with score 0.
    """
    # Scale down the batch size, since each batch stores several values per word and language.
    batch_bytes = BATCH_BYTES * 4 // max(len(model.languages), 4)

    def label_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches, batch_bytes):
            yield _label_batch(batch, model)

    return select_id_and_text(docs).mapInArrow(label_batches, _RESULT_SCHEMA)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the rows of `docs` whose predicted language scores at least `min_score` and is in `languages`, if given.

    A model that has learned no languages cannot reject texts by language. In that case, unless `languages` is
    given, only texts with no letters are dropped.
    """
    allowed_languages = [
        name for name in languages or model.languages if name != UNDETERMINED
    ]
    is_identified = F.col("lang_pred").isin(allowed_languages) & (
        F.col("score") >= min_score
    )
    is_accepted = (
        is_identified if languages or allowed_languages else F.col("n_words") > 0
    )
    return exclude_docs(docs, identify_languages(docs, model).filter(~is_accepted))


def _sample_per_language(
    docs: DataFrame, max_examples: int, example_chars: int, seed: int
) -> pa.Table:
    """Sample each language's lowest-hash documents, prefiltering by a count-based threshold so few rows are ranked."""
    labelled = select_id_and_text(docs, F.col("lang").cast("string")).filter(
        F.col("lang").isNotNull()
    )
    labelled = labelled.withColumn(
        "draw", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(RANDOM_DRAW_RANGE))
    )
    lang_counts = materialise(
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_examples)
    )
    quota = max_examples // max(lang_counts.count(), 1)
    is_candidate = F.col("draw") / RANDOM_DRAW_RANGE < (2 * quota + 20) / F.col("count")
    candidates = (
        labelled.join(F.broadcast(lang_counts), "lang")
        .filter(is_candidate)
        .select("doc_id", "lang", "draw")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id"))
    sampled_ids = (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= quota)
        .select("doc_id", "lang")
    )
    start = (
        F.pmod("draw", F.greatest(F.length("text") - example_chars, F.lit(0)) + 1).cast(
            "int"
        )
        + 1
    )
    grouped_docs = labelled.join(
        F.broadcast(sampled_ids), ["doc_id", "lang"], "left_semi"
    ).groupBy("doc_id", "lang")
    sample = grouped_docs.agg(
        F.min(F.substring("text", start, example_chars)).alias("text")
    ).toArrow()
    return sample.sort_by([("doc_id", "ascending"), ("lang", "ascending")])


def _build_lexicon(words: Units, labels: np.ndarray) -> pa.Array:
    """Build a lexicon from the most frequent words of each language."""
    word_labels = labels[parent_indices(words.offsets)]
    top_codes = []
    for label in np.unique(labels):
        codes, counts = np.unique(words.codes[word_labels == label], return_counts=True)
        top_codes.append(codes[np.argsort(-counts, kind="stable")[:LEXICON_WORDS]])
    return words.distinct.take(np.unique(np.concatenate(top_codes)))


def _splice_examples(
    words: Units, labels: np.ndarray, rng: np.random.Generator
) -> tuple[Units, np.ndarray]:
    """Concatenate random spans of the examples into training sequences, and return them with per-word labels."""
    example_indices = rng.integers(len(labels), size=LINES_PER_STEP * SPANS_PER_LINE)
    example_lengths = np.diff(words.offsets)[example_indices]
    span_lengths = np.minimum(
        rng.integers(1, LONGEST_SPAN + 1, len(example_indices)), example_lengths
    )
    span_starts = words.offsets[example_indices] + rng.integers(
        0, example_lengths - span_lengths + 1
    )
    used_codes, codes = np.unique(
        words.codes[concat_ranges(span_starts, span_lengths)], return_inverse=True
    )
    sequences = Units(
        words.distinct.take(used_codes),
        codes,
        lengths_to_offsets(span_lengths)[::SPANS_PER_LINE],
    )
    return sequences, np.repeat(labels[example_indices], span_lengths)


def _label_batch(batch: pa.RecordBatch, model: LanguageModel) -> pa.RecordBatch:
    words = extract_letter_words(batch["text"])
    languages = np.array([*model.languages, UNDETERMINED], object)
    marginals = model.chain.marginals(words)
    row_indices = parent_indices(words.offsets)
    n_words = np.diff(words.offsets)
    scores = np.stack(
        [np.bincount(row_indices, probs, len(batch)) for probs in marginals.T]
    ) / np.maximum(n_words, 1)
    predicted = languages[np.where(n_words > 0, scores.argmax(axis=0), -1)]

    word_labels = marginals.argmax(axis=1)
    starts = np.flatnonzero(
        np.diff(row_indices * len(languages) + word_labels, prepend=-1)
    )
    ends = np.append(starts, len(row_indices))[1:]
    doc_offsets = words.offsets[row_indices[starts]]
    segments = pa.StructArray.from_arrays(
        [
            pa.array(languages[word_labels[starts]], pa.string()),
            starts - doc_offsets,
            ends - doc_offsets,
        ],
        ["lang", "start", "end"],
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": pa.array(predicted, pa.string()),
            "score": np.where(
                predicted == UNDETERMINED, 0.0, scores.max(axis=0).round(4).clip(0, 1)
            ),
            "n_words": n_words,
            "segments": to_list_array(np.searchsorted(starts, words.offsets), segments),
        }
    )
