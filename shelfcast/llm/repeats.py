"""Detect and remove repeated passages using a sparse suffix array.

A *window* is a sequence of `min_words` words. Its *minimiser* is the start position of the `seed_words`-word
n-gram with the smallest hash. Identical windows share a minimiser, so only suffixes that start at a minimiser
need to be sorted (about one in eighteen). The algorithm:

1. Find the minimisers and keep those whose seed occurs more than once.
2. Extract each minimiser's suffix and left context, limited to the words covered by its windows.
3. Sort the suffixes across the cluster. The longest common prefix (LCP) of adjacent suffixes gives the match
   length to the right; matches are then extended left, one word at a time, until they span a window.
4. A run of matching suffixes may cross a slice boundary. Each slice emits one digest per distinct window in
   such a run, and the digests are compared across slices. This avoids skew: even a passage that appears in a
   third of all documents is distributed across tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest, xxh128_digest

from shelfcast.llm.batches import (
    Batches,
    to_python_objects,
    split_by_text_size,
    parent_indices,
    concat_ranges,
    lengths_to_offsets,
    splitmix64,
    split_on_whitespace,
)
from shelfcast.llm.frames import select_id_and_text

_ANCHORS_SCHEMA = "doc_id long, position long, left long, right long, seed long, is_first boolean, is_repeated boolean"
_SUFFIXES_SCHEMA = (
    "suffix string, prefix string, doc_ids array<long>, positions array<long>"
)
_MATCHES_SCHEMA = "doc_id long, start long, end long, is_later boolean, is_repeated boolean, digest binary"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_SCHEMA = (
    "doc_id long, has_repeats boolean, n_words long, repeated_words long, removed_words long, "
    "removed_spans array<struct<start: long, end: long>>, text string"
)


def deduplicate_passages(
    docs: DataFrame, min_words: int = 50, seed_words: int = 16
) -> DataFrame:
    """Remove every passage of at least `min_words` words that already occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by `doc_id`, then position.
    Returns `doc_id`, `has_repeats`, `n_words`, `repeated_words` (words in repeated passages, including first
    occurrences), `removed_words`, `removed_spans` (half-open ranges of word indices) and the remaining `text`.
    Texts with nothing to remove are unchanged, and null texts become empty. Duplicate input rows are preserved
    and do not count as repeats of each other. `seed_words` affects performance but never the result.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("seed_words must be between 1 and min_words")
    texts = select_id_and_text(docs)
    anchors = texts.mapInArrow(
        partial(_find_anchors, min_words=min_words, seed_words=seed_words),
        _ANCHORS_SCHEMA,
    )
    # Later occurrences of a seed in a batch are known repeats; only the first needs comparing across batches.
    seed_window = Window.partitionBy(
        "seed", F.when(~F.col("is_first"), F.col("doc_id"))
    )
    repeated_anchors = anchors.withColumn("met", F.count("*").over(seed_window)).filter(
        "is_repeated OR met > 1"
    )
    anchors_by_doc = repeated_anchors.groupBy("doc_id").agg(
        F.collect_list(F.array("position", "left", "right")).alias("anchors")
    )

    suffixes = texts.join(anchors_by_doc, "doc_id").mapInArrow(
        _group_suffixes, _SUFFIXES_SCHEMA
    )
    partition_keys = ["suffix", F.xxhash64("prefix", F.col("doc_ids")[0])]
    suffix_array = suffixes.repartitionByRange(*partition_keys).sortWithinPartitions(
        "suffix"
    )
    matches = suffix_array.mapInArrow(
        partial(_find_matches, min_words=min_words), _MATCHES_SCHEMA
    )

    occurrence = F.struct("doc_id", "start")
    digest_window = Window.partitionBy(
        "digest", F.when(F.col("digest").isNull(), occurrence)
    )
    resolved_matches = matches.withColumns(
        {
            "is_later": F.col("is_later")
            | (occurrence > F.min(occurrence).over(digest_window)),
            "is_repeated": F.col("is_repeated")
            | (
                F.max(occurrence).over(digest_window)
                > F.min(occurrence).over(digest_window)
            ),
        }
    )
    span = F.array("start", "end", F.col("is_later").cast("long"))
    spans = (
        resolved_matches.filter("is_repeated")
        .groupBy("doc_id")
        .agg(F.collect_list(span).alias("spans"))
    )
    return texts.join(spans, "doc_id", "left").mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _find_anchors(
    batches: Batches, min_words: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each minimiser with the number of words its windows cover before it (`left`) and from it on (`right`)."""
    for batch in split_by_text_size(batches):
        words = split_on_whitespace(batch["text"])
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - min_words + 1, 0)
        )
        if not len(window_starts):
            continue
        hashes = np.fromiter(
            map(xxh64_intdigest, to_python_objects(words.distinct.cast(pa.binary()))),
            np.uint64,
        )[words.codes]
        seeds = np.zeros(len(hashes) - seed_words + 1, np.uint64)
        for offset in range(seed_words):
            seeds = (
                seeds * np.uint64(0x9E3779B97F4A7C15)
                + hashes[offset : offset + len(seeds)]
            )
        minimisers = _sliding_argmin(splitmix64(seeds), min_words - seed_words + 1)[
            window_starts
        ]
        positions, first_window, window_counts = np.unique(
            minimisers, return_index=True, return_counts=True
        )
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        left = positions - window_starts[first_window]
        _, first_indices, seed_ids, counts = np.unique(
            seeds[positions], return_index=True, return_inverse=True, return_counts=True
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "position": positions - words.offsets[rows],
                "left": left,
                "right": window_counts - 1 + min_words - left,
                "seed": seeds[positions].view(np.int64),
                "is_first": first_indices[seed_ids] == np.arange(len(positions)),
                "is_repeated": counts[seed_ids] > 1,
            }
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of `width` hashes, by upper 32 bits and leftmost on ties."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _group_suffixes(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each distinct (suffix, left context) pair in a batch with its sorted occurrences."""
    for batch in split_by_text_size(batches):
        occurrences_by_context = defaultdict(set)
        texts = batch["text"].cast(pa.binary()).to_pylist()
        for doc_id, text, anchors in zip(
            batch["doc_id"].to_pylist(), texts, _triples_to_matrices(batch["anchors"])
        ):
            words = text.split()
            for position, left, right in anchors.tolist():
                # The trailing space keeps suffixes that start with the same words adjacent in byte order.
                suffix = b" ".join(words[position : position + right]) + b" "
                occurrences_by_context[
                    suffix, b" ".join(words[position - left : position])
                ].add((doc_id, position))
        suffixes, prefixes = (
            pa.array(values, pa.string()) for values in zip(*occurrences_by_context)
        )
        doc_ids, positions = zip(
            *(
                zip(*sorted(occurrences))
                for occurrences in occurrences_by_context.values()
            )
        )
        yield pa.record_batch(
            {
                "suffix": suffixes,
                "prefix": prefixes,
                "doc_ids": doc_ids,
                "positions": positions,
            }
        )


def _find_matches(batches: Batches, min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _SuffixArraySlice(batch, min_words).matches()


class _SuffixArraySlice:
    """A contiguous slice of the suffix array. An entry's window `i` starts `i` words before its minimiser."""

    def __init__(self, entries: pa.RecordBatch, min_words: int):
        self.entries, self.min_words = entries, min_words
        self.right, self.right_words = _word_matrix(
            entries["suffix"], min_words, backwards=False
        )
        self.left, self.left_words = _word_matrix(
            entries["prefix"], min_words, backwards=True
        )
        self.offsets = lengths_to_offsets(entries["doc_ids"].value_lengths().to_numpy())
        self.doc_ids, self.positions = (
            entries[name].flatten().to_numpy() for name in ("doc_ids", "positions")
        )

    def matches(self) -> Iterator[pa.RecordBatch]:
        first_occurrences = self.offsets[:-1]
        entry_indices = parent_indices(self.offsets)
        duplicates = np.flatnonzero(np.diff(entry_indices) == 0) + 1
        yield self._spans(
            duplicates,
            self.left_words[entry_indices[duplicates]],
            self.right_words[entry_indices[duplicates]],
            True,
        )

        later_mask, repeated_mask, boundary_mask = self._compare()
        for mask, is_later in (
            (later_mask, True),
            (repeated_mask & ~later_mask & ~boundary_mask, False),
        ):
            entries, run_bounds = np.nonzero(
                np.diff(mask, axis=1, prepend=False, append=False)
            )
            yield self._spans(
                first_occurrences[entries[::2]],
                run_bounds[1::2] - 1,
                self.min_words - run_bounds[::2],
                is_later,
            )

        entries, left = np.nonzero(boundary_mask & ~later_mask)
        digests = pa.array(self._digests(entries, left), pa.binary())
        yield self._spans(
            first_occurrences[entries],
            left,
            self.min_words - left,
            False,
            repeated_mask[entries, left],
            digests,
        )

    def _compare(self) -> np.ndarray:
        """Return three (entry, window) masks: occurs earlier in this slice, repeats in it, and may occur outside it."""
        n_entries = len(self.entries)
        first_occurrences = self.offsets[:-1]
        doc_ids = self.doc_ids[first_occurrences]
        positions = self.positions[first_occurrences]
        lcp = np.cumprod(
            (self.right[1:] == self.right[:-1]) & (self.right[1:] >= 0), axis=1
        ).sum(axis=1)
        corpus_order = np.lexsort((positions, doc_ids))
        left_context_ids = np.zeros(n_entries, np.int64)
        later_mask, repeated_mask, boundary_mask = masks = np.zeros(
            (3, n_entries, self.left_words.max() + 1), bool
        )
        for left in range(masks.shape[2]):
            run_ids = lengths_to_offsets(lcp < self.min_words - left)
            candidates = corpus_order[
                (
                    (self.left_words >= left)
                    & (self.right_words >= self.min_words - left)
                )[corpus_order]
            ]
            _, first_indices, group_ids = np.unique(
                run_ids[candidates] * n_entries + left_context_ids[candidates],
                return_index=True,
                return_inverse=True,
            )
            earliest = candidates[first_indices][group_ids]
            is_later = (doc_ids[candidates] != doc_ids[earliest]) | (
                positions[candidates] != positions[earliest]
            )
            later_mask[candidates, left] = is_later
            repeated_mask[candidates, left] = (
                np.bincount(
                    group_ids, is_later | (np.diff(self.offsets)[candidates] > 1)
                )[group_ids]
                > 0
            )
            boundary_mask[candidates, left] = (run_ids[candidates] == 0) | (
                run_ids[candidates] == run_ids[-1]
            )
            left_context_ids = np.unique(
                left_context_ids << 32 | self.left[:, left] + 1, return_inverse=True
            )[1]
        return masks

    def _digests(
        self, entries: np.ndarray, left_lengths: np.ndarray
    ) -> Iterator[bytes]:
        current_entry, words = None, []
        for entry, start in zip(
            entries.tolist(), (self.left_words[entries] - left_lengths).tolist()
        ):
            if entry != current_entry:
                context = " ".join(
                    self.entries[name][entry].as_py() for name in ("prefix", "suffix")
                )
                current_entry = entry
                words = context.encode().split()
            yield xxh128_digest(b" ".join(words[start : start + self.min_words]))

    def _spans(
        self, indices, left, right, is_later, is_repeated=True, digests=None
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": self.doc_ids[indices],
                "start": self.positions[indices] - left,
                "end": self.positions[indices] + right,
                "is_later": np.full(len(indices), is_later),
                "is_repeated": np.full(len(indices), is_repeated),
                "digest": (
                    pa.nulls(len(indices), pa.binary()) if digests is None else digests
                ),
            }
        )


def _word_matrix(
    texts: pa.Array, width: int, backwards: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of word codes (one row per text, padded with -1) and each text's word count."""
    words = split_on_whitespace(texts)
    lengths = np.diff(words.offsets)
    rows = parent_indices(words.offsets)
    columns = concat_ranges(0, lengths)
    matrix = np.full((len(texts), width), -1, np.int64)
    matrix[rows, lengths[rows] - 1 - columns if backwards else columns] = words.codes
    return matrix, lengths


def _triples_to_matrices(column: pa.ListArray) -> list[np.ndarray]:
    """Convert a list column of integer triples to one (n, 3) matrix per row."""
    offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    return np.split(column.flatten().flatten().to_numpy().reshape(-1, 3), offsets[1:-1])


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_by_text_size(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        n_words, n_repeated, n_removed, spans, deduplicated_texts = zip(
            *map(_remove_spans_from_text, texts, _triples_to_matrices(batch["spans"]))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "has_repeats": np.array(n_repeated) > 0,
                "n_words": n_words,
                "repeated_words": n_repeated,
                "removed_words": n_removed,
                "removed_spans": pa.array(spans, _SPANS_TYPE),
                "text": pa.array(deduplicated_texts, pa.string()),
            }
        )


def _remove_spans_from_text(
    text: bytes, spans: np.ndarray
) -> tuple[int, int, int, list[tuple[int, int]], bytes]:
    """Remove the spans flagged as later occurrences, including their trailing whitespace."""
    text_bytes = np.frombuffer(b" " + text, np.uint8)
    is_space = (text_bytes == 0x20) | (text_bytes >= 0x09) & (text_bytes <= 0x0D)
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    n_words = len(word_starts) - 1
    repeated_spans = _merge_spans(spans[:, :2], n_words)
    removed_spans = _merge_spans(spans[spans[:, 2] == 1, :2], n_words)
    bounds = [
        0,
        *(word_starts[word_index] for span in removed_spans for word_index in span),
        len(text),
    ]
    deduplicated_text = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        n_words,
        *(
            sum(end - start for start, end in ranges)
            for ranges in (repeated_spans, removed_spans)
        ),
        removed_spans,
        deduplicated_text,
    )


def _merge_spans(spans: np.ndarray, limit: int) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(np.minimum(spans, limit).tolist()):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        elif start < end:
            merged.append((start, end))
    return merged
