"""Tokenize Arrow batches of text inside a task without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

BATCH_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_objects(strings: pa.Array) -> list:
    """Convert a string or binary array to a Python list, many times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers in which every bit affects all others."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose `row_sizes`, excluding each slice's last row, sum to less than `limit`."""
    _, starts, lengths = np.unique(
        lengths_to_offsets(row_sizes)[:-1] // limit,
        return_index=True,
        return_counts=True,
    )
    return map(batch.slice, starts, lengths)


def split_by_text_size(
    batches: Batches, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` of `text` each, to bound task memory."""
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["text"]).to_numpy(), target_bytes
        )


@dataclass(frozen=True)
class Units:
    """Dictionary-encoded tokens, such as words. Text `i` is `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.ListArray) -> Units:
        encoded = texts.flatten().dictionary_encode()
        return Units(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(texts.value_lengths().to_numpy()),
        )

    def split(self, parts: pa.ListArray) -> Units:
        """Replace each distinct token with its list of subtokens in `parts`."""
        subtokens = Units.of(parts)
        lengths = np.diff(subtokens.offsets)[self.codes]
        codes = subtokens.codes[concat_ranges(subtokens.offsets[self.codes], lengths)]
        return Units(
            subtokens.distinct, codes, lengths_to_offsets(lengths)[self.offsets]
        )

    def only(self, vocabulary: pa.Array) -> Units:
        """Drop out-of-vocabulary tokens and encode the rest by their index in `vocabulary`."""
        codes = vocabulary_indices(self.distinct, vocabulary)[self.codes]
        return Units(
            vocabulary, codes[codes >= 0], lengths_to_offsets(codes >= 0)[self.offsets]
        )

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, token code, count) arrays with one entry per distinct token in each text."""
        pairs, counts = np.unique(
            parent_indices(self.offsets) << 32 | self.codes, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def vocabulary_indices(values: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each value in `vocabulary`, or -1 if it is missing."""
    return pc.index_in(values, value_set=vocabulary).fill_null(-1).to_numpy()


def split_on_whitespace(texts: pa.Array) -> Units:
    """Tokenize on ASCII whitespace, dropping empty tokens."""
    tokens = Units.of(pc.ascii_split_whitespace(texts))
    non_empty = (pc.binary_length(tokens.distinct).to_numpy() > 0)[tokens.codes]
    return Units(
        tokens.distinct,
        tokens.codes[non_empty],
        lengths_to_offsets(non_empty)[tokens.offsets],
    )


def extract_letter_words(texts: pa.Array) -> Units:
    """Extract lowercase words, defined as runs of letters and their combining marks."""
    tokens = split_on_whitespace(texts)
    runs = tokens.split(
        pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), r"[^\pL\pM]+")
    )
    is_word = pc.match_substring_regex(runs.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )
    mask = is_word[runs.codes]
    return Units(
        runs.distinct.filter(is_word),
        lengths_to_offsets(is_word)[runs.codes[mask]],
        lengths_to_offsets(mask)[runs.offsets],
    )
