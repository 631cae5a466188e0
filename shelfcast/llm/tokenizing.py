"""Apply a `tokenizers` file to a corpus, with cost proportional to its distinct words rather than its length.

Common pre-tokenizers never merge a word with the whitespace or punctuation that follows it. Text can therefore
be split into *chunks* at those boundaries, and each distinct chunk tokenized once per task. Most chunks are a space
followed by Latin letters. These map character by character to a single pre-token, passed directly to the model.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfcast.llm.batches import (
    Units,
    to_python_objects,
    to_list_array,
    vocabulary_indices,
)

TextSplitter = Callable[[str], list]

# Placeholder for any special token in a list of pre-tokens; real pre-tokens are never empty.
SPECIAL = ""
CACHE_BYTES = 32 << 20

# The split pattern of BPE vocabularies with end-of-word markers, and the normalisers safe to apply per chunk.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


class TokenizerFile:
    """The contents of a `tokenizers` JSON file, serialised with tasks so that executors need no local copy.

    A relative `name` is resolved against `directory`, which defaults to the `TOKENIZER_DIR` environment variable.
    """

    def __init__(self, name: str, directory: str | None = None):
        self._json = Path(
            directory or os.environ.get("TOKENIZER_DIR", ""), name
        ).read_text(encoding="utf-8")
        config = json.loads(self._json)
        added_tokens = config["added_tokens"]
        self.specials = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self.has_plain_specials = not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        # Chunking must not split a special token or mistake it for a plain word.
        specials_are_safe = not any(
            re.search(r"[\s.,!?]", token) or token.isalpha() for token in self.specials
        )
        self._can_cut = (
            self.has_plain_specials and specials_are_safe and _supports_chunking(config)
        )

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encoder(self) -> Callable[[pa.Array], Units]:
        """Return a function that encodes texts as token ids without adding special tokens. Create one per task."""
        tokenizer = self.load()
        tokenize = tokenizer.model.tokenize
        return self._by_chunk(
            tokenizer,
            of_pre_token=lambda pre_token: [token.id for token in tokenize(pre_token)],
            of_text=lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
            kind=pa.int32(),
        )

    def pre_tokenizer(self) -> Callable[[pa.Array], Units]:
        """Return a function that splits texts into the model's input pre-tokens. Create one per task."""
        tokenizer = self.load()
        return self._by_chunk(
            tokenizer,
            lambda pre_token: [pre_token],
            self._splitter(tokenizer),
            pa.string(),
        )

    def _splitter(self, tokenizer: Tokenizer) -> Callable[[str], list[str]]:
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        special_pattern = re.compile("|".join(map(re.escape, self.specials)) or "(?!)")

        def pre_tokenize(text: str) -> list[str]:
            pre_tokens = []
            for part in special_pattern.split(text):
                if part := normalizer.normalize_str(part) if normalizer else part:
                    pre_tokens += (
                        [piece for piece, _ in pre_tokenizer.pre_tokenize_str(part)]
                        if pre_tokenizer
                        else [part]
                    )
                pre_tokens.append(SPECIAL)
            return pre_tokens[:-1]

        return pre_tokenize

    def _spelling(self, tokenizer: Tokenizer) -> dict[int, str]:
        """Build a translation table from each plain-word character to its pre-tokenized form."""
        pre_tokenize = self._splitter(tokenizer)
        letters = {
            code: pre_tokenize(chr(code))[0]
            for code in range(256)
            if _PLAIN_WORD.fullmatch(chr(code))
        }
        return {**letters, ord(" "): pre_tokenize(" a")[0].removesuffix("a")}

    def _by_chunk(
        self,
        tokenizer: Tokenizer,
        of_pre_token: TextSplitter,
        of_text: TextSplitter,
        kind: pa.DataType,
    ) -> Callable[[pa.Array], Units]:
        if not self._can_cut:
            return lambda texts: Units.of(
                pa.array(map(of_text, to_python_objects(texts)), pa.list_(kind))
            )
        translation_table = self._spelling(tokenizer)

        def tokenize_chunk(chunk: str) -> list:
            return (
                of_pre_token(chunk.translate(translation_table))
                if _PLAIN_WORD.fullmatch(chunk)
                else of_text(chunk)
            )

        cache = _ChunkCache(tokenize_chunk, kind)

        def tokenize_texts(texts: pa.Array) -> Units:
            chunks = Units.of(_chunks(texts))
            return chunks.split(cache.results(chunks.distinct))

        return tokenize_texts


class _ChunkCache:
    """Size-limited cache of results for the first chunks a task sees, which include the frequent ones."""

    def __init__(self, compute: TextSplitter, kind: pa.DataType):
        self._compute = compute
        self._chunks = pa.array([], pa.string())
        self._results = pa.array([], pa.list_(kind))

    def results(self, chunks: pa.Array) -> pa.ListArray:
        indices = vocabulary_indices(chunks, self._chunks).copy()
        misses = chunks.filter(indices < 0)
        indices[indices < 0] = len(self._chunks) + np.arange(len(misses))
        computed = pa.array(
            map(self._compute, to_python_objects(misses)), self._results.type
        )
        results = pa.concat_arrays([self._results, computed])
        if self._chunks.nbytes + misses.nbytes + results.nbytes <= CACHE_BYTES:
            self._chunks, self._results = (
                pa.concat_arrays([self._chunks, misses]),
                results,
            )
        return results.take(indices)


def _supports_chunking(config: dict) -> bool:
    """Return whether the tokenizer is known to end a pre-token at every boundary that `_chunks` splits on."""

    def get_steps(stage: dict | None, sequence_key: str) -> list[dict]:
        return stage.get(sequence_key, [stage]) if stage else []

    def is_plain_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and all(
            step == _WORD_SPLIT or is_plain_byte_level(step) for step in pre_tokenizers
        )
        and any(
            step == _WORD_SPLIT or step.get("use_regex", True)
            for step in pre_tokenizers[:1]
        )
    )


def _chunks(texts: pa.Array) -> pa.ListArray:
    """Split texts before whitespace that follows a visible character, and before `.,!?` that follow a letter."""
    _, offsets_buffer, data_buffer = pa.concat_arrays(
        [texts.cast(pa.string())]
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
    byte_values = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    prev2 = byte_values[:-2]
    prev = byte_values[1:-1]
    current = byte_values[2:]
    # No two-byte character from U+00C0 onwards is whitespace.
    after_visible = (prev > 0x20) & (prev < 0x7F) | (prev2 >= 0xC3)
    after_letter = (prev | 0x20 >= ord("a")) & (prev | 0x20 <= ord("z"))
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[2:-1] = after_visible & _is_in_bytes(
        current, b" \n"
    ) | after_letter & _is_in_bytes(current, b".,!?")
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), data_buffer
    )
    return to_list_array(np.searchsorted(starts, offsets), chunks)


def _is_in_bytes(byte_values: np.ndarray, targets: bytes) -> np.ndarray:
    return np.logical_or.reduce([byte_values == target for target in targets])
