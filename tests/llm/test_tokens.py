"""Test token counts and token files against the tokenizer library's encoding of the full text."""

from __future__ import annotations

import io
import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.seekable import SeekableReader, SeekableWriter
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.token_files import read_token_files, write_token_files
from shelfcast.llm.tokenizing import TokenizerFile
from tests.comparing import data_folder
from tests.llm.corpora import generate_edge_case_rows, table

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_ENDS = "word_bpe_49k.json"
FRAGMENTS = [*"abZéÉßÿ×1 \n\t.,!?'<| \u0085 ́Σ漢🙂", "  ", "'s", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[BYTE_LEVEL, WORD_ENDS])
def tokenizer(request):
    return TokenizerFile(request.param)


def encode_reference_ids(tokenizer: TokenizerFile, texts) -> list[list[int]]:
    reference = tokenizer.load()
    return [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_chunked_encoding_matches_full_text_encoding(tokenizer):
    encode = tokenizer.encoder()
    reference = tokenizer.load()

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        encoded = encode(pa.array(["sliced off", *texts]).slice(1))
        ids = np.split(
            encoded.distinct.to_numpy()[encoded.codes], encoded.offsets[1:-1]
        )
        assert [tokens.tolist() for tokens in ids] == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    config = json.loads(TokenizerFile(BYTE_LEVEL).load().to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    custom_tokenizer = TokenizerFile("spaced.json", str(tmp_path))
    text = "One.\nTwo, three<|endoftext|>four"
    [expected] = encode_reference_ids(custom_tokenizer, [text])
    encoded = custom_tokenizer.encoder()(pa.array([text]))
    assert encoded.distinct.to_numpy()[encoded.codes].tolist() == expected
    assert count_tokens(
        table(spark, [(1, text)]), custom_tokenizer
    ).first().n_tokens == len(expected)


@pytest.mark.parametrize("common_bytes", [0, 600])
def test_token_counts_match_reference_encoding_length(spark, tokenizer, common_bytes):
    rows = generate_edge_case_rows()
    counts_df = count_tokens(
        table(spark, [*rows, *rows[3:9], (None, "no id")]), tokenizer, common_bytes
    )
    ids = encode_reference_ids(tokenizer, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), len(tokens))
        for (doc_id, text), tokens in zip(rows, ids)
    ]
    assert sorted(map(tuple, counts_df.collect())) == sorted(expected)


def test_token_files_round_trip_in_order_and_support_selective_reads(
    spark, tokenizer, tmp_path
):
    rows = sorted(
        [*generate_edge_case_rows(), generate_edge_case_rows()[6]],
        key=lambda row: row[0],
    )
    path = str(tmp_path / "token files")
    write_token_files(table(spark, rows), path, tokenizer, end_id=1, file_tokens=2000)
    ids = [
        [*tokens, 1]
        for tokens in encode_reference_ids(tokenizer, [text for _, text in rows])
    ]
    offsets = np.cumsum([0, *map(len, ids)]).tolist()
    expected = [
        (doc_id, start, tokens)
        for (doc_id, _), start, tokens in zip(rows, offsets, ids)
    ]
    # Simulate a partial file left by a failed task.
    Path(path, "frames", "unfinished.zst").write_bytes(b"half a frame")
    assert sorted(map(tuple, read_token_files(spark, path).collect())) == expected

    requested_df = table(spark, [rows[4], rows[4], rows[-1], (999_999, "unknown")])
    expected_subset = [row for row in expected if row[0] in (rows[4][0], rows[-1][0])]
    assert (
        sorted(map(tuple, read_token_files(spark, path, requested_df).collect()))
        == expected_subset
    )

    file_names = pq.read_table(Path(path, "files")).sort_by("start")["file"].to_pylist()
    stream = b"".join(Path(path, "frames", name).read_bytes() for name in file_names)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(stream, read_across_frames=True)
        .read()
    )
    assert len(file_names) > 3 and np.frombuffer(decompressed, "<u2").tolist() == [
        token for tokens in ids for token in tokens
    ]
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, rows), path, tokenizer, end_id=1)


def test_token_ids_exceeding_uint16_are_stored_in_four_bytes(spark, tmp_path):
    write_token_files(
        table(spark, [(1, None)]),
        str(tmp_path),
        TokenizerFile(BYTE_LEVEL),
        end_id=70_000,
    )
    assert read_token_files(spark, str(tmp_path)).first().ids == [70_000]


def test_corrupt_frame_raises_without_affecting_other_frames():
    stream = io.BytesIO()
    records = [np.random.default_rng(key).bytes(100) for key in range(3)]
    writer = SeekableWriter(stream)
    for key, record in enumerate(records):
        writer.append(key - 1, record)
    writer.finish()
    # Corrupt the second frame by flipping one bit.
    corrupted = bytearray(stream.getvalue())
    corrupted[160] ^= 1
    reader = SeekableReader(io.BytesIO(corrupted))
    assert (reader.keys.tolist(), reader.read(0), reader.read(2)) == (
        [-1, 0, 1],
        records[0],
        records[2],
    )
    with pytest.raises(ValueError, match="frame 1 is damaged"):
        reader.read(1)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(corrupted[:-1]))


def test_jobs_match_reference_tokenizer_on_sample_data(spark):
    data_dir = data_folder("sf0.001")
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    records = [
        np.array([*tokens, 1], "<u4")
        for tokens in encode_reference_ids(TokenizerFile(WORD_ENDS), texts)
    ]
    digests = (
        queries.token_file_digests(spark, data_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert digests["ids_crc32"] == list(map(zlib.crc32, records))
    assert digests["n_tokens"] == list(map(len, records))
    assert digests["start"] == np.cumsum([0, *map(len, records)])[:-1].tolist()
    counts = (
        queries.document_token_counts(spark, data_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert counts["n_tokens"] == list(
        map(len, encode_reference_ids(TokenizerFile(BYTE_LEVEL), texts))
    )
    assert counts["over_limit"] == [count > 1024 for count in counts["n_tokens"]]
