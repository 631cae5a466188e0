"""Store a tokenized corpus in seekable Zstandard files, with one checksummed frame per document.

frames/     data files; each frame holds little-endian uint16 token ids (uint32 for large vocabularies)
documents/  Parquet index mapping each doc_id to its data file
files/      Parquet manifest with each file's doc_id range and global token offset
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    BATCH_BYTES,
    Batches,
    split_by_text_size,
    to_list_array,
    lengths_to_offsets,
)
from shelfcast.llm.frames import select_id_and_text
from shelfcast.llm.seekable import SeekableReader, SeekableWriter
from shelfcast.llm.task_files import TaskFolder, require_empty
from shelfcast.llm.tokenizing import TokenizerFile
from shelfcast.sources.locations import Location

# Each document counts as at least this many tokens towards the file size, which also bounds the seek table size.
MIN_DOCUMENT_TOKENS = 256


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    end_id: int,
    file_tokens: int = 1 << 26,
    compression_level: int = 3,
) -> None:
    """Tokenize each full text, append `end_id`, and write the token ids under `path` in ascending `doc_id` order.

    Null and empty texts are written as just `end_id`, and duplicate rows are preserved. Files roll over after about
    `file_tokens` tokens. `path` must be new or empty, and accessible to both Spark and pyarrow.
    """
    spark = docs.sparkSession
    root = Location(docs.sparkSession, path)
    require_empty(root)
    frames_dir = TaskFolder(root / "frames")
    id_bytes = 2 if max(end_id, *tokenizer.load().get_vocab().values()) < 1 << 16 else 4

    def encode_documents(batches: Batches) -> Iterator[tuple[int, int, np.ndarray]]:
        encode, tokens_written = tokenizer.encoder(), 0
        for batch in split_by_text_size(batches):
            tokens = encode(batch["text"])
            token_ids = tokens.distinct.to_numpy().astype(f"<u{id_bytes}")[tokens.codes]
            end_offsets = tokens.offsets[1:] + np.arange(1, len(batch) + 1)
            records = np.split(
                np.insert(token_ids, tokens.offsets[1:], end_id), end_offsets[:-1]
            )
            for doc_id, record in zip(batch["doc_id"].to_pylist(), records):
                yield tokens_written // file_tokens, doc_id, record
                tokens_written += max(len(record), MIN_DOCUMENT_TOKENS)

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for _, documents in itertools.groupby(
            encode_documents(batches), key=lambda document: document[0]
        ):
            doc_ids, lengths = [], []
            with frames_dir.new_file(".zst") as (file_name, stream):
                writer = SeekableWriter(stream, compression_level)
                for _, doc_id, record in documents:
                    writer.append(doc_id, record.tobytes())
                    doc_ids.append(doc_id)
                    lengths.append(len(record))
                writer.finish()
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_tokens": lengths,
                    "file": [file_name] * len(doc_ids),
                }
            )

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    sorted_docs.mapInArrow(
        write_partition, "doc_id long, n_tokens long, file string"
    ).write.parquet((root / "documents").path)

    docs_by_file = spark.read.parquet((root / "documents").path).groupBy("file")
    files = docs_by_file.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    start_offset = F.sum("n_tokens").over(
        Window.orderBy("first_doc_id", "last_doc_id", "file")
    ) - F.col("n_tokens")
    files.withColumns(
        {"start": start_offset, "id_bytes": F.lit(id_bytes)}
    ).write.parquet((root / "files").path)


def read_token_files(
    spark: SparkSession, path: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read the `doc_id`, global token offset (`start`) and token `ids` of the stored documents.

    If `requested_ids` (a DataFrame with a `doc_id` column) is given, only the matching frames are fetched and
    decompressed, and unknown ids are ignored. A checksum mismatch fails the job.
    """
    root = Location(spark, path)
    frames_dir = TaskFolder(root / "frames")
    files = spark.read.parquet((root / "files").path)
    if requested_ids is None:
        requests = files.withColumn("doc_ids", F.lit(None).cast("array<long>"))
    else:
        matched_docs = spark.read.parquet((root / "documents").path).join(
            requested_ids.select("doc_id"), "doc_id", "left_semi"
        )
        requests = files.join(
            matched_docs.groupBy("file").agg(F.collect_set("doc_id").alias("doc_ids")),
            "file",
        )

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for request in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with frames_dir.open(request["file"]) as stream:
                yield from _read_documents(
                    SeekableReader(stream),
                    request["doc_ids"],
                    request["start"],
                    request["id_bytes"],
                )

    return requests.repartition(max(files.count(), 1)).mapInArrow(
        read_partition, "doc_id long, start long, ids array<int>"
    )


def _read_documents(
    reader: SeekableReader,
    requested_ids: list[int] | None,
    start_offset: int,
    id_bytes: int,
) -> Iterator[pa.RecordBatch]:
    frame_indices = (
        np.arange(len(reader.keys))
        if requested_ids is None
        else np.flatnonzero(np.isin(reader.keys, requested_ids))
    )
    sizes = np.diff(reader.plain_offsets)
    batch_ids = lengths_to_offsets(sizes[frame_indices])[:-1] // BATCH_BYTES
    for batch_frames in np.split(frame_indices, np.flatnonzero(np.diff(batch_ids)) + 1):
        token_ids = np.frombuffer(
            b"".join(map(reader.read, batch_frames)), f"<u{id_bytes}"
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": reader.keys[batch_frames],
                "start": start_offset + reader.plain_offsets[batch_frames] // id_bytes,
                "ids": to_list_array(
                    lengths_to_offsets(sizes[batch_frames] // id_bytes), token_ids
                ),
            }
        )
