"""Direct file I/O from Spark tasks, for formats with no Spark data source and tables that every task needs.

Each task attempt writes to unique file names, and a file is only valid once a table committed by Spark
references it. At worst, a failed or retried task leaves an orphan file that is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem

from shelfcast.sources.locations import Location


class TaskFolder:
    """A serialisable directory handle for use in tasks. Both Spark and pyarrow must be able to access it."""

    def __init__(self, location: Location):
        # Hadoop doesn't URL-encode its path strings, so pass local paths as plain paths instead of URIs.
        self._uri = (
            location.absolute().removeprefix("file:").replace("s3a://", "s3://", 1)
        )

    @contextmanager
    def new_file(self, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
        """Create a uniquely named file and yield its name and output stream."""
        (fs, path), name = FileSystem.from_uri(self._uri), uuid.uuid4().hex + suffix
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{name}", compression=None, buffer_size=1 << 20
        ) as stream:
            yield name, stream

    def open(self, name: str) -> pa.NativeFile:
        fs, path = FileSystem.from_uri(self._uri)
        return fs.open_input_file(f"{path}/{name}")

    def tables(self) -> Iterator[pa.Table]:
        """Yield each Parquet part file that Spark wrote to this directory as an Arrow table."""
        fs, path = FileSystem.from_uri(self._uri)
        for file_info in fs.get_file_info(FileSelector(path)):
            if file_info.extension == "parquet":
                with pq.ParquetFile(file_info.path, filesystem=fs) as part_file:
                    yield part_file.read(use_threads=False)


def require_empty(location: Location) -> None:
    if location.names():
        raise FileExistsError(f"{location.path} is not empty")
