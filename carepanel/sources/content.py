"""Access to file content inside a task, from either a binary column or range reads against storage.

A row holds either the file's inline ``body``, or the ``address``, ``bytes`` and ``modified_at`` returned by
``list_files``. Only files referenced by address can exceed 2 GB or be split across tasks without copying.
"""

import io
import re
from collections.abc import Mapping
from typing import IO, Any

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from carepanel.operators.relational import with_columns

CONTENT_COLUMN_TYPES = {
    "body": "binary",
    "address": "string",
    "bytes": "bigint",
    "modified_at": "timestamp",
}
LARGEST_RANGE = 1 << 24

# Hadoop URI schemes mapped to their Arrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_FILESYSTEM_CACHE: dict[str, tuple[FileSystem, str]] = {}


class StorageError(Exception):
    """Storage failed or a file changed during a job. The file is not corrupt, so it is never quarantined."""


def locate(address: str, remember: bool = True) -> tuple[FileSystem, str]:
    """Resolve a fully qualified, unescaped Hadoop URI to an Arrow filesystem and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:/]+):(?://([^/]*))?(.*)", address
    ).groups("")
    root_uri = f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority}/"
    arrow_fs, base_path = _FILESYSTEM_CACHE.get(root_uri) or FileSystem.from_uri(
        root_uri
    )
    if remember:
        _FILESYSTEM_CACHE[root_uri] = arrow_fs, base_path
    return arrow_fs, base_path.rstrip("/") + path


class _ListedFile(io.RawIOBase):
    """Seekable reader that checks on open that the file is unchanged since listing, so all tasks read the same version."""

    def __init__(self, file: Mapping[str, Any]) -> None:
        self._address = file["address"]
        self._size = file["bytes"]
        self._position = 0
        self._file = None
        try:
            arrow_fs, path = locate(self._address)
            self._file = arrow_fs.open_input_file(path)
            file_info = arrow_fs.get_file_info(path)
        except OSError as error:
            raise StorageError(f"{self._address} can't be opened: {error}") from error
        if (file_info.size, file_info.mtime) != (self._size, file["modified_at"]):
            raise StorageError(
                f"{self._address} has changed since it was listed; take it in again."
            )

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = max(offset + (0, self._position, self._size)[whence], 0)
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        length = min(len(buffer), self._size - self._position)
        try:
            data = self._file.read_at(length, self._position) if length > 0 else b""
        except OSError as error:
            raise StorageError(f"{self._address} can't be read: {error}") from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        if self._file:
            self._file.close()
        super().close()


def open_content(file: Mapping[str, Any]) -> IO[bytes]:
    """Open a row's file as a seekable binary stream. The stream is empty if the row has no body or address."""
    if file["body"] is None and file["address"]:
        return io.BufferedReader(_ListedFile(file), 1 << 16)
    return io.BytesIO(file["body"] or b"")


def with_content_columns(files: DataFrame) -> DataFrame:
    """Add any missing ``CONTENT_COLUMN_TYPES`` columns as typed nulls."""
    missing_columns = {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in CONTENT_COLUMN_TYPES.items()
        if name not in files.columns
    }
    return with_columns(files, **missing_columns) if missing_columns else files


def get_split_size(spark: SparkSession) -> int:
    """Return the split size in bytes: ``spark.sql.files.maxPartitionBytes``, capped at ``LARGEST_RANGE``."""
    return min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        LARGEST_RANGE,
    )


def split_into_byte_ranges(
    files: DataFrame,
    split_size: int,
    start_offset: str = "0L",
    splittable: str = "true",
) -> DataFrame:
    """Explode each file into ranges of ``split_size`` bytes from ``start_offset``, adding ``start`` and ``stop``.

    Inline bodies are not split, to avoid copying them. Like files that are not ``splittable``, they yield one row with a null ``stop``.
    """
    should_split = f"body IS NULL AND address IS NOT NULL AND ({splittable})"
    last_offset = (
        f"if({should_split}, greatest(bytes - 1, {start_offset}), {start_offset})"
    )
    splits = with_columns(
        with_content_columns(files),
        start=f"explode(sequence({start_offset}, {last_offset}, {split_size}L))",
    )
    return with_columns(
        splits, stop=f"if({should_split}, least(start + {split_size}, bytes), NULL)"
    )
