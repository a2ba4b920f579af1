"""Distributed file listing and content hashing.

Spark's built-in listing is held in driver memory and skips empty files and names that start with a dot
or an underscore. Here tasks walk the directories, so new files can be detected with a join and none are missed.
"""

import hashlib
import logging
import re
from collections import deque
from collections.abc import Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession

from carepanel.functions.sql import stable_id
from carepanel.operators.relational import union_by_name, aggregate_by
from carepanel.sources.binary import map_files
from carepanel.sources.content import (
    LARGEST_RANGE,
    split_into_byte_ranges,
    locate,
    open_content,
)
from carepanel.workspace import resolve_hadoop_path, materialise, new_scratch_folder

log = logging.getLogger(__name__)

FOLDERS_PER_TASK = 256

# Auxiliary files that Spark and Hadoop write alongside data: commit markers, checksums and temporary output.
_METADATA_FILE_PATTERN = re.compile(
    r"(?s)_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..+\.crc|.*\._COPYING_"
)

_LISTING_SCHEMA = "address string, path string, bytes bigint, modified_at timestamp"


def _stage_if_needed(spark: SparkSession, file_system: Any, path: Any) -> str:
    """Return a path's full URI, first copying it to the shared scratch directory if only Hadoop can open it."""
    uri = file_system.resolvePath(path).toString()
    try:
        arrow_fs, fs_path = locate(uri, remember=False)
        arrow_fs.get_file_info(fs_path)
        return uri
    except (OSError, pa.ArrowException) as error:
        log.warning(
            "Tasks can't open %s themselves, so it is copied to the shared folder: %s",
            uri,
            error,
        )
    staging_fs, staging_dir = resolve_hadoop_path(
        spark, new_scratch_folder(spark, "copy")
    )
    staged_path = staging_dir.suffix(f"/{path.getName()}")
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        file_system, path, staging_fs, staged_path, False, file_system.getConf()
    )
    staging_fs.deleteOnExit(staging_dir)
    return staging_fs.resolvePath(staged_path).toString()


def _resolve_uris(spark: SparkSession, location: str) -> list[str]:
    file_system, path = resolve_hadoop_path(spark, location)
    paths = (
        [path]
        if file_system.exists(path)
        else [match.getPath() for match in file_system.globStatus(path) or ()]
    )
    if not paths:
        raise FileNotFoundError(f"There is nothing at {location}.")
    return [_stage_if_needed(spark, file_system, path) for path in paths]


def _walk(top: dict[str, Any], most_folders: int) -> Iterator[tuple]:
    """Yield the files under a directory. Subdirectories beyond ``most_folders`` are yielded with null ``bytes`` for other tasks."""
    arrow_fs, fs_path = locate(top["address"])
    if not top["path"] and (root_info := arrow_fs.get_file_info(fs_path)).is_file:
        yield top["address"], root_info.base_name, root_info.size, root_info.mtime
        return
    pending_dirs = deque([(top["address"].rstrip("/"), top["path"])])
    num_visited = 0
    while pending_dirs and num_visited < most_folders:
        (uri, path), num_visited = pending_dirs.popleft(), num_visited + 1
        for entry in arrow_fs.get_file_info(FileSelector(locate(uri)[1])):
            if _METADATA_FILE_PATTERN.fullmatch(name := entry.base_name):
                continue
            if entry.is_file:
                yield f"{uri}/{name}", path + name, entry.size, entry.mtime
            elif entry.type == FileType.Directory:
                pending_dirs.append((f"{uri}/{name}", f"{path}{name}/"))
    yield from ((*directory, None, None) for directory in pending_dirs)


def list_files(
    spark: SparkSession, *locations: str, folders_per_task: int = FOLDERS_PER_TASK
) -> DataFrame:
    """Recursively list files at the given paths or glob patterns, with their ``address``, ``bytes`` and ``modified_at``.

    ``path`` is relative to the location, and ``file_id`` is derived from the address. Only Spark and
    Hadoop commit markers, checksums and temporary output are excluded.
    """
    root_uris = pa.array(
        [uri for location in locations for uri in _resolve_uris(spark, location)],
        pa.string(),
    )
    pending_df = spark.createDataFrame(pa.table({"address": root_uris})).selectExpr(
        "address", "'' AS path"
    )
    listing_dfs = []
    while not listing_dfs or not pending_df.isEmpty():
        entries_df = map_files(
            pending_df,
            partial(_walk, most_folders=folders_per_task),
            _LISTING_SCHEMA,
            4096,
            by=["address"],
        )
        listing_dfs.append(materialise(entries_df))
        pending_df = listing_dfs[-1].filter("bytes IS NULL")
    return (
        union_by_name(listing_dfs)
        .filter("bytes IS NOT NULL")
        .selectExpr(f"{stable_id('address')} AS file_id", "*")
    )


def with_digests(files: DataFrame) -> DataFrame:
    """Add each file's ``digest``: the SHA-256 of its byte-range hashes, so one file can be hashed by several tasks."""

    def hash_range(byte_range: dict[str, Any]) -> Iterator[tuple]:
        with open_content(byte_range) as stream:
            stream.seek(byte_range["start"])
            yield byte_range["start"], hashlib.sha256(
                stream.read(byte_range["stop"] - byte_range["start"])
            ).hexdigest()

    ranges_df = split_into_byte_ranges(files, LARGEST_RANGE)
    range_digests_df = map_files(
        ranges_df,
        hash_range,
        "start bigint, digest string",
        1024,
        files.columns,
        ["file_id", "start"],
    )
    ordered_digests = "sort_array(collect_list(struct(start, digest))).digest"
    return aggregate_by(
        range_digests_df,
        files.columns,
        digest=f"sha2(array_join({ordered_digests}, ''), 256)",
    )
