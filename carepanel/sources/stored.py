"""Versioned output tables with atomic writes, on any file system that Spark can write to.

Each write goes to a new numbered directory under the table's location and is committed only once Spark
has written its ``_SUCCESS`` marker. An interrupted run therefore leaves the table unchanged, and stored
data is never overwritten or deleted. Directories older than the latest ``full`` snapshot are no longer
read and can be cleaned up by a retention policy. Concurrent writers are not supported.

For external tools, the latest manifest in ``_versions`` lists the table's directories, oldest first.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from carepanel.operators.relational import null_safe_join, latest_per_key, union_by_name
from carepanel.workspace import resolve_hadoop_path, materialise

# After this many change sets, a merge compacts the table into a full snapshot to keep reads cheap.
MAX_CHANGE_SETS = 16


class TableVersion(NamedTuple):
    """A committed write: a ``full`` snapshot, ``added`` rows or keyed ``changes``."""

    number: int
    kind: str
    folder: str


@dataclass
class StoredTable:
    """A table at ``location`` that is either append-only, or overwritten and upserted by ``key``.

    If ``schema`` is omitted, it is taken from the DataFrame written or inferred from the files.
    """

    spark: SparkSession
    location: str
    key: Sequence[str] = ()
    schema: StructType | str | None = None
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def versions(self) -> list[TableVersion]:
        """Return the committed versions that make up the current table, oldest first."""
        file_system, marker_glob = resolve_hadoop_path(
            self.spark, f"{self.location}/[0-9]*-*-*/_SUCCESS"
        )
        committed = []
        for marker in file_system.globStatus(marker_glob) or ():
            dir_name = marker.getPath().getParent().getName()
            number, kind, _ = dir_name.split("-")
            committed.append(
                TableVersion(int(number), kind, f"{self.location}/{dir_name}")
            )
        snapshot_number = max(
            (version.number for version in committed if version.kind == "full"),
            default=0,
        )
        return sorted(
            version for version in committed if version.number >= snapshot_number
        )

    def last_number(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max((version.number for version in self.versions()), default=-1)

    def exists(self) -> bool:
        return bool(self.versions())

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty if only the schema is known. Later writes don't affect it."""
        versions = self.versions()
        if not versions and not self.schema:
            raise FileNotFoundError(f"No complete table is stored at {self.location}.")
        base_df = self._scan(
            [version for version in versions if version.kind != "changes"]
        )
        change_dirs = [
            version.folder for version in versions if version.kind == "changes"
        ]
        if not change_dirs:
            return base_df
        if not self.key:
            raise ValueError(
                f"Changes have been merged into {self.location}, so reading it needs its key."
            )
        change_schema = (
            StructType([*base_df.schema])
            .add("_deleted", "boolean")
            .add("_version", "long")
        )
        changes_df = latest_per_key(
            self.spark.read.schema(change_schema).parquet(*change_dirs),
            self.key,
            ["_version"],
        )
        return self._apply(base_df, changes_df)

    def added_after(self, number: int) -> DataFrame:
        """Return the rows appended after the given version number."""
        return self._scan(
            [version for version in self.versions() if version.number > number]
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result."""
        self._write(df, "full", self.last_number() + 1)
        return self.read()

    def append(self, df: DataFrame) -> None:
        """Append ``df`` atomically."""
        self._write(df, "added", self.last_number() + 1)

    def merge(
        self, df: DataFrame, number: int | None = None, deleted: str = "false"
    ) -> None:
        """Upsert ``df`` by key, deleting the keys of rows that match the ``deleted`` predicate.

        Only the changes are written. The merge is skipped if the table has already reached version
        ``number`` (e.g. a streaming batch ID), which makes retries idempotent.
        """
        versions = self.versions()
        next_number = versions[-1].number + 1 if versions else 0
        number = next_number if number is None else number
        if number < next_number:
            return
        columns = (
            self._scan(versions[:1]).columns if versions or self.schema else df.columns
        )
        changes_df = df.selectExpr(
            *columns, f"({deleted}) IS TRUE AS _deleted", f"{number}L AS _version"
        )
        if not versions:
            self._write(
                changes_df.filter("NOT _deleted").select(*columns), "full", number
            )
        elif len(versions) > MAX_CHANGE_SETS:
            self._write(
                self._apply(self.read(), materialise(changes_df)), "full", number
            )
        else:
            self._marked_writer(changes_df).parquet(self._new_folder("changes", number))
            self._note_current()

    def accumulate(
        self,
        partial_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        number: int,
        deleted: str = "false",
    ) -> None:
        """Combine partial aggregates, one row per key, with the stored ones and upsert the result.

        ``combine`` reduces rows in the table's schema to one per key. Keys whose result matches ``deleted`` are removed.
        """
        if self.exists():
            partial_df = materialise(partial_df)
            matched_df = null_safe_join(
                self.read(), partial_df.select(*self.key), self.key, "left_semi"
            )
            partial_df = combine(union_by_name([matched_df, partial_df]))
        self.merge(partial_df, number, deleted)

    def _apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = null_safe_join(
            base_df, changes_df.select(*self.key), self.key, "left_anti"
        )
        return unchanged_df.unionByName(
            changes_df.filter("NOT _deleted").select(*base_df.columns)
        )

    def _scan(self, versions: Sequence[TableVersion]) -> DataFrame:
        return self.spark.read.options(recursiveFileLookup="true", **self.options).load(
            [version.folder for version in versions], self.file_format, self.schema
        )

    def _write(self, df: DataFrame, kind: str, number: int) -> None:
        self.schema = self.schema or df.schema
        # Partition by copies of the columns so that every data file still contains the full schema.
        partition_columns = {f"by_{name}": df[name] for name in self.partition_by}
        self._marked_writer(df.withColumns(partition_columns)).save(
            self._new_folder(kind, number),
            self.file_format,
            partitionBy=list(partition_columns),
            **self.options,
        )
        self._note_current()

    def _note_current(self) -> None:
        versions = self.versions()
        manifest = "".join(
            f"{version.folder.rpartition('/')[2]}\n" for version in versions
        )
        file_system, path = resolve_hadoop_path(
            self.spark, f"{self.location}/_versions/{versions[-1].number:08d}.txt"
        )
        with closing(file_system.create(path, True)) as manifest_file:
            manifest_file.write(manifest.encode())

    def _new_folder(self, kind: str, number: int) -> str:
        return f"{self.location}/{number:08d}-{kind}-{uuid.uuid4().hex[:12]}"

    @staticmethod
    def _marked_writer(df: DataFrame) -> DataFrameWriter:
        return df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
