"""Stored tables made up of many small CSV files, one per partition.

Spark's built-in writer moves every partition directory into place on the driver, and its reader lists them all
there too. Here executors write, list and read the files, so driver load does not grow with the file count.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carepanel.functions.delimited import match_column_by_name, join_fields
from carepanel.operators.relational import spread
from carepanel.sources.content import locate
from carepanel.sources.delimited import read_csv_files
from carepanel.sources.listing import list_files
from carepanel.sources.stored import StoredTable, TableVersion
from carepanel.workspace import resolve_hadoop_path

_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Directory names follow Spark's Hive-style partition naming.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def _format_partition_dir(column: str, value: str | None) -> str:
    return f"by_{column}=" + _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value or _DEFAULT_PARTITION_NAME
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    address: str,
    partition_by: Sequence[str],
    header: str,
) -> Iterator[pa.RecordBatch]:
    """Write each partition to a temporary file and then rename it, so retried or speculative tasks leave one complete copy."""
    arrow_fs, base_path = locate(address)
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    file_count = 0
    for partition_values, partition_rows in groupby(rows, lambda row: row[:-1]):
        partition_dir = "/".join(
            [base_path, *map(_format_partition_dir, partition_by, partition_values)]
        )
        arrow_fs.create_dir(partition_dir)
        with arrow_fs.open_output_stream(
            temp_path := f"{partition_dir}/.{uuid.uuid4().hex}._COPYING_",
            buffer_size=1 << 16,
        ) as file:
            file.write(f"{header}\n".encode())
            file.writelines(f"{row[-1]}\n".encode() for row in partition_rows)
        arrow_fs.move(temp_path, f"{partition_dir}/part-00000.csv")
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


class CsvTable(StoredTable):
    """A ``StoredTable`` where each write adds one CSV file, with a header, per non-empty partition.

    If tasks cannot access the filesystem through Arrow, Spark's built-in reader and writer are used with the same layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        partition_by: Sequence[str],
    ) -> None:
        super().__init__(
            spark,
            location,
            (),
            StructType.fromDDL(schema),
            partition_by,
            "csv",
            _LOSSLESS_CSV_OPTIONS,
        )

    def _is_within_reach(self) -> bool:
        hadoop_fs, hadoop_path = resolve_hadoop_path(self.spark, self.location)
        try:
            arrow_fs, arrow_path = locate(
                hadoop_fs.makeQualified(hadoop_path).toString(), remember=False
            )
            arrow_fs.get_file_info(arrow_path)
        except (OSError, pa.ArrowException):
            return False
        return True

    def _scan(self, versions: Sequence[TableVersion]) -> DataFrame:
        if not versions or not self._is_within_reach():
            return super()._scan(versions)
        files = list_files(self.spark, *(version.folder for version in versions))
        data_files = files.filter(
            "NOT left(substring_index(path, '/', -1), 1) IN ('.', '_')"
        )
        # Prefix the table's columns to avoid name collisions with the reader's own, such as ``file_id``.
        records = read_csv_files(
            data_files,
            {
                f"stored_{name}": match_column_by_name(name)
                for name in self.schema.names
            },
        )
        return records.select(
            [
                records[f"stored_{field.name}"]
                .try_cast(field.dataType)
                .alias(field.name)
                for field in self.schema
            ]
        )

    def _write(self, df: DataFrame, kind: str, version_number: int) -> None:
        df = spread(df, *self.partition_by)
        if not self._is_within_reach():
            super()._write(df, kind, version_number)
            return
        hadoop_fs, version_dir = resolve_hadoop_path(
            self.spark, self._new_folder(kind, version_number)
        )
        hadoop_fs.mkdirs(version_dir)
        address = hadoop_fs.makeQualified(version_dir).toString()
        record_expr = join_fields(
            f"array({', '.join(f"coalesce(string({name}), '')" for name in df.columns)})"
        )
        records = df.selectExpr(
            *(f"string({name}) AS {name}" for name in self.partition_by),
            f"{record_expr} AS _record",
        )
        write_partition = partial(
            _write_files,
            address=address,
            partition_by=self.partition_by,
            header=",".join(df.columns),
        )
        records.sortWithinPartitions(*records.columns).mapInArrow(
            write_partition, "files bigint"
        ).collect()
        hadoop_fs.createNewFile(version_dir.suffix("/_SUCCESS"))
        self._note_current()
