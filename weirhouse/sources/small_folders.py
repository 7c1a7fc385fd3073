"""Executor-side reads and writes for Parquet tables with a very large number of small partitions.

Spark's Parquet source adds many milliseconds of overhead per file, regardless of size, and commits and lists every
partition on the driver. Here Spark only distributes the rows or paths, and each task does its own file I/O with Arrow.
The output uses the standard Hive-style ``column=value`` layout, so any partitioned Parquet reader can open it.
"""

import itertools
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from weirhouse.filesystem import FileSystem
from weirhouse.functions.columns import Schema, as_struct_type
from weirhouse.sources.files import (
    safe_join_path,
    is_hidden,
    list_files,
    resolve_filesystem,
    prepare_output_path,
)
from weirhouse.sources.formats import FileFormat
from weirhouse.sources.layout import NULL_PARTITION_VALUE, repartition_by_range

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters that are percent-encoded as ``%XX`` in partition directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_ROWS_PER_BATCH = 5_000
_FRAGMENTS_PER_BATCH = 200


def write_small_partitions(
    df: DataFrame, folder: str, partition_by: Sequence[str]
) -> None:
    """Write a partitioned table to a new directory. The write is not atomic: a failure leaves partial output."""
    spark = df.sparkSession
    fs = FileSystem(spark, folder)
    if fs.exists(folder):
        raise FileExistsError(f"{folder} exists already.")
    cast_df = df.withColumns({name: col(name).cast("string") for name in partition_by})
    sorted_df = repartition_by_range(cast_df, *partition_by).sortWithinPartitions(
        *partition_by
    )
    spark.dataSource.register(_SmallPartitionsDataSource)
    FileFormat(_SmallPartitionsDataSource.name()).write(
        sorted_df, fs.qualified(folder), mode="append", levels="/".join(partition_by)
    )


def read_small_partitions(
    spark: SparkSession,
    folder: str,
    subfolders: Sequence[str],
    schema: Schema,
    partition_by: Sequence[str],
) -> DataFrame:
    """Read all rows under the given subdirectories of a table. Filters are not pushed down, so every file is opened."""
    root = FileSystem(spark, folder).qualified(folder)
    fields = as_struct_type(schema).fields
    data_schema = StructType(
        [field for field in fields if field.name not in partition_by]
    )
    full_schema = StructType(
        [*data_schema, *(StructField(name, StringType()) for name in partition_by)]
    )
    arrow_schema = to_arrow_schema(full_schema)

    def read_fragments(
        path_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, dict[str, str | None]]]:
        fs, base_path = resolve_filesystem(root)
        for path in (
            path
            for path_batch in path_batches
            for path in path_batch["file_path"].to_pylist()
        ):
            with fs.open_input_file(safe_join_path(base_path, path)) as stream:
                fragments = pq.ParquetFile(stream).iter_batches(
                    _ROWS_PER_BATCH, columns=data_schema.names, use_threads=False
                )
                yield from zip(
                    fragments, itertools.repeat(_parse_partition_values(path))
                )

    def read_batches(
        path_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group in _group_fragments(read_fragments(path_batches)):
            table = pa.concat_tables(
                [pa.Table.from_batches([fragment]) for fragment, _ in group],
                promote_options="default",
            )
            for name in partition_by:
                column = [
                    partition_values[name]
                    for fragment, partition_values in group
                    for _ in range(fragment.num_rows)
                ]
                table = table.append_column(name, pa.array(column, pa.string()))
            yield from table.combine_chunks().cast(arrow_schema).to_batches()

    paths_df = (
        list_files(spark, folder, subfolders).where(~is_hidden()).select("file_path")
    )
    return paths_df.mapInArrow(read_batches, full_schema).select(
        *(col(field.name).cast(field.dataType) for field in fields)
    )


class _SmallPartitionsDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "weirhouse_small_folders"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _PartitionWriter(self.options["path"], self.options["levels"].split("/"))


class _PartitionWriter(DataSourceArrowWriter):
    """Writes sorted rows as one file per partition directory and task. A retried task overwrites its own files."""

    def __init__(self, root: str, levels: list[str]) -> None:
        self.root, self.levels = root, levels

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        (fs, base_path), task_context = resolve_filesystem(self.root), TaskContext.get()
        file_name = f"part-{task_context.partitionId():05}.snappy.parquet"
        fragments = (
            item
            for batch in iterator
            for item in _split_by_partition(batch, self.levels)
        )
        for partition_dir, partition_fragments in itertools.groupby(
            fragments, key=lambda item: item[0]
        ):
            _, first_fragment = next(partition_fragments)
            temp_path = prepare_output_path(
                fs,
                base_path,
                f"{partition_dir}/.{file_name}.{task_context.taskAttemptId()}",
            )
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=64 * 1024
            ) as stream:
                with pq.ParquetWriter(
                    stream, first_fragment.schema, store_schema=False
                ) as writer:
                    writer.write_batch(first_fragment)
                    for _, fragment in partition_fragments:
                        writer.write_batch(fragment)
            fs.move(
                temp_path, safe_join_path(base_path, f"{partition_dir}/{file_name}")
            )
        return WriterCommitMessage()


def _split_by_partition(
    batch: pa.RecordBatch, levels: list[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    data_batch, offset = batch.drop_columns(levels), 0
    for partition_values, rows in itertools.groupby(
        zip(*(batch[name].to_pylist() for name in levels))
    ):
        length = sum(1 for _ in rows)
        yield "/".join(
            map(_format_partition_dir, levels, partition_values)
        ), data_batch.slice(offset, length)
        offset += length


def _format_partition_dir(column: str, value: str | None) -> str:
    escaped = _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value or NULL_PARTITION_VALUE
    )
    return f"{column}={escaped}"


def _parse_partition_values(file_path: str) -> dict[str, str | None]:
    segments = (segment.partition("=") for segment in file_path.split("/")[:-1])
    return {
        column: None if value == NULL_PARTITION_VALUE else unquote(value)
        for column, _, value in segments
    }


def _group_fragments(
    fragments: Iterable[tuple[pa.RecordBatch, dict]],
) -> Iterator[list[tuple[pa.RecordBatch, dict]]]:
    """Group consecutive fragments to amortize the per-batch overhead of passing data to Spark."""
    group, row_count = [], 0
    for fragment, partition_values in fragments:
        group.append((fragment, partition_values))
        row_count += fragment.num_rows
        if row_count >= _ROWS_PER_BATCH or len(group) == _FRAGMENTS_PER_BATCH:
            yield group
            group, row_count = [], 0
    if group:
        yield group
