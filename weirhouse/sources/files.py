"""Distributed file operations: list, read, write and move large numbers of files on the executors.

Paths in the DataFrames are relative to the base directory. Tasks access files through ``pyarrow.fs``, which supports
shared mounts, HDFS and the common object stores.

Spark's readers silently skip *hidden* files: those with a path component that starts with ``_`` or ``.``. Where
external systems control the file names, such files are copied to non-hidden paths and read from there.
"""

import io
import itertools
import math
import os
import posixpath
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Annotated, Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, convert_timezone, expr, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema

from weirhouse.filesystem import FileSystem
from weirhouse.functions.columns import as_struct_type
from weirhouse.plans.literals import create_literal_table
from weirhouse.plans.workspace import new_step_dir

# Serialise this module's helpers with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WholeFiles = Annotated[DataFrame, "one row per file: file_path, landed_at, file_text"]
Record = dict[str, Any]

# Reads a directory, given its path and a column expression for each row's source file path.
Scan = Callable[[str, Column], DataFrame]

_ENTRY_SCHEMA = (
    "file_path string, file_size bigint, modified_second bigint, is_folder boolean"
)

# Directories are repartitioned across tasks down to this depth. Deeper ones are listed by the task that finds them.
_DISTRIBUTED_LISTING_DEPTH = 3
_ROWS_PER_BATCH = 5_000
_TEXT_BYTES_PER_TASK = 8 * 1024 * 1024
_MAX_LINE_BYTES = 1024 * 1024

_HIDDEN_PATH_PATTERN = r"(?:\A|/)(?:\.|_[^/=]*(?:/|\z))"

# Non-data files written by Spark and Hadoop: success markers, checksums, logs and incomplete writes.
_METADATA_PATH_PATTERN = r"(?:\A|/)(?:_SUCCESS\z|\.[^/]*\.crc\z|_temporary/|_spark_metadata/|\.spark-staging)|\._COPYING_\z"


def is_hidden() -> Column:
    """Return a predicate for whether Spark's readers would skip the file at ``file_path``."""
    return col("file_path").rlike(_HIDDEN_PATH_PATTERN)


def is_data_file() -> Column:
    """Return a predicate for whether a listed file is non-empty and not a metadata or temporary file."""
    return (col("file_size") > 0) & ~col("file_path").rlike(_METADATA_PATH_PATTERN)


def relative_path_sql(
    spark: SparkSession, base_dir: str, *, of_copies: bool = False
) -> str:
    """Return the SQL expression for each row's source file path, relative to the scanned ``base_dir``.

    Set ``of_copies`` when scanning copies of hidden files to get their original paths.
    """
    prefix = FileSystem(spark, base_dir).qualified(base_dir)
    # Spark reports paths as URIs, in which "+" is a literal plus rather than an encoded space.
    decoded_sql = "regexp_replace(url_decode(replace(_metadata.file_path, '+', '%2B')), '^([^/]+):///', '$1:/')"
    path_sql = f"substr({decoded_sql}, {len(prefix) + 2})"
    return f"regexp_replace({path_sql}, '(^|/)-', '$1')" if of_copies else path_sql


def relative_path(
    spark: SparkSession, base_dir: str, *, of_copies: bool = False
) -> Column:
    """Return ``relative_path_sql`` as a Column."""
    return expr(relative_path_sql(spark, base_dir, of_copies=of_copies))


def list_files(
    spark: SparkSession, base_dir: str, subdirs: Sequence[str] = ("",)
) -> DataFrame:
    """List all files recursively with their ``file_path``, ``file_size`` and epoch ``modified_second``.

    Empty and hidden files are included. If ``subdirs`` are given, only those are listed.
    """
    root = FileSystem(spark, base_dir).qualified(base_dir)

    def expand(entries_df: DataFrame, recursive: bool) -> DataFrame:
        return _map_records(
            entries_df,
            lambda rows: _expand_directories(
                rows, *resolve_filesystem(root), recursive
            ),
            _ENTRY_SCHEMA,
        )

    entries_df = create_literal_table(
        spark, [(subdir, None, None, True) for subdir in subdirs], _ENTRY_SCHEMA
    )
    for _ in range(_DISTRIBUTED_LISTING_DEPTH):
        entries_df = _repartition_by_path(expand(entries_df, recursive=False))
    return expand(entries_df, recursive=True).drop("is_folder")


def copy_hidden_files(files_df: DataFrame, base_dir: str, copies_dir: str) -> bool:
    """Copy the listed hidden files to non-hidden paths in a new ``copies_dir`` and return whether there were any."""
    source_root, target_root = (
        FileSystem(files_df.sparkSession, path).qualified(path)
        for path in (base_dir, copies_dir)
    )

    def copy_partition(rows: Iterator[Record]) -> None:
        (source_fs, source_base), (target_fs, target_base) = resolve_filesystem(
            source_root
        ), resolve_filesystem(target_root)
        for row in rows:
            arrow_fs.copy_files(
                safe_join_path(source_base, row["file_path"]),
                prepare_output_path(
                    target_fs, target_base, "-" + row["file_path"].replace("/", "/-")
                ),
                source_filesystem=source_fs,
                destination_filesystem=target_fs,
            )

    _run_on_executors(files_df.where(is_hidden()).select("file_path"), copy_partition)
    return FileSystem(files_df.sparkSession, copies_dir).exists(copies_dir)


def union_hidden_files(
    df: DataFrame, files_df: DataFrame, base_dir: str, scan: Scan
) -> DataFrame:
    """Union ``df`` with the rows that ``scan`` reads from the listed hidden files in ``base_dir``."""
    spark = files_df.sparkSession
    copies_dir = new_step_dir(spark, "hidden-files")
    if not copy_hidden_files(files_df, base_dir, copies_dir):
        return df
    return df.unionByName(
        scan(copies_dir, relative_path(spark, copies_dir, of_copies=True))
    )


def scan_all_files(spark: SparkSession, base_dir: str, scan: Scan) -> DataFrame:
    """Use ``scan`` to read every data file under ``base_dir``, including hidden files."""
    files_df = list_files(spark, base_dir).where(is_data_file())
    return union_hidden_files(
        scan(base_dir, relative_path(spark, base_dir)), files_df, base_dir, scan
    )


def read_whole_files(spark: SparkSession, base_dir: str) -> WholeFiles:
    """Read each data file's text into one row. ``landed_at`` is its modification time, or its copy time if hidden."""
    landed_at = convert_timezone(
        None, lit("UTC"), col("_metadata.file_modification_time")
    )

    def scan(path: str, file_path: Column) -> DataFrame:
        text_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        return text_df.select(file_path, landed_at, "value").toDF(
            "file_path", "landed_at", "file_text"
        )

    return scan_all_files(spark, base_dir, scan)


def read_first_lines(files_df: DataFrame, base_dir: str) -> DataFrame:
    """Return the ``file_path`` and first non-blank ``line`` of each listed file, without reading the rest of it."""
    root = FileSystem(files_df.sparkSession, base_dir).qualified(base_dir)

    def read_partition(rows: Iterator[Record]) -> Iterator[Record]:
        fs, base_path = resolve_filesystem(root)
        for row in rows:
            with io.BufferedReader(
                fs.open_input_stream(safe_join_path(base_path, row["file_path"]))
            ) as stream:
                while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
                    continue
            yield {**row, "line": line.decode("utf-8-sig", "replace").rstrip("\r\n")}

    return _map_records(
        _repartition_by_path(files_df.select("file_path")),
        read_partition,
        "file_path string, line string",
    )


def write_whole_files(files_df: DataFrame, target_dir: str) -> None:
    """Write each row's ``file_text`` to its ``file_path``, compressed if the name ends in ``.gz``.

    Tasks receive thousands of rows per batch, so the total text size is computed first and the rows are repartitioned
    to a few megabytes per task.
    """
    target_fs = FileSystem(files_df.sparkSession, target_dir)
    target_fs.make_folder(target_dir)
    root = target_fs.qualified(target_dir)

    def write_partition(rows: Iterator[Record]) -> None:
        fs, base_path = resolve_filesystem(root)
        for row in rows:
            with fs.open_output_stream(
                prepare_output_path(fs, base_path, row["file_path"])
            ) as stream:
                stream.write(row["file_text"].encode())

    total_bytes = files_df.agg(F.sum(octet_length("file_text"))).first()[0] or 0
    _run_on_executors(
        files_df.select("file_path", "file_text"),
        write_partition,
        math.ceil(total_bytes / _TEXT_BYTES_PER_TASK),
    )


def move_files(files_df: DataFrame, source_dir: str, target_dir: str) -> None:
    """Move each ``file_path`` to its ``target_path`` on the same file system, skipping files that no longer exist."""
    source_root, target_root = (
        FileSystem(files_df.sparkSession, path).qualified(path)
        for path in (source_dir, target_dir)
    )

    def move_partition(rows: Iterator[Record]) -> None:
        (fs, source_base), (_, target_base) = resolve_filesystem(
            source_root
        ), resolve_filesystem(target_root)
        for row in rows:
            source_path = safe_join_path(source_base, row["file_path"])
            if fs.get_file_info(source_path).is_file:
                fs.move(
                    source_path,
                    prepare_output_path(fs, target_base, row["target_path"]),
                )

    _run_on_executors(files_df.select("file_path", "target_path"), move_partition)


def _repartition_by_path(files_df: DataFrame, min_tasks: int = 1) -> DataFrame:
    """Repartition by ``file_path``, because the cost scales with the number of files."""
    return files_df.repartition(
        max(min_tasks, files_df.sparkSession.sparkContext.defaultParallelism),
        "file_path",
    )


def _map_records(
    df: DataFrame,
    transform: Callable[[Iterator[Record]], Iterable[Record]],
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(as_struct_type(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_records = transform(
            row for batch in batches for row in batch.to_pylist()
        )
        for chunk in itertools.batched(output_records, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _run_on_executors(
    files_df: DataFrame, action: Callable[[Iterator[Record]], None], min_tasks: int = 1
) -> None:
    """Run ``action`` on the rows of each partition. The action must be idempotent."""
    result_df = _map_records(
        _repartition_by_path(files_df, min_tasks),
        lambda rows: action(rows) or (),
        "file_path string",
    )
    result_df.write.format("noop").mode("append").save()


def _expand_directories(
    entries: Iterable[Record], fs: arrow_fs.FileSystem, base_path: str, recursive: bool
) -> Iterator[Record]:
    """Yield file entries unchanged and replace each directory entry with its children."""
    for entry in entries:
        if not entry["is_folder"]:
            yield entry
            continue
        children = _children(fs, base_path, entry["file_path"])
        yield from (
            _expand_directories(children, fs, base_path, recursive)
            if recursive
            else children
        )


def _children(fs: arrow_fs.FileSystem, base_path: str, subdir: str) -> Iterator[Record]:
    """Yield a directory's entries. Locally mounted directories are listed lazily; others are listed all at once."""
    path = safe_join_path(base_path, subdir)
    if isinstance(fs, arrow_fs.LocalFileSystem) and os.path.isdir(path):
        file_infos = (fs.get_file_info(entry.path) for entry in os.scandir(path))
    else:
        file_infos = fs.get_file_info(arrow_fs.FileSelector(path, allow_not_found=True))
    for info in file_infos:
        yield {
            "file_path": info.path.removeprefix(f"{base_path}/"),
            "file_size": info.size,
            "modified_second": info.mtime_ns // 10**9 if info.is_file else None,
            "is_folder": not info.is_file,
        }


def resolve_filesystem(qualified_path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the PyArrow file system for a qualified path, and the path within that file system."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    return arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


def safe_join_path(base_path: str, rel_path: str) -> str:
    """Join ``rel_path`` to ``base_path``, rejecting absolute paths and ``..`` traversal."""
    if rel_path.startswith("/") or ".." in rel_path.split("/"):
        raise ValueError(f"The path {rel_path!r} leads out of its folder.")
    return f"{base_path}/{rel_path}".rstrip("/")


def prepare_output_path(fs: arrow_fs.FileSystem, base_path: str, rel_path: str) -> str:
    """Create the parent directory of an output file and return the file's full path."""
    path = safe_join_path(base_path, rel_path)
    fs.create_dir(posixpath.dirname(path))
    return path
