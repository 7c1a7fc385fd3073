"""Crawl a data lake and register each top-level directory's formats, columns and partitions in the catalog."""

import math
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    nullif,
    regexp_extract,
    size,
    split,
    transform,
    when,
)

from weirhouse.filesystem import FileSystem
from weirhouse.functions.columns import quote_identifier
from weirhouse.plans.concurrency import map_concurrently
from weirhouse.plans.literals import create_literal_table
from weirhouse.plans.workspace import materialise, temporary_steps
from weirhouse.sources.catalog import create_or_replace_view
from weirhouse.sources.files import (
    copy_hidden_files,
    is_data_file,
    is_hidden,
    list_files,
)
from weirhouse.sources.lake_formats import READERS, FileSet, ReadPlan

# Matches data files in non-hidden directories. Marker files and incomplete uploads such as x.json.tmp do not match.
_DATA_FILE_PATTERN = rf"\A(?:[^_./][^/]*/)+[^/]*\.({'|'.join(READERS)})(?:\.gz)?\z"

# Spark's default file open cost is 4 MB, so a lake of small files would need a task for every few files.
_BYTES_PER_TASK = 16 * 1024 * 1024
_FILE_OPEN_COST_BYTES = 16 * 1024
_MAX_TASKS = 2**31 - 1

_REPORT_SCHEMA = """
    database string, table_name string, folder string, file_format string, columns string, partition_columns string,
    partitions bigint, data_files bigint, skipped_files bigint, row_count bigint, unreadable bigint, action string
"""


class _TableLayout(NamedTuple):
    """The files in a directory that share an extension and partition ``levels``, each either ``name=`` or empty."""

    folder: str
    extension: str
    levels: list[str]
    partitions: int
    data_files: int
    hidden_files: int
    largest_file: int
    skipped_files: int
    table_name: str

    @property
    def partition_columns(self) -> dict[str, str]:
        """Mapping of each partition column name to the SQL expression that extracts its value from the file path."""
        columns = {}
        for depth, level in enumerate(self.levels):
            value_sql = (
                f"substr(split_part(file_path, '/', {depth + 1}), {len(level) + 1})"
            )
            decoded_sql = f"coalesce(try_url_decode(replace({value_sql}, '+', '%2B')), {value_sql})"
            columns[level[:-1] or f"partition_{depth}"] = (
                decoded_sql if level else value_sql
            )
        return columns

    @property
    def path_pattern(self) -> str:
        """Regex that matches this layout's file paths, relative to the table directory."""
        return (
            "^"
            + "".join(
                f"{re.escape(level)}[^/]*/" if level else "[^/=]*/"
                for level in self.levels
            )
            + "[^/]*$"
        )

    def scan_tasks(self, num_cores: int) -> int:
        """Return a task count that uses all cores and bounds the input size of even the task with the largest files."""
        required_tasks = math.ceil(
            self.data_files
            * (self.largest_file + _FILE_OPEN_COST_BYTES)
            / _BYTES_PER_TASK
        )
        return min(max(required_tasks, num_cores), _MAX_TASKS)


@temporary_steps()
def crawl(spark: SparkSession, lake: str, database: str) -> DataFrame:
    """Create or update a view in ``database`` for each directory and file layout, and return one report row for each.

    Every file is inspected. A directory's most common layout takes the directory name, and other layouts append their
    extension. Subdirectories become partition columns that support pruning: ``name=value`` levels supply the column
    name, and other levels are named ``partition_0`` and so on. CSV columns are resolved from each file's own header, so
    a new CSV file only appears after the next crawl. Malformed records are excluded and counted as ``unreadable``. The
    views read from helper tables that have ``__`` in their names.

    ``action`` is ``created``, ``updated`` if the schema has changed since the last crawl, ``refreshed`` if it has
    not, or ``skipped`` if no columns were found.
    """
    lake = FileSystem(spark, lake).qualified(lake)
    files_df = materialise(_classify_files(list_files(spark, lake)), "lake-files")
    report_rows = map_concurrently(
        spark,
        lambda layout: _crawl_layout(files_df, lake, database, layout),
        list(_discover_layouts(files_df)),
    )
    return create_literal_table(spark, report_rows, _REPORT_SCHEMA)


def _classify_files(files_df: DataFrame) -> DataFrame:
    path_parts = split("file_path", "/")
    subdirs = F.slice(path_parts, 2, size(path_parts) - 2)
    extension = nullif(regexp_extract("file_path", _DATA_FILE_PATTERN, 1), lit(""))
    return files_df.filter(size(path_parts) > 1).select(
        path_parts[0].alias("folder"),
        split("file_path", "/", 2)[1].alias("file_path"),
        "file_size",
        when(is_data_file(), extension).alias("extension"),
        when(size(subdirs) > 0, subdirs).alias("partition"),
        transform(subdirs, lambda name: regexp_extract(name, "^[^=]*=", 0)).alias(
            "levels"
        ),
    )


def _discover_layouts(files_df: DataFrame) -> Iterator[_TableLayout]:
    agg_exprs = [
        count_distinct("partition"),
        count("*").alias("files"),
        count_if(is_hidden()),
        F.max("file_size"),
    ]
    layout_keys = ["folder", "extension", "levels"]
    layout_rows = (
        files_df.groupBy(*layout_keys)
        .agg(*agg_exprs)
        .orderBy(desc("files"), *layout_keys)
        .collect()
    )
    skipped_counts, used_names = {}, set()
    for row in (row for row in layout_rows if not row.extension):
        skipped_counts[row.folder] = skipped_counts.get(row.folder, 0) + row.files
    for row in (row for row in layout_rows if row.extension):
        table_name = re.sub(r"\W|\A(?=\d)", "_", row.folder.lower(), flags=re.ASCII)
        while table_name in used_names:
            table_name += f"_{row.extension}"
        used_names.add(table_name)
        yield _TableLayout(*row, skipped_counts.pop(row.folder, 0), table_name)


def _crawl_layout(
    all_files_df: DataFrame, lake: str, database: str, layout: _TableLayout
) -> tuple:
    spark = all_files_df.sparkSession
    table_dir = f"{lake}/{layout.folder}"
    view = f"{quote_identifier(database)}.{layout.table_name}"
    files_df = all_files_df.filter(
        (col("folder") == layout.folder)
        & (col("extension") == layout.extension)
        & (col("levels") == lit(layout.levels).cast("array<string>"))
    )
    crawl_dir = f"{spark.catalog.getDatabase(quote_identifier(database)).locationUri}/crawl-{uuid.uuid4().hex}"
    copies_dir = f"{crawl_dir}/hidden" if layout.hidden_files else None
    if copies_dir:
        copy_hidden_files(files_df, table_dir, copies_dir)
    num_tasks = layout.scan_tasks(spark.sparkContext.defaultParallelism)
    file_set = FileSet(
        files_df,
        table_dir,
        copies_dir,
        layout.extension,
        layout.path_pattern,
        view,
        crawl_dir,
        num_tasks,
    )
    old_columns = _get_view_columns(spark, view)
    read_plan = READERS[layout.extension](file_set)
    new_columns = (
        _register_view(spark, view, read_plan, layout) if read_plan.columns else []
    )
    data_columns = ", ".join(
        f"{name}:{dtype}"
        for name, dtype in new_columns
        if name not in layout.partition_columns
    )
    table_info = (
        layout.table_name,
        layout.folder,
        read_plan.label,
        data_columns,
        ", ".join(layout.partition_columns),
    )
    file_counts = layout.partitions, layout.data_files, layout.skipped_files
    return (
        database,
        *table_info,
        *file_counts,
        *read_plan.counts,
        _classify_schema_change(old_columns, new_columns),
    )


def _register_view(
    spark: SparkSession, view: str, read_plan: ReadPlan, layout: _TableLayout
) -> list[tuple[str, str]]:
    column_exprs = {**read_plan.columns, **layout.partition_columns}
    select_list = ", ".join(
        f"{sql} AS {quote_identifier(name)}" for name, sql in column_exprs.items()
    )
    create_or_replace_view(
        spark,
        view,
        f"SELECT {select_list} FROM ({read_plan.records}) WHERE record IS NOT NULL",
    )
    return _get_view_columns(spark, view)


def _get_view_columns(spark: SparkSession, view: str) -> list[tuple[str, str]]:
    return spark.table(view).dtypes if spark.catalog.tableExists(view) else []


def _classify_schema_change(old_columns: list, new_columns: list) -> str:
    if not new_columns:
        return "skipped"
    if not old_columns:
        return "created"
    return "refreshed" if old_columns == new_columns else "updated"
