"""Hourly views of tracked pages, from dumps of ``domain title views size`` lines in ``yyyy-MM-dd-HH`` folders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from weirhouse.functions.parsing import parse_as
from weirhouse.plans.literals import create_literal_table
from weirhouse.plans.workspace import materialise, temporary_steps
from weirhouse.sources.files import (
    is_data_file,
    list_files,
    relative_path,
    union_hidden_files,
)
from weirhouse.sources.formats import TEXT
from weirhouse.warehouse.edits import find_new_rows, upsert_rows
from weirhouse.warehouse.stored import StoredTable

_COUNT_SCHEMA = "view_hour timestamp_ntz, page_title string, views bigint"
_KEY_COLUMNS = ["view_hour", "page_title"]


@temporary_steps()
def load_pageviews(
    spark: SparkSession,
    dumps: str,
    table: str,
    titles: Sequence[str],
    domain: str = "en",
) -> int:
    """Incrementally load the hourly view counts for ``titles`` and return the number of rows written.

    Dumps may be gzip or plain text. The last line for each title and hour is kept, and a title with no lines gets
    0 views. An already loaded hour is upserted when more of its dumps arrive; up-to-date folders are not read.
    """
    target_table = StoredTable(spark, table)
    processed_log = StoredTable(spark, f"{table}/counted_dumps")
    files = list_files(spark, dumps).filter(col("file_path").contains("/"))
    files = materialise(
        files.withColumn("folder", substring_index("file_path", "/", 1)), "dumps"
    )
    folder_sizes = files.groupBy("folder").agg(F.sum("file_size").alias("bytes"))
    page_title = explode(lit(sorted(set(titles))).cast("array<string>")).alias(
        "page_title"
    )
    pending = folder_sizes.select(
        "*", _parse_folder_hour(col("folder")).alias("view_hour"), page_title
    ).dropna()
    pending = materialise(
        find_new_rows(processed_log, pending, [*_KEY_COLUMNS, "bytes"]), "hours"
    )

    pending_folders = [
        folder for (folder,) in pending.select("folder").distinct().collect()
    ]
    latest_counts = (
        _extract_latest_counts(files, dumps, pending_folders, titles, domain)
        if pending_folders
        else create_literal_table(spark, [], _COUNT_SCHEMA)
    )
    counts = pending.join(latest_counts, _KEY_COLUMNS, "left").select(
        *_KEY_COLUMNS, zeroifnull("views").alias("views")
    )
    if (
        target_table.exists()
        and not target_table.read().join(pending, _KEY_COLUMNS, "left_semi").isEmpty()
    ):
        upsert_rows(target_table, counts, _KEY_COLUMNS)
    else:
        target_table.append(counts)
    return processed_log.append(pending)


def _extract_latest_counts(
    files: DataFrame, dumps: str, folders: list[str], titles: Sequence[str], domain: str
) -> DataFrame:
    spark = files.sparkSession
    fields = col("fields")

    def read_matching_lines(path: str | list[str], file_path: Column) -> DataFrame:
        lines = TEXT.read(spark, path, "value string", recursiveFileLookup=True)
        return lines.filter(
            substring_index("value", " ", 2).isin(
                [f"{domain} {title}" for title in titles]
            )
        ).select(
            split("value", " ").alias("fields"),
            regexp_replace(file_path, r"\.gz\z", "").alias("file_path"),
            # Files are read in blocks and ids increase within a block, so (block, line) gives the line order.
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line"),
        )

    visible_file_lines = read_matching_lines(
        [f"{dumps}/{folder}" for folder in folders], relative_path(spark, dumps)
    )
    valid_lines = (
        union_hidden_files(
            visible_file_lines,
            files.filter(is_data_file() & col("folder").isin(folders)),
            dumps,
            read_matching_lines,
        )
        .withColumn(
            "views", when(size(fields) == 4, parse_as(get(fields, 2), "bigint"))
        )
        .filter(col("views").isNotNull())
    )
    view_hour = _parse_folder_hour(substring_index("file_path", "/", 1))
    return valid_lines.groupBy(
        view_hour.alias("view_hour"), fields[1].alias("page_title")
    ).agg(max_by("views", struct("file_path", "block", "line")).alias("views"))


def _parse_folder_hour(folder: Column) -> Column:
    return parse_as(regexp_replace(folder, r"-(\d\d)\z", " $1:00:00"), "timestamp_ntz")
