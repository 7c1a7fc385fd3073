"""Streaming ingestion of playlist files from an inbox directory, with archiving of processed files."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    lit,
    max_by,
    split,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from weirhouse.filesystem import FileSystem
from weirhouse.jobs.playlists.normalise import (
    PLAYLIST_SUFFIX,
    TABLES,
    decode_playlists,
    write_table,
)
from weirhouse.operators.combine import union_by_name
from weirhouse.plans.concurrency import map_concurrently
from weirhouse.plans.workspace import materialise
from weirhouse.sources.files import (
    is_hidden,
    list_files,
    move_files,
    relative_path,
    union_hidden_files,
)
from weirhouse.sources.formats import TEXT
from weirhouse.streaming.sinks import start_foreach_batch
from weirhouse.warehouse.edits import find_new_rows
from weirhouse.warehouse.stored import StoredTable


def start_ingest(
    spark: SparkSession,
    inbox: str,
    output: str,
    archive: str,
    run_date: dt.date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that writes albums, artists and songs from each new playlist file, then archives the file.

    Files are moved to ``archived/`` under ``archive``, or to ``rejected/`` if they do not contain a JSON object. Files
    that do not match ``*.json``, or whose name has already been processed, stay in the inbox.

    Each micro-batch writes its tables, records its files in the processed-files table, and only then moves them.
    Replaying a recorded batch only completes the moves, because some of its files may have left the inbox already.
    """
    processed_files = _get_processed_files_table(spark, output)
    options = {
        "wholetext": True,
        "recursiveFileLookup": True,
        "pathGlobFilter": f"*{PLAYLIST_SUFFIX}",
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not processed_files.has_batch(batch_id):
            files = _add_skipped_files(batch_df.dropna(), inbox, processed_files)
            playlists = materialise(decode_playlists(files), "playlists")
            if playlists.isEmpty():
                return
            batch_date = _resolve_run_date(spark, output, batch_id, run_date)
            map_concurrently(
                spark,
                lambda table: write_table(
                    playlists, table, output, batch_date, batch_id
                ),
                TABLES,
            )
            processed_files.append(
                _build_processed_file_rows(playlists, batch_id), batch_id
            )
        to_move = processed_files.read().filter(col("run_no") == batch_id)
        move_files(
            to_move.withColumn("target_path", concat_ws("/", "outcome", "file_path")),
            inbox,
            archive,
        )

    raw_stream = TEXT.read_stream(spark, inbox, "value string", **options)
    files = raw_stream.select(
        relative_path(spark, inbox).alias("file_path"), col("value").alias("file_text")
    )
    # Hidden files do not trigger a micro-batch, so an all-null heartbeat row forces one on every trigger.
    heartbeat = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
        .select()
    )
    return start_foreach_batch(
        union_by_name([files, heartbeat]), output, process_batch, every=every
    )


def get_file_statuses(
    spark: SparkSession, inbox: str, output: str, archive: str
) -> DataFrame:
    """Return each file's status: ``archived`` (with its ``item_count``), ``rejected``, ``waiting`` or ``ignored``."""
    status = when(col("file_path").endswith(PLAYLIST_SUFFIX), "waiting").otherwise(
        "ignored"
    )
    inbox_files = list_files(spark, inbox).select("file_path", status.alias("outcome"))
    path_parts = split("file_path", "/", 2)
    moved_files = list_files(spark, archive).select(
        path_parts[1].alias("file_path"), path_parts[0].alias("outcome")
    )
    processed_files = _get_processed_files_table(spark, output)
    if not processed_files.exists():
        return inbox_files.withColumn("item_count", lit(None).cast("bigint"))
    counts = (
        processed_files.read()
        .groupBy("file_path")
        .agg(max_by("item_count", "run_no").alias("item_count"))
    )
    return union_by_name([inbox_files, moved_files.join(counts, "file_path", "left")])


def _add_skipped_files(
    batch_df: DataFrame, inbox: str, processed_files: StoredTable
) -> DataFrame:
    """Add unprocessed empty and hidden files, for which the file stream source emits no rows."""
    spark = batch_df.sparkSession

    def read_files(folder: str, file_path: Column) -> DataFrame:
        files = TEXT.read(
            spark, folder, "value string", wholetext=True, recursiveFileLookup=True
        )
        return files.select(file_path, "value").toDF(*batch_df.columns)

    is_empty = col("file_size") == 0
    skipped = list_files(spark, inbox).filter(
        col("file_path").endswith(PLAYLIST_SUFFIX) & (is_empty | is_hidden())
    )
    pending = materialise(
        find_new_rows(processed_files, skipped, ["file_path"]), "overlooked"
    )
    empty_files = pending.filter(is_empty).select("file_path", lit(""))
    return union_hidden_files(
        batch_df.union(empty_files), pending.filter(~is_empty), inbox, read_files
    )


def _get_processed_files_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/processed_files")


def _build_processed_file_rows(playlists: DataFrame, batch_id: int) -> DataFrame:
    is_valid = col("is_object")
    return playlists.select(
        "file_path",
        when(is_valid, "archived").otherwise("rejected").alias("outcome"),
        when(is_valid, zeroifnull(array_size("items")))
        .cast("bigint")
        .alias("item_count"),
        lit(batch_id).cast("bigint").alias("run_no"),
    )


def _resolve_run_date(
    spark: SparkSession, output: str, batch_id: int, run_date: dt.date | None
) -> dt.date:
    """Return the batch's run date, reusing that of its first attempt so a replay on a later day overwrites it."""
    if existing_partitions := FileSystem(spark, output).glob(
        output, f"*/run_date=*/run_no={batch_id}"
    ):
        return dt.date.fromisoformat(
            existing_partitions[0].split("/")[1].removeprefix("run_date=")
        )
    return run_date or dt.datetime.now(dt.timezone.utc).date()
