"""COPY INTO: load staged CSV files into a typed table, ingesting each file exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    to_json,
    unix_seconds,
    when,
)

from weirhouse.functions.columns import Schema, as_struct_type
from weirhouse.functions.parsing import parse_as
from weirhouse.operators.merge import find_missing_rows
from weirhouse.plans.concurrency import run_concurrently
from weirhouse.plans.workspace import materialise, temporary_steps
from weirhouse.sources.files import (
    is_data_file,
    list_files,
    relative_path,
    union_hidden_files,
)
from weirhouse.sources.formats import (
    CSV,
    CORRUPT_RECORD_COLUMN,
    FileFormat,
    read_csv_fields,
)
from weirhouse.warehouse.stored import StoredTable


@dataclass(frozen=True)
class StagedFormat:
    """Read settings for staged files: the schema (matched by position), file format and tokens treated as null."""

    schema: Schema
    file_format: FileFormat = CSV
    null_tokens: Sequence[str] = ("", "NULL", "null")


class CopyTarget:
    """A COPY INTO target made up of the ``rows``, ``rejects`` and ``loaded_files`` tables in one directory.

    Each load first registers its files in ``loaded_files`` under a new load number, then appends the data using that
    number as the batch ID. An interrupted load is therefore resumed with the same files before the next one starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        staged_format: StagedFormat,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self.rows = StoredTable(spark, f"{folder}/rows")
        self.rejects = StoredTable(spark, f"{folder}/rejects")
        self.loaded_files = StoredTable(spark, f"{folder}/loaded_files")
        self._spark = spark
        self._format = staged_format
        self._transform = transform

    @temporary_steps()
    def copy_from(
        self,
        stage: str,
        *,
        files: Sequence[str] | None = None,
        pattern: str | None = None,
    ) -> int:
        """Load new files under ``stage`` and return the number of rows inserted.

        ``files`` limits the load to the given paths, relative to the stage. ``pattern`` filters relative paths by an
        unanchored regular expression.
        """
        last_load = self.loaded_files.last_batch or 0
        is_incomplete = last_load and not (
            self.rows.has_batch(last_load) and self.rejects.has_batch(last_load)
        )
        num_inserted = self._load(stage, last_load) if is_incomplete else 0
        new_files_df = materialise(self._new_files(stage, files, pattern), "new-files")
        if last_load and new_files_df.isEmpty():
            return num_inserted
        self.loaded_files.append(
            new_files_df.withColumn("load_no", lit(last_load + 1)), last_load + 1
        )
        return num_inserted + self._load(stage, last_load + 1)

    def _new_files(
        self, stage: str, files: Sequence[str] | None, pattern: str | None
    ) -> DataFrame:
        df = list_files(self._spark, stage).filter(is_data_file())
        if files is not None:
            df = df.filter(col("file_path").isin(list(files)))
        if pattern is not None:
            df = df.filter(col("file_path").rlike(pattern))
        return (
            find_missing_rows(self.loaded_files.read(), df, ["file_path"])
            if self.loaded_files.exists()
            else df
        )

    def _load(self, stage: str, load_no: int) -> int:
        files_df = self.loaded_files.read().filter(col("load_no") == load_no)
        records_df = materialise(
            self._checked_records(stage, files_df), "staged-records"
        )
        valid_df = records_df.filter(col("reason").isNull()).drop("reason", "record")
        rejected_df = records_df.filter(col("reason").isNotNull()).select(
            "file_path", "reason", "record"
        )
        num_inserted, _ = run_concurrently(
            self._spark,
            lambda: self.rows.append(self._transform(valid_df), load_no),
            lambda: self.rejects.append(rejected_df, load_no),
        )
        return num_inserted

    def _checked_records(self, stage: str, files_df: DataFrame) -> DataFrame:
        schema = as_struct_type(self._format.schema)
        file_format = self._format.file_format.with_options(recursiveFileLookup=True)
        parsed_columns = {
            field.name: parse_as(field.name, field.dataType.simpleString())
            for field in schema
        }
        reason = when(
            col(CORRUPT_RECORD_COLUMN).isNotNull(), f"not {len(parsed_columns)} fields"
        )
        for name, value in parsed_columns.items():
            reason = reason.when(
                col(name).isNotNull() & value.isNull(), f"unreadable {name}"
            )
        raw_record = coalesce(CORRUPT_RECORD_COLUMN, to_json(struct(*schema.names)))

        def scan_files(
            folder: str, file_path: Column, min_mtime: int | None = 0
        ) -> DataFrame:
            raw_df = read_csv_fields(
                self._spark, folder, schema.names, file_format, self._format.null_tokens
            )
            # This filter is pushed down to the file listing, so files older than the oldest new file are never opened.
            return raw_df.filter(
                unix_seconds("_metadata.file_modification_time") >= min_mtime
            ).select(
                file_path.alias("file_path"),
                *(value.alias(name) for name, value in parsed_columns.items()),
                reason.alias("reason"),
                when(reason.isNotNull(), raw_record).alias("record"),
            )

        df = scan_files(
            stage,
            relative_path(self._spark, stage),
            files_df.agg(F.min("modified_second")).first()[0],
        )
        return union_hidden_files(
            df.join(files_df, "file_path", "left_semi"), files_df, stage, scan_files
        )
