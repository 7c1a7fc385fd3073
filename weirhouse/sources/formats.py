"""Reusable file format definitions that keep read and write options consistent."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructField, StructType

from weirhouse.filesystem import FileSystem
from weirhouse.functions.columns import Schema, as_struct_type
from weirhouse.plans.literals import create_literal_table
from weirhouse.sources.tables import get_file_stream_options

CORRUPT_RECORD_COLUMN = "_unreadable"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its read and write options."""

    source: str
    read_options: Mapping[str, Any] = field(default_factory=dict)
    write_options: Mapping[str, Any] = field(default_factory=dict)

    def with_options(self, **options: Any) -> "FileFormat":
        """Return a copy with extra options, such as ``sep``, applied to both reads and writes."""
        return FileFormat(
            self.source,
            {**self.read_options, **options},
            {**self.write_options, **options},
        )

    def read(
        self,
        spark: SparkSession,
        path: str | list[str],
        schema: Schema | None,
        *,
        strict: bool = False,
        **options: Any,
    ) -> DataFrame:
        """Read files, directories or globs. With ``strict``, fail on the first malformed record.

        Pass ``schema=None`` to infer the schema, which requires an extra scan for CSV and JSON.
        """
        if not path and schema is not None:
            return create_literal_table(spark, [], schema)
        mode = "FAILFAST" if strict else "PERMISSIVE"
        options = {
            **self.read_options,
            "mode": mode,
            "inferSchema": schema is None,
            **options,
        }
        return spark.read.load(path, self.source, schema, **options)

    def read_stream(
        self, spark: SparkSession, folder: str, schema: Schema, **options: Any
    ) -> DataFrame:
        """Read a directory as a stream, processing each existing or new file once."""
        options = {**get_file_stream_options(spark), **self.read_options, **options}
        return spark.readStream.load(folder, self.source, schema, **options)

    def write(
        self,
        rows: DataFrame,
        folder: str,
        *,
        mode: str = "overwrite",
        partition_by: Sequence[str] = (),
        **options: Any,
    ) -> None:
        """Write the rows using the given Spark save mode. ``overwrite`` only replaces previous Spark output."""
        options = {**self.write_options, "partitionOverwriteMode": "static", **options}
        if mode == "overwrite" and options["partitionOverwriteMode"] == "static":
            _require_safe_overwrite(rows.sparkSession, folder)
        rows.write.save(
            folder, self.source, mode, list(partition_by) or None, **options
        )

    def replace_folders(
        self, rows: DataFrame, folder: str, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self.write(
            rows, folder, partition_by=partition_by, partitionOverwriteMode="dynamic"
        )

    def store(
        self, rows: DataFrame, folder: str, *, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the directory with the rows and return a DataFrame that reads them back."""
        self.write(rows, folder, partition_by=partition_by)
        return self.read(rows.sparkSession, folder, rows.schema, strict=True).select(
            *rows.columns
        )


# Spark's text formats truncate timestamps to milliseconds by default.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
# Multiline CSV files are not splittable, so cap each file at a size that a single task can read.
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    **_TIMESTAMP_FORMAT_OPTIONS,
    "maxRecordsPerFile": 500_000,
}

PARQUET = FileFormat("parquet")
ORC = FileFormat("orc")
# The class name works without the separate Avro package, which only registers the short name.
AVRO = FileFormat("org.apache.spark.sql.avro.AvroFileFormat")
TEXT = FileFormat("text")
JSON_LINES = FileFormat(
    "json",
    {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN},
    _TIMESTAMP_FORMAT_OPTIONS,
)
JSON_DOCUMENTS = JSON_LINES.with_options(multiLine=True)

# Null is written as an empty field and an empty string as "". The reader can only distinguish them if nullValue
# matches neither, so it is set to a sentinel of two Unicode noncharacters.
CSV = FileFormat(
    "csv", {**_CSV_READ_OPTIONS, "nullValue": "\ufdd0\ufdd1"}, _CSV_WRITE_OPTIONS
)

# For exports that quote every field. Nulls and empty strings are indistinguishable and both read back as null.
QUOTED_CSV = FileFormat(
    "csv", _CSV_READ_OPTIONS, {**_CSV_WRITE_OPTIONS, "quoteAll": True}
)

FORMATS = {"csv": CSV, "json": JSON_LINES, "orc": ORC, "parquet": PARQUET, "avro": AVRO}


def with_corrupt_record_column(schema: Schema) -> StructType:
    """Append ``CORRUPT_RECORD_COLUMN``, where the CSV and JSON readers store the raw text of malformed records."""
    return StructType(
        [
            *as_struct_type(schema).fields,
            StructField(CORRUPT_RECORD_COLUMN, StringType()),
        ]
    )


def read_csv_fields(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str],
    file_format: FileFormat,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read CSV fields by position as string columns, leaving validation and casting to the caller.

    ``CORRUPT_RECORD_COLUMN`` is set for records with the wrong field count, but only if the query uses every field:
    Spark skips that check when columns are pruned. The ``_metadata`` column is preserved.
    """
    schema = with_corrupt_record_column(
        StructType([StructField(name, StringType()) for name in column_names])
    )
    fields = [
        when(~col(name).isin(*null_tokens), col(name)).alias(name)
        for name in column_names
    ]
    return file_format.read(spark, path, schema).select(
        *fields, CORRUPT_RECORD_COLUMN, "_metadata"
    )


def export_quoted_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Write fully quoted CSV with a header and read it back, replacing null strings with empty strings."""
    return QUOTED_CSV.store(rows, folder).fillna("")


def _require_safe_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise if the path holds anything but Spark output, so that overwriting a mistyped path cannot delete data."""
    fs = FileSystem(spark, folder)
    if not fs.exists(folder) or fs.exists(f"{folder}/_SUCCESS"):
        return
    names = fs.glob(folder, "*")
    if not fs.is_folder(folder) or not all(
        name.startswith(("part-", "_temporary")) or "=" in name for name in names
    ):
        raise FileExistsError(
            f"{folder} holds something other than an earlier output and will not be replaced."
        )
