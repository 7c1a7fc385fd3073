"""Per-format readers that build SQL for querying files in place as typed records through external tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, posexplode, size, sort_array
from pyspark.sql.types import StructType

from weirhouse.functions.columns import Schema, quote_identifier, sql_literal
from weirhouse.operators.json_decoding import decode_variant_sql
from weirhouse.sources import inference
from weirhouse.sources.catalog import create_or_replace_external_table
from weirhouse.sources.files import read_first_lines, relative_path_sql
from weirhouse.sources.formats import (
    FORMATS,
    PARQUET,
    QUOTED_CSV,
    TEXT,
    CORRUPT_RECORD_COLUMN,
    FileFormat,
    with_corrupt_record_column,
)

# The parser allocates a new buffer for every file, and the default size is a million characters.
_DELIMITED_FORMAT = QUOTED_CSV.with_options(inputBufferSize=128 * 1024)


class ReadPlan(NamedTuple):
    """A query for ``file_path`` and ``record`` (null if corrupt), SQL expressions by column name, and record counts."""

    label: str
    records: str
    columns: Mapping[str, str]
    counts: inference.RecordCounts


@dataclass(frozen=True)
class FileSet:
    """The ``files`` under ``folder`` that share an ``extension`` and whose paths match ``path_pattern``.

    ``copies`` is the directory holding copies of any hidden files. Helper tables use ``table`` as their name prefix
    and store any data of their own in ``own_folder``. ``tasks`` is the maximum number of tasks per scan.
    """

    files: DataFrame
    folder: str
    copies: str | None
    extension: str
    path_pattern: str
    table: str
    own_folder: str
    tasks: int

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the file listing."""
        return self.files.sparkSession

    def restricted(self, file_format: FileFormat) -> FileFormat:
        """Return the format configured for recursive file lookup, filtered to this extension."""
        glob_pattern = f"*.{{{self.extension},{self.extension}.gz}}"
        return file_format.with_options(
            recursiveFileLookup=True, pathGlobFilter=glob_pattern
        )

    def declare(
        self, suffix: str, file_format: FileFormat, schema: Schema, select_sql: str
    ) -> str:
        """Create external helper tables over the files and return a query for ``file_path`` and ``select_sql``."""
        queries = []
        for folder in filter(None, [self.folder, self.copies]):
            table = f"{self.table}__{suffix}{'_hidden' * (folder == self.copies)}"
            create_or_replace_external_table(
                self.spark, table, folder, self.restricted(file_format), schema
            )
            path_sql = relative_path_sql(
                self.spark, folder, of_copies=folder == self.copies
            )
            path_filter = f"{path_sql} RLIKE {sql_literal(self.path_pattern)}"
            select_clause = f"SELECT /*+ COALESCE({self.tasks}) */ {path_sql} AS file_path, {select_sql}"
            queries.append(f"{select_clause} FROM {table} WHERE {path_filter}")
        return " UNION ALL ".join(queries)


def _read_self_describing_files(files: FileSet) -> ReadPlan:
    file_format = FORMATS[files.extension]
    folders = list(filter(None, [files.folder, files.copies]))
    schema = (
        files.restricted(file_format)
        .read(files.spark, folders, None, mergeSchema=True)
        .schema
    )
    records_query = files.declare("files", file_format, schema, "struct(*) AS record")
    columns = {name: f"record.{quote_identifier(name)}" for name in schema.names}
    return ReadPlan(
        files.extension,
        records_query,
        columns,
        inference.count_records(files.spark.sql(records_query)),
    )


def _read_json(files: FileSet) -> ReadPlan:
    """Read as JSON Lines if most lines are objects or arrays of objects, and otherwise as whole-file documents."""
    # Check for enclosing brackets first: parse failures are slow, and nearly every pretty-printed line would fail.
    trimmed = r"btrim(value, ' \t\r\n')"
    is_enclosed = f"left({trimmed}, 1) || right({trimmed}, 1) IN ('{{}}', '[]')"

    def build_records_query(file_format: FileFormat) -> str:
        return f"""
            SELECT file_path, if(try_variant_get(element, '$', 'struct<>') IS NULL, NULL, element) AS record
            FROM ({files.declare("text", file_format, "value string", "value")})
            LATERAL VIEW explode(array(if({is_enclosed}, {decode_variant_sql("value")}, NULL))) AS document
            LATERAL VIEW explode(coalesce(try_variant_get(document, '$', 'array<variant>'), array(document))) AS element
            WHERE trim(value) != ''
        """

    label = "json lines"
    records_query = build_records_query(TEXT)
    schema, counts = inference.infer_json_schema(files.spark.sql(records_query))
    if counts.readable <= counts.unreadable:
        label = "json documents"
        records_query = build_records_query(TEXT.with_options(wholetext=True))
        schema, counts = inference.infer_json_schema(files.spark.sql(records_query))
    typed_query = f"SELECT file_path, try_cast(record AS struct<{schema.toDDL()}>) AS record FROM ({records_query})"
    return ReadPlan(
        label,
        typed_query,
        {name: f"record.{quote_identifier(name)}" for name in schema.names},
        counts,
    )


def _read_delimited_with_headers(files: FileSet) -> ReadPlan:
    """Persist each file's header and map its fields to columns by name, ignoring case and order.

    The plan has one scan per delimiter, sized to that delimiter's widest header, regardless of schema drift.
    """
    lines_df = read_first_lines(files.files, files.folder).withColumn(
        "header", inference.parse_header(col("line"))
    )
    headers_path = f"{files.own_folder}/headers"
    headers_df = PARQUET.store(
        lines_df.select("file_path", "header.delimiter", "header.names"), headers_path
    )
    create_or_replace_external_table(
        files.spark, f"{files.table}__headers", headers_path, PARQUET, headers_df.schema
    )

    positions_df = headers_df.select(posexplode("names").alias("place", "name")).filter(
        col("name") != ""
    )
    column_names = [
        name
        for name, _ in positions_df.groupBy("name")
        .avg("place")
        .orderBy("avg(place)", "name")
        .collect()
    ]
    aligned_fields_sql = ", ".join(
        f"get(fields, int(array_position(names, {sql_literal(name)})) - 1)"
        for name in column_names
    )
    delimiter_widths = sorted(
        headers_df.groupBy("delimiter")
        .agg(sort_array(collect_set(size("names"))))
        .collect()
    )
    queries = [f"""
            SELECT file_path, if({_matches_header_width_sql(delimiter, widths)}, array({aligned_fields_sql}), NULL) AS record
            FROM ({_build_fields_query(files, f"shape_{index}", _DELIMITED_FORMAT.with_options(sep=delimiter), widths[-1])})
            JOIN {files.table}__headers USING (file_path)
            WHERE delimiter = {sql_literal(delimiter)}
        """ for index, (delimiter, widths) in enumerate(delimiter_widths)]
    return _build_typed_read_plan(
        files.spark, "csv", " UNION ALL ".join(queries), column_names
    )


def _read_delimited_without_headers(files: FileSet) -> ReadPlan:
    delimiter, width = inference.infer_delimiter(
        files.spark.sql(files.declare("text", TEXT, "value string", "value"))
    )
    file_format = _DELIMITED_FORMAT.with_options(
        sep=delimiter, header=False, multiLine=False, quote=""
    )
    fields_query = _build_fields_query(files, "text", file_format, width)
    records_query = f"SELECT file_path, if(misfit IS NULL, fields, NULL) AS record FROM ({fields_query})"
    return _build_typed_read_plan(
        files.spark,
        "delimited text",
        records_query,
        [f"_c{position}" for position in range(width)],
    )


def _build_fields_query(
    files: FileSet, suffix: str, file_format: FileFormat, width: int
) -> str:
    """Build a query for each record's first ``width`` ``fields``, with raw text in ``misfit`` if the count differs."""
    schema = _build_string_schema(width)
    # Spark only checks the field count when it reads every field, so use a generator to prevent column pruning.
    fields_sql = f"inline(array(struct(array({', '.join(schema.names[:width])}), {CORRUPT_RECORD_COLUMN}))) AS (fields, misfit)"
    return files.declare(suffix, file_format, schema, fields_sql)


def _matches_header_width_sql(delimiter: str, widths: Sequence[int]) -> str:
    """Build a SQL predicate for whether a record read at ``widths[-1]`` has as many fields as its header ``names``."""
    options = _DELIMITED_FORMAT.with_options(sep=delimiter).read_options
    options_sql = ", ".join(
        sql_literal(part) for option in options.items() for part in option
    )

    def has_width_sql(width: int) -> str:
        parsed = rf"from_csv(btrim(misfit, '\r\n'), {sql_literal(_build_string_schema(width).toDDL())}, map({options_sql}))"
        return (
            "misfit IS NULL"
            if width == widths[-1]
            else f"misfit IS NOT NULL AND {parsed}.{CORRUPT_RECORD_COLUMN} IS NULL"
        )

    return f"CASE size(names) {' '.join(f'WHEN {width} THEN {has_width_sql(width)}' for width in widths)} END"


def _build_string_schema(width: int) -> StructType:
    return with_corrupt_record_column(
        ", ".join(f"field_{position} string" for position in range(width))
    )


def _build_typed_read_plan(
    spark: SparkSession, label: str, records_query: str, column_names: Sequence[str]
) -> ReadPlan:
    types, counts = inference.infer_text_column_types(
        spark.sql(records_query), column_names
    )
    columns = {
        name: f"try_cast(record[{position}] AS {types[name]})"
        for position, name in enumerate(column_names)
    }
    return ReadPlan(label, records_query, columns, counts)


READERS: dict[str, Callable[[FileSet], ReadPlan]] = {
    **dict.fromkeys(["parquet", "orc", "avro"], _read_self_describing_files),
    **dict.fromkeys(["json", "jsonl"], _read_json),
    **dict.fromkeys(["csv", "tsv"], _read_delimited_with_headers),
    "txt": _read_delimited_without_headers,
}
