"""Parse CSV files with varying columns from raw text, resolving each record against its own file's header.

Spark's CSV reader maps all files to a single header by position. It also does not expose record numbers or
distinguish an empty field from a missing one.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,\r\n]*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_fields(record: Column, delimiter: str = ",") -> Column:
    """Split a record into an array of unquoted fields."""
    delimiter_pattern = re.escape(delimiter)
    fields = regexp_extract_all(
        concat(record, lit(delimiter)),
        lit(f"({_QUOTED_FIELD_PATTERN}|[^{delimiter_pattern}]*+){delimiter_pattern}"),
        1,
    )

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
            field
        )

    return transform(fields, unquote)


def parse_records_by_header(
    files_df: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    """Parse ``file_text`` into rows of ``file_path``, one-based ``record_no``, ``is_readable`` and the named fields.

    Fields are matched by exact header name and their text is left unchanged. A field is empty if the header lacks it,
    and null if the record has too few fields. Blank lines are skipped. A line with a quote that does not close at the
    end of a field is flagged as unreadable, and parsing resumes on the next line.
    """
    records = regexp_extract_all(
        "file_text", lit(rf"(?=[^\r\n])(?:{_RECORD_PATTERN}(?![^\r\n])|[^\r\n]++)"), 0
    )
    header_positions = transform(
        lit(list(field_names)), lambda name: array_position("header", name).cast("int")
    )
    records_df = (
        files_df.select("file_path", records.alias("records"))
        .withColumn("header", explode(array(split_fields(get("records", 0)))))
        .withColumn("places", header_positions)
        .select(
            "file_path", "places", posexplode("records").alias("record_no", "record")
        )
        .filter(col("record_no") > 0)
        .withColumn("fields", split_fields(col("record")))
    )

    def get_field(position: Column) -> Column:
        return when(position == 0, "").otherwise(get("fields", position - 1))

    return records_df.select(
        "file_path",
        col("record_no").cast("bigint"),
        col("record").rlike(rf"\A{_RECORD_PATTERN}\z").alias("is_readable"),
        *(
            get_field(col("places")[index]).alias(name)
            for index, name in enumerate(field_names)
        ),
    )
