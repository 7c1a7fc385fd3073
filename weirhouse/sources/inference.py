"""Delimiter and schema inference for text files, using aggregations over all records.

Spark's built-in inference for multiline records processes files one at a time, which is far too slow for a data lake.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    schema_of_variant_agg,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from weirhouse.functions.parsing import parse_as
from weirhouse.operators.csv_records import split_fields

_DELIMITERS = (",", "\t", "|", ";")

# Candidate types for a string column, narrowest first.
_CANDIDATE_TYPES = ("int", "bigint", "double", "boolean", "date", "timestamp_ntz")


class RecordCounts(NamedTuple):
    """Counts of valid and corrupt records."""

    readable: int
    unreadable: int


def count_records(records_df: DataFrame) -> RecordCounts:
    """Count valid and corrupt records. A null in the ``record`` column marks a corrupt record."""
    return RecordCounts(
        *records_df.agg(F.count("record"), F.count("*") - F.count("record")).first()
    )


def parse_header(line: Column) -> Column:
    """Return a struct of the ``delimiter`` that yields the most columns and their trimmed, lowercase ``names``."""

    def build_candidate(rank: int, delimiter: str) -> Column:
        names = transform(split_fields(line, delimiter), lambda name: lower(trim(name)))
        score = struct(size(names).alias("names"), lit(-rank).alias("rank"))
        return struct(
            score.alias("merit"),
            lit(delimiter).alias("delimiter"),
            names.alias("names"),
        )

    return greatest(
        *(
            build_candidate(*ranked_delimiter)
            for ranked_delimiter in enumerate(_DELIMITERS)
        )
    )


def infer_delimiter(lines_df: DataFrame) -> tuple[str, int]:
    """Return the most frequent (delimiter, field count) pair among the lines in the ``value`` column."""
    delimiters = (*_DELIMITERS, " ")
    field_counts = array(
        *(size(split("value", re.escape(delimiter))) for delimiter in delimiters)
    )
    splits_df = lines_df.select(
        posexplode(field_counts).alias("delimiter", "fields")
    ).filter(col("fields") > 1)
    best = (
        splits_df.groupBy("delimiter", "fields")
        .count()
        .orderBy(desc("count"), "delimiter", "fields")
        .first()
    )
    return (
        (delimiters[best["delimiter"]], best["fields"]) if best else (delimiters[0], 1)
    )


def infer_json_schema(records_df: DataFrame) -> tuple[StructType, RecordCounts]:
    """Infer the merged schema of the JSON objects in the variant column ``record`` and count them in one pass."""
    ddl, valid_count, total_count = records_df.agg(
        schema_of_variant_agg("record"), F.count("record"), F.count("*")
    ).first()
    schema = (
        _widen_type(DataType.fromDDL(ddl.replace("OBJECT<", "STRUCT<")))
        if valid_count
        else StructType()
    )
    return schema, RecordCounts(valid_count, total_count - valid_count)


def infer_text_column_types(
    records_df: DataFrame, column_names: Sequence[str]
) -> tuple[dict[str, str], RecordCounts]:
    """Infer the narrowest lossless type for each position in the string array column ``record``.

    Columns with leading zeros remain strings. Records are counted in the same pass.
    """
    text = col("text")
    record = col("record").cast("array<string>")
    cells_df = records_df.select(
        record.isNotNull().alias("is_readable"),
        posexplode_outer(record).alias("place", "text"),
    )
    value_counts_df = cells_df.groupBy(*cells_df.columns).count()
    type_checks = [
        parse_as(text, data_type).isNotNull() & ~text.rlike(r"\A0\d")
        for data_type in _CANDIDATE_TYPES
    ]
    column_checks = [bool_and(when(text.isNotNull(), check)) for check in type_checks]
    narrowest_type = coalesce(
        *(
            when(check, data_type)
            for data_type, check in zip(_CANDIDATE_TYPES, column_checks)
        )
    )
    column_stats = (
        value_counts_df.groupBy("is_readable", "place")
        .agg(narrowest_type, F.sum("count"))
        .collect()
    )
    types_by_position = {
        position: data_type for _, position, data_type, _ in column_stats
    }
    counts_by_validity = {
        is_readable: count for is_readable, _, _, count in column_stats
    }
    counts = RecordCounts(
        counts_by_validity.get(True, 0), counts_by_validity.get(False, 0)
    )
    return {
        name: types_by_position.get(position) or "string"
        for position, name in enumerate(column_names)
    }, counts


def _widen_type(data_type: DataType) -> DataType:
    """Widen a type to accommodate future files: decimals become doubles, and variant or null types become strings."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _widen_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_widen_type(data_type.elementType))
    if isinstance(data_type, DecimalType):
        return DoubleType()
    return StringType() if isinstance(data_type, (VariantType, NullType)) else data_type
