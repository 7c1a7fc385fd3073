"""Strict parsing of strings into typed values. By default, invalid input becomes null instead of failing the job.

Spark's built-in casts are too permissive for dirty data. They accept ``'1d'`` and ``'NaN'`` as numbers, ``'y'`` as a
boolean and ``'2024'`` as a timestamp, so every cast here is guarded by a regex. Surrounding spaces are ignored.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    raise_error,
    regexp_substr,
    try_to_date,
    when,
)

from weirhouse.functions.columns import ColumnOrName, as_column

_INTEGER_PATTERN = r"[+-]?\d+"
_NUMBER_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"

# Regex that a string must match before it is cast to each type.
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _NUMBER_PATTERN,
    "decimal": _NUMBER_PATTERN,
    "boolean": r"(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?",
}


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Read text as ``data_type``, such as ``'int'`` or ``'decimal(10,2)'``. Decimals are rounded half up."""
    if data_type == "string":
        return as_column(text)
    base_type = data_type.partition("(")[0]
    if base_type not in _PATTERNS_BY_TYPE:
        raise ValueError(
            f"Cannot parse text as {data_type}; choose from string, {', '.join(_PATTERNS_BY_TYPE)}."
        )
    parsed = _cast_if_matching(text, _PATTERNS_BY_TYPE[base_type], data_type)
    return when(F.abs(parsed) < math.inf, parsed) if base_type == "double" else parsed


def parse_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Replace the given string columns with their parsed values in a single projection."""
    return df.withColumns(
        {name: parse_as(name, data_type) for name, data_type in column_types.items()}
    )


def parse_partial_date(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM`` or ``yyyy``. A missing month or day defaults to 1."""
    return _cast_if_matching(text, r"(?!0000)\d{4}(-\d{2}){0,2}", "date")


def parse_day_first_date(text: ColumnOrName, *, strict: bool = False) -> Column:
    """Parse a ``dd/MM/yyyy`` date from the start of a string.

    A string that does not start with a valid date yields null, or fails the query if ``strict`` is set. Null input
    never raises an error.
    """
    text = as_column(text)
    date_prefix = regexp_substr(text, lit(r"\A\d{2}/\d{2}/(?!0000)\d{4}"))
    parsed = try_to_date(date_prefix, "dd/MM/yyyy")
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("Not a dd/MM/yyyy date: "), text))
    return when(text.isNotNull() & parsed.isNull(), parse_error).otherwise(parsed)


def _cast_if_matching(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A *{pattern} *\z"), text.try_cast(data_type))
