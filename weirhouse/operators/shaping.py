"""Conform DataFrames to a target schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from weirhouse.functions.columns import (
    Schema,
    as_expression,
    as_struct_type,
    quote_identifier,
)


def conform_to_schema(
    df: DataFrame, schema: Schema, defaults: Mapping[str, Column | str] | None = None
) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``, as an INSERT would store them.

    A missing column is filled with its default expression, such as ``current_date()``, or else null; nulls in existing
    columns are preserved. Extra columns are dropped, and a value that cannot be cast fails the query.
    """
    schema, defaults = as_struct_type(schema), defaults or {}
    missing_fields = [field for field in schema if field.name not in df.columns]
    if missing_required := [
        field.name
        for field in missing_fields
        if not field.nullable and field.name not in defaults
    ]:
        raise ValueError(
            f"The required columns {', '.join(missing_required)} have neither values nor defaults."
        )
    filled_df = df.withColumns(
        {
            field.name: as_expression(defaults.get(field.name, "NULL"))
            for field in missing_fields
        }
    )
    return filled_df.select(
        *(col(quote_identifier(field.name)).cast(field.dataType) for field in schema)
    )
