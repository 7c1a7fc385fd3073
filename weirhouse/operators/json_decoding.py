"""Strict JSON decoding: a field that is missing or does not match its declared type becomes null.

``from_json`` coerces numbers to strings, returns partial results for truncated documents and ignores trailing
text, which hides the schema drift that consumers need to detect. This module parses each text once into a variant
and validates every value against its declared type. Dates and timestamps are expected as JSON strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    lower,
    regexp_substr,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    transform_values,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    VariantType,
)

from weirhouse.functions.columns import (
    Schema,
    as_struct_type,
    quote_identifier,
    sql_literal,
)
from weirhouse.functions.parsing import parse_as

# The parser stops after one value, so the input is wrapped as ``[text, marker]``: the marker is the second
# element only if the text is exactly one JSON value.
_END_MARKER = "end of the JSON text"

# Matches a string (including the trailing colon if it is a key), a brace, or the text between them.
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[^"{}]++|.'

# Whether Spark accepts duplicate object keys depends on a session setting, so rejected text goes through a fallback:
# if it parses once all keys are made unique, it is parsed again keeping only the last occurrence of each key.
# Duplicates are found by scanning the tokens in reverse with a stack of the keys seen per open object, innermost first.
_PARSE_DUPLICATE_KEYS_SQL = """
transform(array(regexp_extract_all({text}, {token}, 0)), tokens -> CASE
    WHEN try_parse_json(array_join(
        transform(tokens, (token, i) -> if(token LIKE '"%:', concat('"', i, ' ', substr(token, 2)), token)), ''
    )) IS NOT NULL
    THEN aggregate(
        sequence(size(tokens) - 1, 0),
        CAST((array(), array()) AS struct<open: array<struct<keys: array<string>, next: int>>, cut: array<int>>),
        (scan, i) -> CASE
            WHEN tokens[i] = '}}' THEN (array((array('') AS keys, i AS next)) || scan.open AS open, scan.cut AS cut)
            WHEN tokens[i] = '{{' THEN ({outer} AS open, scan.cut AS cut)
            WHEN tokens[i] LIKE '"%:' THEN (
                array((array_append(scan.open[0].keys, {key}) AS keys, i AS next)) || {outer} AS open,
                if(array_contains(scan.open[0].keys, {key}), scan.cut || sequence(i, scan.open[0].next - 1), scan.cut)
                    AS cut
            )
            ELSE scan
        END,
        scan -> try_parse_json(array_join(
            transform(array_except(sequence(0, size(tokens) - 1), scan.cut), kept -> tokens[kept]), ''
        ))
    )
END)[0]
"""

_TEXT_TYPES = (StringType, DateType, TimestampNTZType)


def decode_object(df: DataFrame, column: str, schema: Schema) -> DataFrame:
    """Add the declared fields of the JSON object in ``column``, plus an ``is_object`` flag for whether it holds one."""
    schema = as_struct_type(schema)
    document = col("_document")
    fields = {
        field.name: _cast_to_declared_type(document[field.name], field.dataType)
        for field in schema
    }
    return (
        _parse_json_column(df, column, schema, "_document")
        .withColumns({"is_object": document.isNotNull(), **fields})
        .drop("_document")
    )


def decode_array(
    df: DataFrame, column: str, element_schema: Schema, output_col: str
) -> DataFrame:
    """Decode the JSON array of objects in ``column`` into ``output_col``, which is null for non-array input."""
    array_type = ArrayType(as_struct_type(element_schema))
    return _parse_json_column(df, column, array_type, output_col).withColumn(
        output_col, _cast_to_declared_type(col(output_col), array_type)
    )


def decode_keyed_rows(
    df: DataFrame, column: str, row_schema: Schema, key_col: str
) -> DataFrame:
    """Explode a JSON object of keyed records into one row per entry, with ``key_col`` and the record's fields."""
    map_type = MapType(StringType(), as_struct_type(row_schema))
    entries = explode(_cast_to_declared_type(col("_document"), map_type)).alias(
        key_col, "_record"
    )
    return (
        _parse_json_column(df, column, map_type, "_document")
        .select(*df.columns, entries)
        .select(*df.columns, key_col, "_record.*")
    )


def decode_variant(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Decode the JSON in ``column`` into the variant column ``output_col``, which is null for invalid JSON."""
    return _parse_json_column(df, column, VariantType(), output_col)


def get_variant_value(document: Column, path: str, data_type: str) -> Column:
    """Return the value at a path such as ``$.job.title``, or null if it is not of the given type."""
    declared_type = DataType.fromDDL(data_type)
    return _cast_to_declared_type(
        try_variant_get(document, path, _get_extraction_type(declared_type)),
        declared_type,
    )


def is_json_object(document: Column) -> Column:
    """Return whether a variant holds an object."""
    return try_variant_get(document, "$", "struct<>").isNotNull()


def get_json_type(value: Column) -> Column:
    """Return a variant's JSON type: ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``."""
    type_name = lower(regexp_substr(schema_of_variant(value), lit("[A-Z]+")))
    return (
        when(type_name.isin("bigint", "decimal", "double"), "number")
        .when(type_name == "void", "null")
        .otherwise(type_name)
    )


def decode_variant_sql(column: str) -> str:
    """Return a SQL expression equivalent to ``decode_variant``, for use in a view."""
    value_sql = f"if(try_variant_get(enclosed, '$[1]', 'string') = '{_END_MARKER}', variant_get(enclosed, '$[0]'), NULL)"
    return f"transform(array({_parse_wrapped_json_sql(column)}), enclosed -> {value_sql})[0]"


def _parse_wrapped_json_sql(column: str) -> str:
    wrapped_sql = f"""concat('[', {quote_identifier(column)}, ',"{_END_MARKER}"]')"""
    fallback_sql = _PARSE_DUPLICATE_KEYS_SQL.format(
        text=wrapped_sql,
        token=sql_literal(_TOKEN_PATTERN),
        key="to_json(parse_json(left(tokens[i], length(tokens[i]) - 1)))",
        outer="slice(scan.open, 2, size(scan.open))",
    )
    return f"coalesce(try_parse_json({wrapped_sql}), {fallback_sql})"


def _parse_json_column(
    df: DataFrame, column: str, declared_type: DataType, output_col: str
) -> DataFrame:
    wrapped = expr(_parse_wrapped_json_sql(column))
    is_single_value = try_variant_get(output_col, "$[1]", "string") == _END_MARKER
    value = when(
        is_single_value,
        try_variant_get(output_col, "$[0]", _get_extraction_type(declared_type)),
    )
    # The explode blocks predicate pushdown, which would otherwise re-parse the text for every field reference.
    return df.withColumn(output_col, wrapped).withColumn(
        output_col, explode(array(value))
    )


def _get_extraction_type(declared_type: DataType) -> str:
    """Return the type to extract from a variant so that the value's JSON type can still be validated."""
    if isinstance(declared_type, StructType):
        fields = ", ".join(
            f"{quote_identifier(field.name)}: {_get_extraction_type(field.dataType)}"
            for field in declared_type
        )
        return f"struct<{fields}>"
    if isinstance(declared_type, ArrayType):
        return f"array<{_get_extraction_type(declared_type.elementType)}>"
    if isinstance(declared_type, MapType):
        return f"map<string, {_get_extraction_type(declared_type.valueType)}>"
    # Any variant can be cast to string, but only a string can be cast to binary.
    return "binary" if isinstance(declared_type, _TEXT_TYPES) else "variant"


def _cast_to_declared_type(value: Column, declared_type: DataType) -> Column:
    """Cast a value from its extraction type to the declared type, returning null on a type mismatch."""
    if isinstance(declared_type, StructType):
        return struct(
            *(
                _cast_to_declared_type(value[field.name], field.dataType).alias(
                    field.name
                )
                for field in declared_type
            )
        )
    if isinstance(declared_type, ArrayType):
        return transform(
            value,
            lambda element: _cast_to_declared_type(element, declared_type.elementType),
        )
    if isinstance(declared_type, MapType):
        return transform_values(
            value,
            lambda _, map_value: _cast_to_declared_type(
                map_value, declared_type.valueType
            ),
        )
    if isinstance(declared_type, _TEXT_TYPES):
        return parse_as(value.cast("string"), declared_type.simpleString())
    if isinstance(declared_type, VariantType):
        return value
    actual_type = substring_index(schema_of_variant(value), "(", 1)
    return when(
        actual_type.isin(_get_accepted_json_types(declared_type)),
        value.try_cast(declared_type),
    )


def _get_accepted_json_types(declared_type: DataType) -> list[str]:
    if isinstance(declared_type, IntegralType):
        return ["BIGINT"]
    if isinstance(declared_type, FractionalType):
        return ["BIGINT", "DECIMAL", "DOUBLE"]
    if isinstance(declared_type, BooleanType):
        return ["BOOLEAN"]
    raise ValueError(f"JSON has no values of type {declared_type.simpleString()}.")
