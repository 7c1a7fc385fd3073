"""DuckDB expressions shared by several ``expected_sql`` modules."""

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TYPE_PATTERNS = {
    "INTEGER": r"[+-]?\d+",
    "BIGINT": r"[+-]?\d+",
    "DOUBLE": _NUMBER_PATTERN,
    "DECIMAL(10,2)": _NUMBER_PATTERN,
    "BOOLEAN": "(?i)true|false",
    "DATE": r"\d{4}-\d\d-\d\d",
    "TIMESTAMP": r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z?",
}
_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "INTEGER": "'BIGINT', 'UBIGINT'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def try_parse(text: str, sql_type: str) -> str:
    """Return SQL that parses a string as ``sql_type``, yielding null if it is invalid."""
    is_parsable = f"regexp_full_match(trim({text}, ' '), '{_TYPE_PATTERNS[sql_type]}')"
    return f"CASE WHEN {is_parsable} THEN TRY_CAST(trim({text}) AS {sql_type}) END"


def try_parse_json(text: str) -> str:
    """Return SQL that parses a string as JSON, yielding null if it is invalid."""
    return f"TRY_CAST({text} AS JSON)"


def json_field(document: str, path: str, sql_type: str = "VARCHAR") -> str:
    """Return SQL that extracts the value at a dotted JSON path, yielding null on a type mismatch."""
    value = f"TRY_CAST(json_extract_string({document}, '$.{path}') AS {sql_type})"
    return f"CASE WHEN json_type({document}, '$.{path}') IN ({_JSON_TYPES[sql_type]}) THEN {value} END"


def explode_json_array(
    document: str, path: str, element_alias: str, position_alias: str
) -> str:
    """Return two select expressions that explode a JSON array into its elements and their zero-based positions."""
    elements = f"json_extract({document}, '{path}[*]')"
    return f"unnest({elements}) AS {element_alias}, (generate_subscripts({elements}, 1) - 1)::INTEGER AS {position_alias}"


def topic_documents(topic: str) -> str:
    """Return a subquery of a topic's messages, with each value parsed into the JSON column ``doc``."""
    return f"(SELECT *, {try_parse_json('msg_value')} AS doc FROM topic_messages WHERE topic = '{topic}')"


def parse_day_first_date(text: str) -> str:
    """Return SQL that parses a leading dd/MM/yyyy date, yielding null if there is none."""
    return (
        rf"try_strptime(regexp_extract({text}, '^\d\d/\d\d/\d{{4}}'), '%d/%m/%Y')::DATE"
    )


def title_case(text: str) -> str:
    """Return SQL that lowercases a string and capitalises the first letter of each word."""
    return f"array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(lower({text}), ' ')], ' ')"


def round_half_up(number: str, decimal_type: str) -> str:
    """Return SQL that rounds a double using its decimal representation rather than its binary value."""
    return f"TRY_CAST(({number})::VARCHAR AS {decimal_type})"
