"""Text expressions that have no single built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    octet_length,
    regexp_replace,
    split,
    substring_index,
    try_validate_utf8,
    unbase64,
    when,
)

from weirhouse.functions.columns import ColumnOrName, as_column


def words(text: ColumnOrName) -> Column:
    """Split text on spaces and drop empty tokens. Tabs, line breaks and punctuation are not delimiters."""
    return array_remove(split(text, " "), "")


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(text, "[^0-9]+", "")


def url_last_segment(url: ColumnOrName) -> Column:
    """Return the last path segment of a URL, excluding the query string."""
    return substring_index(substring_index(url, "?", 1), "/", -1)


def decode_base64(encoded: ColumnOrName) -> Column:
    """Decode standard padded base64 to a UTF-8 string, returning null for invalid base64 or UTF-8."""
    encoded = as_column(encoded)
    is_valid_base64 = encoded.rlike(r"\A[A-Za-z0-9+/]*={0,2}\z") & (
        octet_length(encoded) % 4 == 0
    )
    return when(is_valid_base64, try_validate_utf8(unbase64(encoded).cast("string")))
