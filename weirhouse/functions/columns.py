"""Conversion helpers shared by the column functions and operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

ColumnOrName = Column | str
Schema = StructType | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def as_expression(value: Column | str) -> Column:
    """Parse a SQL expression into a Column. A Column is returned unchanged."""
    return expr(value) if isinstance(value, str) else value


def as_struct_type(schema: Schema) -> StructType:
    """Parse a DDL string into a StructType. A StructType is returned unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: object) -> str:
    """Format a value as a SQL string literal, escaping backslashes and single quotes."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
