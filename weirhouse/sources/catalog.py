"""Catalog tables over existing data lake files. Table names are SQL identifiers, quoted by the caller where needed."""

from pyspark.sql import SparkSession

from weirhouse.filesystem import FileSystem
from weirhouse.functions.columns import (
    Schema,
    as_struct_type,
    quote_identifier,
    sql_literal,
)
from weirhouse.sources.formats import FileFormat


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database that stores its managed tables at ``location``, unless it already exists."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} {_build_location_clause(spark, location)}"
    )


def create_or_replace_external_table(
    spark: SparkSession,
    table: str,
    location: str,
    file_format: FileFormat,
    schema: Schema,
) -> None:
    """Create or replace an external table over the files at ``location``."""
    drop_external_table(spark, table)
    options = ", ".join(
        f"{sql_literal(name)} {sql_literal(value)}"
        for name, value in file_format.read_options.items()
    )
    clauses = [
        f"CREATE TABLE {table} ({as_struct_type(schema).toNullable().toDDL()}) USING {file_format.source}",
        f"OPTIONS ({options})" if options else "",
        _build_location_clause(spark, location),
    ]
    spark.sql(" ".join(clauses))


def create_or_replace_view(spark: SparkSession, view: str, query: str) -> None:
    """Create or replace a view."""
    drop_external_table(spark, view)
    spark.sql(f"CREATE VIEW {view} AS {query}")


def drop_external_table(spark: SparkSession, table: str) -> None:
    """Drop an external table or view, keeping its files. Raise for a managed table, whose files would be deleted."""
    if not spark.catalog.tableExists(table):
        return
    object_type = {"EXTERNAL": "TABLE", "VIEW": "VIEW"}.get(
        spark.catalog.getTable(table).tableType
    )
    if object_type is None:
        raise ValueError(f"{table} is not an external table.")
    spark.sql(f"DROP {object_type} {table}")


def _build_location_clause(spark: SparkSession, location: str) -> str:
    return f"LOCATION {sql_literal(FileSystem(spark, location).qualified(location))}"
