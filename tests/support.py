"""Helpers for building test DataFrames and comparing results."""

import datetime as dt
import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from weirhouse.filesystem import FileSystem
from weirhouse.functions.columns import Schema, as_struct_type
from weirhouse.plans.literals import create_literal_table
from weirhouse.sources.formats import PARQUET


def at(iso_string: str) -> dt.datetime:
    """Parse an ISO 8601 string without a UTC offset into a naive datetime."""
    return dt.datetime.fromisoformat(iso_string)


def records(spark: SparkSession, schema: Schema, *rows: Mapping[str, Any]) -> DataFrame:
    """Create a DataFrame from dicts, filling omitted columns with null."""
    schema = as_struct_type(schema)
    assert all(set(row) <= set(schema.names) for row in rows)
    return create_literal_table(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def evaluate(
    spark: SparkSession,
    expression: Column,
    inputs: Iterable[Any],
    input_type: str = "string",
) -> list[Any]:
    """Evaluate an expression for each input value, which is provided as column ``x``."""
    return [
        value
        for (value,) in create_literal_table(spark, zip(inputs), f"x {input_type}")
        .select(expression)
        .collect()
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first."""
    return _sort_rows(tuple(row) for row in df.select(*(columns or ["*"])).collect())


def write_files(folder: str | Path, files: Mapping[str, str | bytes]) -> None:
    """Write files under ``folder`` from a mapping of relative paths to contents."""
    for relative_path, content in files.items():
        path = Path(folder, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan using Spark's ``formatted`` explain mode."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_before_writing(table_name: str) -> Iterator[None]:
    """Inject a failure just before a write to the given stored table is published, and assert that the job raises it."""
    original_create_text = FileSystem.create_text

    def create_text_or_fail(
        fs: FileSystem, path: str, text: str, *, draft: str
    ) -> None:
        if f"/{table_name}/_published/" in path:
            raise OSError("stopped by the test")
        original_create_text(fs, path, text, draft=draft)

    with mock.patch.object(FileSystem, "create_text", create_text_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def delete_last_commit(folder: str) -> None:
    """Force a stream to replay its last micro-batch, simulating a crash between the write and the checkpoint commit."""
    commits_dir = Path(folder, "_checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


class Inbox:
    """A streaming file source for tests, backed by a directory that Parquet files are appended to."""

    def __init__(self, spark: SparkSession, folder: str, schema: Schema) -> None:
        self._spark = spark
        self._schema = schema
        self.folder = f"{folder}/inbox"
        Path(self.folder).mkdir()
        self.stream = PARQUET.read_stream(spark, self.folder, schema)

    def deliver(self, *rows: Mapping[str, Any]) -> None:
        PARQUET.write(
            records(self._spark, self._schema, *rows).coalesce(2),
            self.folder,
            mode="append",
        )


def message(topic: str, offset: int, value: Any, **overrides: Any) -> dict[str, Any]:
    """Build a topic message, in partition 0 by default. Dict values are serialized as JSON."""
    payload = json.dumps(value) if isinstance(value, dict) else value
    defaults = {
        "partition_no": 0,
        "arrived_at": at("2024-03-01") + dt.timedelta(seconds=offset),
    }
    return {
        "topic": topic,
        "msg_offset": offset,
        "msg_value": payload,
        **defaults,
        **overrides,
    }


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal as multisets, allowing for floating-point error caused by summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result_df: DataFrame,
    expected: duckdb.DuckDBPyRelation,
    *,
    ignore: Iterable[str] = (),
) -> None:
    """The result has the columns and rows of a DuckDB query, apart from the ignored columns."""
    assert sorted(result_df.columns) == sorted([*expected.columns, *ignore]), (
        result_df.columns,
        expected.columns,
    )
    assert_same_rows(
        collect_sorted_rows(result_df, *expected.columns), expected.fetchall()
    )


def run_query(
    query: Callable[[SparkSession, str], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    """A query's result, which must have the columns and types that ``result_columns.txt`` declares, in order."""
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    expected_schemas = dict(line.split(": ") for line in lines)
    result_df = query(spark, data_dir)
    assert (
        ", ".join(f"{name} {dtype}" for name, dtype in result_df.dtypes)
        == expected_schemas[query.__name__]
    )
    return result_df


def assert_keys_one_to_one(
    result_df: DataFrame, surrogate_key: str, *natural_key: str
) -> None:
    """Assert that surrogate and natural keys map one-to-one, with a null surrogate iff the natural key has a null."""
    key_pairs = {
        (row[0], row[1:])
        for row in collect_sorted_rows(result_df, surrogate_key, *natural_key)
    }
    assert (
        len(key_pairs)
        == len({surrogate for surrogate, _ in key_pairs})
        == len({natural for _, natural in key_pairs})
    )
    assert all(
        (surrogate is None) == (None in natural) for surrogate, natural in key_pairs
    )


def _same(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: Any) -> tuple:
        return (
            ()
            if value is None
            else (round(value, 6) if isinstance(value, float) else value,)
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
