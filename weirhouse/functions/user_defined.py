"""Helpers for running Python UDFs on Spark. Data is transferred in Arrow batches, and nulls are preserved."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from weirhouse.functions.columns import ColumnOrName, Schema, as_struct_type

Record = Mapping[str, Any]

_OUTPUT_BATCH_ROWS = 10_000


def make_scalar_udf(
    func: Callable[[Any], Any], return_type: str
) -> Callable[[ColumnOrName], Column]:
    """Wrap a scalar Python function as an Arrow UDF. Null inputs return null without calling ``func``."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(values: pa.Array) -> pa.Array:
        return pa.array(
            [None if value is None else func(value) for value in values.to_pylist()],
            arrow_type,
        )

    return arrow_udf(apply, return_type)


def make_pandas_udf(
    func: Callable[[pd.Series], pd.Series], return_type: str
) -> Callable[[ColumnOrName], Column]:
    """Wrap a pandas Series-to-Series function as an Arrow UDF.

    ``func`` is called once per batch, so it must operate element-wise. Missing results are returned as null,
    not NaN.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(values: pa.Array) -> pa.Array:
        # Use nullable Int64: by default pandas casts integers with nulls to float, losing precision on large values.
        series = values.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
        return pa.Array.from_pandas(func(series), type=arrow_type)

    return arrow_udf(apply, return_type)


def flat_map_rows(
    df: DataFrame, func: Callable[[Record], Iterable[Record]], schema: Schema
) -> DataFrame:
    """Apply ``func`` to each row as a dict and flatten the results, producing zero or more rows per input row."""
    schema = as_struct_type(schema)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row)
        )
        while chunk := list(itertools.islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(apply, schema)
