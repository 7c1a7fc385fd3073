"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    get,
    lit,
    transform,
    when,
)

from weirhouse.functions.columns import unique_column_name
from weirhouse.operators.combine import join_skewed
from weirhouse.plans.workspace import new_run_dir, temporary_steps


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join a (key, value) table with unique keys, adding the value as ``output_col``; null if unmatched."""
    key_col = unique_column_name(df, f"{output_col}_key")
    value_col = unique_column_name(df, f"{output_col}_value")
    joined_df = join_skewed(
        df.withColumn(key_col, key),
        lookup_df.toDF(key_col, value_col),
        [key_col],
        "left",
    )
    return joined_df.withColumn(output_col, col(value_col)).drop(key_col, value_col)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once where Spark would re-evaluate it for each array element."""
    return transform(array(value), lambda x: func(x))[0]


def long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant bigint array that is a single literal in the query plan, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def count_below(bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending ``bounds`` that are less than ``value`` using binary search. Return 0 for null."""
    bounds_array = long_array_literal(bounds)
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    return aggregate(
        long_array_literal(steps).cast("array<int>"),
        lit(0),
        lambda count, step: when(
            get(bounds_array, count + step - 1) < value, count + step
        ).otherwise(count),
    )


def materialize_result(build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialize the result of ``build`` in the shared directory and delete the intermediate tables it created."""
    with temporary_steps():
        df = build()
        output_dir = new_run_dir(df.sparkSession, purpose)
        df.write.parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)
