"""Deduplicate a DataFrame to one row per key.

Deduplication uses an aggregate rather than a window: partial aggregation reduces each task to one row per key
before the shuffle, so a key with a third of all rows costs no more than any other. Spark cannot prune columns
through the aggregate, so select the required columns first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

from weirhouse.functions.columns import ColumnOrName


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key in ascending ``order``, with nulls sorted first."""
    return _deduplicate(df, keys, order, min_by)


def keep_last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row for each key in ascending ``order``, with nulls sorted first."""
    return _deduplicate(df, keys, order, max_by)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_columns = [name for name in df.columns if name not in keys]
    deduped_df = df.groupBy(*keys).agg(
        agg_func(struct(*non_key_columns), struct(*order)).alias("_chosen")
    )
    return deduped_df.select(*keys, "_chosen.*").select(*df.columns)
