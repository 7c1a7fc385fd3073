"""MERGE, UPDATE and DELETE as functions that return the new state of a table.

Merges expect at most one row per key on each side, so their joins are not skewed. Deduplicate the source with
``keep_last_per_key`` first. As in SQL, null keys never match.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from weirhouse.functions.columns import as_expression, is_true


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    *,
    update_columns: Sequence[str] | None = None,
    version: str | None = None,
    insert: bool = True,
) -> DataFrame:
    """Update matched rows, insert unmatched source rows if ``insert`` is true, and keep all other target rows.

    Only ``update_columns`` (by default all source columns) are overwritten, including with nulls. If a ``version``
    column is given, source rows with a lower version than the target are ignored, so replaying an old load is safe.
    """
    source_columns = [name for name in source_df.columns if name not in keys]
    columns_to_update = {
        *(source_columns if update_columns is None else update_columns),
        version,
    }
    old, new = col("_old"), col("_new")
    should_update = new.isNotNull()
    if version is not None:
        should_update &= ~is_true(new[version] < old[version])

    def merge_column(name: str) -> Column:
        if name not in source_columns:
            return old[name].alias(name)
        return (
            when(
                should_update if name in columns_to_update else old.isNull(), new[name]
            )
            .otherwise(old[name])
            .alias(name)
        )

    joined_df = _pack_non_key_columns(target_df, keys, "_old").join(
        _pack_non_key_columns(source_df, keys, "_new"),
        list(keys),
        "full" if insert else "left",
    )
    return joined_df.select(
        *(name if name in keys else merge_column(name) for name in target_df.columns)
    )


def find_missing_rows(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target."""
    return source_df.join(target_df.select(*keys), list(keys), "left_anti").select(
        *source_df.columns
    )


def update_where(
    df: DataFrame, assignments: Mapping[str, Column | str], condition: Column | str
) -> DataFrame:
    """Update rows where the condition is true. Assignments read the original values and preserve column types."""
    if not assignments:
        raise ValueError("An update needs at least one assignment.")
    if unknown_columns := sorted(set(assignments) - set(df.columns)):
        raise ValueError(
            f"Cannot assign to unknown columns: {', '.join(unknown_columns)}."
        )
    predicate = require_expression(condition, "condition")

    def apply_assignment(name: str) -> Column:
        value = require_expression(assignments[name], "assignment").cast(
            df.schema[name].dataType
        )
        return when(predicate, value).otherwise(col(name))

    return df.withColumns({name: apply_assignment(name) for name in assignments})


def delete_where(df: DataFrame, condition: Column | str) -> DataFrame:
    """Delete rows where the condition is true. Rows where it is null are kept."""
    return df.filter(~is_true(require_expression(condition, "condition")))


def require_expression(expression: Column | str | None, description: str) -> Column:
    """Convert an expression to a Column, rejecting a missing or blank one because it would affect every row."""
    if expression is None or (isinstance(expression, str) and not expression.strip()):
        raise ValueError(f"The {description} must not be empty.")
    return as_expression(expression)


def _pack_non_key_columns(
    df: DataFrame, keys: Sequence[str], struct_col: str
) -> DataFrame:
    """Select the keys and a struct of the other columns, which is null after a join only if this side has no match."""
    return df.select(
        *keys,
        struct(*(column for column in df.columns if column not in keys)).alias(
            struct_col
        ),
    )
