"""UPDATE, DELETE and MERGE on stored tables. Only partitions containing affected rows are rewritten."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from weirhouse.filesystem import FileSystem
from weirhouse.operators.merge import (
    delete_where,
    find_missing_rows,
    require_expression,
    update_where,
    upsert,
)
from weirhouse.plans.workspace import materialise, temporary_steps
from weirhouse.warehouse.audit import AuditLog
from weirhouse.warehouse.stored import StoredTable


class EditResult(NamedTuple):
    """The number of rows matched by an edit, and their partition values before and after it."""

    rows: int
    partitions: set[Any]


def update_rows(
    table: StoredTable, assignments: Mapping[str, Column | str], condition: Column | str
) -> EditResult:
    """Apply ``assignments`` to rows matching ``condition``."""
    return _apply_edit(
        table, condition, lambda df: update_where(df, assignments, condition)
    )


def delete_rows(table: StoredTable, condition: Column | str) -> EditResult:
    """Delete rows matching ``condition``."""
    return _apply_edit(table, condition, lambda df: delete_where(df, condition))


@temporary_steps()
def upsert_rows(
    table: StoredTable,
    source: DataFrame,
    keys: Sequence[str],
    *,
    version: str | None = None,
    batch: int | None = None,
) -> None:
    """Upsert ``source`` into the table, creating it if needed. Source keys must be unique. See ``merge.upsert``."""
    if not table.exists():
        table.replace(source, batch)
    elif table.partition_by in keys:
        source = materialise(source, "load")
        partitions = table.partitions_of(source)
        table.replace_partitions(
            upsert(table.read_partitions(partitions), source, keys, version=version),
            partitions,
            batch,
        )
    else:
        table.replace(upsert(table.read(), source, keys, version=version), batch)


def find_new_rows(
    table: StoredTable, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not in the table, i.e. the rows an insert-only merge would add.

    A plain anti join would shuffle every existing key on each load. Materializing the source first gives Spark its
    size, so a small source is broadcast and the table's keys are scanned without a shuffle. For a partitioned table,
    only partitions present in the source are scanned, so a key must always have the same partition value.
    """
    if not table.exists():
        return source_df
    source_df = materialise(source_df, "load")
    target_df = (
        table.read_partitions(table.partitions_of(source_df))
        if table.partition_by
        else table.read()
    )
    matched_df = target_df.join(source_df.select(*keys), list(keys), "left_semi")
    return find_missing_rows(matched_df, source_df, keys)


def audited_update(
    spark: SparkSession,
    warehouse: str,
    table: str,
    assignments: Mapping[str, str],
    condition: str,
) -> int:
    """Apply SQL assignments to rows matching a SQL condition and record the update in the audit log."""
    target = _get_table(spark, warehouse, table)
    with AuditLog(spark, warehouse).record("UPDATION_LOAD", None, table) as counts:
        counts.updated = update_rows(target, assignments, condition).rows
    return counts.updated


def audited_delete(
    spark: SparkSession, warehouse: str, table: str, condition: str
) -> int:
    """Delete rows matching a SQL condition and record the deletion in the audit log."""
    target = _get_table(spark, warehouse, table)
    with AuditLog(spark, warehouse).record("DELETION_LOAD", None, table) as counts:
        counts.deleted = delete_rows(target, condition).rows
    return counts.deleted


def compact_table(spark: SparkSession, path: str) -> list[str]:
    """Compact a stored table into a single directory and return the directories it no longer references."""
    table = StoredTable(spark, path)
    table.replace(table.read())
    active = {folder.partition("/")[0] for folder in table.folders}
    return [
        f"{path}/{folder}"
        for folder in FileSystem(spark, path).glob(path, "_write=*")
        if folder not in active
    ]


def _get_table(spark: SparkSession, warehouse: str, name: str) -> StoredTable:
    if not name or not name.isidentifier():
        raise ValueError(f"{name!r} is not a table name.")
    return StoredTable(spark, f"{warehouse}/{name}")


def _apply_edit(
    table: StoredTable,
    condition: Column | str,
    transform: Callable[[DataFrame], DataFrame],
) -> EditResult:
    df = table.read()
    edited_df = transform(df)
    matched_df = df.filter(require_expression(condition, "condition"))
    if table.partition_by is None:
        if num_matched := matched_df.count():
            table.replace(edited_df)
        return EditResult(num_matched, set())
    counts_by_partition = dict(matched_df.groupBy(table.partition_by).count().collect())
    if partitions := list(counts_by_partition):
        table.replace_partitions(
            transform(table.read_partitions(partitions)), partitions
        )
    return EditResult(
        sum(counts_by_partition.values()),
        {*partitions, *table.partitions_of(transform(matched_df))},
    )
