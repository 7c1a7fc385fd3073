"""Incrementally maintained aggregate tables that avoid a full recomputation."""

from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame

from weirhouse.plans.workspace import materialise, temporary_steps
from weirhouse.warehouse.stored import StoredTable


@temporary_steps()
def accumulate(
    table: StoredTable,
    partial: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch: int,
) -> None:
    """Merge a batch's partial aggregates into a partitioned table of running aggregates.

    ``combine`` reduces each group to a single row. Only partitions affected by the batch are read and rewritten. The
    write is idempotent, so a batch replayed after a restart is not double-counted.
    """
    if table.has_batch(batch):
        return
    if not table.exists():
        table.append(partial, batch)
        return
    partial = materialise(partial, "partial-totals")
    partitions = table.partitions_of(partial)
    table.replace_partitions(
        combine(table.read_partitions(partitions).unionByName(partial)),
        partitions,
        batch,
    )


def refresh_summary(
    base: StoredTable,
    path: str,
    aggregates: Sequence[Column],
    touched: Collection[Any] | None = None,
) -> DataFrame:
    """Refresh and return the summary table at ``path``, which has one row per partition of ``base``.

    Aggregates such as min and max cannot be updated from the changed rows alone, so the partitions in ``touched``
    (all by default) are recomputed. Other partitions are not read, and empty ones are removed from the summary.
    """
    summary = StoredTable(base.spark, path, base.partition_by)
    if touched is None or not summary.exists():
        summary.replace(base.read().groupBy(base.partition_by).agg(*aggregates))
    else:
        summary.replace_partitions(
            base.read_partitions(touched).groupBy(base.partition_by).agg(*aggregates),
            touched,
        )
    return summary.read()
