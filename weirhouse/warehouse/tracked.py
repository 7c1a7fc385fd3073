"""A stored table maintained from a change feed, with current rows and optional SCD Type 2 history."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from weirhouse.functions.dates import timestamp_ntz_literal
from weirhouse.operators.history import END_OF_TIME, ChangeTrackingSpec, as_of
from weirhouse.plans.workspace import materialise, temporary_steps
from weirhouse.warehouse.bucketed import BucketedTable


class TrackedTable:
    """A change-tracked table made up of the ``lines``, ``current`` and ``history`` tables in one directory.

    In-order loads are applied incrementally against the current table, without modifying closed versions. ``lines``
    stores the records of every load, so a late or partial load can be handled by rebuilding only the keys it
    contains. In both cases, the result is the same as applying all loads in order. All three tables are bucketed by
    key, and only buckets with changed rows are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tracking: ChangeTrackingSpec,
        *,
        keep_history: bool = True,
    ) -> None:
        self.tracking = tracking
        self.lines = BucketedTable(spark, f"{folder}/lines", tracking.key)
        self.current = BucketedTable(spark, f"{folder}/current", tracking.key)
        self.history = BucketedTable(
            spark, f"{folder}/history", tracking.key, apart="is_current"
        )
        self._keep_history = keep_history or self.history.exists()

    @temporary_steps()
    def apply(self, feed_df: DataFrame) -> None:
        """Apply a batch containing any number of loads, and complete any previously interrupted batch.

        This is idempotent: a replayed or redelivered batch writes nothing.
        """
        load_df = materialise(self.tracking.final_lines(feed_df), "load")
        last_received = self.lines.last_batch or 0
        last_applied = (
            self.history if self._keep_history else self.current
        ).last_batch or 0
        in_order = last_applied == last_received
        if (
            last_received
            and not (overlap_df := self._stored_lines_since(load_df)).isEmpty()
        ):
            load_df = materialise(load_df.subtract(overlap_df), "load")
            in_order = False
        if last_received and last_applied == last_received and load_df.isEmpty():
            return

        batch = last_received + 1
        self.lines.append(load_df.withColumn("delivery", lit(batch)), batch)
        if in_order and last_received:
            self._advance(load_df, batch)
        elif last_applied == last_received:
            self._rebuild(load_df, batch)
        else:
            self._rebuild(
                materialise(
                    self.lines.read().filter(col("delivery") > last_applied),
                    "unfinished",
                ),
                batch,
            )

    def as_of(self, timestamp: dt.datetime, *, inclusive: bool = True) -> DataFrame:
        """Return the snapshot as of ``timestamp``. Loads at exactly that time are included only if ``inclusive``."""
        return as_of(
            self.history.read(), timestamp_ntz_literal(timestamp), inclusive=inclusive
        )

    def latest_load(self) -> dt.datetime | None:
        """Return the timestamp of the latest load, if any."""
        return (
            self.lines.read().agg(F.max("loaded_at")).first()[0]
            if self.lines.exists()
            else None
        )

    def restore(self, timestamp: dt.datetime, *, loaded_at: dt.datetime) -> None:
        """Restore the state as of ``timestamp`` by applying a new load, so intermediate versions remain queryable."""
        latest_loaded_at = self.latest_load()
        if latest_loaded_at is not None and loaded_at < latest_loaded_at:
            raise ValueError(
                f"A restore at {loaded_at} would precede the load of {latest_loaded_at}."
            )
        self.apply(
            self.tracking.difference_as_load(
                self.as_of(loaded_at), self.as_of(timestamp), loaded_at
            )
        )

    def _stored_lines_since(self, df: DataFrame) -> DataFrame:
        """Return the stored records for the keys in ``df`` that were loaded at or after its earliest ``loaded_at``."""
        min_loaded_at = df.agg(F.min("loaded_at")).first()[0] or END_OF_TIME
        return (
            self.lines.read_keys(df)
            .filter(col("loaded_at") >= timestamp_ntz_literal(min_loaded_at))
            .select(*df.columns)
        )

    def _advance(self, load_df: DataFrame, batch: int) -> None:
        changes_df = materialise(
            self.tracking.changes(load_df, self.current.read_keys(load_df)), "changes"
        )
        current_df = self.tracking.current_rows(changes_df)
        self.current.exchange(self.current.read_keys(changes_df), current_df, batch)
        if self._keep_history:
            open_versions_df = self.history.read_keys(changes_df).filter("is_current")
            self.history.exchange(
                open_versions_df, self.tracking.versions(changes_df, current_df), batch
            )

    def _rebuild(self, keys_df: DataFrame, batch: int) -> None:
        def overwrite_keys(table: BucketedTable, df: DataFrame) -> None:
            if table.exists():
                table.exchange(table.read_keys(keys_df), df, batch)
            else:
                table.append(df, batch)

        changes_df = materialise(
            self.tracking.changes(
                self.tracking.final_lines(self.lines.read_keys(keys_df))
            ),
            "changes",
        )
        current_df = self.tracking.current_rows(changes_df)
        overwrite_keys(self.current, current_df)
        if self._keep_history:
            overwrite_keys(self.history, self.tracking.versions(changes_df, current_df))
