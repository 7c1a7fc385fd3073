"""Slowly changing dimensions (SCD): build a current table, a change feed and a version history from a feed of loads.

A feed has a key, tracked attributes and three metadata columns: ``loaded_at`` identifies the load, ``line_id`` orders
the records within it and ``is_delete`` marks a deletion of the key. A current table has the key, the attributes and
``update_timestamp``. In a history, each version is valid from ``start_time`` (inclusive) to ``end_time`` (exclusive).

``ChangeTrackingSpec.changes`` computes the effect of any number of loads in one pass; the other outputs are
projections of its result.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from weirhouse.functions.dates import timestamp_ntz_literal
from weirhouse.operators.dedup import keep_last_per_key
from weirhouse.operators.quality import repeated_keys

END_OF_TIME = dt.datetime(9999, 12, 31)

_MAX_LINE_NUMBER = 2**63 - 1


@dataclass(frozen=True)
class ChangeTrackingSpec:
    """A table's key and the attributes tracked for changes. Attribute comparisons are null-safe."""

    key: str
    attributes: tuple[str, ...]

    def final_lines(self, feed_df: DataFrame) -> DataFrame:
        """Deduplicate the feed to the last record per key and load, dropping null keys."""
        records_df = feed_df.filter(col(self.key).isNotNull())
        records_df = records_df.select(
            self.key, *self.attributes, "is_delete", "loaded_at", "line_id"
        )
        return keep_last_per_key(records_df, [self.key, "loaded_at"], ["line_id"])

    def changes(
        self, deduped_df: DataFrame, current_df: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per key and load that changes its state, starting from ``current_df`` or an empty table.

        ``before`` and ``after`` hold the attributes, or null when the key does not exist. ``before_since`` is when
        the previous state began, and ``is_latest`` flags the last change for each key.
        """
        attribute_struct = struct(*self.attributes)
        states_df = deduped_df.select(
            self.key,
            "loaded_at",
            when(~col("is_delete"), attribute_struct).alias("after"),
        )
        if current_df is None:
            states_df = states_df.withColumns(
                {"stored": lit(None), "update_timestamp": lit(None)}
            )
        else:
            states_df = states_df.join(
                current_df.select(
                    self.key, attribute_struct.alias("stored"), "update_timestamp"
                ),
                self.key,
                "left",
            )
        # After deduplication a key has at most one record per load, so its window stays small even in a skewed feed.
        load_window = Window.partitionBy(self.key).orderBy("loaded_at")
        before = when(row_number().over(load_window) == 1, col("stored")).otherwise(
            lag("after").over(load_window)
        )
        return (
            states_df.withColumn("before", before)
            .filter(~col("before").eqNullSafe(col("after")))
            .select(
                self.key,
                "loaded_at",
                "before",
                "after",
                coalesce(lag("loaded_at").over(load_window), "update_timestamp").alias(
                    "before_since"
                ),
                lead("loaded_at").over(load_window).isNull().alias("is_latest"),
            )
        )

    def current_rows(self, changes_df: DataFrame) -> DataFrame:
        """Return the current rows of the changed keys (SCD type 1). Only actual changes set ``update_timestamp``."""
        return changes_df.filter(col("is_latest") & col("after").isNotNull()).select(
            self.key, "after.*", col("loaded_at").alias("update_timestamp")
        )

    def change_feed(self, changes_df: DataFrame) -> DataFrame:
        """Return the changes as INSERT and DELETE rows. An update produces one of each, with ``is_update`` set."""
        actions = array(
            struct(lit("DELETE").alias("action"), col("before").alias("values")),
            struct(lit("INSERT").alias("action"), col("after").alias("values")),
        )
        is_update = col("before").isNotNull() & col("after").isNotNull()
        return (
            changes_df.select(
                "loaded_at", self.key, is_update.alias("is_update"), inline(actions)
            )
            .filter(col("values").isNotNull())
            .select("loaded_at", self.key, "action", "is_update", "values.*")
        )

    def versions(self, changes_df: DataFrame, current_df: DataFrame) -> DataFrame:
        """Return the versions closed by the changes plus an open version per row of ``current_df`` (SCD type 2)."""
        closed_df = changes_df.filter(col("before").isNotNull()).select(
            self.key,
            "before.*",
            col("before_since").alias("start_time"),
            col("loaded_at").alias("end_time"),
            lit(False).alias("is_current"),
        )
        open_df = current_df.withColumnRenamed(
            "update_timestamp", "start_time"
        ).withColumns(
            {"end_time": timestamp_ntz_literal(END_OF_TIME), "is_current": lit(True)}
        )
        return closed_df.unionByName(open_df)

    def difference_as_load(
        self, before_df: DataFrame, after_df: DataFrame, loaded_at: dt.datetime
    ) -> DataFrame:
        """Diff two snapshots into a minimal load. Its records override any others with the same ``loaded_at``."""
        attribute_struct = struct(*self.attributes)
        old_df = before_df.select(self.key, attribute_struct.alias("before"))
        new_df = after_df.select(self.key, attribute_struct.alias("after"))
        return (
            old_df.join(new_df, self.key, "full")
            .filter(~col("before").eqNullSafe(col("after")))
            .select(
                self.key,
                "after.*",
                col("after").isNull().alias("is_delete"),
                timestamp_ntz_literal(loaded_at).alias("loaded_at"),
                lit(_MAX_LINE_NUMBER).alias("line_id"),
            )
        )

    def faults(self, history_df: DataFrame) -> dict[str, DataFrame]:
        """Return the failing rows of each data quality check on a history table; see ``quality.run_checks``."""
        version_window = Window.partitionBy(self.key).orderBy("start_time")
        attribute_struct = struct(*self.attributes)
        lagged_df = history_df.withColumns(
            {
                "previous_end": lag("end_time").over(version_window),
                "same_values": attribute_struct
                == lag(attribute_struct).over(version_window),
            }
        )
        return {
            "one_current_version": repeated_keys(
                history_df.filter("is_current"), [self.key]
            ),
            "current_means_open": history_df.filter(
                col("is_current")
                != (col("end_time") == timestamp_ntz_literal(END_OF_TIME))
            ),
            "starts_before_end": history_df.filter("start_time >= end_time"),
            "no_overlap": lagged_df.filter("start_time < previous_end"),
            "no_version_without_change": lagged_df.filter(
                "start_time = previous_end AND same_values"
            ),
        }


def as_of(
    history_df: DataFrame, timestamp: Column, *, inclusive: bool = True
) -> DataFrame:
    """Return the point-in-time snapshot at ``timestamp``, or just before it if ``inclusive`` is false."""
    start = col("start_time")
    end = col("end_time")
    has_started, has_not_ended = (
        (start <= timestamp, timestamp < end)
        if inclusive
        else (start < timestamp, timestamp <= end)
    )
    return history_df.filter(has_started & (col("is_current") | has_not_ended)).drop(
        "start_time", "end_time", "is_current"
    )
