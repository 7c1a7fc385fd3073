"""Event-time window aggregations over timezone-naive UTC timestamps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, window

from weirhouse.functions.dates import from_instant, to_instant

WINDOW_COLUMN = "window"


def aggregate_by_window(
    df: DataFrame,
    time_column: str,
    aggregates: Mapping[str, Column],
    *,
    size: str,
    slide: str | None = None,
    lateness: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by key over tumbling or sliding windows, each covering ``[window_start, window_end)``.

    ``lateness`` is the watermark delay. In a streaming query, a window closes when the watermark passes its end: it
    is emitted once, its state is evicted, and late rows for it are dropped. A batch query returns all windows.
    Aggregate expressions may reference ``window_start()``.
    """
    return (
        df.filter(col(time_column).isNotNull())
        .withColumn("_event_time", to_instant(time_column))
        .withWatermark("_event_time", lateness)
        .withColumn(WINDOW_COLUMN, window("_event_time", size, slide))
        .drop("_event_time")
        .groupBy(*keys, WINDOW_COLUMN)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumns(
            {
                "window_start": window_start(),
                "window_end": from_instant(f"{WINDOW_COLUMN}.end"),
            }
        )
        .drop(WINDOW_COLUMN)
    )


def window_start() -> Column:
    """Return the start timestamp of the window a row is assigned to."""
    return from_instant(f"{WINDOW_COLUMN}.start")
