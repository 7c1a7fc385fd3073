"""Pre-load readiness checks for store file deliveries. Files are expected at ``STORE/yyyy-MM-dd/NAME``."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    get,
    lit,
    size,
    split,
    zeroifnull,
)

from weirhouse.functions.columns import is_true
from weirhouse.operators.quality import assert_no_violations
from weirhouse.plans.literals import create_literal_table
from weirhouse.plans.workspace import materialise, temporary_steps
from weirhouse.sources.files import list_files

SUCCESS_MARKER = "_SUCCESS"


def delivery_status(
    spark: SparkSession,
    drops: str,
    first_day: dt.date,
    last_day: dt.date,
    stores: Sequence[str] | None = None,
) -> DataFrame:
    """Report for each store and day whether both data files and the ``_SUCCESS`` marker have been delivered.

    ``stores`` defaults to every store that has ever delivered a file.
    """
    path_parts = split("file_path", "/")
    file_name = get(path_parts, 2)
    deliveries = materialise(
        list_files(spark, drops)
        .filter(size(path_parts) == 3)
        .groupBy(get(path_parts, 0).alias("store"), get(path_parts, 1).alias("day"))
        .agg(
            count_if(file_name.like("data-%.csv")).alias("data_files"),
            bool_or(file_name == SUCCESS_MARKER).alias("has_marker"),
        ),
        "deliveries",
    )
    expected_stores = (
        deliveries.select("store")
        if stores is None
        else create_literal_table(spark, zip(stores), "store string")
    )
    days = [
        first_day + dt.timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    return (
        expected_stores.distinct()
        .withColumn("drop_date", explode(lit(days).cast("array<date>")))
        .withColumn("day", col("drop_date").cast("string"))
        .join(deliveries, ["store", "day"], "left")
        .select(
            "store",
            "drop_date",
            zeroifnull("data_files").alias("data_files"),
            is_true(col("has_marker")).alias("has_marker"),
        )
        .withColumn("ready", col("has_marker") & (col("data_files") > 0))
    )


@temporary_steps()
def require_deliveries(
    spark: SparkSession,
    drops: str,
    first_day: dt.date,
    last_day: dt.date,
    stores: Sequence[str] | None = None,
) -> None:
    """Fail unless every expected store has delivered data files and a ``_SUCCESS`` marker for every day."""
    status = delivery_status(spark, drops, first_day, last_day, stores)
    assert_no_violations(status.filter(~col("ready")), "Some deliveries are not ready")
