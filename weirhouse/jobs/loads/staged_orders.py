"""Load order lines from staged CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from weirhouse.warehouse.copy_into import CopyTarget, StagedFormat

ORDER_FILE_FORMAT = StagedFormat(
    "order_id string, amount int, profit int, quantity int, category string, subcategory string"
)


def get_orders_target(spark: SparkSession, folder: str) -> CopyTarget:
    """Return the copy target for the orders table in ``folder`` and its rejected records."""
    return CopyTarget(spark, folder, ORDER_FILE_FORMAT, _with_profit_label)


def copy_orders(
    spark: SparkSession,
    stage: str,
    folder: str,
    files: Sequence[str] | None = None,
    pattern: str | None = None,
) -> int:
    """Append the staged order files selected by name or pattern and return the number of rows added.

    Files that have already been loaded are skipped.
    """
    return get_orders_target(spark, folder).copy_from(
        stage, files=files, pattern=pattern
    )


def _with_profit_label(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "profit_label",
        when(col("profit") < 0, "not profitable").otherwise("profitable"),
    )
