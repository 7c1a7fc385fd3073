"""The shop orders table and its yearly min/max summary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from weirhouse.warehouse.stored import StoredTable
from weirhouse.warehouse.summaries import refresh_summary


def store_orders(orders: DataFrame, folder: str) -> StoredTable:
    """Write shop orders to an updatable table partitioned by year."""
    table = StoredTable(
        orders.sparkSession, f"{folder}/orders", partition_by="order_year"
    )
    table.replace(orders.withColumn("order_year", year("o_orderdate")))
    return table


def refresh_yearly_extremes(
    spark: SparkSession, folder: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Refresh the minimum and maximum priority and price per year, recomputing only ``years`` if given."""
    aggregations = [
        F.min("o_orderpriority").alias("min_priority"),
        F.max("o_orderpriority").alias("max_priority"),
        F.min("o_totalprice").alias("min_price"),
        F.max("o_totalprice").alias("max_price"),
    ]
    return refresh_summary(
        StoredTable(spark, f"{folder}/orders"),
        f"{folder}/yearly_extremes",
        aggregations,
        years,
    )
