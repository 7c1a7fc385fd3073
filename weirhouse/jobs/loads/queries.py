"""Query entry points that run the load jobs against the tables in a data directory."""

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from weirhouse.functions.columns import is_true
from weirhouse.functions.dates import in_interval
from weirhouse.jobs.landing_area import landed_files
from weirhouse.jobs.loads.conversion import convert
from weirhouse.jobs.loads.daily_events import count_daily_events, read_daily_events
from weirhouse.jobs.loads.staff import load_staff
from weirhouse.operators.combine import union_with_label
from weirhouse.plans.concurrency import run_concurrently
from weirhouse.plans.workspace import new_run_dir
from weirhouse.sources.formats import CSV
from weirhouse.sources.jdbc import get_jdbc_url
from weirhouse.sources.layout import CLUSTER_KEY, write_clustered
from weirhouse.sources.tables import read_table
from weirhouse.warehouse.dimensions import extend_dimension
from weirhouse.warehouse.stored import StoredTable


def staff_json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the staff JSON to one row per staff member and spoken language."""
    return load_staff(
        landed_files(spark, data_dir, "staff"), new_run_dir(spark, "staff")
    )


def clustered_layout(
    spark: SparkSession,
    data_dir: str,
    day: dt.date = dt.date(2024, 1, 15),
    month: int = 11,
) -> DataFrame:
    """Write the orders clustered by date and by month, then look up ``day`` and ``month`` in the matching copy."""
    orders = read_table(spark, data_dir, "food_orders")
    run_dir = new_run_dir(spark, "clustered")
    by_date, by_month = run_concurrently(
        spark,
        lambda: write_clustered(orders, f"{run_dir}/by_date", "to_date(order_date)"),
        lambda: write_clustered(orders, f"{run_dir}/by_month", "month(order_date)"),
    )

    def filter_by_cluster_key(clustered_df: DataFrame, key: object) -> DataFrame:
        return clustered_df.filter(col(CLUSTER_KEY) == key).select(
            "order_id", "order_date", "total_amount"
        )

    return union_with_label(
        "lookup",
        {
            "day": filter_by_cluster_key(by_date, day),
            "month": filter_by_cluster_key(by_month, month),
        },
    )


def dimension_key_upkeep(
    spark: SparkSession, data_dir: str, first_load_before: dt.date = dt.date(2024, 1, 1)
) -> DataFrame:
    """Return the delivery address dimension after an initial load of the earlier orders and a load of all orders."""
    orders = read_table(spark, data_dir, "food_orders")
    dim_address = StoredTable(spark, new_run_dir(spark, "addresses"))
    earlier_orders = orders.filter(in_interval("load_timestamp", end=first_load_before))
    for load_no, batch_df in enumerate([earlier_orders, orders], start=1):
        addresses = (
            batch_df.select("delivery_address")
            .dropna()
            .distinct()
            .withColumn("load_no", lit(load_no))
        )
        extend_dimension(dim_address, addresses, "address_key", ["delivery_address"])
    return dim_address.read()


def daily_user_events(
    spark: SparkSession, data_dir: str, rerun_day: dt.date = dt.date(2024, 1, 15)
) -> DataFrame:
    """Count events per day and user in three runs: through ``rerun_day``, after it, and a rerun of that day."""
    events = read_table(spark, data_dir, "events")
    run_dir = new_run_dir(spark, "daily-events")
    next_day = rerun_day + dt.timedelta(days=1)
    for start, end in ((None, next_day), (next_day, None), (rerun_day, next_day)):
        count_daily_events(events, run_dir, start, end)
    return read_daily_events(spark, run_dir)


def format_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the food orders through CSV, JSON Lines and ORC to Parquet partitioned by year."""
    orders = read_table(spark, data_dir, "food_orders")
    run_dir = new_run_dir(spark, "formats")
    schema = orders.schema.toDDL()
    CSV.write(orders, f"{run_dir}/csv")
    for source_format, target_format in itertools.pairwise(["csv", "json", "orc"]):
        convert(
            spark,
            f"{run_dir}/{source_format}",
            source_format,
            f"{run_dir}/{target_format}",
            target_format,
            schema,
        )
    partition_exprs = {"order_year": "year(order_date)"}
    return convert(
        spark,
        f"{run_dir}/orc",
        "orc",
        f"{run_dir}/parquet",
        "parquet",
        schema,
        folders=partition_exprs,
    )
