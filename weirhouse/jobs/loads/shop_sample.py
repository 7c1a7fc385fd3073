"""Build a development copy of five related shop tables, sampling orders while preserving referential integrity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from weirhouse.operators.quality import orphan_keys, assert_no_violations
from weirhouse.operators.sampling import sample_rows
from weirhouse.plans.concurrency import map_concurrently
from weirhouse.plans.workspace import temporary_steps
from weirhouse.sources.formats import CSV, PARQUET

SCHEMAS = {
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz,
        o_orderpriority string
    """,
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz
    """,
}


@temporary_steps()
def load_shop_sample(
    spark: SparkSession,
    source: str,
    target: str,
    size: int = 10_000,
    seed: int = 1,
    schemas: Mapping[str, str] = SCHEMAS,
    order_key: str = "orders.o_orderkey",
    line_key: str = "lineitem.l_orderkey",
) -> DataFrame:
    """Load a shop's CSV tables into Parquet, keeping only a random sample of orders and their line items.

    Parent tables are loaded first. For a different data model, pass its ``schemas`` and the two ``table.column`` join
    keys that link line items to orders. Returns the loaded orders with their ``line_count``.
    """
    (orders_table, parent_key), (lines_table, child_key) = order_key.split(
        "."
    ), line_key.split(".")

    def read_source(name: str) -> DataFrame:
        return CSV.read(spark, f"{source}/{name}", schemas[name], strict=True)

    unsampled_tables = [
        name for name in schemas if name not in (orders_table, lines_table)
    ]
    map_concurrently(
        spark,
        lambda name: PARQUET.write(read_source(name), f"{target}/{name}"),
        unsampled_tables,
    )
    orders = PARQUET.store(
        sample_rows(read_source(orders_table), parent_key, size, seed=seed),
        f"{target}/{orders_table}",
    )
    sampled_keys = orders.select(col(parent_key).alias(child_key))
    line_items = PARQUET.store(
        read_source(lines_table).join(sampled_keys, child_key, "left_semi"),
        f"{target}/{lines_table}",
    )
    assert_no_violations(
        orphan_keys(line_items, orders, {child_key: parent_key}),
        "Some loaded lines have no loaded order",
    )

    line_counts = line_items.groupBy(col(child_key).alias(parent_key)).agg(
        count("*").alias("line_count")
    )
    return orders.join(line_counts, parent_key, "left").fillna({"line_count": 0})
