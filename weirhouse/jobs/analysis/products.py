"""Product price report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from weirhouse.functions.columns import is_true
from weirhouse.operators.ordering import with_row_number
from weirhouse.sources.formats import PARQUET
from weirhouse.sources.layout import (
    encode_partition_value,
    decode_partition_value,
    rebalance_by,
)


def write_partitioned_by_name(products_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the products as Parquet partitioned by name, then read them back."""
    rebalanced_df = rebalance_by(
        products_df.withColumn("p_name", encode_partition_value("p_name")), "p_name"
    )
    return PARQUET.store(rebalanced_df, output_dir, partition_by=["p_name"]).withColumn(
        "p_name", decode_partition_value("p_name")
    )


def build_price_report(products_df: DataFrame, discount_rate: float = 0.1) -> DataFrame:
    """Rank products by price and add the model name, discount, and flags for the highest and lowest prices."""
    price = col("list_price")
    prices_df = products_df.select(
        "p_partkey", "p_name", col("p_retailprice").alias("list_price")
    )
    ranked_df = with_row_number(
        prices_df, "rank_no", [price.desc_nulls_last(), "p_partkey"]
    )
    max_price, min_price = (
        ranked_df.agg(agg_func(price)).scalar() for agg_func in (F.max, F.min)
    )
    discount = price * discount_rate
    return ranked_df.select(
        "p_partkey",
        "p_name",
        substring("p_name", 7, 9).alias("model_name"),
        price,
        discount.alias("discount"),
        (price - discount).alias("new_price"),
        is_true(price == max_price).alias("is_highest"),
        is_true(price == min_price).alias("is_lowest"),
        "rank_no",
    )
