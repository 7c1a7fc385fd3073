"""Cluster smoke test: a join with a known result that runs at any scale and needs no input data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull


def cluster_check(spark: SparkSession, n: int) -> DataFrame:
    """Join the sequences 10, 20, 30, ... and 2, 6, 10, ..., both below ``n``, then count and sum the matches.

    For ``n`` = 10,000,000 the expected total is 2,500,000,000,000.
    """
    multiples_df = (
        spark.range(2, n, 2).select((col("id") * 5).alias("id")).filter(col("id") < n)
    )
    return multiples_df.join(spark.range(2, n, 4), "id").agg(
        lit(n).cast("bigint").alias("n"),
        count("*").alias("matches"),
        zeroifnull(F.sum(col("id").cast("decimal(38,0)"))).alias("total"),
    )
