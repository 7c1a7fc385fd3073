"""Import route summaries from JSON and pipe-delimited files into one catalog table using Spark SQL."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from weirhouse.functions.columns import quote_identifier
from weirhouse.operators.ordering import get_top_n
from weirhouse.sources.catalog import (
    create_or_replace_external_table,
    drop_external_table,
)
from weirhouse.sources.formats import CSV, JSON_LINES

log = logging.getLogger(__name__)

ROUTE_SCHEMA = "origin string, destination string, trips bigint"
PIPE_DELIMITED_CSV = CSV.with_options(sep="|")


def import_routes(
    spark: SparkSession, database: str, json_files: str, delimited_files: str
) -> None:
    """Load JSON and delimited route files into a new ``routes`` table and create the ``destination_totals`` view.

    Data is written to a staging table that is renamed once complete, so readers never see a partial load.
    """
    routes_table, staging_table, json_table, delimited_table, totals_view = (
        f"{quote_identifier(database)}.{name}"
        for name in (
            "routes",
            "routes_draft",
            "routes_json",
            "routes_delimited",
            "destination_totals",
        )
    )
    if spark.catalog.tableExists(routes_table):
        raise ValueError(f"{routes_table} exists already.")
    create_or_replace_external_table(
        spark, json_table, json_files, JSON_LINES, ROUTE_SCHEMA
    )
    create_or_replace_external_table(
        spark, delimited_table, delimited_files, PIPE_DELIMITED_CSV, ROUTE_SCHEMA
    )

    json_routes = spark.sql(f"SELECT *, 'json' AS source FROM {json_table}")
    json_routes.write.saveAsTable(
        staging_table, format="parquet", mode="overwrite", partitionBy="source"
    )
    spark.sql(
        f"INSERT INTO {staging_table} PARTITION (source = 'delimited') SELECT * FROM {delimited_table}"
    )
    columns = [
        f"{row.col_name} {row.data_type}"
        for row in spark.sql(f"DESCRIBE TABLE {staging_table}").collect()
    ]
    partitions = [
        row.partition for row in spark.sql(f"SHOW PARTITIONS {staging_table}").collect()
    ]
    log.info(
        "Publishing %s with the columns %s and the partitions %s.",
        routes_table,
        columns,
        partitions,
    )

    spark.sql(f"ALTER TABLE {staging_table} RENAME TO {routes_table}")
    # The rename moves the table directory, but the catalog may still point some partitions at the old location.
    spark.sql(f"MSCK REPAIR TABLE {routes_table} SYNC PARTITIONS")
    spark.sql(f"""
        CREATE OR REPLACE VIEW {totals_view} AS
        SELECT destination, sum(trips) AS destination_total FROM {routes_table} GROUP BY destination
        """)
    drop_external_table(spark, json_table)
    drop_external_table(spark, delimited_table)


def get_top_destinations(
    spark: SparkSession, database: str, count: int = 5
) -> DataFrame:
    """Return the top ``count`` destinations of the imported routes by total trips."""
    totals = spark.table(f"{quote_identifier(database)}.destination_totals")
    return get_top_n(
        totals, "rank_no", [desc("destination_total"), "destination"], count
    )
