"""End-to-end ride lakehouse pipeline, from raw messages to tested reporting models in the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from weirhouse.functions.columns import quote_identifier
from weirhouse.jobs.rides.models import MODELS, build_model, check_models
from weirhouse.jobs.rides.refine import TRIP_SCHEMA, start_refining
from weirhouse.jobs.rides.star import TABLES, RideStar, load_star, get_latest_load_path
from weirhouse.operators.combine import union_with_label
from weirhouse.plans.concurrency import map_concurrently
from weirhouse.sources.catalog import create_database, create_or_replace_external_table
from weirhouse.sources.crawler import crawl
from weirhouse.sources.formats import CSV, PARQUET

REFINED_TABLE = "refined_trips"
TESTS_TABLE = "ride_test_results"

# Names of the revenue column across the layers that have one.
_REVENUE_COLUMNS = {"total_amount", "total_revenue", "revenue"}


def run_lakehouse(
    spark: SparkSession, raw: str, folder: str, database: str
) -> DataFrame:
    """Refine new raw trips, publish the star schema and models to the catalog, and return the data test results.

    Each stage is idempotent and reads the previous stage's persisted output, so an interrupted run can be retried.
    """

    def qualify_name(name: str) -> str:
        return f"{quote_identifier(database)}.{name}"

    refined_path, star_path, models_path, tests_path = (
        f"{folder}/{layer}" for layer in ("refined", "star", "models", "tests")
    )
    create_database(spark, database, f"{folder}/catalog")
    start_refining(spark, raw, refined_path, f"{folder}/errors").awaitTermination()
    refined_format = CSV.with_options(recursiveFileLookup=True, mode="FAILFAST")
    create_or_replace_external_table(
        spark, qualify_name(REFINED_TABLE), refined_path, refined_format, TRIP_SCHEMA
    )

    load_star(spark.table(qualify_name(REFINED_TABLE)), star_path)
    crawl(spark, get_latest_load_path(spark, star_path), database)
    star = RideStar(*(spark.table(qualify_name(name)) for name in TABLES))

    def publish_model(name: str) -> None:
        schema = build_model(star, name, models_path).schema
        create_or_replace_external_table(
            spark,
            qualify_name(f"ride_{name}"),
            f"{models_path}/{name}",
            PARQUET,
            schema,
        )

    map_concurrently(spark, publish_model, MODELS)
    test_results = PARQUET.store(
        check_models(spark, star_path, models_path), tests_path
    )
    create_or_replace_external_table(
        spark, qualify_name(TESTS_TABLE), tests_path, PARQUET, test_results.schema
    )
    return test_results


def reconcile_layers(spark: SparkSession, database: str) -> DataFrame:
    """Report the row count and revenue of each ride lakehouse layer in the catalog, to check for data loss."""

    def summarize_table(name: str) -> DataFrame:
        df = spark.table(f"{quote_identifier(database)}.{name}")
        revenue = next(
            (col(column) for column in df.columns if column in _REVENUE_COLUMNS),
            lit(None),
        )
        return df.agg(
            count("*").alias("row_count"),
            F.sum(revenue.cast("double")).alias("revenue"),
        )

    table_names = [REFINED_TABLE, *TABLES, *(f"ride_{name}" for name in MODELS)]
    return union_with_label(
        "table_name", {name: summarize_table(name) for name in table_names}
    )
