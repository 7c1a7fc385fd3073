"""Read credit bureau reports and build customer credit profiles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lead, lit, regexp_extract, replace, when

from weirhouse.operators.combine import join_skewed
from weirhouse.operators.dedup import keep_first_per_key, keep_last_per_key
from weirhouse.sources.files import is_data_file, list_files, union_hidden_files
from weirhouse.sources.formats import CSV

_BUREAU_FILE_SCHEMA = """
    line_id bigint, customer_id string, credit_score int, total_accounts int, active_loans int, past_defaults int,
    enquiries_last_6m int, bureau_source string, report_date date
"""
BUREAU_SCHEMA = f"{_BUREAU_FILE_SCHEMA}, loaded_on date"


def read_bureau_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the bureau CSV files in the ``loaded_on=yyyy-MM-dd`` partitions, including files Spark treats as hidden."""

    def read_hidden_files(copies_dir: str, file_path: Column) -> DataFrame:
        hidden_df = CSV.read(
            spark,
            copies_dir,
            _BUREAU_FILE_SCHEMA,
            strict=True,
            recursiveFileLookup=True,
        )
        return hidden_df.withColumn(
            "loaded_on",
            regexp_extract(file_path, "^loaded_on=([^/]*)/", 1).try_cast("date"),
        )

    visible_df = CSV.read(spark, folder, BUREAU_SCHEMA, strict=True)
    daily_files = list_files(spark, folder).filter(
        is_data_file() & col("file_path").startswith("loaded_on=")
    )
    return union_hidden_files(visible_df, daily_files, folder, read_hidden_files)


def build_credit_profiles(bureau_lines: DataFrame) -> DataFrame:
    """Deduplicate by customer and report date, keeping the first record received, and add the score band.

    Underscores are stripped from customer IDs because bureaus use ``CUST_17`` where loan events use ``CUST17``. A
    null score is banded as risky.
    """
    cleaned_df = (
        bureau_lines.dropna(subset=["customer_id", "report_date"])
        .withColumn("customer_id", replace("customer_id", lit("_")))
        .drop("total_accounts", "bureau_source")
    )
    score = col("credit_score")
    score_band = (
        when(score >= 750, "Excellent").when(score >= 650, "Good").otherwise("Risky")
    )
    return keep_first_per_key(
        cleaned_df, ["customer_id", "report_date"], ["loaded_on", "line_id"]
    ).select(
        "customer_id",
        "report_date",
        "credit_score",
        score_band.alias("credit_score_band"),
        "past_defaults",
        "active_loans",
        "enquiries_last_6m",
    )


def get_latest_profiles(profiles: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each customer's latest profile, so a join to applications cannot fan out."""
    projected_df = profiles.select("customer_id", "report_date", *columns)
    return keep_last_per_key(projected_df, ["customer_id"], ["report_date"]).drop(
        "report_date"
    )


def with_point_in_time_score(applications: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the ``report_date`` and ``credit_score`` of the customer's latest profile on or before ``applied_on``.

    This as-of join uses only what the lender could have known at the time, which matters when auditing past
    decisions. The range condition is evaluated once per customer and day rather than per application.
    """
    valid_to = lead("report_date").over(
        Window.partitionBy("customer_id").orderBy("report_date")
    )
    score_history = profiles.select(
        col("customer_id").alias("reported_id"),
        "report_date",
        "credit_score",
        valid_to.alias("replaced_on"),
    )
    as_of_condition = expr(
        "customer_id = reported_id AND report_date <= applied_on AND (applied_on < replaced_on OR replaced_on IS NULL)"
    )
    join_keys = ["customer_id", "applied_on"]
    scores = (
        applications.select(*join_keys)
        .distinct()
        .join(score_history, as_of_condition, "left")
        .drop("reported_id", "replaced_on")
    )
    return join_skewed(applications, scores, join_keys, "left").select(
        *applications.columns, "report_date", "credit_score"
    )
