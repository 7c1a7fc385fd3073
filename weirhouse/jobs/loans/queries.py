"""Query entry points that run the loan jobs against ``loan_events`` and ``credit_reports`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from weirhouse.functions.dates import in_interval
from weirhouse.jobs.loans.credit import build_credit_profiles, with_point_in_time_score
from weirhouse.jobs.loans.fraud import fraud_rings, start_alerts
from weirhouse.jobs.loans.staging import INGESTION_DATE_COLUMN, split_events
from weirhouse.jobs.loans.star import LoanStarSchema
from weirhouse.jobs.loans.views import create_views, read_view
from weirhouse.plans.concurrency import run_concurrently
from weirhouse.plans.workspace import new_run_dir
from weirhouse.sources.tables import read_table, stream_table
from weirhouse.warehouse.stored import StoredTable


def loan_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after all daily loads."""
    star = LoanStarSchema(spark, new_run_dir(spark, "loans"))
    for events in _split_backfill_and_latest_day(spark, data_dir):
        star.merge_customers(split_events(events).customers)
    return star.customers.read().drop("last_event")


def loan_dim_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device dimension after all daily loads."""
    star = LoanStarSchema(spark, new_run_dir(spark, "loans"))
    for events in _split_backfill_and_latest_day(spark, data_dir):
        star.add_devices(split_events(events).devices)
    return star.devices.read()


def loan_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with daily application and fraud counts."""
    return read_view(spark, _load_star(spark, data_dir).folder, "applications_by_day")


def loan_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications by device type."""
    return read_view(
        spark, _load_star(spark, data_dir).folder, "applications_by_device"
    )


def loan_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications by applicant age group."""
    return read_view(
        spark, _load_star(spark, data_dir).folder, "applications_by_age_group"
    )


def loan_active_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active loan count for each applicant and credit report."""
    star = LoanStarSchema(spark, new_run_dir(spark, "loans"))
    run_concurrently(
        spark,
        lambda: star.merge_customers(
            split_events(read_table(spark, data_dir, "loan_events")).customers
        ),
        lambda: star.add_credit_reports(read_table(spark, data_dir, "credit_reports")),
    )
    return read_view(spark, star.folder, "active_loans_by_report")


def loan_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the total, fraud-flagged and risky application counts."""
    star = _load_star(spark, data_dir)
    fraud_count_df, risky_count_df = create_views(
        star, "fraud_case_count", "risky_application_count"
    )
    return fraud_count_df.withColumn("risky_loans", risky_count_df.scalar())


def loan_fraud_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the loan events through the fraud rules and return the resulting alerts."""
    run_dir = new_run_dir(spark, "loan-alerts")
    events = stream_table(spark, data_dir, "loan_events")
    start_alerts(
        events, read_table(spark, data_dir, "credit_reports"), run_dir
    ).awaitTermination()
    return StoredTable(spark, run_dir).read().drop(INGESTION_DATE_COLUMN)


def loan_fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each applicant to a ring based on shared devices and IP addresses."""
    return fraud_rings(read_table(spark, data_dir, "loan_events"))


def loan_score_at_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application with the customer's credit score as of the application date."""
    staged = split_events(
        read_table(spark, data_dir, "loan_events")
    ).applications.dropna(subset=["application_id"])
    applications = staged.select(
        "event_id", "customer_id", to_date("application_ts").alias("applied_on")
    ).distinct()
    return with_point_in_time_score(
        applications,
        build_credit_profiles(read_table(spark, data_dir, "credit_reports")),
    )


def _split_backfill_and_latest_day(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    """Split the events into a backfill of all earlier days and an incremental load of the latest day."""
    events = read_table(spark, data_dir, "loan_events")
    latest_day = events.agg(to_date(F.max("ingestion_ts"))).first()[0]
    is_latest = in_interval("ingestion_ts", start=latest_day)
    return [events.filter(~is_latest), events.filter(is_latest)]


def _load_star(spark: SparkSession, data_dir: str) -> LoanStarSchema:
    star = LoanStarSchema(spark, new_run_dir(spark, "loans"))
    star.load(
        split_events(read_table(spark, data_dir, "loan_events")),
        read_table(spark, data_dir, "credit_reports"),
    )
    return star
