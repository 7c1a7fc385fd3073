"""Customer queries over the ``customer_feed``, ``food_customers`` and ``loan_events`` tables in a data directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weirhouse.jobs.customers.cleanup import standardise_customers, with_birth_features
from weirhouse.jobs.customers.contacts import (
    build_anniversary_labels,
    union_contacts,
    build_contact_directory,
)
from weirhouse.jobs.customers.master import (
    CUSTOMER_TRACKING,
    get_customer_table,
    load_summary,
)
from weirhouse.jobs.customers.release import ROLES, release_customers
from weirhouse.operators.combine import union_with_label
from weirhouse.operators.quality import run_checks
from weirhouse.plans.workspace import new_run_dir
from weirhouse.sources.tables import read_table
from weirhouse.warehouse.tracked import TrackedTable

REPORTING_DATE = dt.date(2025, 1, 1)


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts, updates and deletes that each load makes to the customer table."""
    latest_records = CUSTOMER_TRACKING.final_lines(
        read_table(spark, data_dir, "customer_feed")
    )
    return CUSTOMER_TRACKING.change_feed(CUSTOMER_TRACKING.changes(latest_records))


def customer_as_of(
    spark: SparkSession,
    data_dir: str,
    time: dt.datetime = dt.datetime(2024, 6, 4, 6),
    hours_back: int = 36,
) -> DataFrame:
    """Return three customer snapshots: at ``time``, just before it, and ``hours_back`` hours before the last load."""
    table = _load_customer_table(spark, data_dir)
    offset_time = (table.latest_load() or time) - dt.timedelta(hours=hours_back)
    snapshots = {
        "at": table.as_of(time),
        "before": table.as_of(time, inclusive=False),
        "offset": table.as_of(offset_time),
    }
    return union_with_label("view_name", snapshots)


def customer_restore(
    spark: SparkSession, data_dir: str, to: dt.datetime = dt.datetime(2024, 6, 3, 6)
) -> DataFrame:
    """Restore the state at ``to`` with a load dated one day after the last load, and return the full history."""
    table = _load_customer_table(spark, data_dir)
    table.restore(to, loaded_at=(table.latest_load() or to) + dt.timedelta(days=1))
    return table.history.read()


def customer_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record, insert, update and delete counts for each customer load."""
    return load_summary(read_table(spark, data_dir, "customer_feed"))


def customer_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks on the stored customer history and return the results."""
    return run_checks(
        CUSTOMER_TRACKING.faults(_load_customer_table(spark, data_dir).history.read())
    )


def customer_masked_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers masked for each role, with dates cast to strings."""
    customers = read_table(spark, data_dir, "food_customers")
    masked = union_with_label(
        "role_name", {role: release_customers(customers, role) for role in ROLES}
    )
    return masked.withColumn(
        "registration_date", col("registration_date").cast("string")
    )


def text_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with standardised text fields and tokenised addresses."""
    return standardise_customers(read_table(spark, data_dir, "food_customers"))


def contact_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct union of customer and restaurant contacts."""
    return union_contacts(
        read_table(spark, data_dir, "food_customers"),
        read_table(spark, data_dir, "food_restaurants"),
    )


def contact_directory(
    spark: SparkSession, data_dir: str, today: dt.date = REPORTING_DATE
) -> DataFrame:
    """Return customers and restaurants in a common directory schema, with defaults for missing columns."""
    customers, restaurants = (
        read_table(spark, data_dir, name)
        for name in ("food_customers", "food_restaurants")
    )
    return build_contact_directory(customers, restaurants, today)


def contact_anniversary_labels(
    spark: SparkSession, data_dir: str, today: dt.date = REPORTING_DATE
) -> DataFrame:
    """Return an address label and the next anniversary date for each active contact."""
    return build_anniversary_labels(contact_directory(spark, data_dir, today), today)


def date_parse_features(
    spark: SparkSession,
    data_dir: str,
    today: dt.date = REPORTING_DATE,
    strict: bool = False,
) -> DataFrame:
    """Parse each loan applicant's birth date and derive its date parts and the applicant's exact age."""
    events = read_table(spark, data_dir, "loan_events")
    birth_dates = events.select(
        "event_id", col("customer.date_of_birth").alias("raw_text")
    )
    return with_birth_features(birth_dates, "raw_text", today, strict=strict)


def _load_customer_table(spark: SparkSession, data_dir: str) -> TrackedTable:
    table = get_customer_table(spark, new_run_dir(spark, "customers"))
    table.apply(read_table(spark, data_dir, "customer_feed"))
    return table
