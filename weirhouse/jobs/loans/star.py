"""The loan star schema: an application fact table with customer, device, credit and date dimensions.

Each date of ``ingestion_ts`` is one load. Every step is idempotent and accepts any number of loads at once, with the
same result as applying them in order, so a backfill needs only one merge.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, to_date, unix_date, year

from weirhouse.functions.dates import calendar_years_between, date_key, in_interval
from weirhouse.jobs.loans.credit import (
    build_credit_profiles,
    get_latest_profiles,
    read_bureau_files,
)
from weirhouse.jobs.loans.fraud import with_fraud_flags
from weirhouse.jobs.loans.staging import (
    INGESTION_DATE_COLUMN,
    StagingTables,
    StagingArea,
)
from weirhouse.operators.combine import left_join_nullable_key
from weirhouse.operators.dedup import keep_first_per_key
from weirhouse.plans.concurrency import run_concurrently
from weirhouse.plans.workspace import temporary_steps
from weirhouse.warehouse.bucketed import BucketedTable
from weirhouse.warehouse.dimensions import (
    build_date_dimension_for_years,
    extend_dimension,
    merge_dimension,
)
from weirhouse.warehouse.edits import find_new_rows
from weirhouse.warehouse.stored import StoredTable

EVENT_ORDER_COLUMNS = ["ingestion_ts", "event_id"]

CUSTOMER_ATTRIBUTES = [
    "full_name",
    "age",
    "gender",
    "city",
    "state",
    "employment_type",
    "annual_income",
    "kyc_status",
    "customer_status",
    "effective_from",
]
# Overwritten from the customer's latest event (SCD Type 1). The other attributes keep their first-load values.
MUTABLE_ATTRIBUTES = [
    "full_name",
    "age",
    "city",
    "state",
    "annual_income",
    "kyc_status",
]

DEVICE_ATTRIBUTES = [
    "application_id",
    "device_type",
    "os_version",
    "browser",
    "ip_address",
    "latitude",
    "longitude",
]

# Maps each date dimension column to its source column in the generated calendar.
DATE_ATTRIBUTES = {
    "date_key": "date_key",
    "full_date": "full_date",
    "day_number": "day",
    "month_number": "month",
    "month_name": "month_name",
    "quarter_number": "quarter",
    "year_number": "year",
    "day_of_week": "day_name",
}

APPLICATION_ID_COLUMNS = ["event_id", "application_id"]
LOAN_TERM_COLUMNS = ["date_key", "requested_amount", "tenure_months", "interest_rate"]
FRAUD_COLUMNS = ["fraud_flag", "fraud_reason"]


class LoanStarSchema:
    """The persisted fact and dimension tables under one directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.customers = BucketedTable(spark, f"{folder}/dim_customer", "customer_id")
        self.devices = StoredTable(spark, f"{folder}/dim_device")
        self.credit = StoredTable(spark, f"{folder}/dim_credit_profile")
        self.dates = StoredTable(spark, f"{folder}/dim_date")
        self.fact = StoredTable(
            spark, f"{folder}/fact_loan_application", INGESTION_DATE_COLUMN
        )

    def merge_customers(self, staged_customers: DataFrame) -> None:
        """Upsert customers into the dimension, skipping updates older than the stored row.

        ``age`` is the difference in calendar years between the date of birth and the event's ingestion time.
        """
        customer_events = staged_customers.filter(
            col("customer_id").isNotNull()
        ).withColumns(
            {
                "age": calendar_years_between("date_of_birth", "ingestion_ts"),
                "effective_from": to_date("ingestion_ts"),
                "last_event": struct(*EVENT_ORDER_COLUMNS),
            }
        )
        immutable_attributes = [
            name for name in CUSTOMER_ATTRIBUTES if name not in MUTABLE_ATTRIBUTES
        ]
        latest_in_first_load = struct(-unix_date("effective_from"), "last_event")
        members = (
            customer_events.groupBy("customer_id")
            .agg(
                max_by(struct(*immutable_attributes), latest_in_first_load).alias(
                    "fixed"
                ),
                max_by(struct(*MUTABLE_ATTRIBUTES, "last_event"), "last_event").alias(
                    "changing"
                ),
            )
            .select("customer_id", "fixed.*", "changing.*")
            .withColumns(
                {"effective_to": lit(None).cast("date"), "is_current": lit(True)}
            )
            .select(
                "customer_id",
                *CUSTOMER_ATTRIBUTES,
                "effective_to",
                "is_current",
                "last_event",
            )
        )
        merge_dimension(
            self.customers,
            members,
            "customer_key",
            update_columns=MUTABLE_ATTRIBUTES,
            version="last_event",
        )

    def add_devices(self, staged_devices: DataFrame) -> int:
        """Insert new devices with the attributes of their earliest event and return the number inserted."""
        device_events = staged_devices.dropna(subset=["device_id"]).select(
            "device_id", *DEVICE_ATTRIBUTES, *EVENT_ORDER_COLUMNS
        )
        members = keep_first_per_key(
            device_events, ["device_id"], EVENT_ORDER_COLUMNS
        ).drop(*EVENT_ORDER_COLUMNS)
        return extend_dimension(self.devices, members, "device_key", ["device_id"])

    def add_credit_reports(self, bureau_lines: DataFrame) -> int:
        """Insert a credit profile for each new (customer, report date) pair and return the number inserted."""
        members = build_credit_profiles(bureau_lines)
        return extend_dimension(
            self.credit, members, "credit_key", ["customer_id", "report_date"]
        )

    @temporary_steps()
    def add_calendar_years(self, staged_applications: DataFrame) -> int:
        """Extend the date dimension to cover every year with an application and return the number of days inserted."""
        dated_applications = staged_applications.dropna(
            subset=["application_id", "application_ts"]
        )
        calendar_df = build_date_dimension_for_years(
            dated_applications.select(year("application_ts").alias("year"))
        )
        members = calendar_df.select(
            *(col(source).alias(name) for name, source in DATE_ATTRIBUTES.items())
        )
        return self.dates.append(find_new_rows(self.dates, members, ["date_key"]))

    @temporary_steps()
    def add_applications(self, staged_applications: DataFrame) -> int:
        """Insert new applications into the fact table and return the number inserted.

        Surrogate keys and fraud flags are derived from the stored dimensions.
        """
        applications = (
            staged_applications.dropna(subset=["application_id"])
            .withColumn("date_key", date_key("application_ts"))
            .select(
                *APPLICATION_ID_COLUMNS,
                "customer_id",
                "device_id",
                "channel",
                *LOAN_TERM_COLUMNS,
                INGESTION_DATE_COLUMN,
            )
            .dropDuplicates(["event_id"])
        )
        applications = find_new_rows(self.fact, applications, ["event_id"])

        scores = get_latest_profiles(self.credit.read(), "credit_key", "credit_score")
        applicants = (
            self.customers.read()
            .select("customer_id", "customer_key")
            .join(scores, "customer_id", "left")
        )
        devices = self.devices.read().select("device_id", "device_key", "device_type")
        applications = left_join_nullable_key(
            applications, applicants, "customer_id", "event_id"
        )
        applications = left_join_nullable_key(
            applications, devices, "device_id", "event_id"
        )

        fact_columns = [
            *APPLICATION_ID_COLUMNS,
            "customer_key",
            "device_key",
            "credit_key",
            *LOAN_TERM_COLUMNS,
            *FRAUD_COLUMNS,
            INGESTION_DATE_COLUMN,
        ]
        return self.fact.append(with_fraud_flags(applications).select(*fact_columns))

    def load(self, staged: StagingTables, bureau_lines: DataFrame) -> int:
        """Load the four dimensions, then the fact table, and return the number of new applications."""
        run_concurrently(
            self.spark,
            lambda: self.merge_customers(staged.customers),
            lambda: self.add_devices(staged.devices),
            lambda: self.add_credit_reports(bureau_lines),
            lambda: self.add_calendar_years(staged.applications),
        )
        return self.add_applications(staged.applications)

    def resolved_fact(self) -> DataFrame:
        """Return the fact table with its surrogate keys resolved to natural keys, report date and credit score."""
        return (
            self.fact.read()
            .join(
                self.customers.read().select("customer_key", "customer_id"),
                "customer_key",
                "left",
            )
            .join(
                self.devices.read().select("device_key", "device_id"),
                "device_key",
                "left",
            )
            .join(
                self.credit.read().select("credit_key", "report_date", "credit_score"),
                "credit_key",
                "left",
            )
            .select(
                *APPLICATION_ID_COLUMNS,
                "customer_id",
                "device_id",
                "report_date",
                "credit_score",
                *LOAN_TERM_COLUMNS,
                *FRAUD_COLUMNS,
            )
        )


def load_loans(
    events: DataFrame, bureau_files: str, folder: str, since: dt.date | None = None
) -> int:
    """Run the loan pipeline from events and bureau files through staging and the dimensions to the fact table.

    If ``since`` is set, only loads on or after that date are read. Returns the number of new applications.
    """
    spark = events.sparkSession
    in_load_window = in_interval("ingestion_ts", since)
    staging_area = StagingArea(spark, folder)
    staging_area.stage(events.filter(in_load_window))
    staged = StagingTables(
        *(table.filter(in_load_window) for table in staging_area.read())
    )
    bureau_lines = read_bureau_files(spark, bureau_files).filter(
        in_interval("loaded_on", since)
    )
    return LoanStarSchema(spark, folder).load(staged, bureau_lines)
