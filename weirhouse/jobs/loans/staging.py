"""Flatten nested loan events into typed customer, application and device staging tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.parsing import parse_as, parse_day_first_date
from weirhouse.operators.dedup import keep_first_per_key
from weirhouse.plans.concurrency import map_concurrently
from weirhouse.plans.workspace import materialise, temporary_steps
from weirhouse.streaming.json_inbox import start_json_inbox
from weirhouse.warehouse.edits import find_new_rows
from weirhouse.warehouse.stored import StoredTable

EVENT_SCHEMA = """
    event_id string,
    event_ts string,
    customer struct<
        customer_id: string, full_name: string, date_of_birth: string, gender: string, city: string, state: string,
        pincode: string, employment_type: string, annual_income: bigint, account_open_date: string,
        kyc_status: string, customer_status: string
    >,
    application struct<
        application_id: string, channel: string, loan_product: string, purpose: string, requested_amount: bigint,
        tenure_months: int, interest_rate: double, branch_cd: string, application_status: string
    >,
    device struct<
        device_id: string, device_type: string, os_version: string, browser: string, ip_address: string,
        latitude: double, longitude: double
    >,
    ingestion_ts timestamp_ntz
"""

# The date of ``ingestion_ts``. Redelivered events are exact duplicates, so deduplication only checks that day's events.
INGESTION_DATE_COLUMN = "ingested_on"

# Fields that are cast to decimal during staging, rounding half up.
_DECIMAL_TYPES = {
    "annual_income": "decimal(18,2)",
    "requested_amount": "decimal(18,2)",
    "interest_rate": "decimal(5,2)",
    "latitude": "decimal(10,6)",
    "longitude": "decimal(10,6)",
}


class StagingTables(NamedTuple):
    """The three staging tables. Each has one row per event, including its ``event_id`` and ingestion time."""

    customers: DataFrame
    applications: DataFrame
    devices: DataFrame


def split_events(events: DataFrame) -> StagingTables:
    """Split events into the three typed staging tables. Invalid dates, timestamps and amounts become null."""
    events = events.withColumns(
        {
            "event_ts": parse_as("event_ts", "timestamp_ntz"),
            INGESTION_DATE_COLUMN: to_date("ingestion_ts"),
        }
    )

    def select_and_cast(*fields: str) -> DataFrame:
        df = events.select("event_id", "ingestion_ts", INGESTION_DATE_COLUMN, *fields)
        return df.withColumns(
            {
                name: col(name).try_cast(_DECIMAL_TYPES[name])
                for name in df.columns
                if name in _DECIMAL_TYPES
            }
        )

    parsed_dates = {
        name: parse_day_first_date(name)
        for name in ("date_of_birth", "account_open_date")
    }
    applications = select_and_cast(
        "event_ts", "customer.customer_id", "device.device_id", "application.*"
    )
    return StagingTables(
        customers=select_and_cast("customer.*").withColumns(parsed_dates),
        applications=applications.withColumnsRenamed(
            {"event_ts": "application_ts", "branch_cd": "branch_id"}
        ),
        devices=select_and_cast("event_ts", "application.application_id", "device.*"),
    )


class StagingArea:
    """The persisted staging tables under one directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.customers = StoredTable(
            spark, f"{folder}/stg_customer", INGESTION_DATE_COLUMN
        )
        self.applications = StoredTable(
            spark, f"{folder}/stg_loan_application", INGESTION_DATE_COLUMN
        )
        self.devices = StoredTable(
            spark, f"{folder}/stg_application_device", INGESTION_DATE_COLUMN
        )

    def read(self) -> StagingTables:
        """Read all three staging tables."""
        return StagingTables(
            self.customers.read(), self.applications.read(), self.devices.read()
        )

    def side_by_side(self) -> DataFrame:
        """Join the three staging tables on ``event_id``, returning one row per event."""
        customers, applications, devices = self.read()
        applications = applications.drop(
            "ingestion_ts", INGESTION_DATE_COLUMN, "customer_id", "device_id"
        )
        devices = devices.drop("ingestion_ts", INGESTION_DATE_COLUMN, "application_id")
        return customers.join(applications, "event_id").join(devices, "event_id")

    @temporary_steps()
    def stage(self, events: DataFrame) -> None:
        """Append the events missing from each table, including late arrivals. Safe to rerun after a partial failure.

        Deduplicating against the target tables instead of streaming state avoids both a watermark and unbounded state
        growth.
        """
        deduplicated_events = keep_first_per_key(
            events.dropna(subset=["event_id"]), ["event_id"], ["ingestion_ts"]
        )
        tables = (self.customers, self.applications, self.devices)
        df_by_table = dict(
            zip(tables, split_events(materialise(deduplicated_events, "loan-events")))
        )
        map_concurrently(
            events.sparkSession,
            lambda table: table.append(
                find_new_rows(table, df_by_table[table], ["event_id"])
            ),
            tables,
        )


def start_staging(
    spark: SparkSession, inbox: str, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that stages each JSON Lines loan event in ``inbox`` once and quarantines malformed records."""
    staging_area = StagingArea(spark, folder)

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_area.stage(batch_df)

    return start_json_inbox(
        spark,
        inbox,
        EVENT_SCHEMA,
        stage_batch,
        folder=folder,
        errors=f"{folder}/errors",
        every=every,
    )
