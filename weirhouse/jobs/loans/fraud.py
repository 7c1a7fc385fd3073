"""Fraud detection: per-application rules, streaming alerts and rings of linked applicants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from weirhouse.functions.columns import is_true
from weirhouse.jobs.loans.credit import build_credit_profiles, get_latest_profiles
from weirhouse.jobs.loans.staging import INGESTION_DATE_COLUMN
from weirhouse.operators.combine import join_skewed, left_join_nullable_key
from weirhouse.operators.components import find_connected_components
from weirhouse.plans.workspace import materialise
from weirhouse.streaming.sinks import Stream, start_foreach_batch
from weirhouse.warehouse.edits import find_new_rows
from weirhouse.warehouse.stored import StoredTable

MIN_TRUSTED_SCORE = 600
MAX_TRUSTED_AMOUNT = 1_000_000

ALERT_COLUMNS = [
    "event_id",
    "application_id",
    "customer_id",
    "credit_score",
    "requested_amount",
    "fraud_reason",
]


def with_fraud_flags(applications: DataFrame) -> DataFrame:
    """Add ``fraud_flag`` and ``fraud_reason`` based on credit score, amount, channel and device type.

    The first matching rule sets the reason. The rule for web applications from unknown devices sets only the flag.
    """
    is_low_score = col("credit_score") < MIN_TRUSTED_SCORE
    is_high_amount = col("requested_amount") > MAX_TRUSTED_AMOUNT
    is_unknown_web_device = (col("channel") == "WEB") & (
        col("device_type") == "UNKNOWN"
    )
    return applications.withColumns(
        {
            "fraud_flag": is_true(
                is_low_score | is_high_amount | is_unknown_web_device
            ),
            "fraud_reason": when(is_low_score, "Low Credit Score").when(
                is_high_amount, "High Loan Amount"
            ),
        }
    )


def start_alerts(
    events: Stream, bureau_lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that appends one alert per flagged application, using a startup snapshot of credit scores."""
    scores = materialise(
        get_latest_profiles(build_credit_profiles(bureau_lines), "credit_score"),
        "credit-scores",
    )
    alerts_table = StoredTable(events.sparkSession, folder, INGESTION_DATE_COLUMN)
    applications = events.select(
        "event_id",
        "application.application_id",
        "application.requested_amount",
        "application.channel",
        "customer.customer_id",
        "device.device_type",
        to_date("ingestion_ts").alias(INGESTION_DATE_COLUMN),
    ).filter(col("application_id").isNotNull())

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts = (
            with_fraud_flags(
                left_join_nullable_key(batch_df, scores, "customer_id", "event_id")
            )
            .filter("fraud_flag")
            .select(*ALERT_COLUMNS, INGESTION_DATE_COLUMN)
            .dropDuplicates(["event_id"])
        )
        alerts_table.append(find_new_rows(alerts_table, alerts, ["event_id"]), batch_id)

    return start_foreach_batch(applications, folder, write_alerts, every=every)


def fraud_rings(events: DataFrame) -> DataFrame:
    """Group applicants into connected components (rings) linked by a shared device or IP address.

    ``ring_id`` is the smallest customer ID in the ring. Customers sharing a device or address each get an edge to the
    smallest ID among them rather than to one another, so the edge count stays linear instead of quadratic, even for
    a gateway with a million users.
    """
    customer_events = events.filter(col("customer.customer_id").isNotNull())
    customer_devices = customer_events.select(
        "customer.customer_id", "device.device_id", "device.ip_address"
    )
    customer_identifiers = (
        customer_devices.unpivot(
            "customer_id", ["device_id", "ip_address"], "kind", "value"
        )
        .filter(col("value") != "")
        .distinct()
    )
    shared_identifiers = (
        customer_identifiers.groupBy("kind", "value")
        .agg(F.min("customer_id").alias("first_user"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = join_skewed(
        customer_identifiers, shared_identifiers, ["kind", "value"]
    ).select("customer_id", "first_user")

    non_root_members = find_connected_components(edges).toDF("customer_id", "ring_id")
    ring_sizes = non_root_members.groupBy("ring_id").agg(
        (count("*") + 1).alias("ring_size")
    )
    root_members = ring_sizes.withColumn("customer_id", col("ring_id"))
    members = join_skewed(non_root_members, ring_sizes, ["ring_id"]).unionByName(
        root_members
    )
    return (
        customer_devices.select("customer_id")
        .distinct()
        .join(members, "customer_id", "left")
        .select(
            "customer_id",
            coalesce("ring_id", "customer_id").alias("ring_id"),
            coalesce("ring_size", lit(1)).alias("ring_size"),
        )
    )
