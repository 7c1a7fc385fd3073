"""Static lookup tables for taxi trip records: payment types, vendors and rates."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from weirhouse.operators.combine import join_lookup
from weirhouse.plans.concurrency import map_concurrently
from weirhouse.plans.literals import create_literal_table
from weirhouse.sources.formats import JSON_LINES


class LookupTable(NamedTuple):
    """A mapping of codes to descriptions, published in the subfolder ``name``."""

    name: str
    schema: str
    meanings: Mapping[int, str]

    def rows(self, spark: SparkSession) -> DataFrame:
        """Build a DataFrame from the in-memory mapping."""
        return create_literal_table(spark, self.meanings.items(), self.schema)

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the published table from ``folder``."""
        return JSON_LINES.read(spark, f"{folder}/{self.name}", self.schema, strict=True)


# Codes used in taxi trip records.
PAYMENT_TYPES = LookupTable(
    "payment_types",
    "payment_type_id int, description string",
    {
        1: "Credit card",
        2: "Cash",
        3: "No charge",
        4: "Dispute",
        5: "Unknown",
        6: "Voided trip",
    },
)
VENDORS = LookupTable(
    "vendors",
    "vendor_id bigint, vendor_name string",
    {1: "Creative Mobile Technologies", 2: "VeriFone"},
)
RATES = LookupTable(
    "rates",
    "rate_code_id int, rate_description string",
    {
        1: "Standard rate",
        2: "JFK",
        3: "Newark",
        4: "Nassau/Westchester",
        5: "Negotiated fare",
        6: "Group ride",
    },
)
UNKNOWN_CODE = 0

# Maps the rate names used in trip messages to rate codes.
_RATE_CODES = {
    "Standard": 1,
    "Airfield": 2,
    "Out of town": 4,
    "Negotiated": 5,
    "Group ride": 6,
}


def publish_codes(spark: SparkSession, folder: str) -> None:
    """Write the payment type, vendor and rate lookup tables as JSON Lines."""

    def write_table(table: LookupTable) -> None:
        JSON_LINES.write(table.rows(spark).coalesce(1), f"{folder}/{table.name}")

    map_concurrently(spark, write_table, (PAYMENT_TYPES, VENDORS, RATES))


def with_payment_code(trips: DataFrame, folder: str) -> DataFrame:
    """Add ``payment_type_id`` from the published lookup table, matching on the exact description."""
    payment_codes = PAYMENT_TYPES.read(trips.sparkSession, folder).withColumnRenamed(
        "description", "payment_type"
    )
    return join_lookup(
        trips, payment_codes, "payment_type", "payment_type_id", UNKNOWN_CODE
    )


def totals_by_vendor_and_rate(
    trips: DataFrame, vendors: DataFrame, folder: str
) -> DataFrame:
    """Aggregate trips, revenue and tolls by vendor and rate, and look up vendor names and rate descriptions."""
    rate_code_id = coalesce(
        *(when(col("rate_code") == name, code) for name, code in _RATE_CODES.items()),
        lit(UNKNOWN_CODE),
    )
    totals = trips.groupBy("vendor_id", rate_code_id.alias("rate_code_id")).agg(
        count("*").alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("tolls_amount").alias("total_tolls"),
    )
    enriched_totals = join_lookup(totals, vendors, "vendor_id", "vendor_name")
    return join_lookup(
        enriched_totals,
        RATES.read(trips.sparkSession, folder),
        "rate_code_id",
        "rate_description",
    ).select(
        "vendor_id",
        "vendor_name",
        "rate_code_id",
        "rate_description",
        "total_trips",
        "total_revenue",
        "total_tolls",
    )
