"""The ride star schema: a daily trip fact table with vendor, payment and location dimensions.

Each load writes all four tables to a new folder and publishes them atomically, so an interrupted load has no effect.
Surrogate keys are hashes of the natural keys, so they are stable across loads.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    raise_error,
    struct,
    to_date,
    when,
    xxhash64,
)

from weirhouse.jobs.rides.codes import VENDORS
from weirhouse.jobs.rides.refine import REFINED_PATTERN, read_refined_trips
from weirhouse.plans.concurrency import map_concurrently
from weirhouse.plans.workspace import materialise, temporary_steps
from weirhouse.sources.formats import PARQUET
from weirhouse.warehouse.pointer import VersionedPointer

LOCATION = ["pickup_borough", "pickup_location", "dropoff_borough", "dropoff_location"]
MEASURES = [
    "total_trips",
    "total_revenue",
    "avg_distance",
    "avg_fare",
    "total_tips",
    "total_tolls",
]

# Each dimension's surrogate key and natural key.
DIMENSIONS = {
    "dim_vendor": ("vendor_key", ["vendor_id"]),
    "dim_payment": ("payment_key", ["payment_type"]),
    "dim_location": ("location_key", LOCATION),
}
SURROGATE_KEYS = [key for key, _ in DIMENSIONS.values()]
TABLES = [*DIMENSIONS, "fact_trips"]


@dataclass(frozen=True)
class RideStar:
    """The four star schema tables, each stored in a Parquet folder named after the table."""

    dim_vendor: DataFrame
    dim_payment: DataFrame
    dim_location: DataFrame
    fact_trips: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "RideStar":
        """Read the star schema from the latest completed load in ``folder``."""
        load_path = get_latest_load_path(spark, folder)
        return cls(*(spark.read.parquet(f"{load_path}/{name}") for name in TABLES))

    def resolved_fact(self) -> DataFrame:
        """Join the fact table to its dimensions to add the natural key columns."""
        return (
            self.fact_trips.join(self.dim_vendor, "vendor_key", "left")
            .join(self.dim_payment, "payment_key", "left")
            .join(self.dim_location, "location_key", "left")
            .select(
                *SURROGATE_KEYS,
                "vendor_id",
                "payment_type",
                *LOCATION,
                "trip_date",
                *MEASURES,
            )
        )


def get_latest_load_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the folder containing the four tables from the latest completed load."""
    load_name = VersionedPointer(spark, folder).get()
    if load_name is None:
        raise FileNotFoundError(f"No ride star has been loaded into {folder}.")
    return f"{folder}/{load_name}"


@temporary_steps()
def load_star(
    trips: DataFrame, folder: str, vendor_names: DataFrame | None = None
) -> RideStar:
    """Replace the star schema in ``folder``. Trips missing a vendor, payment type or location are kept with a null key.

    Trips are read once and aggregated to the fact table's grain, which avoids skew from busy locations. Vendor names
    come from a lookup table like ``codes.VENDORS``; unmatched vendors get a null name.
    """
    spark = trips.sparkSession
    load_name = f"load-{uuid.uuid4().hex}"
    surrogate_keys = {
        key: when(_all_not_null(columns), xxhash64(*columns))
        for key, columns in DIMENSIONS.values()
    }
    totals = materialise(
        _aggregate_daily_totals(trips).withColumns(surrogate_keys), "trip-totals"
    )
    tables = {name: _build_dimension(totals, *DIMENSIONS[name]) for name in DIMENSIONS}
    vendor_names = VENDORS.rows(spark) if vendor_names is None else vendor_names
    tables["dim_vendor"] = tables["dim_vendor"].join(vendor_names, "vendor_id", "left")
    tables["fact_trips"] = totals.select(*SURROGATE_KEYS, "trip_date", *MEASURES)
    stored_tables = map_concurrently(
        spark,
        lambda name: PARQUET.store(tables[name], f"{folder}/{load_name}/{name}"),
        TABLES,
    )
    VersionedPointer(spark, folder).set(load_name)
    return RideStar(*stored_tables)


def load_star_from_files(
    spark: SparkSession, refined: str, folder: str, pattern: str = REFINED_PATTERN
) -> dict[str, int]:
    """Load the refined trip files into the star schema and return the row count of each table."""
    tables = vars(load_star(read_refined_trips(spark, refined, pattern), folder))
    return dict(
        zip(
            tables,
            map_concurrently(spark, lambda table: table.count(), tables.values()),
        )
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def _build_dimension(
    totals: DataFrame, surrogate_key: str, natural_key: Sequence[str]
) -> DataFrame:
    """Build a dimension with one row per surrogate key. The load fails in the unlikely event of a hash collision."""
    key_struct = struct(*natural_key)
    collision_error = raise_error(f"Two members have the same {surrogate_key}.")
    member = when(F.min(key_struct) == F.max(key_struct), F.min(key_struct)).otherwise(
        collision_error
    )
    return (
        totals.dropna(subset=[surrogate_key])
        .groupBy(surrogate_key)
        .agg(member.alias("member"))
        .select(surrogate_key, "member.*")
    )


def _aggregate_daily_totals(trips: DataFrame) -> DataFrame:
    location_columns = [
        when(_all_not_null(LOCATION), col(name)).alias(name) for name in LOCATION
    ]
    return trips.groupBy(
        "vendor_id",
        "payment_type",
        *location_columns,
        to_date("pickup_datetime").alias("trip_date"),
    ).agg(
        count("*").alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
        avg("trip_distance").alias("avg_distance"),
        avg("fare_amount").alias("avg_fare"),
        F.sum("tip_amount").alias("total_tips"),
        F.sum("tolls_amount").alias("total_tolls"),
    )
