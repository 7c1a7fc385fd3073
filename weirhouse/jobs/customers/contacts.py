"""Build a unified contact directory and mailing labels from customers and restaurants."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_append,
    array_insert,
    array_join,
    array_max,
    col,
    concat,
    concat_ws,
    current_date,
    format_string,
    greatest,
    length,
    lit,
    nullif,
    repeat,
    rpad,
    transform,
    trim,
    upper,
)

from weirhouse.functions.dates import completed_years_between
from weirhouse.operators.combine import union_by_name
from weirhouse.operators.dedup import keep_last_per_key
from weirhouse.operators.shaping import conform_to_schema

_CONTACT_COLUMNS = ["email", "phone", "city"]

DIRECTORY_SCHEMA = """
    contact_id string NOT NULL, name string, address string, city string, state string, zip_code string,
    is_active boolean, listed_on date
"""


def union_contacts(customers_df: DataFrame, restaurants_df: DataFrame) -> DataFrame:
    """Union and deduplicate customer and restaurant contacts. Name columns missing from either source are null."""
    customer_contacts_df = customers_df.select(
        "first_name", "last_name", *_CONTACT_COLUMNS
    )
    restaurant_contacts_df = restaurants_df.select("restaurant_name", *_CONTACT_COLUMNS)
    return (
        union_by_name([customer_contacts_df, restaurant_contacts_df])
        .select("first_name", "last_name", "restaurant_name", *_CONTACT_COLUMNS)
        .distinct()
    )


def build_contact_directory(
    customers_df: DataFrame, restaurants_df: DataFrame, today: dt.date | None = None
) -> DataFrame:
    """Combine the latest record for each customer and restaurant into one table.

    Customers have no active flag, so ``is_active`` defaults to true. Restaurants have no registration date, so
    ``listed_on`` defaults to ``today``.
    """
    defaults = {
        "is_active": "true",
        "listed_on": lit(today) if today else current_date(),
    }
    latest_customers_df = keep_last_per_key(
        customers_df, ["customer_id"], ["load_timestamp"]
    ).withColumns(
        {
            "contact_id": format_string("C%010d", "customer_id"),
            "name": concat_ws(" ", trim("first_name"), trim("last_name")),
        }
    )
    latest_restaurants_df = keep_last_per_key(
        restaurants_df, ["restaurant_id"], ["load_timestamp"]
    ).withColumn("contact_id", format_string("R%010d", "restaurant_id"))
    renames = {"registration_date": "listed_on", "restaurant_name": "name"}
    return union_by_name(
        conform_to_schema(df.withColumnsRenamed(renames), DIRECTORY_SCHEMA, defaults)
        for df in (latest_customers_df, latest_restaurants_df)
    )


def build_anniversary_labels(
    contacts_df: DataFrame, today: dt.date, width: int = 32
) -> DataFrame:
    """Return the next listing anniversary and a bordered address label for each active directory contact.

    Empty lines are omitted. ``width`` is a minimum: labels expand to fit long lines instead of truncating them.
    """
    city_line = concat_ws(
        " ", *(nullif(trim(name), lit("")) for name in ("city", "state", "zip_code"))
    )
    lines = F.filter(
        array(trim("name"), trim("address"), upper(city_line)), lambda line: line != ""
    )
    inner_width = greatest(array_max(transform("lines", length)), lit(width))
    border = concat(lit("+"), repeat(lit("-"), col("inner")), lit("+"))
    padded_lines = transform(
        "lines", lambda line: format_string("|%s|", rpad(line, col("inner"), " "))
    )
    anniversary_years = greatest(
        completed_years_between("listed_on", lit(today)) + 1, lit(1)
    )
    return (
        contacts_df.filter("is_active")
        .withColumn("lines", lines)
        .withColumn("inner", inner_width)
        .select(
            "contact_id",
            add_months("listed_on", 12 * anniversary_years).alias("next_anniversary"),
            array_join(
                array_append(array_insert(padded_lines, 1, border), border), "\n"
            ).alias("label"),
        )
    )
