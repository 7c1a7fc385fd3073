"""Standardise customer names, contact details and birth dates."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    col,
    date_add,
    datediff,
    dayofmonth,
    get,
    initcap,
    lit,
    lower,
    lpad,
    month,
    trim,
    trunc,
    upper,
    weekday,
    weekofyear,
)

from weirhouse.functions.dates import (
    calendar_years_between,
    completed_years_between,
    day_name,
    is_leap_year,
)
from weirhouse.functions.parsing import parse_day_first_date
from weirhouse.functions.text import extract_digits, words


def standardise_customers(customers_df: DataFrame) -> DataFrame:
    """Normalise the case and format of text fields and split the address into distinct words."""
    address_words = col("address_words")
    return customers_df.withColumn(
        "address_words", array_distinct(words(lower("address")))
    ).select(
        "customer_id",
        initcap(trim("first_name")).alias("first_name"),
        upper("city").alias("city"),
        lower("email").alias("email"),
        extract_digits("phone").alias("phone"),
        lpad("zip_code", 6, "0").alias("zip_code"),
        address_words,
        array_size(address_words).alias("word_count"),
        get(address_words, 0).alias("house_number"),
        array_join(F.slice(address_words, 2, array_size(address_words)), " ").alias(
            "street"
        ),
    )


def with_birth_features(
    df: DataFrame, date_col: str, today: dt.date, *, strict: bool = False
) -> DataFrame:
    """Parse ``date_col`` as a day-first birth date and add calendar features and the age as of ``today``.

    Invalid dates yield nulls, or fail the query if ``strict``. The fractional part of ``age_months`` assumes
    31-day months.
    """
    birth_date = col("birth_date")
    as_of_date = lit(today)
    age_months = (
        12 * calendar_years_between(birth_date, as_of_date)
        + (today.month - month(birth_date))
        + (today.day - dayofmonth(birth_date)) / 31
    )
    return df.withColumn(
        "birth_date", parse_day_first_date(date_col, strict=strict)
    ).withColumns(
        {
            "iso_week": weekofyear(birth_date),
            "weekday_no": weekday(birth_date),
            "day_name": day_name(birth_date),
            "is_leap_year": is_leap_year(birth_date),
            "month_start": trunc(birth_date, "month"),
            "plus_5_days": date_add(birth_date, 5),
            "age_days": datediff(as_of_date, birth_date),
            "age_years": completed_years_between(birth_date, as_of_date),
            "age_months": age_months,
        }
    )
