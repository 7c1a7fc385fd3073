"""Silver layer: clean and cast the bronze tables and derive row-level indicators.

Country names are title-cased in all four tables because ``country`` is the gold table's join key. Ratio thresholds
are fractions although most sheets hold percentages; they are kept as defined by the business.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    initcap,
    length,
    lit,
    regexp_replace,
    substring,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from weirhouse.functions.columns import ColumnOrName, is_true
from weirhouse.functions.parsing import parse_columns
from weirhouse.jobs.marketplace.extracts import get_metric_types
from weirhouse.operators.combine import impute_mean

_USER_METRIC_TYPES = {
    **dict.fromkeys(
        ["socialnbfollowers", "socialnbfollows", "productssold", "productswished"],
        "int",
    ),
    **dict.fromkeys(
        ["productspassrate", "seniorityasmonths", "seniorityasyears"], "decimal(10,2)"
    ),
    **dict.fromkeys(
        ["hasanyapp", "hasandroidapp", "hasiosapp", "hasprofilepicture"], "boolean"
    ),
}
_DAYS_PER_YEAR = 365


def clean_users(bronze: DataFrame, today: dt.date) -> DataFrame:
    """Standardise each user's language, gender, title and account age."""
    language_code = col("language_code")
    gender = col("gender")
    account_age = col("account_age_years")
    users_df = parse_columns(
        bronze, {"dayssincelastlogin": "int", "seniority": "int", **_USER_METRIC_TYPES}
    ).withColumns(
        {
            "country": initcap("country"),
            "countrycode": upper("countrycode"),
            "language_full": when(language_code == "EN", "English")
            .when(language_code == "FR", "French")
            .otherwise("Other"),
            "gender": when(gender.startswith("M"), "Male")
            .when(gender.startswith("F"), "Female")
            .otherwise("Other"),
            "civilitytitle_clean": regexp_replace("civilitytitle", "Mme|Mrs", "Ms"),
            "account_age_years": _safe_ratio("seniority", lit(_DAYS_PER_YEAR)),
        }
    )
    title_prefix = substring("civilitytitle_clean", 1, 3)
    sep = lit("_")
    return users_df.select(
        "user_id",
        "country",
        "countrycode",
        "language_code",
        "language_full",
        "gender",
        "civilitytitle",
        "civilitytitle_clean",
        (length("civilitytitle") > 10).alias("flag_long_title"),
        zeroifnull("dayssincelastlogin").alias("dayssincelastlogin"),
        (col("dayssincelastlogin") / _DAYS_PER_YEAR).alias("years_since_last_login"),
        "seniority",
        "account_age_years",
        when(account_age < 1, "New")
        .when(account_age < 3, "Intermediate")
        .otherwise("Experienced")
        .alias("account_age_group"),
        concat(
            "gender", sep, "countrycode", sep, title_prefix, sep, "language_full"
        ).alias("user_descriptor"),
        lit(today.year).alias("current_year"),
        *_USER_METRIC_TYPES,
    )


def clean_buyers(bronze: DataFrame) -> DataFrame:
    """Cast per-country buyer metrics, fill null counts with 0 and add gender, wishlist and engagement indicators."""
    count_columns = [
        name
        for name, data_type in get_metric_types("buyers").items()
        if data_type == "int"
    ]
    return (
        _parse_sheet(bronze, "buyers")
        .fillna(0, count_columns)
        .withColumns(
            {
                "female_to_male_ratio": _safe_ratio(
                    "femalebuyers", _plus_one("malebuyers")
                ),
                "wishlist_to_purchase_ratio": _safe_ratio(
                    "totalproductswished", _plus_one("totalproductsbought")
                ),
                "high_engagement": is_true(col("boughtperwishlistratio") > 0.5),
                "growing_female_market": is_true(
                    col("femalebuyersratio") > col("topfemalebuyersratio")
                ),
            }
        )
    )


def clean_sellers(bronze: DataFrame) -> DataFrame:
    """Cast seller metrics per country and sex, and categorise them by size and pass rate.

    Null pass rates are imputed with the mean after categorisation, so they are always labelled ``Normal``.
    """
    seller_count = col("nbsellers")
    categorised_df = _parse_sheet(bronze, "sellers").withColumns(
        {
            "sex": upper("sex"),
            "seller_size_category": when(seller_count < 500, "Small")
            .when(seller_count < 2000, "Medium")
            .otherwise("Large"),
            "mean_products_listed_per_seller": _safe_ratio(
                "totalproductslisted", seller_count
            ),
            "high_seller_pass_rate": when(
                col("meansellerpassrate") > 0.75, "High"
            ).otherwise("Normal"),
        }
    )
    return impute_mean(categorised_df, "meansellerpassrate")


def clean_countries(bronze: DataFrame) -> DataFrame:
    """Cast per-country top-seller metrics and add performance and activity indicators."""
    performance = _safe_ratio(
        "toptotalproductssold", _plus_one("toptotalproductslisted")
    )
    offline_days = col("meanofflinedays")
    activity = (
        when(offline_days < 30, "Highly Active")
        .when(offline_days < 60, "Moderately Active")
        .otherwise("Low Activity")
    )
    return _parse_sheet(bronze, "countries").withColumns(
        {
            "top_seller_ratio": _safe_ratio("topsellers", "sellers"),
            "performance_indicator": performance,
            "high_female_seller_ratio": is_true(col("femalesellersratio") > 0.5),
            "high_performance": is_true(performance > 0.8),
            "activity_level": activity,
        }
    )


def _parse_sheet(bronze: DataFrame, name: str) -> DataFrame:
    return parse_columns(bronze, get_metric_types(name)).withColumn(
        "country", initcap("country")
    )


def _safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.round(try_divide(numerator, denominator), 2)


def _plus_one(column: str) -> Column:
    return col(column).cast("bigint") + 1
