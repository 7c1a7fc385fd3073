import datetime as dt
from decimal import Decimal

from tests.support import records, collect_sorted_rows
from weirhouse.jobs.marketplace import layers, silver
from weirhouse.jobs.marketplace.extracts import SHEET_COLUMNS
from weirhouse.sources.formats import PARQUET

USER_COLUMNS = """
    user_id country countrycode language_code gender civilitytitle dayssincelastlogin seniority socialnbfollowers
    socialnbfollows productssold productswished seniorityasmonths seniorityasyears productspassrate
    hasanyapp hasandroidapp hasiosapp hasprofilepicture
""".split()


def make_extract_df(spark, extract_name: str, *rows: dict):
    return records(
        spark,
        ", ".join(
            f"{column} string"
            for column in SHEET_COLUMNS.get(extract_name, USER_COLUMNS)
        ),
        *rows,
    )


def test_clean_users_buckets_rounded_account_age_and_fills_null_login_days_last(spark):
    users_df = make_extract_df(
        spark,
        "users",
        *(
            {"seniority": days, "dayssincelastlogin": "n/a"}
            for days in ("363", "364", "1094", "")
        ),
    )
    cleaned_df = silver.clean_users(users_df, dt.date(2025, 1, 1))
    assert dict(collect_sorted_rows(cleaned_df, "seniority", "account_age_group")) == {
        363: "New",
        364: "Intermediate",
        1094: "Experienced",
        None: "Experienced",
    }
    assert set(
        collect_sorted_rows(
            cleaned_df,
            "dayssincelastlogin",
            "years_since_last_login",
            "user_descriptor",
        )
    ) == {(0, None, None)}


def test_clean_sellers_classifies_pass_rate_before_imputing_nulls(spark):
    sellers_df = make_extract_df(
        spark,
        "sellers",
        {"nbsellers": "0", "totalproductslisted": "5"},
        {"nbsellers": "500", "meansellerpassrate": "0.75"},
        {
            "nbsellers": "2000",
            "totalproductslisted": "2010",
            "meansellerpassrate": "0.80",
        },
    )
    columns = (
        "nbsellers",
        "seller_size_category",
        "mean_products_listed_per_seller",
        "high_seller_pass_rate",
        "meansellerpassrate",
    )
    assert collect_sorted_rows(silver.clean_sellers(sellers_df), *columns) == [
        (0, "Small", None, "Normal", Decimal("0.78")),
        (500, "Medium", None, "Normal", Decimal("0.75")),
        (2000, "Large", 1.01, "High", Decimal("0.80")),
    ]


def test_gold_joins_on_normalized_country_and_is_overwritten_on_rerun(spark, folder):
    extracts = {
        "users": [
            {"country": "ÉTA-NORD sud", "productssold": "3"},
            {"country": None, "productssold": "4"},
        ],
        "buyers": [{"country": "éta-nord SUD"}, {"country": None, "buyers": "7"}],
        "sellers": [{"country": "Éta-Nord Sud", "sex": sex} for sex in ("f", "m")]
        + [{"country": "lonely", "sex": "f"}],
        "countries": [],
    }
    for extract_name, rows in extracts.items():
        PARQUET.write(
            make_extract_df(spark, extract_name, *rows), f"{folder}/raw/{extract_name}"
        )
    layers.load_marketplace(spark, f"{folder}/raw", folder, dt.date(2025, 1, 1))
    gold_df = layers.load_marketplace(
        spark, f"{folder}/raw", folder, dt.date(2025, 1, 1)
    )

    assert collect_sorted_rows(
        gold_df, "country", "users_productssold", "buyers_total", "sellers_sex"
    ) == [
        (None, None, 7, None),
        (None, 4, None, None),
        ("Lonely", None, None, "F"),
        ("Éta-nord Sud", 3, 0, "F"),
        ("Éta-nord Sud", 3, 0, "M"),
    ]
    assert collect_sorted_rows(layers.get_layer_stats(spark, f"{folder}/bronze")) == [
        ("buyers", 2, 1),
        ("countries", 0, 0),
        ("sellers", 3, 2),
        ("users", 2, 1),
    ]
