"""DuckDB SQL that computes the expected results of the marketplace queries."""

from weirhouse.jobs.marketplace.extracts import get_metric_types
from weirhouse.jobs.sql_fragments import round_half_up, try_parse, title_case


def _parse_columns_sql(sql_type: str, *columns: str) -> str:
    return ", ".join(f"{try_parse(name, sql_type)} AS {name}" for name in columns)


def _sheet_sql(name: str, missing_count: str = "NULL") -> str:
    count_columns = [
        column
        for column, data_type in get_metric_types(name).items()
        if data_type == "int"
    ]
    decimals_sql = _parse_columns_sql(
        "DECIMAL(10,2)",
        *(column for column in get_metric_types(name) if column not in count_columns),
    )
    count_exprs = (
        f"coalesce({try_parse(column, 'INTEGER')}, {missing_count}) AS {column}"
        for column in count_columns
    )
    metrics_sql = ", ".join([decimals_sql, *count_exprs])
    sex_sql = "upper(sex) AS sex," if name == "sellers" else ""
    return f"(SELECT {title_case('country')} AS country, {sex_sql} {metrics_sql} FROM market_sheets WHERE sheet = '{name}')"


def _ratio_sql(numerator: str, denominator: str) -> str:
    return (
        round_half_up(f"{numerator} / nullif({denominator}, 0)", "DECIMAL(18,2)")
        + "::DOUBLE"
    )


MARKET_SILVER_USERS = f"""
    SELECT * REPLACE (coalesce(dayssincelastlogin, 0) AS dayssincelastlogin),
        length(civilitytitle) > 10 AS flag_long_title,
        dayssincelastlogin / 365 AS years_since_last_login,
        {_ratio_sql("seniority", "365")} AS account_age_years,
        CASE WHEN account_age_years < 1 THEN 'New' WHEN account_age_years < 3 THEN 'Intermediate' ELSE 'Experienced' END
            AS account_age_group,
        gender || '_' || countrycode || '_' || left(civilitytitle_clean, 3) || '_' || language_full AS user_descriptor,
        2025 AS current_year
    FROM (
        SELECT user_id, {title_case("country")} AS country, upper(countrycode) AS countrycode, language_code,
            CASE language_code WHEN 'EN' THEN 'English' WHEN 'FR' THEN 'French' ELSE 'Other' END AS language_full,
            CASE left(gender, 1) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Other' END AS gender,
            civilitytitle, replace(replace(civilitytitle, 'Mme', 'Ms'), 'Mrs', 'Ms') AS civilitytitle_clean,
            {_parse_columns_sql("INTEGER", "dayssincelastlogin", "seniority", "socialnbfollowers", "socialnbfollows")},
            {_parse_columns_sql("INTEGER", "productssold", "productswished")},
            {_parse_columns_sql("DECIMAL(10,2)", "productspassrate", "seniorityasmonths", "seniorityasyears")},
            {_parse_columns_sql("BOOLEAN", "hasanyapp", "hasandroidapp", "hasiosapp", "hasprofilepicture")}
        FROM market_users
    )
"""

MARKET_SILVER_BUYERS = f"""
    SELECT *, {_ratio_sql("femalebuyers", "malebuyers + 1")} AS female_to_male_ratio,
        {_ratio_sql("totalproductswished", "totalproductsbought + 1")} AS wishlist_to_purchase_ratio,
        (boughtperwishlistratio > 0.5) IS TRUE AS high_engagement,
        (femalebuyersratio > topfemalebuyersratio) IS TRUE AS growing_female_market
    FROM {_sheet_sql("buyers", missing_count="0")}
"""

MARKET_SILVER_SELLERS = f"""
    SELECT * REPLACE (
            coalesce(meansellerpassrate, {round_half_up("avg(meansellerpassrate) OVER ()", "DECIMAL(10,2)")})
            AS meansellerpassrate
        ),
        CASE WHEN nbsellers < 500 THEN 'Small' WHEN nbsellers < 2000 THEN 'Medium' ELSE 'Large' END
            AS seller_size_category,
        {_ratio_sql("totalproductslisted", "nbsellers")} AS mean_products_listed_per_seller,
        if(meansellerpassrate > 0.75, 'High', 'Normal') AS high_seller_pass_rate
    FROM {_sheet_sql("sellers")}
"""

MARKET_SILVER_COUNTRIES = f"""
    SELECT *, {_ratio_sql("topsellers", "sellers")} AS top_seller_ratio,
        {_ratio_sql("toptotalproductssold", "toptotalproductslisted + 1")} AS performance_indicator,
        (femalesellersratio > 0.5) IS TRUE AS high_female_seller_ratio,
        (performance_indicator > 0.8) IS TRUE AS high_performance,
        CASE WHEN meanofflinedays < 30 THEN 'Highly Active' WHEN meanofflinedays < 60 THEN 'Moderately Active'
            ELSE 'Low Activity' END AS activity_level
    FROM {_sheet_sql("countries")}
"""

MARKET_USER_CHUNKS = """
    SELECT row_number() OVER (ORDER BY user_id) - 1 AS row_no,
        (row_no // ((count(*) OVER () + 4) // 5) + 1)::INTEGER AS chunk_no, user_id, country
    FROM market_users
"""
