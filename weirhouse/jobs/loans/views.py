"""Named reporting views over the loan star schema, for dashboards and SQL users."""

from pyspark.sql import DataFrame, SparkSession

from weirhouse.jobs.loans.star import LoanStarSchema

# Pre-aggregate the fact table by key before joining a dimension, so a skewed device or customer key joins as one row.
VIEWS = {
    "applications_by_device": """
        SELECT device_type, sum(applications) AS applications
        FROM (SELECT device_key, count(*) AS applications FROM {fact} GROUP BY device_key)
        JOIN {devices} USING (device_key)
        GROUP BY device_type
    """,
    "active_loans_by_report": """
        SELECT customer_id, report_date, full_name, active_loans
        FROM {credit} JOIN {customers} USING (customer_id)
    """,
    "fraud_case_count": """
        SELECT count(*) AS applications, count_if(fraud_flag) AS fraud_cases FROM {fact}
    """,
    "risky_application_count": """
        SELECT coalesce(sum(applications), 0) AS risky_loans
        FROM (SELECT credit_key, count(*) AS applications FROM {fact} GROUP BY credit_key)
        WHERE credit_key IN (SELECT credit_key FROM {credit} WHERE credit_score_band = 'Risky')
    """,
    "applications_by_day": """
        SELECT days.*, zeroifnull(applications) AS application_count, zeroifnull(frauds) AS fraud_count
        FROM {dates} AS days
        LEFT JOIN (SELECT date_key, count(*) AS applications, count_if(fraud_flag) AS frauds FROM {fact} GROUP BY ALL)
        USING (date_key)
    """,
    # The ELSE branch is a catch-all, so it also includes minors and applicants with a null age.
    "applications_by_age_group": """
        SELECT
            CASE
                WHEN age BETWEEN 18 AND 30 THEN 'Early Starters'
                WHEN age BETWEEN 31 AND 60 THEN 'Mid Rangers'
                ELSE 'Senior Citizens'
            END AS age_group,
            sum(applications) AS applications
        FROM (SELECT customer_key, count(*) AS applications FROM {fact} GROUP BY customer_key)
        JOIN {customers} USING (customer_key)
        GROUP BY age_group
    """,
}


def create_views(star: LoanStarSchema, *names: str) -> list[DataFrame]:
    """Register the named views (all by default) as temporary views and return their DataFrames.

    Each is bound to the current snapshot of this star schema, so later loads and views of other star schemas do not
    affect it.
    """
    tables = {
        "fact": star.fact,
        "customers": star.customers,
        "devices": star.devices,
        "credit": star.credit,
        "dates": star.dates,
    }
    views = []
    for name in names or VIEWS:
        referenced_dfs = {
            alias: table.read()
            for alias, table in tables.items()
            if f"{{{alias}}}" in VIEWS[name]
        }
        views.append(star.spark.sql(VIEWS[name], **referenced_dfs))
        views[-1].createOrReplaceTempView(name)
    return views


def read_view(spark: SparkSession, folder: str, view: str) -> DataFrame:
    """Query one of the loan reporting views against the stored star schema."""
    if view not in VIEWS:
        raise ValueError(f"No view is named {view}; choose from {', '.join(VIEWS)}.")
    return create_views(LoanStarSchema(spark, folder), view)[0]
