"""DuckDB SQL that computes the expected results of the loan queries, excluding surrogate keys."""

from weirhouse.jobs.sql_fragments import parse_day_first_date, round_half_up, try_parse

LOAN_TABLES = f"""
    WITH flat AS (
        SELECT DISTINCT event_id, event_ts, ingestion_ts, unnest(customer), unnest(application), unnest(device)
        FROM loan_events
    ), applicants AS (
        SELECT *, year(ingestion_ts) - year({parse_day_first_date("date_of_birth")}) AS age
        FROM flat WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_ts DESC, event_id DESC) = 1
    ), devices AS (
        SELECT * FROM flat WHERE device_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ingestion_ts, event_id) = 1
    ), reports AS (
        SELECT * FROM (SELECT * REPLACE (replace(customer_id, '_', '') AS customer_id) FROM credit_reports)
        WHERE customer_id IS NOT NULL AND report_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id, report_date ORDER BY loaded_on, line_id) = 1
    ), latest_reports AS (
        SELECT * FROM reports QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY report_date DESC) = 1
    ), judged AS (
        SELECT flat.*, report_date, credit_score, devices.device_type AS first_device_type,
            CASE WHEN credit_score < 600 THEN 'Low Credit Score'
                WHEN flat.requested_amount > 1000000 THEN 'High Loan Amount' END AS fraud_reason,
            fraud_reason IS NOT NULL OR (flat.channel = 'WEB' AND first_device_type = 'UNKNOWN') IS TRUE AS fraud_flag
        FROM flat LEFT JOIN latest_reports USING (customer_id) LEFT JOIN devices USING (device_id)
        WHERE flat.application_id IS NOT NULL
    )
"""

LOAN_DIM_CUSTOMER_WITHOUT_KEYS = f"""
    {LOAN_TABLES}, inserted AS (
        SELECT * FROM flat
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY ingestion_ts::DATE, ingestion_ts DESC, event_id DESC
        ) = 1
    )
    SELECT customer_id, a.full_name, a.age, i.gender, a.city, a.state, i.employment_type, a.annual_income, a.kyc_status,
        i.customer_status, i.ingestion_ts::DATE AS effective_from, NULL AS effective_to, true AS is_current
    FROM applicants a JOIN inserted i USING (customer_id)
"""

LOAN_DIM_DEVICE_WITHOUT_KEYS = f"""
    {LOAN_TABLES}
    SELECT device_id, application_id, device_type, os_version, browser, ip_address,
        {round_half_up("latitude", "DECIMAL(10,6)")} AS latitude, {round_half_up("longitude", "DECIMAL(10,6)")} AS longitude
    FROM devices
"""

LOAN_DIM_DATE = f"""
    {LOAN_TABLES}, dated AS (
        SELECT ({try_parse("event_ts", "TIMESTAMP")})::DATE AS full_date, fraud_flag FROM judged
    ), days AS (
        SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS full_date
        FROM (SELECT DISTINCT year(full_date) AS y FROM dated)
    )
    SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_key, full_date, day(full_date) AS day_number,
        month(full_date) AS month_number, monthname(full_date) AS month_name, quarter(full_date) AS quarter_number,
        year(full_date) AS year_number, dayname(full_date) AS day_of_week,
        count(fraud_flag) AS application_count, count(*) FILTER (fraud_flag) AS fraud_count
    FROM days LEFT JOIN dated USING (full_date) GROUP BY full_date
"""

LOAN_BY_DEVICE = f"""
    {LOAN_TABLES}
    SELECT first_device_type AS device_type, count(*) AS applications FROM judged WHERE device_id IS NOT NULL GROUP BY 1
"""

LOAN_BY_AGE_GROUP = f"""
    {LOAN_TABLES}
    SELECT CASE WHEN age IS NULL OR age < 18 OR age > 60 THEN 'Senior Citizens'
            WHEN age <= 30 THEN 'Early Starters' ELSE 'Mid Rangers' END AS age_group,
        count(*) AS applications
    FROM judged JOIN applicants USING (customer_id) GROUP BY 1
"""

LOAN_ACTIVE_LOANS = f"""
    {LOAN_TABLES}
    SELECT customer_id, report_date, full_name, active_loans FROM reports JOIN applicants USING (customer_id)
"""

LOAN_RISK_SUMMARY = f"""
    {LOAN_TABLES}
    SELECT count(*) AS applications, count(*) FILTER (fraud_flag) AS fraud_cases,
        count(*) FILTER (report_date IS NOT NULL AND coalesce(credit_score, 0) < 650) AS risky_loans
    FROM judged
"""

LOAN_FRAUD_ALERT_STREAM = f"""
    {LOAN_TABLES}
    SELECT event_id, application_id, customer_id, credit_score, requested_amount, fraud_reason
    FROM judged WHERE fraud_reason IS NOT NULL OR (channel = 'WEB' AND device_type = 'UNKNOWN')
"""

LOAN_SCORE_AT_APPLICATION = f"""
    {LOAN_TABLES}
    SELECT event_id, a.customer_id, applied_on, report_date, credit_score
    FROM (SELECT *, ({try_parse("event_ts", "TIMESTAMP")})::DATE AS applied_on FROM flat WHERE application_id NOTNULL) a
    ASOF LEFT JOIN reports r ON a.customer_id = r.customer_id AND applied_on >= report_date
"""
