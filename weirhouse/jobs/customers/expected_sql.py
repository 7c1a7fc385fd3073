"""DuckDB SQL that computes the expected results of the customer queries."""

from weirhouse.jobs.sql_fragments import parse_day_first_date, title_case

_ATTRIBUTES = "first_name, last_name, email, street, city, state, country"

_DEDUPLICATED_FEED = f"""
    SELECT customer_id, {_ATTRIBUTES}, is_delete, loaded_at FROM customer_feed WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, loaded_at ORDER BY line_id DESC) = 1
"""


def _history_sql(feed_sql: str) -> str:
    return f"""
        SELECT customer_id, {_ATTRIBUTES}, loaded_at AS start_time,
            lead(loaded_at, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY customer_id ORDER BY loaded_at) AS end_time,
            end_time = TIMESTAMP '9999-12-31' AS is_current
        FROM (
            SELECT *, if(is_delete, 'absent', to_json([{_ATTRIBUTES}])::VARCHAR) AS picture FROM ({feed_sql})
            QUALIFY picture <> lag(picture, 1, 'absent') OVER (PARTITION BY customer_id ORDER BY loaded_at)
        )
        QUALIFY NOT is_delete
    """


def _snapshot_sql(load_filter: str) -> str:
    return f"""
        SELECT customer_id, {_ATTRIBUTES} FROM ({_DEDUPLICATED_FEED}) WHERE {load_filter}
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC) = 1 AND NOT is_delete
    """


CUSTOMER_HISTORY = _history_sql(_DEDUPLICATED_FEED)

CUSTOMER_CHANGE_FEED = f"""
    WITH history AS ({CUSTOMER_HISTORY})
    SELECT *, count(*) OVER (PARTITION BY loaded_at, customer_id) = 2 AS is_update
    FROM (
        SELECT start_time AS loaded_at, customer_id, 'INSERT' AS action, {_ATTRIBUTES} FROM history
        UNION ALL
        SELECT end_time, customer_id, 'DELETE', {_ATTRIBUTES} FROM history WHERE NOT is_current
    )
"""

CUSTOMER_AS_OF = f"""
    SELECT 'at' AS view_name, * FROM ({_snapshot_sql("loaded_at <= '2024-06-04 06:00:00'")})
    UNION ALL
    SELECT 'before', * FROM ({_snapshot_sql("loaded_at < '2024-06-04 06:00:00'")})
    UNION ALL
    SELECT 'offset', * FROM ({_snapshot_sql("loaded_at <= (SELECT max(loaded_at) - INTERVAL 36 HOUR FROM customer_feed)")})
"""

_RESTORE_LOAD = f"""
    SELECT known.customer_id, {_ATTRIBUTES}, earlier.customer_id IS NULL,
        (SELECT max(loaded_at) + INTERVAL 1 DAY FROM customer_feed)
    FROM (SELECT DISTINCT customer_id FROM ({_DEDUPLICATED_FEED})) known
    LEFT JOIN ({_snapshot_sql("loaded_at <= '2024-06-03 06:00:00'")}) earlier ON known.customer_id = earlier.customer_id
"""

CUSTOMER_RESTORE = _history_sql(f"({_DEDUPLICATED_FEED}) UNION ALL ({_RESTORE_LOAD})")

CUSTOMER_MASKED_RELEASE = """
    SELECT 'ANALYST_FULL' AS role_name, customer_id, first_name, last_name, email, phone,
        registration_date::VARCHAR AS registration_date
    FROM food_customers
    UNION ALL
    SELECT 'ACCOUNTADMIN', customer_id, first_name, sha256(last_name), '********', phone, '0001-01-01'
    FROM food_customers
    UNION ALL
    SELECT 'ANALYST_MASKED', customer_id, left(first_name, 2) || '*******', sha256(last_name),
        regexp_replace(email, '(?s).+@', '*****@'), '##-###-##', '0001-01-01'
    FROM food_customers
    UNION ALL
    SELECT 'PUBLIC', customer_id, left(first_name, 2) || '*******', sha256(last_name), '********', '##-###-##',
        '0001-01-01'
    FROM food_customers
"""

TEXT_CLEANUP = f"""
    SELECT customer_id, {title_case("trim(first_name, ' ')")} AS first_name, upper(city) AS city, lower(email) AS email,
        regexp_replace(phone, '[^0-9]', '', 'g') AS phone, lpad(zip_code, 6, '0') AS zip_code,
        list_filter(pieces, lambda piece, place: piece <> '' AND list_position(pieces, piece) = place) AS address_words,
        len(address_words)::INTEGER AS word_count, address_words[1] AS house_number,
        if(address IS NULL, NULL, coalesce(array_to_string(address_words[2:], ' '), '')) AS street
    FROM (SELECT *, string_split(lower(address), ' ') AS pieces FROM food_customers)
"""

CONTACT_UNION = """
    SELECT first_name, last_name, NULL AS restaurant_name, email, phone, city FROM food_customers
    UNION
    SELECT NULL, NULL, restaurant_name, email, phone, city FROM food_restaurants
"""

DATE_PARSE_FEATURES = f"""
    SELECT event_id, raw_text, {parse_day_first_date("raw_text")} AS birth_date, week(birth_date)::INTEGER AS iso_week,
        (isodow(birth_date) - 1)::INTEGER AS weekday_no, dayname(birth_date) AS day_name,
        year(birth_date) % 4 = 0 AND (year(birth_date) % 100 <> 0 OR year(birth_date) % 400 = 0) AS is_leap_year,
        date_trunc('month', birth_date)::DATE AS month_start, birth_date + 5 AS plus_5_days,
        (DATE '2025-01-01' - birth_date)::INTEGER AS age_days,
        (2025 - year(birth_date) - if(dayofyear(birth_date) = 1, 0, 1))::INTEGER AS age_years,
        12 * (2025 - year(birth_date)) + (1 - month(birth_date)) + (1 - day(birth_date)) / 31 AS age_months
    FROM (SELECT event_id, e.customer.date_of_birth AS raw_text FROM loan_events e)
"""

CUSTOMER_LOAD_SUMMARY = f"""
    SELECT loaded_at, lines, count(*) FILTER (action = 'INSERT' AND NOT is_update) AS inserted,
        count(*) FILTER (action = 'INSERT' AND is_update) AS updated,
        count(*) FILTER (action = 'DELETE' AND NOT is_update) AS deleted
    FROM (SELECT loaded_at, count(*) AS lines FROM customer_feed GROUP BY 1)
    LEFT JOIN ({CUSTOMER_CHANGE_FEED}) USING (loaded_at)
    GROUP BY ALL
"""

CONTACT_DIRECTORY = """
    SELECT printf('C%010d', customer_id) AS contact_id, concat_ws(' ', trim(first_name), trim(last_name)) AS name,
        address, city, state, zip_code, true AS is_active, registration_date AS listed_on
    FROM food_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_timestamp DESC) = 1
    UNION ALL
    SELECT printf('R%010d', restaurant_id), restaurant_name, address, city, state, zip_code, is_active,
        DATE '2025-01-01'
    FROM food_restaurants QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY load_timestamp DESC) = 1
"""

CONTACT_ANNIVERSARY_LABELS = f"""
    SELECT contact_id, [day FOR day IN anniversaries IF day > DATE '2025-01-01'][1] AS next_anniversary,
        array_to_string([rule] || ['|' || rpad(line, width, ' ') || '|' FOR line IN lines] || [rule], chr(10)) AS label
    FROM (
        SELECT *, greatest(32, list_max([length(line) FOR line IN lines]))::INTEGER AS width,
            '+' || repeat('-', width) || '+' AS rule
        FROM (
            SELECT contact_id, [(listed_on + to_years(n::INTEGER))::DATE FOR n IN range(1, 200)] AS anniversaries,
                array_to_string([trim(part) FOR part IN [city, state, zip_code] IF trim(part) <> ''], ' ') AS town,
                [line FOR line IN [trim(name), trim(address), upper(town)] IF line <> ''] AS lines
            FROM ({CONTACT_DIRECTORY}) WHERE is_active
        )
    )
"""
