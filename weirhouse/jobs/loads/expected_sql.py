"""DuckDB SQL for the expected results of the load queries."""

from weirhouse.jobs.sql_fragments import (
    try_parse_json,
    explode_json_array,
    json_field,
    try_parse,
)

STAFF_JSON_FLATTEN = f"""
    WITH people AS (
        SELECT {try_parse_json("line")} AS doc
        FROM (SELECT unnest(string_split(file_text, chr(10))) AS line FROM landed_files WHERE folder = 'staff')
    )
    SELECT {json_field("doc", "id", "BIGINT")} AS id,
        {", ".join(f"{json_field('doc', name)} AS {name}" for name in ("first_name", "last_name", "gender", "city"))},
        {json_field("doc", "job.title")} AS job_title,
        {try_parse("json_extract_string(doc, '$.job.salary')", "DOUBLE")} AS salary,
        {json_field("doc", "prev_company[0]")} AS prev_company, language_no,
        {json_field("spoken", "language")} AS language, {json_field("spoken", "level")} AS level
    FROM (SELECT doc, {explode_json_array("doc", "$.spoken_languages", "spoken", "language_no")} FROM people)
"""

CLUSTERED_LAYOUT = """
    SELECT 'day' AS lookup, order_id, order_date, total_amount FROM food_orders WHERE order_date::DATE = '2024-01-15'
    UNION ALL
    SELECT 'month', order_id, order_date, total_amount FROM food_orders WHERE month(order_date) = 11
"""

DIMENSION_KEY_UPKEEP = """
    SELECT row_number() OVER (ORDER BY load_no, delivery_address) AS address_key, *
    FROM (
        SELECT delivery_address, if(min(load_timestamp) < '2024-01-01', 1, 2) AS load_no
        FROM food_orders WHERE delivery_address IS NOT NULL GROUP BY 1
    )
"""

DAILY_USER_EVENTS = """
    SELECT ts::DATE AS event_date, user_id, count(*) AS event_count
    FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
"""

FORMAT_CONVERSION = "SELECT *, year(order_date)::INTEGER AS order_year FROM food_orders"

DATABASE_RELOAD_EXPORT = """
    SELECT * REPLACE (coalesce(c_name, '') AS c_name, coalesce(c_mktsegment, '') AS c_mktsegment) FROM customer
"""
