"""DuckDB SQL for the expected results of the food queries. Surrogate keys and wall-clock timestamps are excluded."""

_BASE_CTES = """
    WITH customers AS (
        SELECT *, first_name || ' ' || last_name AS full_name FROM food_customers
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_timestamp DESC) = 1
    ), restaurants AS (
        SELECT * FROM food_restaurants
        QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY load_timestamp DESC) = 1
    ), fact AS (
        SELECT customer_id, restaurant_id, strftime(order_date, '%Y%m%d')::INTEGER AS date_key,
            hour(order_date)::INTEGER AS preferred_order_hour, dayname(order_date) AS preferred_order_day,
            cuisine_type AS preferred_cuisine, restaurant_name,
            count(*) AS order_count, count(total_amount) AS amounts, sum(total_amount)::DECIMAL(18,2) AS total_spent,
            max(delivery_address) AS preferred_delivery_address
        FROM food_orders JOIN restaurants USING (restaurant_id)
        WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)
        GROUP BY ALL
    )
"""
_GRAIN_AND_COUNT_COLUMNS = (
    "customer_id, restaurant_id, date_key, preferred_order_hour, order_count"
)

FOOD_WAREHOUSE_LOAD_WITHOUT_TIMES = f"""
    {_BASE_CTES}
    SELECT audit_id, 'JOB_' || source_table || '_TO_' || target_table || '_LOAD' AS job_name, source_table,
        target_table, records_inserted, NULL AS records_updated, NULL AS records_deleted, 'SUCCESS' AS load_status,
        'ETL_LOAD' AS executed_by, DATE '2025-01-01' AS execution_date
    FROM (VALUES
        (1, 'stg_orders', 'dim_customers', (SELECT count(*) FROM customers)),
        (2, 'stg_restaurants', 'dim_restaurants', (SELECT count(*) FROM restaurants)),
        (3, 'stg_orders', 'fact_order_patterns', (SELECT count(*) FROM fact))
    ) AS loads(audit_id, source_table, target_table, records_inserted)
"""

FOOD_DIM_CUSTOMER_WITHOUT_KEYS = f"""
    {_BASE_CTES}, activity AS (
        SELECT customer_id, sum(total_amount) AS spend, count(*) AS order_rows,
            min(order_date)::DATE AS first_order_date, max(order_date)::DATE AS last_order_date
        FROM food_orders GROUP BY customer_id
    )
    SELECT customer_id, first_name, last_name, full_name, email, phone, address, city, state, zip_code,
        CASE WHEN tenure <= 25 THEN '18-25' WHEN tenure <= 35 THEN '26-35' WHEN tenure <= 50 THEN '36-50' ELSE '50+' END
            AS age_group,
        CASE WHEN spend < 500 THEN 'REGULAR' WHEN spend <= 2000 THEN 'GOLD' ELSE 'PLATINUM' END AS customer_segment,
        CASE WHEN order_rows > 15 THEN 'VIP' WHEN order_rows >= 5 THEN 'LOYAL' ELSE 'NEW' END AS loyalty_tier,
        registration_date, first_order_date, last_order_date,
        DATE '2025-01-01' - registration_date AS customer_tenure_days,
        DATE '2025-01-01' AS start_date, true AS current_flag, 1 AS version_number
    FROM (SELECT *, year(age(DATE '2025-01-01', registration_date)) AS tenure FROM customers)
    LEFT JOIN activity USING (customer_id)
"""

FOOD_DIM_RESTAURANT_WITHOUT_KEYS = (
    f"{_BASE_CTES} SELECT * EXCLUDE (address, load_timestamp) FROM restaurants"
)

FOOD_DIM_DATE = """
    SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d::DATE AS full_date, day(d)::INTEGER AS day,
        month(d)::INTEGER AS month, quarter(d)::INTEGER AS quarter, year(d)::INTEGER AS year, week(d)::INTEGER AS week,
        dayname(d) AS day_name, monthname(d) AS month_name,
        (SELECT count(*) FROM food_orders WHERE order_date::DATE = d::DATE) AS order_count
    FROM generate_series(DATE '2020-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS calendar(d)
"""

FOOD_FACT_ORDER_PATTERNS_WITHOUT_KEYS = f"""
    {_BASE_CTES}
    SELECT {_GRAIN_AND_COUNT_COLUMNS}, total_spent,
        (sign(total_spent) * (((abs(total_spent) * 200)::BIGINT + amounts) // (2 * amounts))) * 0.01 AS avg_basket_size,
        preferred_cuisine,
        CASE WHEN preferred_order_hour < 6 OR preferred_order_hour > 21 THEN 'Late Night'
            WHEN preferred_order_hour < 12 THEN 'Breakfast' WHEN preferred_order_hour < 17 THEN 'Lunch' ELSE 'Dinner'
        END AS meal_period,
        preferred_order_day, preferred_delivery_address, NULL AS avg_delivery_distance
    FROM fact
"""

FOOD_FACT_UPDATE = f"""
    {_BASE_CTES}
    SELECT {_GRAIN_AND_COUNT_COLUMNS}, if(date_key = 20240115, 300, total_spent)::DECIMAL(18,2) AS total_spent FROM fact
"""

FOOD_FACT_PURGE = f"{_BASE_CTES} SELECT {_GRAIN_AND_COUNT_COLUMNS}, total_spent FROM fact WHERE date_key >= 20230101"

FOOD_CUISINE_COUNTS = f"{_BASE_CTES} SELECT preferred_cuisine, count(*) AS fact_rows FROM fact GROUP BY ALL"

FOOD_CUISINE_CUSTOMERS = f"""
    {_BASE_CTES}
    SELECT {_GRAIN_AND_COUNT_COLUMNS}, total_spent, full_name, email, city
    FROM fact JOIN customers USING (customer_id) WHERE preferred_cuisine = 'Italian'
"""

FOOD_SPEND_BY_WEEKDAY = f"""
    {_BASE_CTES}
    SELECT *, row_number() OVER (ORDER BY total_spent DESC NULLS LAST, preferred_order_day) AS rank_no
    FROM (SELECT preferred_order_day, sum(total_spent)::DECIMAL(18,2) AS total_spent FROM fact GROUP BY ALL)
"""

FOOD_RESTAURANT_PEAK = f"""
    {_BASE_CTES}
    SELECT DISTINCT restaurant_name, preferred_cuisine,
        max(total_spent) OVER (PARTITION BY restaurant_name, preferred_cuisine) AS cuisine_peak,
        max(total_spent) OVER (PARTITION BY restaurant_name) AS restaurant_peak
    FROM fact
"""

FOOD_ROLLING_SALES = """
    SELECT *, (sum(day_sales) OVER (ORDER BY sales_date RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(18,2) AS rolling_sales
    FROM (
        SELECT order_date::DATE AS sales_date, sum(total_amount)::DECIMAL(18,2) AS day_sales
        FROM food_orders WHERE order_date IS NOT NULL GROUP BY 1
    )
"""
