"""DuckDB SQL that computes the expected results of the analysis queries."""

REFERENCE_CHECK = """
    SELECT 'customer' AS reference_name, customer_id AS missing_id, count(*) AS orphan_rows
    FROM food_orders ANTI JOIN food_customers USING (customer_id) WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL
    SELECT 'restaurant', restaurant_id, count(*)
    FROM food_orders ANTI JOIN food_restaurants USING (restaurant_id) WHERE restaurant_id IS NOT NULL
    GROUP BY restaurant_id
"""

REPEATED_KEY_CHECK = """
    SELECT trip_id, count(*) AS row_count, count(DISTINCT trip) AS versions
    FROM ride_trips trip GROUP BY trip_id HAVING count(*) > 1
"""

_TRIP_COLUMNS = {
    "string": """
        trip_id pickup_borough pickup_location dropoff_borough dropoff_location payment_type rate_code trip_type
    """,
    "bigint": "vendor_id",
    "int": "passenger_count",
    "double": "trip_distance fare_amount tip_amount tolls_amount total_amount congestion_surcharge airport_fee",
    "timestamp_ntz": "pickup_datetime dropoff_datetime event_time",
}

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
        count({name}) AS non_null_count, count(DISTINCT {name}) AS distinct_count
    FROM ride_trips
    """ for data_type, names in _TRIP_COLUMNS.items() for name in names.split())

NUMERIC_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
        min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
        quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM ride_trips)
    """
    for name in (
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )
)

VALUE_FREQUENCIES = """
    SELECT column_name, column_value, count(*) AS frequency,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value) AS rank_no
    FROM (
        UNPIVOT food_orders ON order_status, payment_method, delivery_address INTO NAME column_name VALUE column_value
    )
    GROUP BY column_name, column_value
"""

FARE_HISTOGRAM = """
    WITH fares AS (
        SELECT fare_amount, min(fare_amount) OVER () AS lowest, (max(fare_amount) OVER () - lowest) / 20 AS width
        FROM ride_trips WHERE fare_amount IS NOT NULL
    )
    SELECT bin_no, lowest + bin_no * width AS low, lowest + (bin_no + 1) * width AS high,
        (SELECT count(*) FROM fares WHERE least(floor((fare_amount - lowest) / width), 19) = bin_no) AS value_count
    FROM (SELECT min(lowest) AS lowest, min(width) AS width, unnest(range(20)) AS bin_no FROM fares)
"""

RIDE_MONTHLY_MEANS = """
    SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(*) AS row_count,
        avg(COLUMNS('_count$|_distance$|_amount$|_surcharge$|_fee$'))
    FROM ride_trips GROUP BY 1
"""

REVENUE_PIVOT = """
    SELECT pickup_location,
        sum(total_amount) FILTER (payment_type = 'Credit card') AS credit_card,
        sum(total_amount) FILTER (payment_type = 'Cash') AS cash,
        sum(total_amount) FILTER (payment_type = 'No charge') AS no_charge,
        sum(total_amount) FILTER (payment_type = 'Dispute') AS dispute,
        sum(total_amount) FILTER (payment_type = 'Unknown') AS unknown_type
    FROM ride_trips WHERE pickup_location IS NOT NULL GROUP BY 1
"""

LOCATION_TRAFFIC = """
    SELECT location_name, nullif(count(*) FILTER (side = 'pickup_location'), 0) AS departures,
        nullif(count(*) FILTER (side = 'dropoff_location'), 0) AS arrivals,
        departures + arrivals AS aligned_sum, count(*) AS traffic
    FROM (UNPIVOT ride_trips ON pickup_location, dropoff_location INTO NAME side VALUE location_name) GROUP BY 1
"""

VENDOR_DAY_GRID = """
    WITH places AS (
        SELECT vendor_id, unnest((SELECT list(DISTINCT pickup_location) FROM ride_trips)) AS pickup_location
        FROM (SELECT DISTINCT vendor_id FROM ride_trips)
    ), cells AS (
        SELECT *, DATE '2024-01-01' + day_no AS trip_date
        FROM (SELECT *, unnest(range(60))::INTEGER AS day_no FROM places)
        WHERE vendor_id IS NOT NULL AND pickup_location IS NOT NULL
    )
    SELECT vendor_id, pickup_location, day_no, trip_date, count(trip_id) AS trips
    FROM cells
    LEFT JOIN (SELECT *, pickup_datetime::DATE AS trip_date FROM ride_trips)
        USING (vendor_id, pickup_location, trip_date)
    GROUP BY ALL
"""

ORDER_SEARCH = """
    SELECT order_id, restaurant_id, total_amount, delivery_address, delivery_instructions,
        total_amount > 100 AS is_expensive
    FROM food_orders
    WHERE payment_method IN ('Card', 'Wallet') AND order_status <> 'cancelled' AND total_amount BETWEEN 20 AND 600
        AND (delivery_instructions ILIKE '%gate%' OR delivery_address LIKE '1%')
        AND restaurant_id IN (SELECT restaurant_id FROM food_restaurants WHERE is_active)
"""

_PERIODS = {
    "year": "year(order_date) = 2023",
    "month": "strftime(order_date, '%Y-%m') = '2024-05'",
    "day": "order_date::DATE = '2024-01-15'",
    "years": "year(order_date) IN (2022, 2023)",
    "minutes": "strftime(order_date, '%Y-%m-%d %H:%M') BETWEEN '2024-01-15 10:30' AND '2024-01-15 10:45'",
    "any_march": "month(order_date) = 3",
    "clock": "order_date::TIME BETWEEN '10:30:00' AND '10:45:00'",
}

PERIOD_SLICES = " UNION ALL ".join(f"""
    SELECT '{name}' AS slice_name, count(*) AS order_count, sum(total_amount)::DECIMAL(18,2) AS amount
    FROM food_orders WHERE {condition}
    """ for name, condition in _PERIODS.items())

SORTED_ROW_SLICE = """
    SELECT row_number() OVER (ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) - 1 AS row_no, o_orderkey, o_totalprice
    FROM orders QUALIFY row_no >= 10 AND row_no % 2 = 0
"""

PRODUCT_PRICE_REPORT = """
    SELECT p_partkey, p_name, p_name[7:15] AS model_name, p_retailprice AS list_price, list_price * 0.1 AS discount,
        list_price - discount AS new_price, (list_price = max(p_retailprice) OVER ()) IS TRUE AS is_highest,
        (list_price = min(p_retailprice) OVER ()) IS TRUE AS is_lowest,
        row_number() OVER (ORDER BY p_retailprice DESC NULLS LAST, p_partkey) AS rank_no
    FROM part
"""

# The left side contains multiples of 10, and the join keeps those not divisible by 4: 10, 30, 50, ...
RANGE_JOIN_SUM = """
    SELECT 10 * count(*) AS n, count(*) // 2 AS matches, (10::HUGEINT * matches * matches)::DECIMAL(38,0) AS total
    FROM lineitem
"""

TOKEN_COUNTS = """
    WITH words AS (
        SELECT * FROM (SELECT unnest(string_split(lower(text), ' ')) AS word FROM documents) WHERE word <> ''
    )
    SELECT unit, token, count(*) AS occurrences
    FROM (
        SELECT 'word' AS unit, word AS token FROM words
        UNION ALL
        SELECT 'char', unnest(regexp_extract_all(word, '(?s).')) FROM words
    )
    GROUP BY ALL
"""

KEYED_WORD_LISTS = """
    SELECT left(lower(word), 1) AS initial, count(*) AS word_count, list_sort(list(DISTINCT upper(word))) AS words,
        first(upper(word) ORDER BY length(upper(word)) DESC, upper(word)) AS longest
    FROM (SELECT unnest(string_split(p_name, ' ')) AS word FROM part) WHERE word <> '' GROUP BY 1
"""

CUSTOM_VALUE_FUNCTIONS = """
    SELECT trip_id, passenger_count::BIGINT * passenger_count * passenger_count AS passengers_cubed,
        trip_distance * 2 AS distance_doubled, fare_amount / nullif(trip_distance, 0) AS fare_per_mile,
        round(fare_amount) AS fare_half_up, round_even(fare_amount, 0) AS fare_half_even
    FROM ride_trips
"""
