"""DuckDB SQL for the expected results of the ride queries, computed directly from the source trips."""

_HAS_LOCATIONS = "(pickup_borough || pickup_location || dropoff_borough || dropoff_location) IS NOT NULL"

DAILY_TRIP_TOTALS = f"""
    SELECT vendor_id, payment_type,
        CASE WHEN {_HAS_LOCATIONS} THEN pickup_borough END AS pickup_borough,
        CASE WHEN {_HAS_LOCATIONS} THEN pickup_location END AS pickup_location,
        CASE WHEN {_HAS_LOCATIONS} THEN dropoff_borough END AS dropoff_borough,
        CASE WHEN {_HAS_LOCATIONS} THEN dropoff_location END AS dropoff_location,
        pickup_datetime::DATE AS trip_date, count(*) AS total_trips, sum(total_amount) AS total_revenue,
        avg(trip_distance) AS avg_distance, avg(fare_amount) AS avg_fare, sum(tip_amount) AS total_tips
    FROM ride_trips GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

RIDE_REVENUE_BY_VENDOR = """
    SELECT vendor_id, sum(total_amount) AS revenue,
        row_number() OVER (ORDER BY round(sum(total_amount), 2) DESC NULLS LAST, vendor_id) AS rank_no
    FROM ride_trips WHERE vendor_id IS NOT NULL GROUP BY vendor_id
"""

RIDE_REVENUE_BY_PAYMENT = """
    SELECT payment_type, sum(total_amount) AS revenue,
        row_number() OVER (ORDER BY round(sum(total_amount), 2) DESC NULLS LAST, payment_type) AS rank_no
    FROM ride_trips WHERE payment_type IS NOT NULL GROUP BY payment_type
"""

RIDE_DAILY_FARE = f"SELECT trip_date, avg(avg_fare) AS avg_daily_fare FROM ({DAILY_TRIP_TOTALS}) GROUP BY trip_date"

RIDE_TOP_ROUTES = f"""
    SELECT pickup_location, dropoff_location, sum(total_amount) AS revenue, count(*) AS trips,
        row_number() OVER (
            ORDER BY round(sum(total_amount), 2) DESC NULLS LAST, pickup_location, dropoff_location
        ) AS rank_no
    FROM ride_trips WHERE {_HAS_LOCATIONS} GROUP BY pickup_location, dropoff_location
    QUALIFY rank_no <= 10
"""

RIDE_MODEL_TESTS = f"""
    WITH model AS ({RIDE_REVENUE_BY_VENDOR}), fact AS ({DAILY_TRIP_TOTALS})
    SELECT test_name, failures, failures = 0 AS passed
    FROM (VALUES
        ('vendor_id_not_null', (SELECT count(*) FROM model WHERE vendor_id IS NULL)),
        ('vendor_id_unique', (SELECT count(*) FROM (SELECT 1 FROM model GROUP BY vendor_id HAVING count(*) > 1))),
        ('revenue_not_null', (SELECT count(*) FROM model WHERE revenue IS NULL)),
        ('revenue_not_negative', (SELECT count(*) FROM fact WHERE round(total_revenue, 2) < 0))
    ) AS tests(test_name, failures)
"""

RIDE_CODE_LOOKUPS = """
    SELECT trip_id, payment_type,
        coalesce(
            list_position(['Credit card', 'Cash', 'No charge', 'Dispute', 'Unknown', 'Voided trip'], payment_type), 0
        ) AS payment_type_id
    FROM ride_trips
"""

RIDE_FARE_MODEL = """
    WITH usable AS (
        SELECT trip_id, pickup_datetime < '2024-02-15' AS is_earlier, trip_distance AS d, fare_amount AS f,
            date_diff('microsecond', pickup_datetime, dropoff_datetime) / 6e7 AS m
        FROM ride_trips WHERE trip_distance > 0 AND fare_amount > 0 AND dropoff_datetime > pickup_datetime
    ), fit AS (
        SELECT var_pop(d) * var_pop(m) - covar_pop(d, m) ^ 2 AS determinant,
            (var_pop(m) * covar_pop(d, f) - covar_pop(d, m) * covar_pop(m, f)) / determinant AS per_mile,
            (var_pop(d) * covar_pop(m, f) - covar_pop(d, m) * covar_pop(d, f)) / determinant AS per_minute,
            avg(f) - per_mile * avg(d) - per_minute * avg(m) AS base_fare
        FROM usable WHERE is_earlier
    )
    SELECT trip_id, d AS trip_distance, m AS minutes, f AS fare_amount,
        (SELECT base_fare + per_mile * d + per_minute * m FROM fit) AS predicted_fare
    FROM usable WHERE NOT is_earlier
"""

RIDE_RULE_VIOLATIONS = """
    SELECT test_name, failures, failures = 0 AS passed
    FROM (
        SELECT count(*) - count(vendor_id) AS vendor_known,
            count(*) - count(pickup_location || dropoff_location) AS places_known,
            count(*) FILTER (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) < 0) AS ends_after_start,
            count(trip_distance) - count(*) FILTER (trip_distance > 0) AS distance_positive,
            count(*) FILTER (sign(total_amount) = -1) AS amount_not_negative,
            count(*) FILTER (epoch_us(event_time) - epoch_us(dropoff_datetime) > 86400e6) AS sent_within_a_day
        FROM ride_trips
    ) UNPIVOT (failures FOR test_name IN (*))
"""

RIDE_VENDOR_RATE_CODES = """
    SELECT vendor_id, CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone' END vendor_name,
        coalesce(id, 0) AS rate_code_id, rate_description,
        count(*) AS total_trips, sum(total_amount) AS total_revenue, sum(tolls_amount) AS total_tolls
    FROM ride_trips LEFT JOIN (VALUES
        ('Standard', 1, 'Standard rate'), ('Airfield', 2, 'JFK'), ('Out of town', 4, 'Nassau/Westchester'),
        ('Negotiated', 5, 'Negotiated fare'), ('Group ride', 6, 'Group ride')
    ) AS rates(rate_code, id, rate_description) USING (rate_code)
    GROUP BY ALL
"""
