"""DuckDB SQL that computes the expected results of the price queries."""

from weirhouse.jobs.sql_fragments import (
    try_parse_json,
    explode_json_array,
    json_field,
    try_parse,
    topic_documents,
)

_BARS_CTE = f"""
    WITH bars AS (
        SELECT partition_no, msg_offset, arrived_at, {json_field("doc", "symbol")} AS symbol,
            {try_parse(json_field("doc", "date"), "DATE")} AS date,
            {", ".join(f"{json_field('doc', name, 'DOUBLE')} AS {name}" for name in ("open", "high", "low", "close"))},
            {json_field("doc", "volume", "BIGINT")} AS volume, {json_field("doc", "batch_id")} AS batch_id,
            {try_parse(json_field("doc", "batch_date"), "DATE")} AS batch_date
        FROM {topic_documents("stock_bars")}
        WHERE symbol IS NOT NULL AND date IS NOT NULL AND batch_date IS NOT NULL
    )
"""

STOCK_BARS_LANDING = f"""
    {_BARS_CTE}
    SELECT * EXCLUDE (arrived_at), year(batch_date)::INTEGER AS year, month(batch_date)::INTEGER AS month,
        day(batch_date)::INTEGER AS day
    FROM bars
"""

STOCK_DAILY_METRICS = f"""
    {_BARS_CTE}
    SELECT partition_no, msg_offset, batch_date AS run_date, symbol, date,
        first_value(open) OVER whole_day AS daily_open, max(high) OVER whole_day AS daily_high,
        min(low) OVER whole_day AS daily_low, last_value(close) OVER whole_day AS daily_close,
        (sum(volume) OVER whole_day)::BIGINT AS daily_volume,
        (daily_close - daily_open) / nullif(daily_open, 0) * 100 AS daily_change
    FROM bars
    WINDOW whole_day AS (
        PARTITION BY batch_date, symbol, date ORDER BY arrived_at, partition_no, msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
"""

STOCK_INCREMENTAL_LOAD = f"""
    SELECT * EXCLUDE (partition_no, msg_offset, run_date), run_date::TIMESTAMP AS last_updated
    FROM ({STOCK_DAILY_METRICS})
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY run_date DESC) = 1
"""

STOCK_TICK_PUBLISH_WITHOUT_VALUE = """
    SELECT tick_id, 'price_ticks' AS topic, symbol AS msg_key, price, price_change, change_percent, volume, tick_time
    FROM price_ticks
"""

STOCK_TICK_INGEST = f"""
    SELECT tick_id, symbol, price, price_change,
        {try_parse("replace(change_percent, '%', '')", "DOUBLE")} AS change_percent,
        {try_parse("volume", "BIGINT")} AS volume,
        {try_parse("tick_time", "TIMESTAMP")} AS tick_time, date_trunc('hour', landed_at) AS landed_hour
    FROM price_ticks
"""

WINDOWED_TICKS_CTE = f"""
    WITH ticks AS (
        SELECT * FROM ({STOCK_TICK_INGEST}) WHERE tick_time IS NOT NULL
    ), in_windows AS (
        SELECT *, window_start + to_minutes(if(window_size = '1h', 60, 15)) AS window_end
        FROM (
            SELECT *, '15m' AS window_size,
                time_bucket(INTERVAL 5 MINUTE, tick_time) - to_minutes(unnest([0, 5, 10])) AS window_start
            FROM ticks
            UNION ALL
            SELECT *, '1h', time_bucket(INTERVAL 10 MINUTE, tick_time) - to_minutes(unnest([0, 10, 20, 30, 40, 50]))
            FROM ticks
        )
    )
"""

STOCK_SLIDING_METRICS = f"""
    {WINDOWED_TICKS_CTE}
    SELECT symbol, window_size, window_start, window_end, count(*) AS ticks, avg(price) AS ma,
        stddev_samp(price) AS volatility, sum(volume)::BIGINT AS volume_sum
    FROM in_windows GROUP BY ALL
"""

STOCK_STREAM_METRICS = f"""
    WITH metrics AS ({STOCK_SLIDING_METRICS})
    SELECT symbol, window_start, s.window_end AS window_15m_end, l.window_end AS window_1h_end,
        s.ma AS ma_15m, l.ma AS ma_1h, s.volatility AS volatility_15m, l.volatility AS volatility_1h,
        s.volume_sum AS volume_sum_15m, l.volume_sum AS volume_sum_1h
    FROM metrics s JOIN metrics l USING (symbol, window_start)
    WHERE s.window_size = '15m' AND l.window_size = '1h'
        AND l.window_end <= (SELECT max(tick_time) - INTERVAL 5 MINUTE FROM ({STOCK_TICK_INGEST}))
"""

STOCK_HOURLY_BARS = f"""
    WITH bars AS (
        SELECT symbol, date_trunc('hour', tick_time) AS bar_start, sum(volume)::BIGINT AS volume,
            list(price ORDER BY tick_time, tick_id) FILTER (price IS NOT NULL) AS prices
        FROM ({STOCK_TICK_INGEST}) WHERE tick_time IS NOT NULL GROUP BY 1, 2
    )
    SELECT b.symbol, b.bar_start, b.prices[1] AS open, list_max(b.prices) AS high, list_min(b.prices) AS low,
        b.prices[-1] AS close, b.volume, earlier.prices[-1] AS previous_close
    FROM bars b ASOF LEFT JOIN (FROM bars WHERE prices IS NOT NULL) earlier
    ON b.symbol = earlier.symbol AND b.bar_start > earlier.bar_start
"""

PRICE_BACKFILL = f"""
    SELECT tick_id, symbol, tick_time, price,
        first_value(price IGNORE NULLS) OVER (
            PARTITION BY symbol ORDER BY tick_time, tick_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
        ) AS filled_price
    FROM ({STOCK_TICK_INGEST}) WHERE tick_time IS NOT NULL
"""

COIN_SNAPSHOT_LOAD = f"""
    SELECT file_path,
        {", ".join(f"{json_field('coin', name)} AS {name}" for name in ("id", "symbol", "name"))},
        {json_field("coin", "current_price", "DOUBLE")} AS current_price,
        {json_field("coin", "market_cap", "DOUBLE")} AS market_cap,
        {json_field("coin", "total_volume", "DOUBLE")} AS total_volume,
        {try_parse(json_field("coin", "last_updated"), "TIMESTAMP")} AS last_updated, landed_at AS loaded_at,
        (row_number() OVER (PARTITION BY file_path ORDER BY market_cap DESC NULLS LAST, coin_no))::INTEGER AS rank_no
    FROM (
        SELECT file_path, landed_at, {explode_json_array(try_parse_json("file_text"), "$", "coin", "coin_no")}
        FROM landed_files WHERE folder = 'coins'
    )
    WHERE id IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL
    QUALIFY rank_no <= 10
"""
