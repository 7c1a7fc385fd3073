"""DuckDB SQL for the expected results of the sensor queries."""

from weirhouse.jobs.sql_fragments import (
    try_parse_json,
    json_field,
    try_parse,
    topic_documents,
)

_READINGS = (
    f"(SELECT * FROM {topic_documents('air_quality')} WHERE json_type(doc) = 'OBJECT')"
)
_TEXT_FIELDS = "location_id location_name parameter_of_AQI unit timezone country_iso owner_name provider".split()

AIR_QUALITY_ENRICH = f"""
    SELECT partition_no, msg_offset,
        {", ".join(f"{json_field('doc', name)} AS {name.lower()}" for name in _TEXT_FIELDS)},
        {try_parse(json_field("doc", "value_of_AQI"), "DOUBLE")} AS value_of_aqi,
        {try_parse(json_field("doc", "latitude"), "DOUBLE")} AS latitude,
        {try_parse(json_field("doc", "longitude"), "DOUBLE")} AS longitude,
        {try_parse(json_field("doc", "isMobile"), "BOOLEAN")} AS ismobile,
        {try_parse(json_field("doc", "isMonitor"), "BOOLEAN")} AS ismonitor,
        upper(parameter_of_aqi) AS parameter_uppercase, value_of_aqi * 1.8 + 32 AS value_in_fahrenheit
    FROM {_READINGS}
"""

AIR_QUALITY_MINUTE_COUNTS = f"""
    SELECT date_trunc('minute', arrived_at) + INTERVAL 1 MINUTE AS window_end, count(*) AS record_count
    FROM {_READINGS}
    WHERE window_end <= (SELECT max(arrived_at) - INTERVAL 5 SECOND FROM {_READINGS})
    GROUP BY 1
"""

AIR_QUALITY_DAILY_LEVELS = f"""
    SELECT location_id, parameter_of_aqi, unit, measured_at::DATE AS measured_on, count(*) AS measurements,
        avg(value_of_aqi) AS mean_value, max(value_of_aqi) AS peak_value
    FROM (
        SELECT DISTINCT location_id, parameter_of_aqi, unit, value_of_aqi,
            {try_parse(json_field("doc", "datetimeUtc"), "TIMESTAMP")} AS measured_at
        FROM ({AIR_QUALITY_ENRICH}) JOIN {_READINGS} USING (partition_no, msg_offset)
    )
    WHERE measured_at IS NOT NULL AND value_of_aqi IS NOT NULL GROUP BY ALL
"""

_LOG_ENTRIES = f"""(
    SELECT partition_no, msg_offset, arrived_at, try(decode(from_base64(msg_value))) AS payload,
        {try_parse_json("payload")} AS doc
    FROM topic_messages WHERE topic = 'sensor_logs' AND payload IS NOT NULL
)"""
_WINDOW_COUNT_PATTERN = r'"window_end":\s*"([^"]+)",\s*"record_count":\s*(\d+)\s*[,}]'

LOG_PAYLOAD_DECODE = f"""
    SELECT * EXCLUDE (doc), doc IS NOT NULL AS is_json,
        if(is_json, payload, json_object('raw', payload)::VARCHAR) AS message
    FROM {_LOG_ENTRIES}
"""

LOG_RECENT_COUNTS = f"""
    SELECT (row_number() OVER (ORDER BY arrived_at DESC, partition_no DESC, msg_offset DESC))::INTEGER AS rank_no,
        partition_no, msg_offset, arrived_at,
        nullif(regexp_extract(doc::VARCHAR, '{_WINDOW_COUNT_PATTERN}', 1), '') AS window_end,
        TRY_CAST(regexp_extract(doc::VARCHAR, '{_WINDOW_COUNT_PATTERN}', 2) AS BIGINT) AS record_count
    FROM {_LOG_ENTRIES} QUALIFY rank_no <= 20
"""

LOG_BINNED_STATS = f"""
    SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) AS bin_start, max(n) AS max_rc, min(n) AS min_rc, avg(n) AS avg_rc
    FROM (SELECT arrived_at, {json_field("doc", "record_count", "BIGINT")} AS n FROM {_LOG_ENTRIES})
    WHERE n >= 0 GROUP BY 1
"""
