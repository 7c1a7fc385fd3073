"""DuckDB SQL that computes the expected results of the messaging queries."""

from weirhouse.jobs.sql_fragments import (
    try_parse_json,
    explode_json_array,
    json_field,
    topic_documents,
)

_PURCHASES = f"""(
    SELECT *, {json_field("doc", "username")} AS buyer, {json_field("doc", "currency")} AS unit,
        {json_field("doc", "amount", "DOUBLE")} AS paid
    FROM {topic_documents("purchases")}
)"""

PURCHASE_QUARANTINE = f"""
    SELECT partition_no, msg_offset,
        CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable' WHEN buyer IS NULL THEN 'missing_username'
            WHEN unit IS NULL THEN 'missing_currency' WHEN paid IS NULL THEN 'missing_amount' ELSE 'accepted'
        END AS status,
        if(status = 'accepted', buyer, NULL) AS username, if(status = 'accepted', unit, NULL) AS currency,
        if(status = 'accepted', paid, NULL) AS amount
    FROM {_PURCHASES}
"""

PURCHASE_HIGH_VALUE_STREAM = f"""
    SELECT partition_no, msg_offset, msg_key AS username, unit AS currency, paid AS amount
    FROM {_PURCHASES} WHERE paid > 20
"""

CLICK_AVRO_ARCHIVE = f"""
    WITH clicks AS (
        SELECT partition_no, msg_offset, {json_field("doc", "email")} AS email,
            {json_field("doc", "timestamp")} AS click_time, {json_field("doc", "uri")} AS uri,
            string_split(string_split(uri, '?')[1], '/')[-1] AS page,
            {json_field("doc", "number", "INTEGER")} AS number,
            TRY_CAST(json_extract(doc, '$.attributes') AS MAP(VARCHAR, JSON)) AS attributes
        FROM {topic_documents("click_events")}
        WHERE email IS NOT NULL AND click_time IS NOT NULL AND uri IS NOT NULL AND number IS NOT NULL
    ), entries AS (
        SELECT partition_no, msg_offset, unnest(map_keys(attributes)) AS label, unnest(map_values(attributes)) AS entry
        FROM clicks
    )
    SELECT * EXCLUDE (attributes, entry), {json_field("entry", "element")} AS element,
        {json_field("entry", "content")} AS content
    FROM clicks LEFT JOIN entries USING (partition_no, msg_offset)
"""

BIKE_FEED_ROUTE_WITHOUT_VALUE = f"""
    SELECT file_path, station_no, 'bikes_station_' || split_part(file_path, '/', 2) AS topic,
        {json_field("station", "station_id")} AS station_id
    FROM (
        SELECT file_path, {explode_json_array(try_parse_json("file_text"), "$.data.stations", "station", "station_no")}
        FROM landed_files WHERE regexp_matches(file_path, '^bike_feeds/(information|status)/')
    )
"""

TOPIC_REPLAY = """
    SELECT partition_no, msg_offset, row_number() OVER (PARTITION BY partition_no ORDER BY msg_offset) AS replay_no,
        msg_key, msg_value, arrived_at
    FROM topic_messages WHERE topic = 'purchases' AND NOT (partition_no = 0 AND msg_offset < 98)
"""

TOPIC_PROGRESS = """
    SELECT topic, partition_no, count(*) AS messages,
        min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset
    FROM topic_messages GROUP BY ALL
"""

TOPIC_HOURLY_ARCHIVE = """
    SELECT *, year(arrived_at)::INTEGER AS year, month(arrived_at)::INTEGER AS month, day(arrived_at)::INTEGER AS day,
        hour(arrived_at)::INTEGER AS hour
    FROM topic_messages
"""

TOPIC_FIELD_DRIFT = f"""
    SELECT topic, field,
        CASE coalesce(json_type(value), 'NULL') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
        count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
    FROM (
        SELECT topic, arrived_at, unnest(map_keys(fields)) AS field, unnest(map_values(fields)) AS value
        FROM (SELECT *, TRY_CAST({try_parse_json("msg_value")} AS MAP(VARCHAR, JSON)) AS fields FROM topic_messages)
    )
    GROUP BY ALL
"""

CLICK_VISITOR_PROFILES = f"""
    WITH entries AS (
        SELECT *, unnest(map_keys(attributes)) AS label, unnest(map_values(attributes)) AS entry
        FROM (
            SELECT *, {json_field("doc", "email")} AS email,
                TRY_CAST(json_extract(doc, '$.attributes') AS MAP(VARCHAR, JSON)) AS attributes
            FROM {topic_documents("click_events")}
        )
    )
    SELECT email, label, count(*) OVER (PARTITION BY email, label) AS clicks,
        {json_field("entry", "element")} AS element, {json_field("entry", "content")} AS content
    FROM entries WHERE email IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY email, label ORDER BY arrived_at DESC, partition_no DESC, msg_offset DESC
    ) = 1
"""

PURCHASE_DRIFT_RECOVERY = f"""
    SELECT partition_no, msg_offset, buyer AS username, unit AS currency,
        {json_field("doc", "amount_pennies", "BIGINT")} / 100 AS amount
    FROM {_PURCHASES} WHERE buyer IS NOT NULL AND unit IS NOT NULL AND paid IS NULL AND amount IS NOT NULL
"""

BIKE_STATION_AVAILABILITY = f"""
    WITH latest AS (
        SELECT *, {json_field("station", "station_id")} AS station_id, split_part(file_path, '/', 2) AS feed
        FROM (
            SELECT file_path, landed_at,
                {explode_json_array(try_parse_json("file_text"), "$.data.stations", "station", "station_no")}
            FROM landed_files WHERE folder = 'bike_feeds'
        )
        WHERE station_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY feed, station_id ORDER BY landed_at DESC, file_path DESC, station_no DESC
        ) = 1
    )
    SELECT station_id, {json_field("i.station", "name")} AS name,
        {json_field("i.station", "capacity", "INTEGER")} AS capacity,
        {json_field("s.station", "num_bikes_available", "INTEGER")} AS free_bikes,
        {json_field("s.station", "num_docks_available", "INTEGER")} AS free_docks, s.landed_at AS status_at
    FROM (FROM latest WHERE feed = 'information') i FULL JOIN (FROM latest WHERE feed = 'status') s USING (station_id)
"""
