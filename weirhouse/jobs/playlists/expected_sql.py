"""DuckDB SQL that computes the expected results of the playlist queries."""

from weirhouse.jobs.sql_fragments import (
    try_parse_json,
    explode_json_array,
    json_field,
    try_parse,
)

_ITEMS_CTE = f"""
    WITH items AS (
        SELECT *, {try_parse(json_field("item", "added_at"), "TIMESTAMP")} AS added_at
        FROM (
            SELECT file_path, {explode_json_array(try_parse_json("file_text"), "$.items", "item", "item_no")}
            FROM landed_files WHERE folder = 'playlists' AND file_path LIKE '%.json'
        )
    )
"""
_OCCURRENCE_ORDER = "added_at NULLS LAST, file_path, item_no"
_RELEASE_DATE = json_field("item", "track.album.release_date")

PLAYLIST_ALBUMS = f"""
    {_ITEMS_CTE}
    SELECT {json_field("item", "track.album.id")} AS album_id, {json_field("item", "track.album.name")} AS album_name,
        try_strptime({_RELEASE_DATE}, ['%Y-%m-%d', '%Y-%m', '%Y'])::DATE AS release_date,
        {json_field("item", "track.album.total_tracks", "BIGINT")} AS total_tracks,
        {json_field("item", "track.album.external_urls.web")} AS url
    FROM items WHERE album_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY {_OCCURRENCE_ORDER}) = 1
"""

PLAYLIST_ARTISTS = f"""
    {_ITEMS_CTE}
    SELECT {json_field("artist", "id")} AS artist_id, {json_field("artist", "name")} AS artist_name,
        {json_field("artist", "external_urls.web")} AS external_url
    FROM (SELECT *, {explode_json_array("item", "$.track.artists", "artist", "artist_no")} FROM items)
    WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY {_OCCURRENCE_ORDER}, artist_no) = 1
"""

PLAYLIST_SONGS = f"""
    {_ITEMS_CTE}
    SELECT {json_field("item", "track.id")} AS song_id, {json_field("item", "track.name")} AS song_name,
        {json_field("item", "track.duration_ms", "BIGINT")} AS duration_ms,
        {json_field("item", "track.external_urls.web")} AS url,
        {json_field("item", "track.popularity", "BIGINT")} AS popularity, added_at::DATE AS song_added,
        {json_field("item", "track.album.id")} AS album_id, {json_field("item", "track.artists[0].id")} AS artist_id
    FROM items WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY {_OCCURRENCE_ORDER}) = 1
"""
