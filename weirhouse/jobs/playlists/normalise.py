"""Normalise playlist documents into album, artist and song tables.

The same album, artist or song can appear in many playlists with different attributes. Deduplication takes all columns
from the first occurrence, ordered by ``added_at`` (nulls last), then file path, then position.
"""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, posexplode, struct, to_date

from weirhouse.functions.parsing import parse_partial_date
from weirhouse.operators.dedup import keep_first_per_key
from weirhouse.operators.json_decoding import decode_object
from weirhouse.sources.files import WholeFiles
from weirhouse.sources.formats import CSV

PLAYLIST_SUFFIX = ".json"

# Schema of the "track" struct. Each document has an "items" array whose elements contain "added_at" and "track".
TRACK_FIELDS = {
    "id": "string",
    "name": "string",
    "duration_ms": "bigint",
    "popularity": "bigint",
    "external_urls": "struct<web: string>",
    "artists": "array<struct<id: string, name: string, external_urls: struct<web: string>>>",
    "album": """
        struct<id: string, name: string, release_date: string, total_tracks: bigint, external_urls: struct<web: string>>
    """,
}


def decode_playlists(
    files: WholeFiles, track_fields: Iterable[str] = tuple(TRACK_FIELDS)
) -> DataFrame:
    """Parse each playlist file into a row of ``file_path``, ``is_object`` and ``items`` with the given track fields."""
    track_schema = ", ".join(f"{name}: {TRACK_FIELDS[name]}" for name in track_fields)
    schema = (
        f"items array<struct<added_at: timestamp_ntz, track: struct<{track_schema}>>>"
    )
    documents = files.filter(col("file_path").endswith(PLAYLIST_SUFFIX))
    return decode_object(documents, "file_text", schema).select(
        "file_path", "is_object", "items"
    )


def albums(playlists: DataFrame) -> DataFrame:
    """Return one row per album. Source release dates may be partial (year or year-month only)."""
    unique_albums = _keep_first_occurrence(
        _explode_tracks(playlists),
        album_id=col("track.album.id"),
        album_name=col("track.album.name"),
        release_date=col("track.album.release_date"),
        total_tracks=col("track.album.total_tracks"),
        url=col("track.album.external_urls.web"),
    )
    return unique_albums.withColumn("release_date", parse_partial_date("release_date"))


def artists(playlists: DataFrame) -> DataFrame:
    """Return one row per track artist. Artists credited only on an album are excluded."""
    credits = _explode_tracks(playlists).select(
        "mention", posexplode("track.artists").alias("credit_no", "artist")
    )
    return _keep_first_occurrence(
        credits.withColumn("mention", struct("mention.*", "credit_no")),
        artist_id=col("artist.id"),
        artist_name=col("artist.name"),
        external_url=col("artist.external_urls.web"),
    )


def songs(playlists: DataFrame) -> DataFrame:
    """Return one row per track, with foreign keys to its album and first artist."""
    return _keep_first_occurrence(
        _explode_tracks(playlists),
        song_id=col("track.id"),
        song_name=col("track.name"),
        duration_ms=col("track.duration_ms"),
        url=col("track.external_urls.web"),
        popularity=col("track.popularity"),
        song_added=to_date("mention.added_at"),
        album_id=col("track.album.id"),
        artist_id=get("track.artists", 0)["id"],
    )


TABLES = {builder.__name__: builder for builder in (albums, artists, songs)}


def write_table(
    playlists: DataFrame,
    table: str,
    output_dir: str,
    run_date: dt.date,
    run_no: int = 0,
) -> DataFrame:
    """Write one of ``TABLES`` as CSV to this run's partition, overwriting any earlier attempt, and return it."""
    return CSV.store(
        TABLES[table](playlists),
        f"{output_dir}/{table}/run_date={run_date}/run_no={run_no}",
    )


def _explode_tracks(playlists: DataFrame) -> DataFrame:
    items = playlists.select("file_path", posexplode("items").alias("position", "item"))
    added_at = col("item.added_at")
    sort_key = struct(
        added_at.isNull().alias("undated"),
        added_at.alias("added_at"),
        "file_path",
        "position",
    )
    return items.select(sort_key.alias("mention"), "item.track")


def _keep_first_occurrence(df: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns`` and deduplicate on the first one, keeping the earliest occurrence of each non-null key."""
    key = next(iter(columns))
    selected = df.select(
        "mention", *(column.alias(name) for name, column in columns.items())
    )
    return keep_first_per_key(
        selected.filter(col(key).isNotNull()), [key], ["mention"]
    ).drop("mention")
