"""Queries that run the playlist jobs on the ``landed_files`` table in a data directory."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from weirhouse.jobs.landing_area import landed_files
from weirhouse.jobs.playlists.normalise import (
    TRACK_FIELDS,
    decode_playlists,
    write_table,
)
from weirhouse.plans.workspace import new_run_dir


def playlist_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the albums table."""
    return _build_and_write_table(spark, data_dir, "albums", ["album"])


def playlist_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of all track artists."""
    return _build_and_write_table(spark, data_dir, "artists", ["artists"])


def playlist_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the songs table."""
    return _build_and_write_table(spark, data_dir, "songs", TRACK_FIELDS)


def _build_and_write_table(
    spark: SparkSession, data_dir: str, table: str, track_fields: Iterable[str]
) -> DataFrame:
    playlists = decode_playlists(
        landed_files(spark, data_dir, "playlists"), track_fields
    )
    return write_table(
        playlists, table, new_run_dir(spark, "playlists"), dt.date.today()
    )
