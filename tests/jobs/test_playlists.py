import datetime as dt
import json
from pathlib import Path

from tests.support import (
    delete_last_commit,
    collect_sorted_rows,
    stop_before_writing,
    write_files,
)
from weirhouse.jobs.playlists import normalise
from weirhouse.jobs.playlists.inbox import get_file_statuses, start_ingest
from weirhouse.plans.literals import create_literal_table
from weirhouse.sources.formats import CSV


def make_playlist_json(*tracks: tuple[str | None, dict | None]) -> str:
    return json.dumps(
        {
            "items": [
                {"added_at": added_at, "track": track} for added_at, track in tracks
            ]
        }
    )


def test_deduplication_takes_all_columns_from_earliest_record(spark):
    full_track = {
        "id": "s",
        "name": "later",
        "popularity": 9,
        "artists": [{"id": "x", "name": "later"}],
        "album": {"id": "al"},
    }
    sparse_track = {
        "id": "s",
        "name": "first",
        "artists": [],
        "album": {"id": "al", "release_date": "1999"},
    }
    duplicate_artist_track = {
        "id": None,
        "artists": [{"id": "x", "name": "lead"}, {"id": "x", "name": "again"}],
    }
    files = {
        "a.json": make_playlist_json(
            ("soon", full_track), ("2024-05-02T00:00:00Z", full_track), (None, None)
        ),
        "b.json": make_playlist_json(
            *(
                ("2024-05-01T23:00:00Z", track)
                for track in (sparse_track, duplicate_artist_track, full_track)
            )
        ),
        "c.json.tmp": make_playlist_json(("2020-01-01T00:00:00Z", full_track)),
        "d.json": make_playlist_json(("2020-01-01T00:00:00Z", full_track))[:-1],
    }
    playlists_df = normalise.decode_playlists(
        create_literal_table(spark, files.items(), "file_path string, file_text string")
    )
    assert collect_sorted_rows(normalise.songs(playlists_df)) == [
        ("s", "first", None, None, None, dt.date(2024, 5, 1), "al", None)
    ]
    assert collect_sorted_rows(normalise.albums(playlists_df)) == [
        ("al", None, dt.date(1999, 1, 1), None, None)
    ]
    assert collect_sorted_rows(normalise.artists(playlists_df)) == [("x", "lead", None)]


def test_ingest_archives_files_only_after_writing_outputs_and_recovers_from_failures(
    spark, folder
):
    inbox, output, archive = (
        f"{folder}/{name}" for name in ("inbox", "output", "archive")
    )
    text = make_playlist_json((None, {"id": "s1"}))
    # The truncated and empty files are synthetic test cases.
    write_files(
        inbox,
        {
            "a.json": text,
            "sub/same text.json": text,
            "cut.json": text[:9],
            "nil.json": "",
            "b.JSON": text,
        },
    )
    with stop_before_writing("processed_files"):
        start_ingest(
            spark, inbox, output, archive, dt.date(2024, 5, 6)
        ).awaitTermination()
    assert not Path(archive).exists()

    start_ingest(spark, inbox, output, archive, dt.date(2024, 5, 7)).awaitTermination()
    delete_last_commit(output)
    write_files(
        inbox,
        {
            "bare.json": "{}",
            "c.json": make_playlist_json((None, {"id": "s2"}), (None, None)),
        },
    )
    start_ingest(spark, inbox, output, archive, dt.date(2024, 5, 8)).awaitTermination()

    assert collect_sorted_rows(get_file_statuses(spark, inbox, output, archive)) == [
        ("a.json", "archived", 1),
        ("b.JSON", "ignored", None),
        ("bare.json", "archived", 0),
        ("c.json", "archived", 2),
        ("cut.json", "rejected", None),
        ("nil.json", "rejected", None),
        ("sub/same text.json", "archived", 1),
    ]
    songs_df = CSV.read(spark, f"{output}/songs", None)
    assert collect_sorted_rows(songs_df, "song_id", "run_date") == [
        ("s1", dt.date(2024, 5, 6)),
        ("s2", dt.date(2024, 5, 8)),
    ]


def test_hidden_file_is_processed_when_it_is_the_only_input(spark, folder):
    inbox, output, archive = (
        f"{folder}/{name}" for name in ("inbox", "output", "archive")
    )
    for name in ("_a.json", ".b.json"):
        write_files(inbox, {name: '{"items": [], "items": [{}]}'})
        start_ingest(spark, inbox, output, archive).awaitTermination()
    statuses_df = get_file_statuses(spark, inbox, output, archive)
    assert collect_sorted_rows(statuses_df) == [
        (".b.json", "archived", 1),
        ("_a.json", "archived", 1),
    ]
