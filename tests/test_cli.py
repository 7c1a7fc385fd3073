import pytest

from tests.support import message, records, collect_sorted_rows, write_files
from weirhouse.cli import main
from weirhouse.jobs.commands import COMMANDS
from weirhouse.jobs.messaging.consumers import read_replayed_messages
from weirhouse.streaming.topics import MESSAGE_SCHEMA
from weirhouse.warehouse.stored import StoredTable


def test_every_command_prints_help(capsys):
    for command in [*COMMANDS, "query"]:
        with pytest.raises(SystemExit, match="0"):
            main([command, "--help"])
        assert f"usage: weirhouse {command}" in capsys.readouterr().out


def test_streaming_command_runs_to_completion_with_typed_options(spark, folder):
    records(
        spark, MESSAGE_SCHEMA, message("t", 1, "a"), message("t", 2, "b")
    ).write.parquet(f"{folder}/in")
    args = f"topic-replay --messages {folder}/in --topic t --starting-offsets 0=2 --folder {folder}/out"
    assert main(args.split(), spark) == 0
    assert collect_sorted_rows(
        read_replayed_messages(spark, f"{folder}/out"), "msg_value"
    ) == [("b",)]


def test_updates_stored_table_and_saves_its_profile(spark, folder, capsys):
    StoredTable(spark, f"{folder}/numbers").replace(spark.range(4))
    update_args = [
        "table-update",
        "--warehouse",
        folder,
        "--table",
        "numbers",
        "--condition",
        "id >= 2",
    ]
    assert main([*update_args, "--assignments", "id=if(id = 2, NULL, 0)"], spark) == 0
    assert capsys.readouterr().out == "2\n"
    assert (
        main(
            f"table-profile --rows {folder}/numbers --save-to {folder}/profile".split(),
            spark,
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{folder}/profile")) == [
        ("id", "bigint", 4, 3, 2)
    ]


def test_failed_check_returns_nonzero_exit_code(spark, folder):
    write_files(
        folder, {"north/2024-05-06/data-0.csv": "", "north/2024-05-06/_SUCCESS": ""}
    )
    args = (
        f"deliveries-require --drops {folder} --first-day 2024-05-06 --last-day".split()
    )
    assert [
        main([*args, last_day], spark) for last_day in ("2024-05-06", "2024-05-07")
    ] == [0, 1]


def test_runs_query_by_name_with_parameter_overrides(spark, data_dir, folder):
    assert (
        main(
            f"query fare_histogram --data-dir {data_dir} --bins 3 --save-to {folder}/out".split(),
            spark,
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{folder}/out"), "bin_no") == [
        (0,),
        (1,),
        (2,),
    ]
