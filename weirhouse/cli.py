"""Command-line interface. Each command runs a job function, and its options map to that function's parameters.

Pass a table as the path to a Parquet file, Parquet directory or stored table. Pass a stream as the path to a Parquet
directory, or as ``kafka://SERVERS/TOPICS`` with an optional ``@OFFSETS``. Pass whole-file inputs as a directory path.
"""

import argparse
import datetime as dt
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirhouse.jobs.commands import COMMANDS, find_queries
from weirhouse.operators.quality import DataCheckError, assert_no_violations
from weirhouse.session import build_session
from weirhouse.sources.files import WholeFiles, read_whole_files
from weirhouse.sources.formats import PARQUET
from weirhouse.sources.tables import stream_parquet
from weirhouse.streaming.sinks import Stream
from weirhouse.streaming.topics import BROKER_PREFIX, read_kafka
from weirhouse.warehouse.stored import StoredTable

log = logging.getLogger("weirhouse")

_CONVERTERS = {
    int: int,
    float: float,
    dt.date: dt.date.fromisoformat,
    dt.datetime: dt.datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if a data quality check fails, otherwise 0."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to")
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session(f"weirhouse {job.__name__}")
    job_kwargs = {
        name: _resolve_argument(spark, parameter.annotation, options.get(name))
        for name, parameter in inspect.signature(job).parameters.items()
    }
    try:
        _handle_result(job(**job_kwargs), save_to)
    except DataCheckError as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job and one per query nested under ``query``."""
    parser = argparse.ArgumentParser(prog="weirhouse", description=__doc__)
    command_subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    query_parser = command_subparsers.add_parser(
        "query", help="Run one of the ready-made queries on a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for subparsers, jobs in (
        (command_subparsers, COMMANDS),
        (query_subparsers, find_queries()),
    ):
        for name, job in jobs.items():
            description = inspect.getdoc(job)
            summary = description.splitlines()[0].replace("%", "%%")
            _add_options(
                subparsers.add_parser(name, help=summary, description=description), job
            )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable[..., Any]) -> None:
    parser.set_defaults(job=job, save_to=None)
    signature = inspect.signature(job)
    for parameter in signature.parameters.values():
        if parameter.annotation is not SparkSession:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"), **_get_option_kwargs(parameter)
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save-to",
            help="a new folder for the result; by default its first rows are shown",
        )


def _get_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    arg_type = parameter.annotation
    if isinstance(arg_type, types.UnionType):
        arg_type = next(
            member
            for member in reversed(typing.get_args(arg_type))
            if member is not types.NoneType
        )
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if arg_type is bool:
        return {**kwargs, "action": argparse.BooleanOptionalAction}
    if typing.get_origin(arg_type) is Sequence:
        return {
            **kwargs,
            "nargs": "+",
            "type": _get_converter(*typing.get_args(arg_type)),
        }
    if typing.get_origin(arg_type) is Mapping:
        return {
            **kwargs,
            "nargs": "+",
            "type": _make_pair_parser(*typing.get_args(arg_type)),
            "action": _StoreMapping,
            "metavar": "KEY=VALUE",
        }
    return {**kwargs, "type": _get_converter(arg_type)}


def _get_converter(arg_type: Any) -> Callable[[str], Any]:
    return _CONVERTERS.get(arg_type, str)


def _make_pair_parser(key_type: Any, value_type: Any) -> Callable[[str], tuple]:
    def pair(text: str) -> tuple:
        key, value = text.split("=", 1)
        return _get_converter(key_type)(key), _get_converter(value_type)(value)

    return pair


class _StoreMapping(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        setattr(namespace, self.dest, dict(values))


def _resolve_argument(spark: SparkSession, arg_type: Any, value: Any) -> Any:
    """Convert a parsed option value to the job argument that its type annotation requires."""
    if arg_type is SparkSession:
        return spark
    if arg_type is DataFrame:
        table = StoredTable(spark, value)
        return table.read() if table.exists() else spark.read.parquet(value)
    if arg_type == WholeFiles:
        return read_whole_files(spark, value)
    if arg_type == Stream and value.startswith(BROKER_PREFIX):
        return read_kafka(spark, value)
    return stream_parquet(spark, value) if arg_type == Stream else value


def _handle_result(result: Any, save_to: str | None) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        if save_to:
            PARQUET.write(result, save_to, mode="errorifexists")
        else:
            result.show(truncate=60)
        if "passed" in result.columns:
            assert_no_violations(result.filter("NOT passed"), "Some data tests failed")
    elif result is not None:
        print(result)
