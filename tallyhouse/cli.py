"""Command-line interface with one subcommand per job and the job's parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.catalog import (
    discover_batch_jobs,
    discover_routines,
    discover_stream_jobs,
)
from tallyhouse.errors import ChangeRefused, ConcurrentChange, ConstraintViolation
from tallyhouse.functions.patterns import rewrite_sql_for_collation
from tallyhouse.session import build_session
from tallyhouse.sources import Store, open_store
from tallyhouse.streaming import open_inbox

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
# Arguments of these types are passed as strings and converted once a SparkSession exists.
_DEFERRED_METAVARS = {DataFrame: "PARQUET_FOLDER", Column: "SQL"}


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser for the given batch jobs, or for all batch jobs, routines and stream jobs."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description="Run one job.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in (jobs or discover_batch_jobs()).values():
        command = _add_command(subparsers, job, _run_batch)
        command.add_argument("--source", help="folder of the input tables")
        command.add_argument(
            "--store", help="read this store's tables instead of the source's"
        )
        command.add_argument(
            "--output", help="new Parquet folder for the result; else it is shown"
        )
    for job in () if jobs else discover_routines().values():
        command = _add_command(subparsers, job, _run_routine)
        command.add_argument(
            "--store", required=True, help="store that holds the loaded model"
        )
        command.add_argument(
            "--output", help="new Parquet folder for the result; else it is shown"
        )
    for job in () if jobs else discover_stream_jobs().values():
        command = _add_command(subparsers, job, _run_stream)
        command.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--inbox", required=True, help="folder in which files arrive"
        )
        command.add_argument("--target", required=True, help="store to keep current")
        command.add_argument("--max-files", type=int, help="most files per increment")
    return parser


def _add_command(
    subparsers, job: Callable, runner: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    command = subparsers.add_parser(
        job.__name__, help=description.splitlines()[0], description=description
    )
    command.set_defaults(job=job, run=runner)
    for parameter in inspect.signature(job).parameters.values():
        if parameter.name not in ("spark", "source", "streams", "store"):
            _add_option(command, parameter)
    return command


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a parameter whose value, or list of values, can be parsed from text.

    Parameters of other types are only available through the Python API.
    """
    flag = f"--{parameter.name.replace('_', '-')}"
    param_type = parameter.annotation
    if get_origin(param_type) is UnionType:
        param_type = get_args(param_type)[0]
    options = {"default": parameter.default}
    if parameter.default is parameter.empty:
        options = {"required": True}
    elif parameter.default is not None:
        options["help"] = f"default: {parameter.default}".replace("%", "%%")
    if get_origin(param_type) is Sequence:
        param_type, options["nargs"] = get_args(param_type)[0], "+"

    if parameter.kind is parameter.VAR_KEYWORD:
        if param_type is Column:
            command.add_argument(
                "--assign", nargs="+", required=True, metavar="COLUMN=SQL"
            )
    elif param_type is bool:
        command.add_argument(flag, action="store_true")
    elif param_type in _DEFERRED_METAVARS:
        command.add_argument(flag, metavar=_DEFERRED_METAVARS[param_type], **options)
    elif param_type in _PARSERS:
        command.add_argument(flag, type=_PARSERS[param_type], **options)


def _run_batch(
    spark: SparkSession,
    job: Callable,
    source: str | None,
    store: str | None,
    output: str | None,
    **given,
) -> None:
    if not source and not store:
        raise ValueError("Name a --source, a --store or both")
    tables = _open_existing_store(spark, store, source) if store else source
    _write_or_show(job(spark, tables, **given), output)


def _run_routine(
    spark: SparkSession,
    job: Callable,
    store: str,
    output: str | None,
    assign: Sequence[str] = (),
    **given,
) -> None:
    converters = {DataFrame: spark.read.parquet, Column: _expression}
    for name, parameter in inspect.signature(job).parameters.items():
        if name in given and parameter.annotation in converters:
            given[name] = converters[parameter.annotation](given[name])
    for assignment in assign:
        column, _, sql = assignment.partition("=")
        given[column.strip()] = _expression(sql)
    _write_or_show(job(_open_existing_store(spark, store), **given), output)


def _expression(sql: str) -> Column:
    return expr(rewrite_sql_for_collation(sql))


def _run_stream(
    spark: SparkSession,
    job: Callable,
    source: str,
    inbox: str,
    target: str,
    max_files: int | None,
    **given,
) -> None:
    streams = open_inbox(spark, inbox, max_files)
    job(streams, open_store(spark, source, target), **given).awaitTermination()


def _open_existing_store(
    spark: SparkSession, root: str, source: str | None = None
) -> Store:
    store = open_store(spark, source or {}, root)
    if not store.version:
        raise ValueError(f"Nothing has been published at {root}")
    return store


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    runner = options.pop("run")
    try:
        runner(SparkSession.getActiveSession() or build_session(), **options)
    except (ChangeRefused, ConcurrentChange, ConstraintViolation, ValueError) as error:
        parser.exit(1, f"tallyhouse: {error}\n")
