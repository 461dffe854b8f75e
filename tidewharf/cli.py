"""Command-line interface. Options are generated from query, job and stream signatures."""

import argparse
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType

from pyspark.sql import DataFrame, SparkSession

from tidewharf.errors import JobError
from tidewharf.plans.entities import ENTITIES, Entity
from tidewharf.registry import JOBS, QUERIES, STREAMS, VIEWS
from tidewharf.run import DEFAULT_USER, QUERY_RUN_TIME, Run
from tidewharf.session import build_session
from tidewharf.sources.inputs import BATCH_BYTES
from tidewharf.sources.landing import read_landing_folder

log = logging.getLogger(__name__)

# Maps each DataFrame parameter of a job or stream to its input table.
_PARAMETER_TO_INPUT = {
    "files": "landed_files",
    "contacts": "contact_matrix",
    "queue": "update_queue",
    "log": "response_log",
    "activity": "card_activity",
}
_INJECTED_PARAMETERS = {"spark", "data_dir", "run", *_PARAMETER_TO_INPUT}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidewharf").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        options.action(spark, options)
    except JobError as error:
        raise SystemExit(f"error: {error}") from error


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidewharf")
    subparsers = parser.add_subparsers(required=True)
    for group, summary, functions, action, add_options in (
        ("query", "compute a result once", QUERIES, _run_query, _add_output_options),
        ("job", "update the warehouse's tables", JOBS, _run_job, _add_run_options),
        ("stream", "work off arriving rows", STREAMS, _run_stream, _add_stream_options),
    ):
        group_parser = subparsers.add_parser(group, help=summary)
        commands = group_parser.add_subparsers(required=True, metavar="NAME")
        for name, function in functions.items():
            doc = inspect.getdoc(function)
            command = commands.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            command.set_defaults(action=action, function=function)
            command.add_argument(
                "--data", required=True, help="the folder of the input tables"
            )
            add_options(command)
            _add_parameters(command, function)

    for name, summary, action in (
        ("show", "print or export a stored table", _show_table),
        (
            "compact",
            "merge a table's small writes and list its unused folders",
            _compact_table,
        ),
    ):
        command = subparsers.add_parser(name, help=summary)
        command.set_defaults(action=action)
        command.add_argument("table")
        command.add_argument(
            "--warehouse", required=True, help="the folder of the stored tables"
        )
    _add_output_options(subparsers.choices["show"])
    return parser


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        options.function(spark, options.data, **_get_function_kwargs(options)), options
    )


def _show_table(spark: SparkSession, options: argparse.Namespace) -> None:
    run = _create_warehouse_run(spark, options)
    view = VIEWS.get(options.table)
    _write_or_show(view(run) if view else run.table(options.table).read(), options)


def _compact_table(spark: SparkSession, options: argparse.Namespace) -> None:
    table = _create_warehouse_run(spark, options).table(options.table)
    table.compact()
    print(*table.unused_folders(), sep="\n")


def _create_warehouse_run(spark: SparkSession, options: argparse.Namespace) -> Run:
    return Run(spark, data_dir="", warehouse_dir=options.warehouse, at=QUERY_RUN_TIME)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    _start(spark, options)
    log.info("%s has finished", options.function.__name__)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    _start(spark, options, options.batch_bytes).awaitTermination()


def _start(
    spark: SparkSession, options: argparse.Namespace, batch_bytes: int | None = None
):
    """Run a batch job on its input tables, or start a stream on them if `batch_bytes` is set."""
    run = Run(spark, options.data, options.warehouse, options.run_time, options.user)

    def read_source(parameter: str) -> DataFrame:
        if parameter == "files" and options.landing:
            return read_landing_folder(spark, options.landing, batch_bytes)
        name = _PARAMETER_TO_INPUT[parameter]
        return run.inputs.stream(name, batch_bytes) if batch_bytes else run.inputs[name]

    parameters = inspect.signature(options.function).parameters
    sources = {
        name: read_source(name) for name in parameters if name in _PARAMETER_TO_INPUT
    }
    return options.function(run, **sources, **_get_function_kwargs(options))


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show)


def _add_output_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    command.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )


def _add_run_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    command.add_argument(
        "--run-time",
        type=utc_time,
        required=True,
        help="give the same one again to restart",
    )
    command.add_argument(
        "--user", default=DEFAULT_USER, help="recorded in the rows written"
    )


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    _add_run_options(command)
    command.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="input per batch; default: %(default)s",
    )


def _add_parameters(command: argparse.ArgumentParser, function: Callable) -> None:
    hints = typing.get_type_hints(function)
    if "files" in hints:
        command.add_argument(
            "--landing", help="read this folder tree instead of landed_files"
        )
    for name, parameter in _get_cli_parameters(function).items():
        required = parameter.default is parameter.empty
        command.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
            **_get_argparse_kwargs(hints[name]),
        )


def _get_cli_parameters(function: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(function).parameters
    return {
        name: value
        for name, value in parameters.items()
        if name not in _INJECTED_PARAMETERS
    }


def _get_function_kwargs(options: argparse.Namespace) -> dict:
    return {
        name: getattr(options, name) for name in _get_cli_parameters(options.function)
    }


def _get_argparse_kwargs(hint) -> dict:
    """Map a type hint to argparse kwargs. Objects such as senders use `module:attribute` syntax."""
    if typing.get_origin(hint) is UnionType:
        hint = next(arg for arg in typing.get_args(hint) if arg is not NoneType)
    if hint is bool:
        return {"action": "store_true"}
    if typing.get_origin(hint) is Sequence:
        return {"nargs": "*", **_get_argparse_kwargs(typing.get_args(hint)[0])}
    converters = {date: date.fromisoformat, datetime: utc_time, Entity: entity}
    if hint in (str, int, float, *converters):
        return {"type": converters.get(hint, hint)}
    return {"type": imported, "metavar": "MODULE:NAME"}


def utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def entity(name: str) -> Entity:
    if name.upper() not in ENTITIES:
        raise argparse.ArgumentTypeError(f"choose one of {', '.join(ENTITIES)}")
    return ENTITIES[name.upper()]


def imported(name: str) -> object:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
