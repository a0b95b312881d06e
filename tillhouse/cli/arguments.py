"""CLI argument definitions. Each command's help text comes from its docstring in ``commands``."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime

from tillhouse.cli import commands
from tillhouse.inventory import QUERIES
from tillhouse.storage.warehouse import DEFAULT_LEASE_WAIT_SECONDS
from tillhouse.streaming.runner import EVERY_MINUTE

_Option = Callable[[ArgumentParser], object]

# The advisory size is measured in shuffle bytes; the resulting Parquet files are several times smaller.
_LARGE_FILE_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g"}


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    parser = ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse on PySpark."
    )
    parser.set_defaults(
        settings=None, catalog_prefix=None, wait=DEFAULT_LEASE_WAIT_SECONDS
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, options in _options_by_command().items():
        command = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        command.set_defaults(run=handler)
        for add_option in options:
            add_option(command)

    args = parser.parse_args(argv)
    if (
        args.command == "query"
        and args.date
        and len(inspect.signature(QUERIES[args.what]).parameters) < 3
    ):
        parser.error(f"{args.what} takes no date")
    return args


def _options_by_command() -> dict[Callable, list[_Option]]:
    warehouse_commands = {
        commands.bootstrap: [],
        commands.fetch: [_endpoints],
        commands.fetch_load: [_endpoints, _field_format],
        commands.fetch_snapshots: [_endpoints, _field_format],
        commands.land: [_feed],
        commands.parse_csv: [_deliveries],
        commands.type_records: [_feed, _field_format],
        commands.store: [_feed],
        commands.refine: [],
        commands.load: [
            _feed,
            _flag_option("--strict", "refuse null or repeated new keys"),
        ],
        commands.load_csv: [_deliveries, _field_format],
        commands.load_bulk_csv: [
            _feed,
            _field_format,
            _flag_option("--single-line", "no field holds a line break"),
        ],
        commands.snapshot: [
            _feed,
            _flag_option(
                "--quarantine", "load the newest export without its broken keys"
            ),
        ],
        commands.snapshot_csv: [_deliveries, _field_format],
        commands.rebuild: [_flag_option("--reports", "also recompute both summaries")],
        commands.retract: [_time_range],
        commands.erase: [_feed],
        commands.merge: [_choice_argument(commands.MERGES), _feed],
        commands.refresh: [_feed],
        commands.publish: [_choice_argument(commands.PUBLICATIONS)],
        commands.screen: [_feed, _output],
        commands.compact: [
            _flag_option(
                "--landed",
                "also list merged folders of answers; no stream may still have to read them",
            ),
            lambda command: command.set_defaults(settings=_LARGE_FILE_CONF),
        ],
        commands.stream: [_choice_argument(commands.BATCH_STREAMS), _feed, _timing],
        commands.stream_csv: [_deliveries, _field_format, _timing],
        commands.monitor: [_choice_argument(commands.MONITORS), _responses, _timing],
        commands.backtest: [_choice_argument(commands.MODELS), _cutoff, _output],
        commands.sql: [lambda command: command.add_argument("statement"), _output],
    }
    return {
        **{
            handler: [_warehouse, *options]
            for handler, options in warehouse_commands.items()
        },
        commands.query: [_choice_argument(QUERIES), _data_folder, _output],
    }


def _flag_option(name: str, help_text: str) -> _Option:
    return lambda command: command.add_argument(
        name, action="store_true", help=help_text
    )


def _choice_argument(choices: Iterable[str]) -> _Option:
    return lambda command: command.add_argument(
        "what", choices=list(choices), metavar="NAME", help="%(choices)s"
    )


def _warehouse(command: ArgumentParser) -> None:
    command.add_argument("--warehouse", required=True, help="the warehouse's folder")
    command.add_argument(
        "--catalog-prefix",
        default="",
        help="put before the layers' names in the SQL catalog",
    )
    command.add_argument(
        "--wait",
        type=float,
        default=DEFAULT_LEASE_WAIT_SECONDS,
        help="seconds to wait for another writer",
    )


def _data_folder(command: ArgumentParser) -> None:
    command.add_argument(
        "--data",
        dest="warehouse",
        metavar="FOLDER",
        required=True,
        help="a data folder or warehouse",
    )
    command.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the reporting date or cutoff, if the query has one",
    )


def _endpoints(command: ArgumentParser) -> None:
    command.add_argument(
        "--endpoints", required=True, help="a text file with one https address per line"
    )
    command.add_argument(
        "--timeout", type=float, default=30.0, help="seconds to wait for an endpoint"
    )


def _feed(command: ArgumentParser) -> None:
    command.add_argument("--feed", required=True, help="the file or folder to read")


def _responses(command: ArgumentParser) -> None:
    command.add_argument(
        "--feed",
        help="responses as Parquet (default: those fetched into the warehouse)",
    )


def _deliveries(command: ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group()
    source_group.add_argument(
        "--feed", help="responses as Parquet (default: those landed in the warehouse)"
    )
    source_group.add_argument(
        "--files", help="a folder with one .csv file per delivery"
    )


def _field_format(command: ArgumentParser) -> None:
    command.add_argument(
        "--date-format",
        action="append",
        default=[],
        help="accepted besides ISO, such as M/d/yyyy",
    )
    command.add_argument(
        "--keep",
        action="append",
        default=[],
        nargs=2,
        metavar=("COLUMN", "TOKEN"),
        help="read a null token as a value",
    )


def _timing(command: ArgumentParser) -> None:
    command.add_argument(
        "--every",
        default=EVERY_MINUTE,
        help="time between micro-batches (default: %(default)s)",
    )
    command.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="stop when the backlog is done",
    )


def _time_range(command: ArgumentParser) -> None:
    command.add_argument(
        "--start",
        required=True,
        type=datetime.fromisoformat,
        help="the first time to undo, in UTC",
    )
    command.add_argument(
        "--end",
        required=True,
        type=datetime.fromisoformat,
        help="the first time to keep, in UTC",
    )


def _cutoff(command: ArgumentParser) -> None:
    command.add_argument(
        "--cutoff",
        required=True,
        type=date.fromisoformat,
        help="the first day not to learn from",
    )


def _output(command: ArgumentParser) -> None:
    command.add_argument(
        "--output",
        help="write the result to this new folder instead of showing its first rows",
    )
