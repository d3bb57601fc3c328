"""Command-line interface: `python -m holdfast NAME --data FOLDER --output FOLDER`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from functools import partial

from holdfast.catalog import JOBS, REPORTS, STREAMS
from holdfast.options import add_options, get_option_kwargs, key_and_value
from holdfast.session import build_session
from holdfast.sources.outputs import OutputFolder


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Churn and retention analytics on Spark."
    )
    commands = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in (JOBS | STREAMS | REPORTS).items():
        description = inspect.getdoc(function)
        command = commands.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.add_argument(
            "--data", required=True, help="the folder that holds the input tables"
        )
        command.add_argument(
            "--output",
            required=name not in REPORTS,
            help="the folder to write results to",
        )
        command.add_argument(
            "--conf",
            action="append",
            type=key_and_value,
            default=[],
            help="a Spark KEY=VALUE",
        )
        add_options(command, function)
        if name in REPORTS:
            command.add_argument("--format", choices=("csv", "parquet"), default="csv")
        if name in STREAMS:
            command.add_argument(
                "--every",
                help='keep running, with a batch at this interval, e.g. "1 minute"',
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, stream or report. A report without `--output` prints its first rows."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    spark = build_session(settings=dict(args.conf))
    function = (JOBS | STREAMS | REPORTS)[args.name]
    run = partial(function, spark, args.data, **get_option_kwargs(args, function))
    if args.name in JOBS:
        run(args.output)
    elif args.name in STREAMS:
        run(args.output, args.every)
    elif args.output:
        output = OutputFolder(spark, args.output)
        write = output.write_csv if args.format == "csv" else output.write_table
        write(args.name, run())
    else:
        run().show(truncate=40)
