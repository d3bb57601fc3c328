"""Command-line entry point: `python -m holdfast.llm NAME --data FOLDER --output FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from holdfast.llm import jobs
from holdfast.options import key_and_value
from holdfast.session import build_session
from holdfast.sources.outputs import OutputFolder

JOBS = {
    name: job
    for name, job in vars(jobs).items()
    if inspect.isfunction(job) and job.__module__ == jobs.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its report to `<name>.parquet` in the output folder."""
    parser = argparse.ArgumentParser(
        prog="holdfast.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder to write results to"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            type=key_and_value,
            default=[],
            help="a Spark KEY=VALUE",
        )
    args = parser.parse_args(argv)

    spark = build_session(settings=dict(args.conf))
    job = JOBS[args.name]
    folders = (
        [args.data, args.output]
        if "output_dir" in inspect.signature(job).parameters
        else [args.data]
    )
    OutputFolder(spark, args.output).write_table(args.name, job(spark, *folders))


if __name__ == "__main__":
    main()
