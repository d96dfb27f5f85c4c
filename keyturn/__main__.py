"""Command-line entry point for running a job: ``python -m keyturn <job> --data-dir <folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence

from keyturn.catalog import Job, discover_jobs
from keyturn.onboarding import init_inputs
from keyturn.session import build_session
from keyturn.streaming.feeds import StreamSource
from keyturn.workspace import Workspace

# Maps the type annotation of a job's keyword argument to its argparse settings.
_ARGPARSE_KWARGS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "str": {"type": str},
    "Sequence[int]": {"type": int, "nargs": "+"},
}
_FORWARDED_KWARGS_CLASSES = {"feed": StreamSource, "options": Workspace}


def _get_commands() -> dict[str, Job]:
    return {"init_inputs": init_inputs, **discover_jobs()}


def _get_optional_parameters(func: Callable) -> list[inspect.Parameter]:
    """Return a job's optional parameters, including those forwarded to its ``StreamSource`` or ``Workspace``."""
    optional_params = []
    for parameter in inspect.signature(func).parameters.values():
        if parameter.name in _FORWARDED_KWARGS_CLASSES:
            optional_params += _get_optional_parameters(
                _FORWARDED_KWARGS_CLASSES[parameter.name]
            )
        elif parameter.default is not parameter.empty:
            optional_params.append(parameter)
    return optional_params


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="keyturn", description="DNSSEC key-rollover analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in _get_commands().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it the first rows are shown",
        )
        subparser.add_argument(
            "--format",
            default="parquet",
            choices=["parquet", "json"],
            help="of the output",
        )
        subparser.add_argument(
            "--master", help="such as local[8]; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for option in _get_optional_parameters(job):
            argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE[
                option.annotation.removesuffix(" | None")
            ]
            # On the CLI, ``now`` defaults to the current time, so a status report covers the last 140 minutes.
            default = int(time.time()) if option.name == "now" else option.default
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}", default=default, **argparse_kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("keyturn").setLevel(logging.INFO)
    parser = build_parser()
    args = parser.parse_args(argv)
    job = _get_commands()[args.job]
    options = {
        option.name: getattr(args, option.name)
        for option in _get_optional_parameters(job)
    }
    spark_conf = {
        key: value
        for key, _, value in (setting.partition("=") for setting in args.conf)
    }
    try:
        if "feed" in inspect.signature(job).parameters:
            options["feed"] = StreamSource(
                **{
                    option.name: options.pop(option.name)
                    for option in _get_optional_parameters(StreamSource)
                }
            )
        result = job(build_session(args.master, spark_conf), args.data_dir, **options)
    except ValueError as exc:
        parser.error(str(exc))
    if args.output:
        result.write.format(args.format).save(args.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
