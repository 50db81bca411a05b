"""Command-line interface: ``python -m ranklake <job> <input folder> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from ranklake.functions.naming import ShopConfig
from ranklake.plans import all_jobs
from ranklake.session import build_session


class _StoreShopAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        setattr(namespace, self.dest, ShopConfig(*values))


# Maps a job parameter's type annotation to its CLI option settings. Other types are only available from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    bool: {"action": "store_true"},
    str: {},
    str | None: {},
    Sequence[str]: {"nargs": "+"},
    datetime: {"type": datetime.fromisoformat},
    datetime | None: {"type": datetime.fromisoformat},
    ShopConfig: {
        "action": _StoreShopAction,
        "nargs": 2,
        "metavar": ("BASE_URL", "PREFIX"),
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="ranklake", description="Run a job on best-seller list data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in all_jobs().items():
        summary = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(
                name, help=summary.replace("%", "%%"), description=summary
            ),
            job,
        )
    return parser


def _add_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(job=job)
    _, input_param, *option_params = inspect.signature(job).parameters.values()
    subparser.add_argument(
        input_param.name, help="the folder that holds the job's input"
    )
    subparser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as a Parquet table instead of showing it",
    )
    for param in option_params:
        if param.annotation in _ARGPARSE_KWARGS_BY_TYPE:
            flag = f"--{param.name.replace('_', '-')}"
            kwargs = _ARGPARSE_KWARGS_BY_TYPE[param.annotation]
            subparser.add_argument(
                flag, default=param.default, help="default: %(default)s", **kwargs
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line, and show or save its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ranklake").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
