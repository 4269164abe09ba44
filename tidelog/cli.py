"""Command-line interface with one subcommand per job and one option per job parameter."""

import inspect
import sys
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from tidelog.catalog import discover_jobs
from tidelog.session import get_session
from tidelog.sources.scratch import get_shared_folder
from tidelog.streaming.delivery import Follow, Replay


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _add_delivery_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--follow",
        dest="delivery",
        nargs="?",
        type=Follow,
        const=Follow(),
        metavar="INTERVAL",
        help="read the files that have arrived; given an interval like '30 seconds', keep running",
    )
    group.add_argument(
        "--replay",
        dest="delivery",
        type=lambda num_batches: Replay(int(num_batches)),
        metavar="BATCHES",
        help="feed the finished tables through in order, as this many micro-batches",
    )


def _add_option(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    default_kwargs = {"default": default, "help": "default: %(default)s"}
    match default:
        case inspect.Parameter.empty:
            parser.add_argument(flag, required=True)
        case None:
            parser.add_argument(flag)
        case Replay() | Follow():
            _add_delivery_options(parser)
        case datetime() if parameter.name == "clock":
            now = datetime.now(UTC)
            parser.add_argument(
                flag, type=_parse_timestamp, default=now, help="default: now"
            )
        case datetime():
            parser.add_argument(flag, type=_parse_timestamp, **default_kwargs)
        case timedelta():
            parser.add_argument(
                flag, type=_seconds, metavar="SECONDS", **default_kwargs
            )
        case bool():
            parser.add_argument(flag, action="store_true")
        case tuple():
            parser.add_argument(flag, nargs="+", **default_kwargs)
        case _:
            parser.add_argument(flag, type=type(default), **default_kwargs)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tidelog", description="Change capture and revision sync."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result-dir", help="write the result here as Parquet, not on screen"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    spark = get_session()
    unset_dirs = [
        name for name in ("store", "output") if options.get(f"{name}_dir", "") is None
    ]
    scratch_dirs = {name: get_shared_folder(spark).fresh(name) for name in unset_dirs}
    result_df = job(
        spark,
        **options
        | {f"{name}_dir": folder.path for name, folder in scratch_dirs.items()},
    )
    for name, folder in scratch_dirs.items():
        if folder.exists():
            print(
                f"No --{name}-dir was given; the {name} is in {folder}", file=sys.stderr
            )
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=40)
