"""Command-line interface: ``python -m cartcast {predict,profile,load,query,list}``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from cartcast.days import DEFAULT_DAY_SPLIT, DaySplit
from cartcast.features.table import FeaturePlan
from cartcast.functions.clock import DEFAULT_CALENDAR, SECONDS_PER_HOUR, LogCalendar
from cartcast.model.settings import QUICK, THOROUGH
from cartcast.plans.predict import predict
from cartcast.plans.profile import profile
from cartcast.queries import get_query_catalog
from cartcast.session import get_session
from cartcast.sources.deliveries import DeliveryStore
from cartcast.sources.logs import Inputs
from cartcast.sources.scratch import scratch_space
from cartcast.sources.tables import Table
from cartcast.sources.text import read_lines

_PATH_OPTIONS = ("train", "test_a", "test_b", "blocked_shops")
_DAY_ROLE_OPTIONS = ("labelled", "train", "validation", "dropped", "test")
_TREE_OPTIONS = {
    "learning_rate": float,
    "max_trees": int,
    "patience": int,
    "partitions": int,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cartcast").setLevel(logging.INFO)
    with scratch_space():
        arguments.run(arguments)


def _run_predict(arguments: argparse.Namespace) -> None:
    inputs = _build_inputs(arguments)
    plan = FeaturePlan(
        _days(arguments),
        leak_free=arguments.leak_free,
        scale_by_train=arguments.scale_by_train,
    )
    settings = replace(
        QUICK if arguments.quick else THOROUGH,
        **_get_provided_options(arguments, list(_TREE_OPTIONS)),
    )
    print(
        predict(
            _build_session(arguments), inputs, arguments.output, plan, settings
        ).submission_path
    )


def _run_profile(arguments: argparse.Namespace) -> None:
    inputs = _build_inputs(arguments)
    days = _days(arguments)
    profile(_build_session(arguments), inputs, arguments.output, days).orderBy(
        "column_name", "split"
    ).show(100, False)


def _run_load(arguments: argparse.Namespace) -> None:
    spark = _build_session(arguments)
    store = DeliveryStore(spark, arguments.output, _build_calendar(arguments)).load(
        read_lines(spark, arguments.files)
    )
    store.table.read().groupBy("verdict").count().orderBy("verdict").show()


def _run_query(arguments: argparse.Namespace) -> None:
    spark = _build_session(arguments)
    query = get_query_catalog()[arguments.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result = query(
        spark,
        arguments.data,
        **({"output_dir": arguments.output} if accepts_output_dir else {}),
    )
    if arguments.output:
        result = (
            Table(spark, f"{arguments.output}/results/{arguments.name}")
            .replace(result)
            .read()
        )
    result.show(arguments.rows)


def _list_queries(_: argparse.Namespace) -> None:
    sys.stdout.write(
        "".join(
            f"{name:<28}{inspect.getdoc(query)}\n"
            for name, query in get_query_catalog().items()
        )
    )


def _build_session(arguments: argparse.Namespace) -> SparkSession:
    return get_session(arguments.master, dict(arguments.conf))


def _build_inputs(arguments: argparse.Namespace) -> Inputs:
    paths = _get_provided_options(arguments, _PATH_OPTIONS)
    if arguments.data:
        return replace(
            Inputs.in_folder(arguments.data), log_format=arguments.format, **paths
        )
    if not paths.keys() >= {"train", "test_a", "test_b"}:
        raise SystemExit("give --data, or all of --train, --test-a and --test-b")
    return Inputs(log_format=arguments.format, **paths)


def _build_calendar(arguments: argparse.Namespace) -> LogCalendar:
    return LogCalendar(
        arguments.first_day, int(arguments.utc_offset * SECONDS_PER_HOUR)
    )


def _days(arguments: argparse.Namespace) -> DaySplit:
    days_by_role = {
        role: tuple(getattr(arguments, f"{role}_days")) for role in _DAY_ROLE_OPTIONS
    }
    try:
        return DaySplit(**days_by_role, clock=_build_calendar(arguments))
    except ValueError as error:
        raise SystemExit(str(error)) from error


def _get_provided_options(arguments: argparse.Namespace, names: Sequence[str]) -> dict:
    return {
        name: getattr(arguments, name)
        for name in names
        if getattr(arguments, name) is not None
    }


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _parse_conf_entry(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master",
        help="Spark master; by default the one that Spark is configured with",
    )
    session_parser.add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        default=[],
        help="a Spark setting, NAME=VALUE",
    )

    calendar_parser = argparse.ArgumentParser(add_help=False)
    calendar_parser.add_argument(
        "--first-day",
        type=date.fromisoformat,
        default=DEFAULT_CALENDAR.first_day,
        help="the date of day 1",
    )
    calendar_parser.add_argument(
        "--utc-offset",
        type=float,
        default=DEFAULT_CALENDAR.utc_offset_seconds / SECONDS_PER_HOUR,
        help="in hours",
    )

    job_parser = argparse.ArgumentParser(
        add_help=False, parents=[session_parser, calendar_parser]
    )
    job_parser.add_argument("--data", help="folder of Parquet tables")
    for name in _PATH_OPTIONS:
        job_parser.add_argument(
            _format_flag(name),
            help=f"path of {name}, in place of the data folder's table",
        )
    job_parser.add_argument(
        "--format",
        choices=("parquet", "text"),
        default="parquet",
        help="format of the three logs",
    )
    job_parser.add_argument("--output", required=True, help="folder to write into")
    for role in _DAY_ROLE_OPTIONS:
        job_parser.add_argument(
            f"--{role}-days",
            type=int,
            nargs="*",
            default=getattr(DEFAULT_DAY_SPLIT, role),
            metavar="DAY",
        )

    parser = argparse.ArgumentParser(
        prog="cartcast", description="Click-log analytics and purchase prediction."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    subparser = subparsers.add_parser(
        "predict", parents=[job_parser], help="train the model and write a submission"
    )
    subparser.add_argument(
        "--quick", action="store_true", help="try the job out with ten trees"
    )
    for name, option_type in _TREE_OPTIONS.items():
        subparser.add_argument(_format_flag(name), type=option_type)
    subparser.add_argument(
        "--leak-free",
        action="store_true",
        help="fit the rate lookups on earlier days only",
    )
    subparser.add_argument(
        "--scale-by-train",
        action="store_true",
        help="scale all roles by the training range",
    )
    subparser.set_defaults(run=_run_predict)

    subparsers.add_parser(
        "profile", parents=[job_parser], help="write the exploratory reports"
    ).set_defaults(run=_run_profile)

    subparser = subparsers.add_parser(
        "load",
        parents=[session_parser, calendar_parser],
        help="load new text files, quarantining bad lines",
    )
    subparser.add_argument(
        "--files", required=True, help="a delivered file, or a folder or glob of them"
    )
    subparser.add_argument(
        "--output", required=True, help="folder of the typed table and the quarantine"
    )
    subparser.set_defaults(run=_run_load)

    subparser = subparsers.add_parser(
        "query", parents=[session_parser], help="run one ready-made query"
    )
    subparser.add_argument(
        "name", choices=get_query_catalog(), metavar="name", help="see the list command"
    )
    subparser.add_argument("--data", required=True, help="folder of Parquet tables")
    subparser.add_argument(
        "--output", help="folder for the result and for whatever the query stores"
    )
    subparser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    subparser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser
