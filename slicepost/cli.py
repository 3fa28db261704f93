"""Command-line interface, the entry point for schedulers."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from slicepost.delivery.run import run_summary_aggregates, run_distribution
from slicepost.delivery.senders import Sender
from slicepost.plans.index import JOBS
from slicepost.plans.loading import REPORT_TABLES, setup_and_load
from slicepost.reports.subscriptions import FilterMode
from slicepost.session import get_session
from slicepost.sources.namespaces import (
    CatalogNamespace,
    OverlayNamespace,
    FolderNamespace,
    Namespace,
)
from slicepost.sources.tables import RECIPIENTS, Table


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="slicepost", description="Report bursting on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    setup_parser = subparsers.add_parser(
        "setup", help="create the tables in a catalog and load them"
    )
    setup_parser.add_argument(
        "--folder", required=True, help="the Parquet tables to load"
    )
    setup_parser.add_argument(
        "--namespace", required=True, help="the database to create"
    )
    setup_parser.set_defaults(command=_setup)

    run_parser = subparsers.add_parser(
        "run", help="run the distribution; a dry run unless --live is given"
    )
    _add_source_arguments(run_parser)
    run_parser.add_argument(
        "--run-time", type=_instant, help="ISO time, in UTC unless it has an offset"
    )
    run_parser.add_argument(
        "--filter-mode", type=FilterMode, choices=list(FilterMode), default="region"
    )
    run_parser.add_argument(
        "--state-dir", help="the shared folder in which runs keep their state"
    )
    run_parser.add_argument("--mail-from", help="the sender's address")
    run_parser.add_argument(
        "--live", metavar="MODULE:FUNCTION", help="send each message with this"
    )
    run_parser.set_defaults(command=_run)

    job_command = subparsers.add_parser("job", help="run a ready-made job")
    job_subparsers = job_command.add_subparsers(
        required=True, dest="name", metavar="NAME"
    )
    for name, job in JOBS.items():
        job_parser = job_subparsers.add_parser(name, description=inspect.getdoc(job))
        _add_source_arguments(job_parser)
        job_parser.add_argument(
            "--save", help="write the result to this new folder instead of showing it"
        )
        for parameter in _get_job_parameters(job):
            _add_job_argument(job_parser, parameter)
        job_parser.set_defaults(command=_job)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def _add_source_arguments(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--folder", help="a folder of Parquet tables")
    source_group.add_argument("--namespace", help="a catalog database")
    parser.add_argument(
        "--config-dir", help="read the recipients as last edited into this folder"
    )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's named parameters, excluding the leading session and source."""
    _, _, *parameters = inspect.signature(job).parameters.values()
    return [
        parameter for parameter in parameters if parameter.kind != parameter.VAR_KEYWORD
    ]


def _add_job_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        *_, arg_type = (
            member for member in get_args(arg_type) if member is not NoneType
        )
    is_list = get_origin(arg_type) is Sequence
    if is_list:
        (arg_type,) = get_args(arg_type)
    # A job's ``namespace`` parameter is the target it creates, while --namespace is the source.
    flag = "into" if parameter.name == "namespace" else parameter.name.replace("_", "-")
    converters = {
        bool: _truth,
        date: date.fromisoformat,
        datetime: _instant,
        Table: _report_table,
    }
    parser.add_argument(
        f"--{flag}",
        dest=f"job_{parameter.name}",
        metavar=arg_type.__name__.upper(),
        type=converters.get(arg_type, arg_type),
        nargs="+" if is_list else None,
        default=parameter.default,
    )


def _truth(text: str) -> bool:
    return bool(["false", "true"].index(text.lower()))


def _report_table(name: str) -> Table:
    return REPORT_TABLES[[table.name for table in REPORT_TABLES].index(name)]


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _resolve_namespace(options: argparse.Namespace) -> Namespace:
    if options.folder:
        tables = FolderNamespace(get_session(), options.folder)
    else:
        tables = CatalogNamespace(get_session(), options.namespace)
    if options.config_dir:
        return OverlayNamespace(tables, {RECIPIENTS: options.config_dir})
    return tables


def _setup(options: argparse.Namespace) -> None:
    setup_and_load(get_session(), options.folder, options.namespace).show()


def _run(options: argparse.Namespace) -> None:
    # A retry must identify the same run, or it would be treated as new and resend every email.
    if options.live and not (
        options.run_time and options.state_dir and options.mail_from
    ):
        raise SystemExit("--live needs --run-time, --state-dir and --mail-from")
    results = run_distribution(
        _resolve_namespace(options),
        options.run_time or datetime.now(UTC),
        dry_run=not options.live,
        sender=Sender(pkgutil.resolve_name(options.live)) if options.live else None,
        state_dir=options.state_dir,
        filter_mode=options.filter_mode,
        **({"mail_from": options.mail_from} if options.mail_from else {}),
    )
    results.agg(*run_summary_aggregates()).show()


def _job(options: argparse.Namespace) -> None:
    job = JOBS[options.name]
    tables = _resolve_namespace(options)
    job_kwargs = {
        param.name: getattr(options, f"job_{param.name}")
        for param in _get_job_parameters(job)
    }
    result = job(tables.spark, tables, **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
