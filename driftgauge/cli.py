"""Monitor a versioned feature table from the command line or a scheduler."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from driftgauge.catalog import JOBS
from driftgauge.errors import MonitorError
from driftgauge.plans.monitoring.weekly import run_weekly
from driftgauge.session import session_builder
from driftgauge.settings import DEFAULTS, ColumnRules, Settings
from driftgauge.sources.inputs import Inputs
from driftgauge.sources.outputs import Outputs
from driftgauge.sources.tables import is_path

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 on a ``MonitorError``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if args.command == "run":
        _, _, *job_params = inspect.signature(JOBS[args.job]).parameters
        if unknown_args := sorted(_build_job_arguments(args).keys() - job_params):
            parser.error(
                f"{args.job} takes no {', '.join(unknown_args)}; it takes: {', '.join(job_params) or 'nothing'}"
            )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    inputs = (
        Inputs(args.source, time_travel=True)
        if args.time_travel
        else Inputs.of(args.source)
    )
    inputs = replace(inputs, since=args.since, value_counts=args.value_counts)
    try:
        args.action(
            SparkSession.getActiveSession() or session_builder().getOrCreate(),
            inputs,
            args,
        )
    except MonitorError as error:
        log.error("%s", error)
        return 1
    return 0


def read_settings(path: str) -> Settings:
    """Load settings from a TOML file, with ``Settings`` fields at the top level and ``ColumnRules`` under ``[rules]``."""
    try:
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        rules = {
            rule: _as_name_tuple(names)
            for rule, names in config.pop("rules", {}).items()
        }
        return Settings(rules=ColumnRules(**rules), **config)
    except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _as_name_tuple(names: str | list[str]) -> tuple[str, ...]:
    return (names,) if isinstance(names, str) else tuple(names)


def _run_weekly_command(
    spark: SparkSession, inputs: Inputs, args: argparse.Namespace
) -> None:
    print(
        run_weekly(
            spark,
            inputs,
            Outputs.under(args.output, args.format),
            args.settings or DEFAULTS,
        )
    )


def _parse_assignment(text: str) -> tuple[str, object]:
    """Parse ``name=value``, reading the value as TOML (number, boolean, time or list) and falling back to a string."""
    name, _, value = text.partition("=")
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value


def _build_job_arguments(args: argparse.Namespace) -> dict[str, object]:
    job_kwargs = dict(args.set)
    if args.settings:
        job_kwargs["settings"] = args.settings
    if args.tables:
        job_kwargs["outputs"] = Outputs.under(args.tables, args.format)
    return job_kwargs


def _run_job_command(
    spark: SparkSession, inputs: Inputs, args: argparse.Namespace
) -> None:
    result_df = JOBS[args.job](spark, inputs, **_build_job_arguments(args))
    if not args.output:
        result_df.show(truncate=40)
    elif is_path(args.output):
        result_df.write.save(args.output, args.format)
    else:
        result_df.write.saveAsTable(args.output, args.format)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--source",
        required=True,
        help="folder (with a slash) or database of the input tables",
    )
    common.add_argument(
        "--time-travel",
        action="store_true",
        help="the source is one table with its own history",
    )
    common.add_argument(
        "--since",
        type=date.fromisoformat,
        metavar="DATE",
        help="leave out older versions",
    )
    common.add_argument(
        "--value-counts",
        metavar="TABLE",
        help="keep each version's counts here, to reuse them",
    )
    common.add_argument(
        "--settings", type=read_settings, metavar="FILE", help="TOML file of settings"
    )
    common.add_argument(
        "--format",
        default="parquet",
        help="format of the written tables (default: parquet)",
    )

    parser = argparse.ArgumentParser(prog="driftgauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    weekly = subparsers.add_parser(
        "weekly", parents=[common], help="publish this week's drift and crosstab"
    )
    weekly.add_argument(
        "--output", required=True, help="folder or database of the published tables"
    )
    weekly.set_defaults(action=_run_weekly_command)

    run = subparsers.add_parser(
        "run", parents=[common], help="run any job and show or store its result"
    )
    run.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from the list command"
    )
    run.add_argument(
        "--output",
        help="new folder or table for the result (default: show its first rows)",
    )
    run.add_argument(
        "--tables",
        help="folder or database of the published tables, for the jobs that write them",
    )
    run.add_argument(
        "--set",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="job argument",
    )
    run.set_defaults(action=_run_job_command)
    return parser
