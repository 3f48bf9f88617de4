"""Command-line interface for listing, describing and running jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from emberlog.jobs.catalog import get_all_jobs
from emberlog.session import build_session
from emberlog.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the process's command-line arguments."""
    jobs = get_all_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "describe":
        print(inspect.getdoc(jobs[args.job]), end="\n\n")
        for name, default in _get_default_settings(jobs[args.job]).items():
            print(
                f"  --set {name}=...  (default: {json.dumps(default, default=lambda _: '...')})"
            )
    else:
        _run_job(jobs[args.job], args, parser)


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="emberlog", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="show what a job does, and its settings"
    )
    describe_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser = subparsers.add_parser(
        "run", help="run a job, or resume it if its state folder is in use"
    )
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument("--input", required=True, help="the folder of input tables")
    run_parser.add_argument(
        "--output", help="the folder for topics and tables, for jobs that write"
    )
    run_parser.add_argument(
        "--state", help="the folder for checkpoints and state (default: OUTPUT/_state)"
    )
    run_parser.add_argument(
        "--jdbc-url", help="keep relational tables in this database"
    )
    run_parser.add_argument(
        "--files-per-batch", type=int, help="the most input files in one micro-batch"
    )
    run_parser.add_argument(
        "--seconds", type=float, help="follow the input this long ('inf' for good)"
    )
    run_parser.add_argument(
        "--poll-seconds", type=float, default=1, help="the time between micro-batches"
    )
    run_parser.add_argument(
        "--result", help="save the returned rows as Parquet in this new folder"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=JSON",
        help="a job's own setting",
    )
    return parser


def _parse_setting(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_default_settings(job: Callable) -> dict[str, Any]:
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {
        param.name: param.default for param in parameters if param.name != "workspace"
    }


def _run_job(
    job: Callable, args: argparse.Namespace, parser: argparse.ArgumentParser
) -> None:
    settings = dict(args.set)
    if unknown := settings.keys() - _get_default_settings(job).keys():
        parser.error(
            f"{args.job} has no setting {sorted(unknown)}; it has {list(_get_default_settings(job))}"
        )
    if "workspace" in inspect.signature(job).parameters:
        if args.output is None:
            parser.error(f"{args.job} writes, so it needs --output")
        state_dir = args.state or f"{args.output}/_state"
        settings["workspace"] = Workspace(
            args.output,
            state_dir,
            args.files_per_batch,
            args.seconds,
            args.jdbc_url,
            args.poll_seconds,
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("emberlog").setLevel(logging.INFO)
    result_df = job(build_session(), args.input, **settings)
    if args.result is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(args.result)
