"""Command-line interface: ``python -m hazeline JOB --source FOLDER [--output FOLDER] [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from hazeline.plans import (
    end_to_end,
    evaluation,
    explanation,
    exploration,
    features,
    incremental,
    index,
    ingest,
    quality,
    releases,
    stations,
    training,
)
from hazeline.session import get_session
from hazeline.sources.tables import write_table
from hazeline.streaming import jobs as streaming

_MODULES = (
    ingest,
    incremental,
    exploration,
    quality,
    features,
    index,
    stations,
    training,
    evaluation,
    explanation,
)

# Job registry, keyed by name. Each module lists its jobs in ``__all__``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name)
    for module in (end_to_end, *_MODULES, releases, streaming)
    for name in module.__all__
}


def _options(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and source."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]], program: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        options = _options(job)
        subparser.add_argument(
            "--source", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required="output" in options, help="folder to write to"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        for option in options.values():
            if option.name != "output":
                is_text = option.default is None or isinstance(option.default, str)
                subparser.add_argument(
                    f"--{option.name.replace('_', '-')}",
                    type=str if is_text else json.loads,
                    default=option.default,
                    help=f"default: {json.dumps(option.default, ensure_ascii=False)}".replace(
                        "%", "%%"
                    ),
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
    program: str = "hazeline",
) -> None:
    """Run a job and show its first rows. Save the result to ``--output`` unless the job writes its own output."""
    parser = build_parser(jobs, program)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hazeline").setLevel(logging.INFO)

    job = jobs[args.job]
    options = {name: getattr(args, name) for name in _options(job)}
    try:
        result_df = job(get_session(args.master), args.source, **options)
    except (FileNotFoundError, FileExistsError) as exc:
        parser.error(str(exc))
    if args.output and "output" not in options:
        result_df = write_table(result_df, args.output, args.job)
    result_df.show(truncate=40)
