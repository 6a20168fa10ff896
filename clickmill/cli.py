"""Command-line interface for running the two scoring jobs, or any other job or report by name."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickmill import plans, streaming
from clickmill.plans import baseline_job, presets, scoring_job
from clickmill.session import build_session
from clickmill.sources.storage import write_table


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch and streaming functions whose first parameters are ``spark`` and ``data_dir``, by name."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        raise argparse.ArgumentTypeError(
            f"expected NAME=VALUE with a JSON value, got {text!r}"
        ) from None


def _score(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    options = scoring_job.ScoringOptions(
        start=arguments.start,
        length=arguments.length,
        valid_rows=arguments.valid_rows,
        fileno=arguments.fileno,
        trial=arguments.trial,
        single_file=arguments.single_file,
        compact_features=arguments.compact_features,
        training_curve=not arguments.no_training_curve,
        boosting=replace(presets.MAIN_SETTINGS, **dict(arguments.set)),
    )
    job = scoring_job.score_csv_folders if arguments.csv else scoring_job.score_tables
    return job(spark, arguments.train, arguments.test, arguments.output, options).report


def _baseline(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    job = (
        baseline_job.score_baseline_csv_folders
        if arguments.csv
        else baseline_job.score_baseline_tables
    )
    return job(
        spark,
        arguments.train,
        arguments.test,
        arguments.output,
        arguments.start,
        arguments.single_file,
    ).report


def _run(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    job = discover_jobs()[arguments.job]
    options = dict(arguments.set)
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = arguments.output
    path = f"{arguments.output}/results/{arguments.job}"
    return {
        "result": path,
        "rows": write_table(job(spark, arguments.data, **options), path).count(),
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickmill", description="Click features and conversion scores on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    override_kwargs = {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--train", required=True, help="the labelled log")
    common_parser.add_argument("--test", required=True, help="the log to score")
    common_parser.add_argument(
        "--output",
        required=True,
        help="folder for the score file, the report and reusable stages",
    )
    common_parser.add_argument(
        "--csv",
        action="store_true",
        help="the logs are headed CSV files, folders or globs",
    )
    common_parser.add_argument(
        "--start", type=int, default=0, help="leading rows of the labelled log to skip"
    )
    common_parser.add_argument(
        "--single-file",
        action="store_true",
        help="write the scores as one file, by one task",
    )

    score_parser = subparsers.add_parser(
        "score", parents=[common_parser], help="run the main job"
    )
    score_parser.add_argument(
        "--length", type=int, help="labelled rows to use (default: all)"
    )
    score_parser.add_argument(
        "--valid-rows", type=int, help="how many of them validate (default: a tenth)"
    )
    score_parser.add_argument(
        "--fileno",
        type=int,
        default=0,
        help="N in the name of the score file, sub_itN.csv",
    )
    score_parser.add_argument(
        "--trial",
        action="store_true",
        help="use the head of each log and write nothing",
    )
    score_parser.add_argument(
        "--compact-features",
        action="store_true",
        help="train on the features in their compact types",
    )
    score_parser.add_argument(
        "--no-training-curve",
        action="store_true",
        help="report the validation AUC curve only",
    )
    score_parser.add_argument(
        "--set",
        help="override a model setting, e.g. learning_rate=0.1",
        **override_kwargs,
    )
    score_parser.set_defaults(action=_score)

    subparsers.add_parser(
        "baseline", parents=[common_parser], help="run the baseline job"
    ).set_defaults(action=_baseline)

    run_parser = subparsers.add_parser(
        "run", help="run a job or report on a data folder and store its result"
    )
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="a name that 'list' shows"
    )
    run_parser.add_argument(
        "--data",
        required=True,
        help="folder with train_log.parquet and the other tables",
    )
    run_parser.add_argument(
        "--output",
        required=True,
        help="folder for the result and whatever else the job writes",
    )
    run_parser.add_argument(
        "--set", help="pass an argument to the job, e.g. top=20", **override_kwargs
    )
    run_parser.set_defaults(action=_run)

    subparsers.add_parser("list", help="show the jobs and reports that 'run' accepts")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, logging progress to stderr and printing a JSON report to stdout."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clickmill").setLevel(logging.INFO)
    print(json.dumps(arguments.action(build_session(), arguments), indent=2))
