"""Command-line interface: ``python -m termwise JOB --data-dir FOLDER [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from termwise.columns import TEST, VALID
from termwise.models.settings import ENSEMBLE, FULL, QUICK, WEIGHTED, Budget, Member
from termwise.models.training import RunOptions
from termwise.operators.splits import Calendar
from termwise.plans import (
    backtests,
    cleaning,
    explanations,
    features,
    forecasting,
    profiling,
    reports,
    selection,
    staging,
)
from termwise.session import get_session
from termwise.streaming import jobs as streams
from termwise.streaming.arrivals import Inbox

Job = Callable[..., DataFrame]
Parameters = Mapping[str, inspect.Parameter]

JOB_MODULES = (
    staging,
    cleaning,
    features,
    profiling,
    reports,
    backtests,
    forecasting,
    selection,
    explanations,
    streams,
)
MEMBERS = {member.name: member for member in (*ENSEMBLE, WEIGHTED)}
BUDGETS = {"quick": QUICK, "full": FULL}


def discover_jobs() -> dict[str, Job]:
    """Find the public functions in ``JOB_MODULES`` that return a DataFrame, keyed by name."""
    jobs_by_name = {}
    for module in JOB_MODULES:
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_module_api = func.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_module_api and inspect.signature(func).return_annotation is DataFrame:
                jobs_by_name[name] = func
    return jobs_by_name


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        "termwise", description="Student-progress jobs on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        parameters = inspect.signature(job).parameters
        _add_io_arguments(subparser, parameters)
        _add_job_options(subparser, parameters)
        _add_training_arguments(subparser, parameters)
    return parser


def _add_io_arguments(parser: argparse.ArgumentParser, parameters: Parameters) -> None:
    add = parser.add_argument_group("input and output").add_argument
    if "data_dir" in parameters:
        add("--data-dir", required=True, help="the folder of the input tables")
    if "paths" in parameters:
        add(
            "--path",
            nargs=2,
            action="append",
            metavar=("TABLE", "CSV"),
            help="a table's export",
        )
        add(
            "--single-line",
            dest="multi_line",
            action="store_false",
            help="no cell spans lines",
        )
        add(
            "--delivery",
            type=int,
            help="a rising number that orders deliveries without line ids",
        )
    if "forecast_file" in parameters:
        add(
            "--forecast-file",
            required=True,
            help="a CSV file of forecast credits, or a folder",
        )
        add(
            "--term",
            type=int,
            required=True,
            help="the term that it forecasts, such as 20231",
        )
    if "inbox" in parameters:
        add("--inbox", required=True, help="the folder in which files arrive")
        add("--files-per-batch", type=int, help="the most files that one batch takes")
        add(
            "--every",
            help="keep running and look for files this often, such as '5 minutes'",
        )
    if "model_dir" in parameters:
        add(
            "--model-dir",
            help="the folder of a saved model; default: the newest in the tables",
        )
    if "output_dir" in parameters:
        required = parameters["output_dir"].default is not None
        add(
            "--output-dir",
            required=required,
            help="the folder for reports, tables and models",
        )
    add("--save-as", metavar="FOLDER", help="write the result to a new Parquet table")
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="otherwise, how many rows to print",
    )


def _add_job_options(parser: argparse.ArgumentParser, parameters: Parameters) -> None:
    add = parser.add_argument
    add("--master", help="where Spark runs, unless spark-submit decides")
    if "student_ids" in parameters:
        add(
            "--student",
            dest="student_ids",
            action="append",
            help="look up this student only",
        )
    if "include_zero" in parameters:
        add("--include-zero", action="store_true", help="count 0 into the lowest band")
    if "explain" in parameters:
        add(
            "--explain",
            action="store_true",
            help="add Shapley values and local surrogates",
        )
    if "chosen" in parameters:
        add("--where", dest="chosen", help="which rows to explain, as an SQL condition")
        add(
            "--set",
            dest="set_type",
            choices=(TEST, VALID),
            help="the rows to choose from",
        )
        add("--n-samples", type=int, help="the perturbed copies of each row")
        add("--n-features", type=int, help="the inputs to list for each row")
    if "n_terms" in parameters:
        add("--n-terms", type=int, help="how many of the latest terms to validate on")
    if "model" in parameters:
        add("--model", help="whose past forecasts to evaluate: a, b or c")
    if "calendar" in parameters:
        default_help = "default: %(default)s"
        add(
            "--last-train-term",
            type=int,
            default=Calendar.last_train_term,
            help=default_help,
        )
        add("--valid-term", type=int, default=Calendar.valid_term, help=default_help)
        add("--coming-term", default=Calendar.coming_term, help=default_help)


def _add_training_arguments(
    parser: argparse.ArgumentParser, parameters: Parameters
) -> None:
    add = parser.add_argument_group("training").add_argument
    if "member" in parameters:
        add("--member", type=_member, help=f"one of {', '.join(MEMBERS)}")
    if parameters.keys() & {"members", "options"}:
        add(
            "--members",
            type=_member,
            nargs="+",
            metavar="NAME[=WEIGHT]",
            help="models to blend",
        )
    if "options" in parameters:
        add("--tune", action="store_true", help="search the tree settings first")
        add(
            "--no-save",
            dest="save_model",
            action="store_false",
            help="do not save the model",
        )
    if parameters.keys() & {"budget", "options"}:
        add(
            "--budget",
            choices=BUDGETS,
            default="full",
            help="2,000 trees, or a quick 10",
        )
        add("--n-trees", type=int, help="another number of trees")
        add("--learning-rate", type=float, help="another learning rate")
        add("--n-trials", type=int, help="the most trials of a search")
        add(
            "--search-seconds",
            type=float,
            help="the time after which a search starts no trial",
        )


def _member(text: str) -> Member:
    name, _, weight = text.partition("=")
    if name not in MEMBERS:
        raise argparse.ArgumentTypeError(f"{name!r} is not one of {', '.join(MEMBERS)}")
    return replace(MEMBERS[name], weight=float(weight)) if weight else MEMBERS[name]


def build_job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    """Build the selected job's keyword arguments. Omitted options use the job's defaults."""
    kwargs = {name: value for name, value in vars(args).items() if value is not None}
    if "path" in kwargs:
        kwargs["paths"] = dict(args.path)
    if "inbox" in kwargs:
        kwargs["inbox"] = Inbox(args.inbox, args.files_per_batch, args.every)
    if "valid_term" in kwargs:
        kwargs["calendar"] = Calendar(**_filter_kwargs(Calendar, kwargs))
    if "budget" in kwargs:
        kwargs["budget"] = replace(
            BUDGETS[args.budget], **_filter_kwargs(Budget, kwargs)
        )
        kwargs["options"] = RunOptions(**_filter_kwargs(RunOptions, kwargs))
    return _filter_kwargs(args.job, kwargs)


def _filter_kwargs(func: Callable, kwargs: dict[str, object]) -> dict[str, object]:
    parameters = inspect.signature(func).parameters
    return {name: value for name, value in kwargs.items() if name in parameters}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and print or save its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("termwise").setLevel(logging.INFO)
    result_df = args.job(get_session(args.master), **build_job_kwargs(args))
    if args.save_as:
        result_df.write.parquet(args.save_as)
    else:
        result_df.show(args.show)
