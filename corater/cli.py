"""Command-line interface: ``python -m corater COMMAND ...``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from corater.jobs import archiving, batch, delivery, loading
from corater.operators.profiles import BUSINESS_PROFILE, USER_PROFILE
from corater.plans import inputs, models, neighbours, similarity, streams, updates
from corater.session import start_session
from corater.sources import filesystem
from corater.sources.sinks import write_table
from corater.sources.workspace import scratch_scope

FOLDER_PATH_ARGS = ("folder", "request_path", "output_path")
LOAD_PATH_ARGS = ("path", "output_dir")


def get_table_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public DataFrame queries in :mod:`corater.plans`, keyed by name."""
    return {
        name: function
        for module in (inputs, similarity, neighbours, models, updates, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] is DataFrame
    }


def run_query(spark: SparkSession, name: str, data_dir: str, output_dir: str) -> None:
    """Run a table query, writing its result to ``<output_dir>/<name>`` and any side outputs to ``output_dir``."""
    query = get_table_queries()[name]
    query_kwargs = (
        {"output_dir": output_dir}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    write_table(
        query(spark, data_dir, **query_kwargs), filesystem.join(output_dir, name)
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Argument names match the job's parameter names."""
    parser = argparse.ArgumentParser(
        "corater", description="Business similarity and rating prediction on Spark."
    )
    commands = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_job(
        name: str, job: Callable, path_args: Sequence[str], summary: str
    ) -> None:
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(job=job)
        for path_arg in path_args:
            command.add_argument(path_arg)
        _add_options(command, inspect.signature(job).parameters)

    add_job(
        "similar",
        batch.find_similar_businesses,
        ("input_path", "output_path"),
        "find businesses with similar raters",
    )
    add_job(
        "item-cf",
        batch.predict_from_neighbours,
        ("training_path", *FOLDER_PATH_ARGS[1:]),
        "predict from neighbours",
    )
    add_job(
        "model",
        batch.predict_from_profiles,
        FOLDER_PATH_ARGS,
        "predict with boosted trees on profile features",
    )
    add_job(
        "hybrid",
        batch.predict_from_both,
        FOLDER_PATH_ARGS,
        "predict with a mix of neighbours and trees",
    )
    add_job(
        "delivery",
        delivery.predict_from_delivery,
        FOLDER_PATH_ARGS,
        "like hybrid, with quarantine and restart",
    )
    add_job(
        "recommend",
        batch.shortlist_and_rank,
        ("folder", "output_path"),
        "write each user's ten best businesses",
    )
    add_job(
        "evaluate",
        batch.evaluate_predictions,
        ("prediction_path", "truth_path", "output_path"),
        "measure the error",
    )
    add_job(
        "archive",
        archiving.archive_ratings,
        ("data_dir", "archive"),
        "store ratings with their derived tables",
    )
    add_job(
        "erase",
        archiving.erase_listed_users,
        ("archive", "list_path"),
        "erase the listed users from an archive",
    )
    add_job(
        "load-ratings",
        loading.load_ratings,
        LOAD_PATH_ARGS,
        "validate a ratings CSV into a table",
    )
    add_job(
        "load-requests",
        loading.load_requests,
        LOAD_PATH_ARGS,
        "validate a requests CSV into a table",
    )
    for entity, profile in (("users", USER_PROFILE), ("businesses", BUSINESS_PROFILE)):
        add_job(
            f"load-{entity}",
            partial(loading.load_profiles, profile=profile),
            LOAD_PATH_ARGS,
            f"load JSON lines of {entity}",
        )

    query_parser = commands.add_parser(
        "query", help="run a query over a folder of Parquet tables"
    )
    query_parser.set_defaults(job=run_query)
    query_commands = query_parser.add_subparsers(
        dest="name", metavar="NAME", required=True
    )
    for name, query in get_table_queries().items():
        summary = inspect.getdoc(query).splitlines()[0]
        command = query_commands.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        command.add_argument("data_dir")
        command.add_argument("output_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its intermediate tables afterwards."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    file_names = {
        field.name: arguments.pop(field.name)
        for field in fields(batch.FolderLayout)
        if field.name in arguments
    }
    if file_names:
        arguments["layout"] = batch.FolderLayout(**file_names)
    spark = start_session()
    with scratch_scope(spark):
        job(spark, **arguments)


def _add_options(
    command: argparse.ArgumentParser, parameters: Mapping[str, inspect.Parameter]
) -> None:
    def add_option(name: str, default: float | str, help_text: str) -> None:
        flag = f"--{name.replace('_', '-')}"
        command.add_argument(
            flag,
            type=type(default),
            default=default,
            help=f"{help_text} (default: {default})",
        )

    for name, help_text in (
        ("threshold", "least similarity"),
        ("cf_weight", "share of the neighbour prediction"),
    ):
        if name in parameters:
            add_option(name, parameters[name].default, help_text)
    if "layout" in parameters:
        for field in fields(batch.FolderLayout):
            add_option(field.name, field.default, "file name in the folder")
    if "model_path" in parameters:
        command.add_argument(
            "--model-path", help="use this saved tree model instead of training one"
        )
    if "single_file" in parameters:
        command.add_argument(
            "--single-file",
            action="store_true",
            help="write one file; for small results only",
        )
