"""CLI: run ``python -m merloom``, or ``spark-submit merloom/__main__.py`` on a cluster."""

import argparse
import ast
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from merloom import plans, scratch
from merloom.functions.names import FASTA_EXTENSIONS
from merloom.plans.folders import (
    count_fasta_kmers,
    save_fasta_tf,
    score_fasta,
    score_fasta_range,
)
from merloom.plans.saved import score_saved_tf
from merloom.session import build_session
from merloom.sources.outputs import save_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is _list_jobs:
        command()
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("merloom").setLevel(logging.INFO)
    command(build_session(), **options)


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return public ``merloom.plans`` functions that take ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.name.endswith(".corpus"):
            continue
        module = importlib.import_module(module_info.name)
        for name, job in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                job.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_definition and inspect.getfullargspec(job).args == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = job
    return jobs


def _count(
    spark: SparkSession, path: str, k: int, output_dir: str, extensions: list[str]
) -> None:
    counts_df = count_fasta_kmers(
        spark, path, k, report_dir=output_dir, extensions=extensions
    )
    save_table(counts_df, f"{output_dir}/counts")


def _run_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    settings: list[tuple],
) -> None:
    job = discover_table_jobs()[name]
    kwargs = dict(settings)
    if "output_dir" in inspect.signature(job).parameters:
        kwargs["output_dir"] = f"{output_dir}/saved"
    with scratch.scope(spark):
        save_table(job(spark, data_dir, **kwargs), f"{output_dir}/result")


def _list_jobs() -> None:
    for name, job in discover_table_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _setting(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _length(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="merloom", description="K-mer TF-IDF on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        return subparser

    count = add_command(
        "count", _count, "count the k-mers of FASTA files, keeping records apart"
    )
    tf = add_command(
        "tf",
        save_fasta_tf,
        "save the term frequencies of FASTA files, one dataset each",
    )
    tfidf = add_command(
        "tfidf",
        score_saved_tf,
        "turn saved term frequencies into a sorted TF-IDF table",
    )
    run = add_command("run", score_fasta, "tf and then tfidf")
    sweep = add_command(
        "range", score_fasta_range, "tf and tfidf for every k of a range"
    )
    job = add_command("job", _run_job, "run a job over the Parquet input tables")
    add_command("jobs", _list_jobs, "list the jobs over the input tables")

    job.add_argument(
        "name",
        choices=discover_table_jobs(),
        metavar="name",
        help="as listed by 'jobs'",
    )
    job.add_argument("data_dir", help="the folder of the input tables")
    job.add_argument(
        "--set",
        dest="settings",
        metavar="NAME=VALUE",
        type=_setting,
        action="append",
        default=[],
        help="a keyword argument of the job, such as k=12",
    )
    for subcommand in (count, tf, run):
        subcommand.add_argument(
            "-k", type=_length, required=True, help="the length of a k-mer"
        )
    sweep.add_argument("--min-k", type=_length, required=True, help="the lowest length")
    sweep.add_argument(
        "--max-k", type=_length, required=True, help="the highest length"
    )
    for subcommand in (count, tf, run, sweep):
        subcommand.add_argument("path", help="a folder of FASTA files, or one file")
        subcommand.add_argument(
            "--extensions",
            nargs="+",
            default=FASTA_EXTENSIONS,
            help="default: .fa .fasta",
        )
    for subcommand in (tf, tfidf, run, sweep):
        subcommand.add_argument(
            "tf_dir", help="the folder of the term-frequency datasets"
        )
    for subcommand in (count, tfidf, run, sweep, job):
        subcommand.add_argument("output_dir", help="the folder for results and reports")
    for subcommand in (tf, run):
        subcommand.add_argument(
            "--bases-only", action="store_true", help="delete all but a, c, g and t"
        )
    for subcommand in (tfidf, run):
        subcommand.add_argument(
            "--smooth", action="store_true", help="use ln((1 + N) / (1 + df)) + 1"
        )
    tfidf.add_argument(
        "--suffixes", nargs="+", help="read only the datasets with these endings"
    )
    return parser
