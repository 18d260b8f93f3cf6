"""Run a corpus job from the command line and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barolake.llm import jobs
from barolake.llm.fixity import audit_replicas
from barolake.llm.warc import read_records
from barolake.session import start_session


def audit_archives(spark: SparkSession, replicas: Sequence[str]) -> DataFrame:
    """List the records where a WARC archive replica differs from the majority of replicas."""
    replica_dirs = {path: path for path in replicas}
    if len(replica_dirs) < 2:
        raise ValueError("an audit needs at least two different replicas")
    return audit_replicas(read_records(spark, replica_dirs), list(replica_dirs))


JOBS = (
    jobs.compression_rules,
    jobs.quality_scores,
    jobs.language_model_scores,
    jobs.near_duplicate_groups,
    jobs.benchmark_contamination,
    jobs.personal_data_spans,
    jobs.unigram_token_counts,
    jobs.packed_sequences,
    jobs.export_token_files,
    audit_archives,
)

# CLI flag and argparse options for each supported job parameter.
_OPTIONS = {
    "tables_dir": (
        "--tables",
        {"required": True, "help": "the folder of the corpus tables"},
    ),
    "tokenizer_dir": (
        "--tokenizers",
        {"help": "the folder of vocabularies, or TOKENIZER_DIR"},
    ),
    "folder": (
        "--token-files",
        {"required": True, "help": "a new folder for the token files"},
    ),
    "replicas": (
        "--replicas",
        {"required": True, "nargs": "+", "help": "folders of WARC files"},
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``python -m barolake.llm`` CLI."""
    parser = argparse.ArgumentParser(prog="python -m barolake.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job)
        command = commands.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        _add_options(command, job)
    _run_job(**vars(parser.parse_args(argv)))


def run_as_command(
    job: Callable[..., DataFrame], argv: Sequence[str] | None = None
) -> None:
    """Run a single job as a standalone command-line script."""
    parser = argparse.ArgumentParser(description=inspect.getdoc(job))
    _add_options(parser, job)
    _run_job(**vars(parser.parse_args(argv)))


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _, *param_names = inspect.signature(job).parameters
    for name in param_names:
        flag, options = _OPTIONS[name]
        parser.add_argument(flag, dest=name, metavar="FOLDER", **options)
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="a new folder"
    )
    parser.set_defaults(job=job)


def _run_job(job: Callable[..., DataFrame], output: str, **job_kwargs: object) -> None:
    job(start_session(job.__name__), **job_kwargs).write.parquet(output)
