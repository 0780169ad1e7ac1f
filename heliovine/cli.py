"""Command-line interface to run the study, query its datasets with SQL or run a built-in query."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from heliovine.jobs.stages import STAGES, TuningOptions
from heliovine.jobs.study import StaleInputError, Study
from heliovine.queries.catalog import QUERIES
from heliovine.session import build_session
from heliovine.sources.csv_files import write_csv
from heliovine.sources.datasets import FILE_FORMATS


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the chosen command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("heliovine").setLevel(logging.INFO)
    try:
        args.run(args)
    except (FileNotFoundError, StaleInputError) as error:
        parser.exit(1, f"heliovine: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    input_options = argparse.ArgumentParser(add_help=False)
    input_options.add_argument("--input", required=True, help="folder of input tables")
    input_options.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", required=True, help="folder of the study's datasets"
    )
    format_options = argparse.ArgumentParser(add_help=False)
    format_options.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    result_options = argparse.ArgumentParser(add_help=False, parents=[format_options])
    result_options.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    result_options.add_argument(
        "--save", help="write the whole result to this new folder instead"
    )

    parser = argparse.ArgumentParser(prog="heliovine", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    study_parser = add_command(
        "study", _run_study_command, input_options, output_options, format_options
    )
    study_parser.add_argument(
        "--stage", choices=STAGES, help="run only this stage, even if it is done"
    )
    study_parser.add_argument(
        "--record-per-line",
        action="store_true",
        help="read each review CSV file in parallel",
    )
    study_parser.add_argument(
        "--regions-per-batch", type=int, default=TuningOptions.regions_per_batch
    )
    publish_parser = add_command(
        "publish", _run_publish_command, input_options, output_options, format_options
    )
    publish_parser.add_argument("folder", help="where other tools will look")
    publish_parser.add_argument(
        "--single-files", action="store_true", help="one file for each dataset"
    )
    sql_parser = add_command(
        "sql", _run_sql_command, input_options, output_options, result_options
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--view",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="a CSV file of your own",
    )
    add_command(
        "query", _run_query_command, input_options, result_options
    ).add_argument("name", choices=QUERIES, metavar="name")
    add_command("list", _run_list_command)
    return parser


def _run_study_command(args: argparse.Namespace) -> None:
    """Run or resume the study."""
    tuning = TuningOptions(args.record_per_line, args.regions_per_batch)
    study = Study(_create_session(args), args.input, args.output, args.format, tuning)
    if args.stage:
        study.run_stage(args.stage)
        return
    for step, n_rows in study.run().row_counts().items():
        print(f"{step:<24}{n_rows:>16,}")


def _run_publish_command(args: argparse.Namespace) -> None:
    """Publish the study's main datasets as CSV at fixed paths."""
    study = Study(_create_session(args), args.input, args.output, args.format)
    for publication in study.publish(args.folder, args.single_files).values():
        print(
            f"{publication.folder.path} ({len(publication.superseded())} earlier ones kept)"
        )


def _run_sql_command(args: argparse.Namespace) -> None:
    """Run SQL on the datasets that the study has stored, and on your own CSV files."""
    study = Study(_create_session(args), args.input, args.output)
    _output_result(study.sql(args.statement, _parse_assignments(args.view)), args)


def _run_query_command(args: argparse.Namespace) -> None:
    """Run a built-in query."""
    _output_result(QUERIES[args.name](_create_session(args), args.input), args)


def _run_list_command(args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:<34}{query.__doc__}")


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session(_parse_assignments(args.conf))


def _parse_assignments(assignments: Sequence[str]) -> dict[str, str]:
    return {
        key: value for key, _, value in (item.partition("=") for item in assignments)
    }


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save is None:
        df.show(args.rows, truncate=False)
    elif args.format == "csv":
        write_csv(df, args.save)
    else:
        df.write.parquet(args.save)
