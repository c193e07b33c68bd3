"""Run the jobs and the named queries from the command line."""

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Sequence
from datetime import date

from rooftally.errors import RooftallyError
from rooftally.jobs.audits import audit_drift, audit_feeds
from rooftally.jobs.clean import clean_dataset
from rooftally.jobs.combine import combine_extracts
from rooftally.jobs.enrich import enrich_extracts
from rooftally.jobs.features import build_features
from rooftally.jobs.loading import export_csv_files, load_boundaries, load_csv_files
from rooftally.jobs.monthly import run_month
from rooftally.jobs.outliers import screen_approximately, screen_dataset
from rooftally.jobs.profile import profile_sold
from rooftally.jobs.revisions import apply_month_revisions, upsert_sales_batch
from rooftally.operators.outliers import IQR_MULTIPLIER
from rooftally.plans.checkpoints import scratch_scope
from rooftally.queries.catalog import named_queries
from rooftally.session import build_session
from rooftally.sources.datasets import FORMATS, Output, read_dataset
from rooftally.sources.extracts import ExtractSource, open_extracts
from rooftally.sources.monthly import FIRST_MONTH

Command = Callable[[argparse.Namespace, Output], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:<32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rooftally").setLevel(logging.INFO)
    output = Output(build_session(), args.output, args.format, args.source_headers)
    try:
        with scratch_scope(output.spark):
            args.run(args, output)
    except RooftallyError as error:
        print(f"rooftally: {error}", file=sys.stderr)
        return 1
    return 0


def _run_combine(args: argparse.Namespace, output: Output) -> None:
    """Combine the monthly extracts into two Residential datasets."""
    combine_extracts(
        _open_extract_source(args, output), output, args.as_of, args.start_month
    )


def _run_profile(args: argparse.Namespace, output: Output) -> None:
    """Profile the sold extracts."""
    summary_df = profile_sold(
        _open_extract_source(args, output),
        output,
        args.as_of,
        args.start_month,
        args.save,
    )
    summary_df.show(vertical=True)


def _run_enrich(args: argparse.Namespace, output: Output) -> None:
    """Attach monthly mortgage rates to both feeds."""
    enrich_extracts(
        _open_extract_source(args, output),
        args.rates,
        output,
        args.as_of,
        args.start_month,
        args.save,
    )


def _run_clean(args: argparse.Namespace, output: Output) -> None:
    """Clean a stored sold dataset."""
    clean_dataset(args.input, output)


def _run_features(args: argparse.Namespace, output: Output) -> None:
    """Add metrics and districts to a stored sold dataset and summarise its segments."""
    build_features(args.input, args.boundaries, output, args.strict)


def _run_outliers(args: argparse.Namespace, output: Output) -> None:
    """Screen a stored sold dataset for outliers."""
    screen_fn = screen_approximately if args.approximate else screen_dataset
    screen_fn(args.input, output, args.fence_width)


def _run_monthly(args: argparse.Namespace, output: Output) -> None:
    """Run, or resume, the whole chain from extracts to the analysis dataset."""
    run_month(
        _open_extract_source(args, output),
        args.rates,
        args.boundaries,
        output,
        args.as_of,
        args.start_month,
    )


def _run_revise(args: argparse.Namespace, output: Output) -> None:
    """Bring the stored table of sold months up to date with base and revised files."""
    output.write_report(
        "months",
        apply_month_revisions(_open_extract_source(args, output), output).orderBy(
            "file_month"
        ),
    )


def _run_merge(args: argparse.Namespace, output: Output) -> None:
    """Merge a stored delivery into the table of one current record per sold listing."""
    upsert_sales_batch(
        read_dataset(output.spark, args.input), args.name, output, args.revision
    )


def _run_load_csv(args: argparse.Namespace, output: Output) -> None:
    """Load a folder of small sold CSV files with drifting headers into one typed table."""
    load_csv_files(args.input, output, args.date_format)


def _run_export_csv(args: argparse.Namespace, output: Output) -> None:
    """Export the Residential records of a folder of small sold CSV files under their own headers."""
    export_csv_files(args.input, output)


def _run_audit(args: argparse.Namespace, output: Output) -> None:
    """Check the two feeds against each other, and each monthly file against the one before."""
    source = _open_extract_source(args, output)
    audit_feeds(source, output)
    audit_drift(source, output)


def _run_load_boundaries(args: argparse.Namespace, output: Output) -> None:
    """Load GeoJSON district files into a feature table."""
    load_boundaries(args.input, output)


def _run_query(args: argparse.Namespace, output: Output) -> None:
    """Run a named query on a landing folder and write its result."""
    query = named_queries()[args.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result_df = (
        query(output.spark, args.input, output.folder)
        if accepts_output_dir
        else query(output.spark, args.input)
    )
    output.write_dataset(f"{args.name}_result", result_df).show(truncate=40)


def _open_extract_source(args: argparse.Namespace, output: Output) -> ExtractSource:
    csv_options = {"multiline": args.multiline, "date_formats": args.date_format}
    return open_extracts(output.spark, args.input, args.file_prefix, **csv_options)


def _validate_month(text: str) -> str:
    if not re.fullmatch("[0-9]{4}(0[1-9]|1[0-2])", text):
        raise argparse.ArgumentTypeError(f"{text!r} is not a month written YYYYMM")
    return text


_OPTIONS = {
    "--file-prefix": {
        "default": "",
        "help": "text before Sold and Listing in file names",
    },
    "--multiline": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "cells may hold line breaks",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "day of the run (default: today)",
    },
    "--start-month": {
        "type": _validate_month,
        "default": FIRST_MONTH,
        "help": "first month (default: %(default)s)",
    },
    "--rates": {"required": True, "help": "two-column rate series, CSV or Parquet"},
    "--boundaries": {"required": True, "help": "district layer, GeoJSON or Parquet"},
    "--save": {
        "action": argparse.BooleanOptionalAction,
        "help": "write the datasets as well as the reports",
    },
    "--source-headers": {
        "action": "store_true",
        "help": "name columns as the delivered files do",
    },
    "--strict": {"action": "store_true", "help": "keep only metric-ready sales"},
    "--fence-width": {
        "type": float,
        "default": IQR_MULTIPLIER,
        "help": "in interquartile ranges",
    },
    "--approximate": {
        "action": "store_true",
        "help": "only flag, and use sketched quartiles",
    },
    "--name": {"required": True, "help": "name of the delivery"},
    "--revision": {"action": "store_true", "help": "the delivery revises earlier ones"},
    "--date-format": {
        "action": "append",
        "default": [],
        "help": "a further date pattern, such as MM/dd/yyyy",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rooftally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Command, *options: str, **defaults: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="folder or dataset to read"
        )
        subparser.add_argument(
            "--output", required=True, help="folder to write datasets and reports into"
        )
        subparser.add_argument(
            "--format",
            choices=FORMATS,
            default="parquet",
            help="of datasets; reports are CSV",
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler, source_headers=False, **defaults)
        return subparser

    file_options = ("--file-prefix", "--multiline", "--date-format")
    load_options = (*file_options, "--as-of", "--start-month")
    add_command(
        "combine", _run_combine, *load_options, "--source-headers", format="csv"
    )
    add_command("profile", _run_profile, *load_options, "--save", save=False)
    add_command(
        "enrich",
        _run_enrich,
        *load_options,
        "--rates",
        "--save",
        "--source-headers",
        save=True,
    )
    add_command("clean", _run_clean, "--source-headers")
    add_command("features", _run_features, "--boundaries", "--strict")
    add_command("outliers", _run_outliers, "--fence-width", "--approximate")
    add_command("monthly", _run_monthly, *load_options, "--rates", "--boundaries")
    add_command("revise", _run_revise, *file_options)
    add_command("merge", _run_merge, "--name", "--revision")
    add_command("load-csv", _run_load_csv, "--date-format")
    add_command("export-csv", _run_export_csv)
    add_command("audit", _run_audit, *file_options)
    add_command("load-boundaries", _run_load_boundaries)
    add_command("query", _run_query).add_argument(
        "name", choices=list(named_queries()), metavar="name"
    )
    return parser
