"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import inspect
from argparse import (
    SUPPRESS,
    ArgumentParser,
    ArgumentTypeError,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal, InvalidOperation
from pathlib import Path
from typing import get_type_hints

from pyspark.sql import DataFrame

from depositlens.catalog import Job, discover_jobs
from depositlens.functions.dates import Cutoff, DateLike, as_date
from depositlens.functions.money import REPORT_RATES, Rates
from depositlens.plans.report.jobs import MODES, Mode
from depositlens.session import build_session
from depositlens.sources.tables import list_available_tables, validate_table_schema
from depositlens.streaming.feeds import StreamOptions

FORMATS = ("parquet", "csv", "json", "orc")


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the input schemas, run the requested job, and print or write its result."""
    options = build_parser().parse_args(argv)
    spark = build_session()
    for name in list_available_tables(spark, options.data_dir):
        validate_table_schema(spark, options.data_dir, name)
    run(**vars(options))


def run(
    job: Job, output: str | None, format: str, show: int, **options: object
) -> None:
    """Run a job with its parsed options, and print or write its result."""
    result_df = job(build_session(), **options)
    if output is None:
        result_df.show(show, truncate=False)
    else:
        export_result(result_df, output, format)


def export_result(df: DataFrame, path: str, output_format: str) -> None:
    """Write a DataFrame to `path`, which must not already exist."""
    writer = df.write.format(output_format)
    if output_format == "csv":
        # Codes and labels can differ only in whitespace, and spreadsheets expect doubled quotes.
        writer = writer.options(
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    writer.save(path)


def build_parser(
    jobs: Mapping[str, Job] | None = None,
    program: str = "depositlens",
    program_description: str = "Deposit reporting on Spark.",
) -> ArgumentParser:
    """Build the argument parser for `jobs`, defaulting to all jobs on the bank's tables."""
    parser = ArgumentParser(prog=program, description=program_description)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: ArgumentParser, job: Job) -> None:
    """Add the job's CLI options. Keyword-only parameters are for Python callers and are skipped."""
    parser.set_defaults(job=job)
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    type_hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if parameter.kind is parameter.KEYWORD_ONLY:
            continue
        flag = f"--{name.replace('_', '-')}"
        option = _OPTIONS.get(name) or _OPTIONS[type_hints[name]]
        parser.add_argument(flag, **{"default": parameter.default, **option})
    parser.add_argument(
        "--output", metavar="FOLDER", help="write the result to this new folder"
    )
    parser.add_argument(
        "--format", choices=FORMATS, default=FORMATS[0], help="of --output"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="ROWS",
        help="rows to print without --output",
    )


def _parse_key_values(text: str) -> dict[str, str]:
    """Parse a string such as `a=1,b=2` into a dict."""
    pairs = [part.split("=") for part in text.split(",")]
    if any(len(pair) != 2 for pair in pairs):
        raise ValueError(f"expected NAME=VALUE pairs, got {text!r}")
    return dict(pairs)


def _parse_rates(text: str) -> Rates:
    try:
        overrides = {
            code: Decimal(rate) for code, rate in _parse_key_values(text).items()
        }
    except InvalidOperation:
        raise ValueError(f"rates must be numbers, got {text!r}") from None
    fallback = overrides.pop("fallback", REPORT_RATES.fallback)
    return Rates({**REPORT_RATES.foreign, **overrides}, fallback)


def _parse_pace(text: str) -> StreamOptions:
    return StreamOptions(
        **{name: int(value) for name, value in _parse_key_values(text).items()}
    )


def _parse_cutoff(text: str) -> Cutoff:
    if text.upper() not in Cutoff.__members__:
        raise ValueError(f"expected end_of_day or midnight, got {text!r}")
    return Cutoff[text.upper()]


def _read_secret(path: str) -> str:
    """Read a secret from a file, since an argument would be visible in the process list."""
    try:
        return Path(path).read_text("utf-8").rstrip("\r\n")
    except OSError as error:
        raise ValueError(f"cannot read the secret: {error.strerror}") from None


def _build_option(
    parse: Callable[[str], object], metavar: str, text: str = "default: %(default)s"
) -> dict[str, object]:
    """Build `add_argument` kwargs for an option that reports errors from `parse` verbatim."""

    def parse_argument(value: str) -> object:
        try:
            return parse(value)
        except (TypeError, ValueError) as error:
            raise ArgumentTypeError(str(error)) from error

    return {"type": parse_argument, "metavar": metavar, "help": text}


# `add_argument` kwargs for job parameters, keyed by parameter type or name.
_OPTIONS = {
    bool: {"action": "store_true"},
    int: _build_option(int, "N"),
    float: _build_option(float, "X"),
    DateLike: _build_option(as_date, "YYYY-MM-DD"),
    Cutoff: _build_option(_parse_cutoff, "CUTOFF", "end_of_day (default) or midnight"),
    Rates: _build_option(
        _parse_rates,
        "CODE=RATE,...",
        "changes to the fixed rates: USD=25400,fallback=1",
    ),
    StreamOptions: _build_option(
        _parse_pace, "NAME=N,...", "max_batch_bytes, and poll_seconds to keep running"
    ),
    Mode: {"choices": MODES, "help": "default: %(default)s"},
    str | None: _build_option(str, "FOLDER"),
    "copy_dir": _build_option(
        str, "FOLDER", "the data folder of the copy; default: the store's"
    ),
    "database": _build_option(
        str, "NAME", "of the session's catalog; default: named after the store"
    ),
    # The job's default is the secret itself, so argparse must not parse it as a file path.
    "secret": _build_option(_read_secret, "FILE", "a file that holds the secret")
    | {"default": SUPPRESS},
    "sequence": _build_option(str, "COLUMN"),
    "store_dir": _build_option(
        str, "FOLDER", "where to keep tables and resume; default: a new folder"
    ),
}
