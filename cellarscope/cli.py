"""Command-line interface with one subcommand per job, plus table maintenance commands."""

import inspect
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from cellarscope.jobs import JOBS
from cellarscope.session import build_session
from cellarscope.sources import imports
from cellarscope.sources.catalog import Catalog
from cellarscope.sources.files import temporary_stages
from cellarscope.sources.schemas import INPUT_TABLES
from cellarscope.streaming.runner import StreamTrigger

INPUT_SPECS_BY_NAME = {spec.name: spec for spec in INPUT_TABLES}


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, or return the current UTC time for ``now``."""
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


# argparse settings for job-specific options, keyed by job parameter name.
JOB_OPTIONS = {
    "as_of": {
        "type": moment,
        "required": True,
        "help": 'the run\'s time in ISO 8601, or "now"',
    },
    "start_override": {
        "type": moment,
        "help": "replay every batch as if started at this time",
    },
    "batch_id": {"type": int, "help": "replay only this batch"},
    "fetched_since": {
        "type": moment,
        "help": "skip the responses fetched before this time",
    },
    "first_cursor": {
        "type": int,
        "help": "the message id to start from if no cursor is stored",
    },
    "model": {
        "type": pkgutil.resolve_name,
        "help": "module:function that answers a prompt",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master)
    with temporary_stages(spark):
        args.run(Catalog(spark, args.data, args.warehouse), args)


def _run_job(catalog: Catalog, args: Namespace) -> None:
    kwargs = {
        name: vars(args)[name]
        for name in JOB_OPTIONS
        if vars(args).get(name) is not None
    }
    if "every" in args:
        kwargs["pace"] = StreamTrigger(args.files_per_step, args.every)
    result = JOBS[args.command](catalog.spark, catalog, **kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)


def _import_table(catalog: Catalog, args: Namespace) -> None:
    """Create an input table from a CSV or JSON lines dump."""
    if args.format == "csv":
        imports.import_csv(
            catalog, INPUT_SPECS_BY_NAME[args.table], args.path, args.multi_line
        )
    else:
        imports.import_json_lines(catalog, INPUT_SPECS_BY_NAME[args.table], args.path)


def _import_responses(catalog: Catalog, args: Namespace) -> None:
    """Import service responses saved as <endpoint>/[<batch id>/]<file>."""
    imports.import_responses(catalog, args.folder)


def _create_missing_tables(catalog: Catalog, _: Namespace) -> None:
    """Create an empty table for each input table missing from the data folder."""
    imports.create_missing_tables(catalog)


def _compact(catalog: Catalog, args: Namespace) -> None:
    """Compact tables fragmented by repeated writes."""
    for name in args.tables:
        catalog.table(INPUT_SPECS_BY_NAME[name]).compact()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "cellarscope", description="Fermentation analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, run: Callable, doc_source: Callable | None = None
    ) -> ArgumentParser:
        doc = inspect.getdoc(doc_source or run)
        command = commands.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(run=run)
        command.add_argument("--data", required=True, help="folder of the input tables")
        command.add_argument(
            "--warehouse", help="folder of the written tables; default: a new one"
        )
        command.add_argument("--master", help="Spark master, such as local[8]")
        return command

    for name, job in JOBS.items():
        _add_job_options(add_command(name, _run_job, job), job)

    import_cmd = add_command("import_table", _import_table)
    import_cmd.add_argument("table", choices=INPUT_SPECS_BY_NAME)
    import_cmd.add_argument("path", help="file or folder of the dump")
    import_cmd.add_argument("--format", choices=["csv", "json"], default="csv")
    import_cmd.add_argument(
        "--multi-line", action="store_true", help="CSV values hold line breaks"
    )
    add_command("import_responses", _import_responses).add_argument("folder")
    add_command("create_missing_tables", _create_missing_tables)
    add_command("compact", _compact).add_argument(
        "tables", nargs="+", choices=INPUT_SPECS_BY_NAME
    )
    return parser


def _add_job_options(command: ArgumentParser, job: Callable) -> None:
    command.add_argument("--output", help="new folder for the result as Parquet")
    command.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    for name in inspect.signature(job).parameters:
        if name in JOB_OPTIONS:
            command.add_argument(f"--{name.replace('_', '-')}", **JOB_OPTIONS[name])
        elif name == "pace":
            command.add_argument(
                "--files-per-step", type=int, help="input files per micro-batch"
            )
            command.add_argument(
                "--every", help='keep running at this interval, as in "1 minute"'
            )
