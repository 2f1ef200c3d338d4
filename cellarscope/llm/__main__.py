"""Run one corpus job and write its result as Parquet: ``python -m cellarscope.llm --help``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from cellarscope.llm import jobs
from cellarscope.session import build_session
from cellarscope.sources.files import temporary_stages

# Maps each job to the options it accepts in addition to the data folder.
JOBS = {
    jobs.url_verdicts: ["labelled_urls"],
    jobs.page_texts: [],
    jobs.quality_verdicts: [],
    jobs.toxicity_scores: [],
    jobs.duplicate_groups: [],
    jobs.embedding_neighbours: [],
    jobs.training_mixture: [],
    jobs.document_token_counts: ["tokenizer_dir", "cache_dir"],
    jobs.bpe_round_trip: ["tokenizer_dir"],
    jobs.token_file_round_trip: ["tokenizer_dir", "folder"],
}
OPTIONS = {
    "labelled_urls": {
        "required": True,
        "help": "Parquet table of url and blocked to train on",
    },
    "tokenizer_dir": {"help": "folder of the tokenizer files; default: $TOKENIZER_DIR"},
    "cache_dir": {"help": "folder of the stored token counts; default: a new one"},
    "folder": {
        "help": "new folder for the token files; default: one in the scratch space"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    parser = ArgumentParser(
        "cellarscope.llm", description="Prepare a text corpus on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for job, options in JOBS.items():
        command = commands.add_parser(job.__name__, help=job.__doc__.replace("%", "%%"))
        command.set_defaults(job=job)
        command.add_argument("--data", required=True, help="folder of the input tables")
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        command.add_argument("--master", help="Spark master, such as local[8]")
        for name in options:
            command.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name])

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    kwargs = {name: vars(args)[name] for name in JOBS[args.job]}
    if "labelled_urls" in kwargs:
        kwargs["labelled_urls"] = spark.read.parquet(args.labelled_urls)
    with temporary_stages(spark):
        args.job(spark, args.data, **kwargs).write.parquet(args.output)


if __name__ == "__main__":
    main()
