"""Command-line interface for the corpus jobs: ``python -m reelhouse.llm <job> --data <folder>``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from reelhouse.llm.jobs import JOBS
from reelhouse.session import build_session
from reelhouse.storage import temporary_staging


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        "reelhouse.llm",
        description="Apply a corpus operator to the tables of a folder.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("``", "")
        )
        subparser.add_argument(
            "--data", required=True, help="folder of <table>.parquet"
        )
        subparser.add_argument(
            "--save",
            help="write the whole report to this new Parquet folder instead of showing it",
        )
    sequences_parser = subparsers.choices["training_sequences"]
    sequences_parser.add_argument(
        "--output",
        required=True,
        help="folder under which the binary shards are written",
    )
    sequences_parser.add_argument(
        "--key", required=True, help="any text; it decides the order"
    )
    sequences_parser.add_argument(
        "--rank-file", help="the tokenizer's ranks (default: from TOKENIZER_DIR)"
    )
    options = vars(parser.parse_args(argv))
    name, data_dir, save_path = map(options.pop, ("job", "data", "save"))

    spark = build_session(f"reelhouse {name}")
    with temporary_staging(spark):
        report_df = JOBS[name](spark, data_dir, **options)
        if save_path:
            report_df.write.parquet(save_path)
        else:
            report_df.show(truncate=60)


if __name__ == "__main__":
    main()
