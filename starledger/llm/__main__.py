"""Apply one training-data operator to the tables in a folder, and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starledger.llm import queries
from starledger.session import build_session

_OPTIONS = {
    "--tokenizer-dir": "the folder with the vocabulary files; by default TOKENIZER_DIR",
    "--target": "a new folder for the coded token files",
    "--ledger-root": "where scans are remembered, so that the next one sees only what is new",
}

_JOBS = {
    queries.license_scan: (),
    queries.quality_rules: (),
    queries.near_duplicates: (),
    queries.nearest_vectors: (),
    queries.toxicity_scores: (),
    queries.packed_sequences: ("--tokenizer-dir",),
    queries.token_files: ("--tokenizer-dir", "--target"),
    queries.secret_scan: ("--ledger-root",),
    queries.sentence_pieces: ("--tokenizer-dir",),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job that the arguments name. An output folder that exists already is an error and stays as it is."""
    parser = argparse.ArgumentParser(
        prog="python -m starledger.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, job_options in _JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument("output", help="a new folder for the result")
        for option in job_options:
            subparser.add_argument(option, help=_OPTIONS[option])
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output")
    job(spark or build_session(), **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
