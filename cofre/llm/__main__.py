"""Run one of the training-data jobs on a folder of tables: ``python -m cofre.llm --help``."""

import argparse
from collections.abc import Sequence

from cofre.llm.byte_bpe import bpe_round_trip
from cofre.llm.chat import chat_perspectives
from cofre.llm.exact_dedup import exact_duplicates
from cofre.llm.licenses import document_licenses
from cofre.llm.near_dedup import near_duplicates
from cofre.llm.packing import packed_sequences
from cofre.llm.quality import quality_verdicts
from cofre.llm.sharding import document_shards
from cofre.llm.token_counts import token_counts
from cofre.llm.toxicity import toxicity_scores
from cofre.runtime import build_session

JOBS = (
    quality_verdicts,
    toxicity_scores,
    exact_duplicates,
    near_duplicates,
    document_licenses,
    token_counts,
    bpe_round_trip,
    packed_sequences,
    chat_perspectives,
    document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="cofre.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("--data", required=True, help="the folder of tables")
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
