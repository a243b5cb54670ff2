"""Command-line entry point: ``python -m tickwarden.llm JOB --data FOLDER --save FOLDER``."""

import argparse
from collections.abc import Sequence

from tickwarden.llm import jobs
from tickwarden.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.near_duplicates,
        jobs.repeated_passages,
        jobs.toxicity_scores,
        jobs.quality_grades,
        jobs.personal_data_spans,
        jobs.mixing_rates,
        jobs.vector_neighbours,
        jobs.packed_pieces,
        jobs.secret_findings,
        jobs.document_fingerprints,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="python -m tickwarden.llm")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument("--save", required=True, help="new folder for the result")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.master), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
