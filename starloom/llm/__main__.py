"""Command-line interface: ``python -m starloom.llm JOB FOLDER OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starloom.llm import jobs
from starloom.registry import get_module_jobs
from starloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    available_jobs = get_module_jobs(jobs)
    parser = argparse.ArgumentParser(
        prog="starloom.llm", description="Run a corpus job and write its result."
    )
    parser.add_argument("job", choices=sorted(available_jobs))
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and embeddings.parquet"
    )
    parser.add_argument("output", help="a new path for the result, as Parquet")
    args = parser.parse_args(argv)
    available_jobs[args.job](
        SparkSession.getActiveSession() or build_session(), args.folder
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
