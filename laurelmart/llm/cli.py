"""Command-line interface for the corpus jobs. See ``python -m laurelmart.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from laurelmart.llm import jobs
from laurelmart.session import create_spark_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if list(inspect.signature(job).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m laurelmart.llm",
        description="\n".join(f"{name:<26}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("--inputs", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    options = parser.parse_args(argv)
    JOBS[options.job](create_spark_session(), options.inputs).write.parquet(
        options.output
    )
