"""Command-line entry point for the corpus jobs: ``python -m merloom.llm JOB TABLES OUTPUT``."""

import argparse
from collections.abc import Sequence

from merloom.llm.jobs import JOBS
from merloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="merloom.llm",
        description="\n".join(f"{name}: {job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job", help="one of the above")
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument("output_dir", help="a new folder for the result")
    args = parser.parse_args(argv)
    jobs[args.job](build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
