"""Command-line interface for the corpus jobs: ``python -m tallyhouse.llm JOB data_dir=... [key=value ...]``."""

import sys
from collections.abc import Sequence

from tallyhouse import cli
from tallyhouse.llm import jobs

JOBS = cli.discover_jobs(jobs)


def main(argv: Sequence[str] | None = None) -> int:
    return cli.main(argv, JOBS, __package__)


if __name__ == "__main__":
    sys.exit(main())
