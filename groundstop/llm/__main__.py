"""CLI entry point that runs one corpus job via `python -m groundstop.llm` or `spark-submit`."""

import sys

from groundstop import cli
from groundstop.llm import jobs

if __name__ == "__main__":
    sys.exit(cli.main(jobs=cli.jobs_of(jobs), program="groundstop.llm"))
