"""CLI entry point for `python -m groundstop` and `spark-submit`."""

import sys

from groundstop.cli import main

if __name__ == "__main__":
    sys.exit(main())
