"""CLI entry point for `python -m cifhouse` and `spark-submit`."""

import sys

from cifhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
