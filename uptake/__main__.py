"""CLI entry point for `python -m uptake` and `spark-submit uptake/__main__.py`."""

import sys

from uptake.cli import main

if __name__ == "__main__":
    sys.exit(main())
